"""Reusable DataFrame operators: cleaning, counting, modes, top-k, quality checks,
de-duplication, spatial grids and regions, range counting and sketches."""
