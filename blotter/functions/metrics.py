"""Arithmetic on counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` as a double: divide first, then scale, no rounding.

    NULL when ``total`` is 0 or NULL.
    """
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100)


def per_capita(count: Column | str, population: Column | str, per: int = 100_000) -> Column:
    """``count / population * per`` as a double; NULL when population is NULL or 0."""
    pop = _col(population)
    return F.when(pop != 0, F.try_divide(_col(count).cast("double"), pop.cast("double")) * F.lit(per))
