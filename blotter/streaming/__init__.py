"""Structured Streaming versions of the hour count and robbery alerts."""
