"""Reduce an export with repeated and re-exported rows to one row per incident.

The export repeats some rows exactly and re-exports some incidents with a
later ``Updated On`` (an arrest made, a place corrected).  ``latest_versions``
keeps, for every ID, the version with the latest well-formed ``Updated On``;
among versions with the same stamp it keeps the greatest row in Spark's
column-by-column ordering, so the choice is deterministic.

It is a ``max`` over a struct per ID, which Spark computes with partial
aggregation: every task keeps one candidate per ID before the shuffle, so an
ID with a huge number of copies never gathers in one task (a window
partitioned by ID would put all of them in one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import strict_stamp_seconds


def latest_versions(raw: DataFrame, key: str = "ID", stamp: str = "Updated On") -> DataFrame:
    """One row per ``key``: its latest version by ``stamp``; same columns as ``raw``."""
    cols = raw.columns
    fields = [strict_stamp_seconds(F.col(stamp)).alias("__stamp")] + [
        F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(cols)
    ]
    best = raw.groupBy(F.col(f"`{key}`").alias("__key")).agg(F.max(F.struct(*fields)).alias("__row"))
    return best.select(*[F.col(f"__row.c{i}").alias(c) for i, c in enumerate(cols)])
