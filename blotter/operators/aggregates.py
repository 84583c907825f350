"""Grouped counts, flagged counts, column modes, top-k and ranks.

All of these are hash aggregates with partial (map-side) aggregation, so a key
that holds a large share of the rows is pre-counted inside every task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.metrics import percent
from blotter.functions.text import is_missing


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per combination of ``keys``; NULL is a group of its own."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def count_flagged(
    df: DataFrame,
    keys: Sequence[str | Column],
    flag: Column,
    total: str = "total_crimes",
    flagged: str = "total_arrests",
) -> DataFrame:
    """All rows and flagged rows per group in one pass; a false or NULL flag adds 0."""
    return df.groupBy(*_cols(keys)).agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(F.coalesce(flag, F.lit(False))).alias(flagged),
    )


def rate_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    flag: Column,
    total: str = "total_crimes",
    flagged: str = "total_arrests",
    rate: str = "arrest_rate",
) -> DataFrame:
    """:func:`count_flagged` plus ``flagged / total * 100`` as a double."""
    return count_flagged(df, keys, flag, total, flagged).withColumn(
        rate, percent(F.col(flagged), F.col(total))
    )


def true_flag(c: str) -> Column:
    """True when the column, written as text, is exactly ``true``.

    Works the same on a boolean column and on the all-text reread of a CSV,
    where a boolean cast would also accept ``TRUE`` or ``yes``.
    """
    return F.col(c).cast("string") == F.lit("true")


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows when ``k`` is None).

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own k best rows and only those are merged, with no full sort.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def rank_within(
    df: DataFrame,
    partition: Sequence[str | Column],
    by: str,
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows whose rank within their partition is at most ``k``, ties kept.

    rank = 1 + number of rows of the same partition with a strictly larger
    ``by``.  Meant for aggregated input (one row per group); Spark plans the
    ``rank <= k`` filter with a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*_cols(partition)).orderBy(F.col(by).desc())
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)


def column_modes(df: DataFrame, cols: Sequence[str], count_missing: bool = False) -> DataFrame:
    """One row holding, for each column ``c``, a struct ``c`` of
    ``value`` (the most frequent value), ``count`` (rows holding it) and
    ``missing`` (rows that are NULL or NaN text).

    NULL and NaN text are ignored unless ``count_missing`` is set, in which
    case they count as one value (NULL) that can win.  Ties go to the smallest
    value in the column's own type (integers as integers).  With no qualifying
    value the mode is NULL with count 0.

    All columns are counted in one scan: a grouping-sets aggregate counts every
    value of every column (distributed, with partial aggregation), then a
    global aggregate keeps the best value per column.  Nothing but one partial
    row per task reaches the final single-row merge.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    keyed_cols = []
    for i, name in enumerate(cols):
        c = F.col(name)
        keyed_cols.append(F.when(~is_missing(c, fields[name]), c).alias(f"v{i}"))
    keyed = df.select(*keyed_cols)
    keys = [f"v{i}" for i in range(len(cols))]
    counted = keyed.groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.grouping(k).alias(f"g{i}") for i, k in enumerate(keys)]
    )
    picks = []
    for i, name in enumerate(cols):
        in_set = F.col(f"g{i}") == 0
        candidate = in_set if count_missing else in_set & F.col(f"v{i}").isNotNull()
        best = F.min(
            F.when(candidate, F.struct((-F.col("n")).alias("neg"), F.col(f"v{i}").alias("value")))
        )
        missing = F.coalesce(F.sum(F.when(in_set & F.col(f"v{i}").isNull(), F.col("n"))), F.lit(0))
        picks.append(
            F.struct(
                best["value"].alias("value"),
                F.coalesce(-best["neg"], F.lit(0)).cast("long").alias("count"),
                missing.cast("long").alias("missing"),
            ).alias(name)
        )
    return counted.agg(*picks)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys`` where NULL matches NULL (a NULL key is a group of its own).

    The right side's key columns are dropped, so each key appears once.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        test = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = test if cond is None else cond & test
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])

