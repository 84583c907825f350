"""Approximate aggregates with stated error bounds.

Both sketches merge per-task partial states, so their cost is one scan with
no shuffle of individual values, and their memory per group is fixed by the
accuracy setting rather than by the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    name: str,
    lg_k: int = 14,
    fan_in: int = 64,
) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL ``col`` values per group.

    ``lg_k`` sets the sketch size (2^lg_k buckets); 14 gives a relative
    standard error near 0.8%, so an error above 15% is far out of reach, and
    small groups are counted exactly.  An all-NULL group gives 0.  The sketch
    would skip an empty text, so every value gets a sign in front.

    Sketches merge in a two-level tree: every group first merges its task
    sketches in ``fan_in`` sub-groups (by task partition) in parallel, then the
    sub-group sketches are united per group.  With few groups, a single level
    would leave one reducer per group merging one sketch per task.
    """
    sub = df.groupBy(*keys, F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("__sub")).agg(
        F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_k).alias("__sketch")
    )
    united = sub.groupBy(*keys).agg(F.hll_union_agg("__sketch").alias("__sketch"))
    return united.select(*keys, F.hll_sketch_estimate("__sketch").cast("long").alias(name))


def heavy_hitters(
    df: DataFrame,
    col: str,
    support: float = 0.01,
    name: str = "approx_count",
    fan_in: int = 256,
) -> DataFrame:
    """Values of ``col`` that account for at least ``support`` of its non-NULL rows.

    Uses Spark's frequent-items sketch: each value's count estimate is off by
    at most about a fiftieth of ``support`` (down to a support of 0.02%), far
    inside a reporting band from ``support / 2`` to ``support``.  A value is
    reported when its estimate reaches the middle of that band, so every value
    at or above ``support`` is found and none below ``support / 2`` is.
    Candidates are capped at ``4 / support`` values, more than can reach the cut.

    The sketches merge in a two-level tree: each task's sketch goes to one of
    ``fan_in`` groups (by task partition), the groups merge in parallel, and
    only ``fan_in`` sketches meet in the final merge.  A single global
    aggregate would send one sketch per task to one reducer.
    """
    cut = 0.75 * support
    max_tracked = min(1_000_000, int(200 / support))
    k = int(4 / support)
    present = df.where(F.col(col).isNotNull())
    grouped = present.groupBy(F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("__group")).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k_accumulate(`{col}`, {max_tracked})").alias("sketch"),
    )
    summary = grouped.agg(
        F.sum("n").alias("n"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * F.lit(cut)).select(
        F.col("t.item").alias(col), F.col("t.count").cast("long").alias(name)
    )
