"""Count, for many probe points, the data rows of the same key inside a time range.

``count_in_ranges`` answers "how many data rows with key k have a time in
[t + lo, t + hi]" for every probe (k, t) without pairing probes with data
rows, so its cost is linear in rows even when one key holds a large share of
them.

Method (a distributed sort with prefix sums):

1. Each probe becomes two markers, one at ``t + lo`` placed before data rows
   of equal time and one at ``t + hi`` placed after them.
2. Data rows and markers are range-partitioned and sorted by (key, time,
   marker order).  The range partitioner samples the sort keys, so a hot key
   is spread over as many partitions as its rows need.
3. Inside every range partition a running count of data rows per key gives,
   at each marker, the data rows of that key seen so far in that partition.
   The running count is a window over (partition id, key), so no window group
   is larger than one range partition.
4. Per-partition totals per key are turned into offsets (rows of the key in
   earlier partitions); offset + running count is the global count of data
   rows before the marker.
5. The count in range is the upper marker's count minus the lower marker's.

The sorted stream is checkpointed to the shared checkpoint folder so both
uses of it (running counts and totals) see the same partitioning, and so a
lost executor does not force recomputing the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.aggregates import join_on_keys
from blotter.workspace import ensure_checkpoint_dir

_LOWER, _DATA, _UPPER = -1, 0, 1


def count_in_ranges(
    data: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    time: str,
    probe_cols: Sequence[str],
    lo: int,
    hi: int,
    name: str = "n",
    partitions: int | None = None,
    expected_rows: int | None = None,
    rows_per_partition: int = 2_000_000,
) -> DataFrame:
    """For each probe row: ``probe_cols``, ``keys`` and ``name`` = data rows with equal
    ``keys`` and ``time`` in ``[probe time + lo, probe time + hi]`` (both ends inclusive).

    ``data`` needs ``keys`` and ``time``; ``probes`` needs ``probe_cols``, ``keys``
    and ``time``.  ``probe_cols`` (disjoint from ``keys``) together with ``keys``
    must identify a probe row.  Times are integers.

    The sorted stream has one row per data row and two per probe.  Its number
    of range partitions is ``partitions`` when given, else enough partitions of
    ``rows_per_partition`` rows for ``expected_rows`` stream rows, and never
    fewer than ``spark.sql.shuffle.partitions``.
    """
    spark = data.sparkSession
    ensure_checkpoint_dir(spark)
    keys = list(keys)
    probe_cols = list(probe_cols)
    if set(keys) & set(probe_cols):
        raise ValueError("probe_cols must not repeat key columns")
    null_probe = [F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols]
    t = F.col(time).cast("long")
    stream = (
        data.select(*keys, t.alias("__t"), F.lit(_DATA).alias("__kind"), *null_probe)
        .unionByName(probes.select(*keys, (t + F.lit(lo)).alias("__t"), F.lit(_LOWER).alias("__kind"), *probe_cols))
        .unionByName(probes.select(*keys, (t + F.lit(hi)).alias("__t"), F.lit(_UPPER).alias("__kind"), *probe_cols))
    )
    n = partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-(expected_rows or 0) // rows_per_partition),
    )
    ranged = stream.repartitionByRange(n, *keys, "__t", "__kind").withColumn("__pid", F.spark_partition_id())
    running = Window.partitionBy("__pid", *keys).orderBy("__t", "__kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_data = F.when(F.col("__kind") == _DATA, F.lit(1)).otherwise(F.lit(0))
    local = ranged.withColumn("__local", F.sum(is_data).over(running)).checkpoint(eager=True)

    # Every (partition, key) pair present gets a total, also those holding only
    # markers, so every marker finds its offset.
    totals = local.groupBy("__pid", *keys).agg(F.sum(is_data).alias("__total"))
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__pid", *keys, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset")
    )
    markers = join_on_keys(local.where(F.col("__kind") != _DATA), offsets, ["__pid", *keys], "left")
    before = F.col("__local") + F.coalesce(F.col("__offset"), F.lit(0))
    return markers.groupBy(*probe_cols, *keys).agg(
        (
            F.sum(F.when(F.col("__kind") == _UPPER, before).otherwise(0))
            - F.sum(F.when(F.col("__kind") == _LOWER, before).otherwise(0))
        ).cast("long").alias(name)
    )
