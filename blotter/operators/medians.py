"""Exact medians of large groups, without bringing a group together.

Values are counted in buckets, widest first.  Running totals of the counts
tell which bucket holds the middle of a group, and only the values in there
are counted again, in narrower buckets.  The last buckets hold a single value.
Each pass counts within the tasks before it shuffles, so a group costs as many
rows as it has buckets, not values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.aggregates import join_on_keys
from blotter.workspace import ensure_checkpoint_dir, stored


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, widths: Sequence[int], name: str = "median") -> DataFrame:
    """``keys`` and ``name``: the middle ``value`` of each group, or the mean of the two middle ones.

    ``value`` holds whole numbers; NULL is left out, and so are groups that have
    nothing else.  ``widths`` are the bucket widths from wide to narrow, each a
    multiple of the next; the last must be 1.  NULL is a key of its own.
    """
    if widths[-1] != 1 or any(wide % narrow for wide, narrow in zip(widths, widths[1:])):
        raise ValueError("widths must end in 1, each a multiple of the next")
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(keys)
    rows = df.select(*keys, F.col(value).cast("long").alias("value")).where("value is not null").checkpoint()
    # The two middle places of a group, counted from 1; they are the same where its size is odd.
    wanted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    wanted = wanted.select(*keys, F.explode(F.array(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1"))).alias("place"))
    inside = rows.withColumn("bucket", F.lit(0).cast("long"))
    found = wanted.withColumn("bucket", F.lit(0).cast("long"))
    for width in widths:
        counts = inside.groupBy(*keys, "bucket", F.floor(F.col("value") / width).alias("next")).agg(F.count(F.lit(1)).alias("n"))
        so_far = Window.partitionBy(*keys, "bucket").orderBy("next")
        totals = counts.withColumn("upto", F.sum("n").over(so_far))
        met = join_on_keys(found, totals, [*keys, "bucket"]).where("place > upto - n and place <= upto")
        found = met.select(*keys, (F.col("place") - F.col("upto") + F.col("n")).alias("place"), F.col("next").alias("bucket"))
        # Two rows a group: as Spark knows their size, the values stay where they are unless there are very many groups.
        found = stored(found, "exact_medians")
        if width > 1:
            inside = rows.withColumn("bucket", F.floor(F.col("value") / width))
            inside = join_on_keys(inside, found.select(*keys, "bucket").distinct(), [*keys, "bucket"], "left_semi")
    return found.groupBy(*keys).agg(F.avg("bucket").alias(name))
