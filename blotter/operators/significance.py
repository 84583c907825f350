"""Score how far the values around a grid cell exceed what chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def neighbourhood_sums(cells: DataFrame, value: str) -> DataFrame:
    """For every cell, how many cells touch it (itself included) and the sum of their values.

    ``cells`` has one row per cell with whole-number ``cell_lat`` and
    ``cell_lon``.  Each cell hands its value to the nine places around it, and
    what arrives at a place without a cell is dropped, so nothing is joined.
    """
    around = F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    handed = cells.select("cell_lat", "cell_lon", value, F.explode(around).alias("by")).select(
        (F.col("cell_lat") + F.col("by.lat")).alias("cell_lat"),
        (F.col("cell_lon") + F.col("by.lon")).alias("cell_lon"),
        value,
        ((F.col("by.lat") == 0) & (F.col("by.lon") == 0)).alias("own"),
    )
    sums = handed.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("near_cells"), F.sum(value).alias("near_sum"), F.max(F.when(F.col("own"), F.col(value))).alias(value)
    )
    return sums.where(F.col(value).isNotNull())


def hotspot_scores(cells: DataFrame, value: str = "crime_count", digits: int = 4) -> DataFrame:
    """``cell_lat``, ``cell_lon``, ``value`` and ``z_score``, the Getis-Ord Gi* statistic of every cell.

    It compares the sum around a cell with the mean of all cells, in standard
    deviations of such sums.  The score is NULL where that deviation is 0: if
    all cells have the same value or touch each other.  Values are not NULL.
    """
    n, mean, spread = (F.col(f"study.{c}") for c in ("n", "mean", "spread"))
    study = cells.agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("spread")).alias("study")
    )
    near = F.col("near_cells")
    # At least 1 below: with one cell the sum cannot vary, and the deviation is 0 anyway.
    deviation = spread * F.sqrt((n * near - near * near) / F.greatest(n - 1, F.lit(1)))
    score = F.when(deviation > 0, (F.col("near_sum") - mean * near) / deviation)
    scored = neighbourhood_sums(cells, value).crossJoin(F.broadcast(study))  # study is a single row
    return scored.select("cell_lat", "cell_lon", value, F.round(score, digits).alias("z_score"))
