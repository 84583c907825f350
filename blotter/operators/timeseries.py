"""Daily and monthly series: calendar counts, trailing averages and a seasonal forecast.

All windows here run over already-aggregated series (one row per group and
day), so a window partition holds at most one row per calendar day of one
district, however many incidents fall on that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.clock import strict_date
from blotter.operators.aggregates import count_by, join_on_keys
from blotter.workspace import ensure_checkpoint_dir


def with_day(df: DataFrame, text_col: str = "Date", name: str = "day") -> DataFrame:
    """Rows whose ``text_col`` is exactly ``MM/dd/yyyy`` naming a real date, with that date."""
    return df.withColumn(name, strict_date(F.col(text_col))).where(F.col(name).isNotNull())


def daily_counts(df: DataFrame, keys: Sequence[str], day: str = "day", name: str = "crime_count") -> DataFrame:
    """Rows per group and day (days without rows are absent)."""
    return count_by(df, [*keys, day], name)


def trailing_mean(
    counts: DataFrame,
    keys: Sequence[str],
    days: int = 7,
    day: str = "day",
    value: str = "crime_count",
    name: str = "avg_7d",
) -> DataFrame:
    """Mean of ``value`` over the ``days`` calendar days ending each row's day.

    Missing days count as 0, so the result is always the window's sum divided
    by ``days``.  The frame is a range over the day number, not a row count,
    so gaps in the series are handled without filling them in.
    """
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day))).rangeBetween(-(days - 1), 0)
    return counts.withColumn(name, F.sum(F.col(value)).over(w) / F.lit(float(days)))


def seasonal_forecast(
    counts: DataFrame,
    keys: Sequence[str],
    horizon: int = 7,
    weeks: int = 8,
    day: str = "day",
    value: str = "crime_count",
) -> DataFrame:
    """Forecast each group's count for the ``horizon`` days after the last observed day.

    The forecast for a day is the mean count on the same weekday over the
    previous ``weeks`` weeks, with days without rows counted as 0 (the
    weekly-seasonal mean, a robust baseline for daily incident volume).  The
    last observed day is the latest day of the whole series, so every group
    is forecast over the same dates.

    Targets and their look-back days are generated with ``sequence`` and
    ``explode`` per group; the look-back counts are fetched by an equi-join
    on (group, day) against the aggregated series.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    # the series is small (groups x days) and read three times below
    counts = counts.checkpoint(eager=True)
    last_day = counts.agg(F.max(F.col(day)).alias("last")).scalar()
    groups = counts.select(*keys).distinct()
    targets = groups.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    ).withColumn("target", F.date_add(last_day, F.col("ahead")))
    lookback = targets.select(
        *keys,
        "target",
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"),
    ).withColumn(day, F.date_sub(F.col("target"), F.col("week") * 7))
    joined = join_on_keys(lookback, counts.select(*keys, day, value), [*keys, day], "left")
    return joined.groupBy(*keys, F.col("target").alias(day)).agg(
        (F.sum(F.coalesce(F.col(value), F.lit(0))) / F.lit(float(weeks))).alias("forecast_count")
    )
