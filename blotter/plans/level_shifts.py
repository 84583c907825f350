"""Weeks in which the level of a district's incidents shifts."""

from __future__ import annotations

import datetime as dt
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import date_part, strict_date
from blotter.operators.level_shifts import level_periods
from blotter.plans import inputs

#: First Monday and last Sunday of the weeks that are compared.
FIRST_DAY, LAST_DAY = dt.date(2018, 1, 1), dt.date(2024, 12, 29)


def _periods(series: pd.Series) -> pd.Series:
    # A further period must explain more than chance does in counts of this size.
    return series.map(lambda counts: level_periods(counts, 3 * log(len(counts)) * max(1.0, counts.mean())))


def weekly_levels(incidents: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Periods of steady weekly incident counts per ``District``, with their first Monday, length and mean.

    ``incidents`` needs ``District`` and ``Date``.  Rows without a real date
    between ``first`` and ``last`` are left out; NULL is a district of its own.
    A district is one short series by the time it reaches Python.
    """
    weeks = ((last - first).days + 1) // 7
    day = strict_date(date_part("Date"))
    dated = incidents.where(day.between(F.lit(first), F.lit(last)))
    counts = dated.groupBy("District", F.floor(F.datediff(day, F.lit(first)) / 7).cast("int").alias("week")).agg(F.count(F.lit(1)).alias("n"))
    held = counts.groupBy("District").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("held"))
    series = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda week: F.coalesce(F.try_element_at("held", week), F.lit(0)))
    divide = F.pandas_udf(_periods, "array<struct<start: int, weeks: int, weekly_mean: double>>")
    periods = held.select("District", F.inline(divide(series)))
    return periods.select("District", F.date_add(F.lit(first), F.col("start") * 7).alias("period_start"), "weeks", "weekly_mean")


def district_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When the weekly number of incidents in a district shifted, and its level before and after."""
    return weekly_levels(inputs.latest(spark, folder))
