"""The regular command report: incidents of the latest periods against the year before."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import date_part, strict_date
from blotter.functions.metrics import percent
from blotter.plans import inputs
from blotter.plans.quality import DEDUPE_INCIDENTS_SQL

PERIOD_COMPARISON_SQL = f"""
WITH dated AS (
    SELECT "District", "Primary Type" AS "Primary_Type", CAST(try_strptime(string_split("Date", ' ')[1], '%m/%d/%Y') AS DATE) AS day
    FROM ({DEDUPE_INCIDENTS_SQL}) WHERE regexp_full_match(string_split("Date", ' ')[1], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
), periods(period, first_day) AS (
    VALUES ('week', DATE '2024-11-24'), ('four_weeks', DATE '2024-11-03'), ('year', DATE '2024-01-01')
), counted AS (
    SELECT "District", "Primary_Type", period,
           count(*) FILTER (day BETWEEN first_day AND DATE '2024-11-30') AS crime_count,
           count(*) FILTER (day BETWEEN first_day - INTERVAL 1 YEAR AND DATE '2023-11-30') AS prior_count
    FROM dated, periods GROUP BY ALL
)
SELECT *, CASE WHEN prior_count > 0 THEN (crime_count - prior_count) / prior_count * 100 END AS change_pct
FROM counted WHERE crime_count + prior_count > 0
"""


def compare_with_year_before(dated: DataFrame, keys: list[str], last_day: date, periods: Mapping[str, date]) -> DataFrame:
    """``crime_count`` and ``prior_count`` of every group and period, and the change in percent.

    ``dated`` has one row per incident with its ``day``.  ``periods`` gives the
    first day of each period; all end on ``last_day``.  The counterpart has the
    same calendar dates a year earlier (28 February stands for the 29th).  NULL
    is a key of its own; groups without incidents in either have no row.
    """
    day, years = F.col("day"), (0, -12)

    def count(first: date, months: int) -> Column:
        return F.count_if(day.between(F.add_months(F.lit(first), months), F.add_months(F.lit(last_day), months)))

    # All periods are counted side by side, so an incident is shuffled at most once.
    pairs = [F.struct(F.lit(name).alias("period"), *[count(first, m).alias(f"n{-m}") for m in years]) for name, first in periods.items()]
    earliest = F.add_months(F.lit(min(periods.values())), years[-1])
    counts = dated.where(day.between(earliest, F.lit(last_day))).groupBy(*keys).agg(F.array(*pairs).alias("counts"))
    rows = counts.select(*keys, F.inline("counts")).withColumnsRenamed({"n0": "crime_count", "n12": "prior_count"})
    change = F.when(F.col("prior_count") > 0, percent(F.col("crime_count") - F.col("prior_count"), F.col("prior_count")))
    return rows.where("crime_count + prior_count > 0").withColumn("change_pct", change)


def period_comparison(spark: SparkSession, folder: str, last_day: date = date(2024, 11, 30)) -> DataFrame:
    """Incidents per district and category in the last week, four weeks and this year, against the year before."""
    latest = inputs.latest(spark, folder).select(
        "District", F.col("Primary Type").alias("Primary_Type"), strict_date(date_part("Date")).alias("day")
    )
    periods = {"week": last_day - timedelta(6), "four_weeks": last_day - timedelta(27), "year": last_day.replace(month=1, day=1)}
    return compare_with_year_before(latest, ["District", "Primary_Type"], last_day, periods)
