"""Hour-of-day reports.

The hour of day comes from the cleaned ``Time`` and ``AM_PM`` texts by the
12-hour rule of :func:`blotter.functions.clock.hour_24`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import hour_24
from blotter.operators.aggregates import count_by, rank_within, rate_by, top_k, true_flag
from blotter.plans import inputs
from blotter.plans.cleaning import CLEANED_INCIDENTS_SQL, HOUR_EXACT_SQL
from blotter.plans.jobs import hour_counts, hour_order, run_hour_job
from blotter.workspace import fresh_dir

# DuckDB: cleaned rows with their hour of day.
CLEANED_WITH_HOUR_SQL = f"""
SELECT *, {HOUR_EXACT_SQL} AS hour_exact FROM ({CLEANED_INCIDENTS_SQL}) cleaned
"""

INCIDENTS_BY_HOUR_SQL = f"""
SELECT hour_exact, count(*) AS crime_count
FROM ({CLEANED_WITH_HOUR_SQL}) h
GROUP BY hour_exact
ORDER BY crime_count DESC, hour_exact ASC NULLS FIRST
"""


def incidents_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Peak-hour job over the cleaning job's CSV output; busiest hour first."""
    cleaned_dir = inputs.cleaned_csv_folder(spark, folder)
    return run_hour_job(spark, cleaned_dir, fresh_dir(spark, "incidents_by_hour"))


PEAK_HOURS_SQL = f"""
SELECT * FROM ({INCIDENTS_BY_HOUR_SQL}) t
ORDER BY crime_count DESC, hour_exact ASC NULLS FIRST
LIMIT 10
"""


def peak_hours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest hours, in the peak-hour job's order."""
    return top_k(hour_counts(inputs.cleaned(spark, folder)), hour_order(), k)


def _cleaned_with_hour(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.cleaned(spark, folder).withColumn("hour_exact", hour_24("Time", "AM_PM"))


HOURLY_COUNTS_BY_TYPE_SQL = f"""
SELECT "Primary_Type", hour_exact, count(*) AS crime_count
FROM ({CLEANED_WITH_HOUR_SQL}) h
GROUP BY 1, 2
"""


def hourly_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incidents per offence category and hour of day."""
    return count_by(_cleaned_with_hour(spark, folder), ["Primary_Type", "hour_exact"], "crime_count")


PEAK_HOUR_PER_DISTRICT_SQL = f"""
WITH counts AS (
    SELECT "District", hour_exact, count(*) AS crime_count
    FROM ({CLEANED_WITH_HOUR_SQL}) h
    WHERE hour_exact IS NOT NULL
    GROUP BY 1, 2
)
SELECT "District", hour_exact, crime_count FROM counts c
WHERE crime_count = (SELECT max(crime_count) FROM counts d
                     WHERE d."District" IS NOT DISTINCT FROM c."District")
"""


def peak_hour_per_district(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour(s) of day of every district, ties kept."""
    hours = _cleaned_with_hour(spark, folder).where(F.col("hour_exact").isNotNull())
    counts = count_by(hours, ["District", "hour_exact"], "crime_count")
    return rank_within(counts, ["District"], "crime_count", 1).drop("rank")


ARREST_RATE_BY_HOUR_SQL = f"""
SELECT hour_exact, count(*) AS total_crimes,
       count(*) FILTER (WHERE "Arrest") AS total_arrests,
       count(*) FILTER (WHERE "Arrest") / count(*) * 100 AS arrest_rate
FROM ({CLEANED_WITH_HOUR_SQL}) h
GROUP BY 1
"""


def arrest_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, arrests and arrest percentage per hour of day."""
    return rate_by(_cleaned_with_hour(spark, folder), ["hour_exact"], true_flag("Arrest"))
