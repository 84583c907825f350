"""Time trends: monthly counts, daily counts with a trailing average, daily forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import count_by
from blotter.operators.timeseries import daily_counts, seasonal_forecast, trailing_mean, with_day
from blotter.plans import inputs
from blotter.plans.cleaning import CLEANED_INCIDENTS_SQL

# DuckDB: cleaned rows whose Date is exactly MM/dd/yyyy naming a real date, with that date.
CLEANED_WITH_DAY_SQL = f"""
SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match("Date", '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                   THEN CAST(try_strptime("Date", '%m/%d/%Y') AS DATE) END AS day
    FROM ({CLEANED_INCIDENTS_SQL}) cleaned
) WHERE day IS NOT NULL
"""

MONTHLY_COUNTS_BY_TYPE_SQL = f"""
SELECT strftime(day, '%Y-%m') AS month, "Primary_Type", count(*) AS crime_count
FROM ({CLEANED_WITH_DAY_SQL}) d
GROUP BY 1, 2
"""


def monthly_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incidents per calendar month (``yyyy-MM``) and offence category."""
    dated = with_day(inputs.cleaned(spark, folder))
    months = dated.withColumn("month", F.date_format(F.col("day"), "yyyy-MM"))
    return count_by(months, ["month", "Primary_Type"], "crime_count")


DAILY_COUNTS_7DAY_AVERAGE_SQL = f"""
WITH counts AS (
    SELECT "District", day, count(*) AS crime_count FROM ({CLEANED_WITH_DAY_SQL}) d GROUP BY 1, 2
)
SELECT "District", day, crime_count,
       sum(crime_count) OVER (PARTITION BY "District" ORDER BY day
                              RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM counts
"""


def daily_counts_7day_average(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per district with the mean over the seven days ending each day."""
    counts = daily_counts(with_day(inputs.cleaned(spark, folder)), ["District"])
    return trailing_mean(counts, ["District"], 7)


def daily_volume_forecast(spark: SparkSession, folder: str, horizon: int = 7, weeks: int = 8) -> DataFrame:
    """Forecast daily incident counts per district for the days after the history ends.

    Uses the weekly-seasonal mean of :func:`seasonal_forecast` over the daily
    counts of cleaned incidents with a well-formed date.
    """
    counts = daily_counts(with_day(inputs.cleaned(spark, folder)), ["District"])
    return seasonal_forecast(counts, ["District"], horizon=horizon, weeks=weeks)
