"""Police-district and offence-category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.metrics import percent
from blotter.operators.aggregates import count_flagged, rank_within, rate_by, true_flag
from blotter.plans import inputs
from blotter.plans.cleaning import CLEANED_INCIDENTS_SQL
from blotter.plans.jobs import run_district_job, type_counts_by_district
from blotter.sources.incidents import table_path
from blotter.workspace import fresh_dir

TYPE_BY_DISTRICT_SQL = """
SELECT district AS "District", primary_type AS "Primary_Type", count(*) AS crime_count
FROM incident_reports GROUP BY 1, 2
ORDER BY "District" ASC NULLS FIRST, crime_count ASC, "Primary_Type" ASC NULLS FIRST
"""


def type_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """District job: every raw incident per district and category, written as CSV."""
    raw_path = table_path(folder, "incident_reports")
    return run_district_job(spark, raw_path, fresh_dir(spark, "type_by_district"))


def _type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return type_counts_by_district(inputs.raw_underscored(spark, folder))


TOP_TYPES_PER_DISTRICT_SQL = f"""
SELECT "District", "Primary_Type", crime_count, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY "District" ORDER BY crime_count DESC) AS rnk
    FROM ({TYPE_BY_DISTRICT_SQL}) t
) WHERE rnk <= 1
"""


def top_types_per_district(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The categories ranked at most ``k`` in each district, ties kept."""
    return rank_within(_type_counts(spark, folder), ["District"], "crime_count", k)


DISTRICT_TYPE_SHARE_SQL = f"""
SELECT "District", "Primary_Type", crime_count,
       crime_count / sum(crime_count) OVER (PARTITION BY "District") * 100 AS share_pct
FROM ({TYPE_BY_DISTRICT_SQL}) t
"""


def district_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's percentage of its district's raw incidents."""
    counts = _type_counts(spark, folder)
    district_total = F.sum("crime_count").over(Window.partitionBy("District"))
    return counts.withColumn("share_pct", percent(F.col("crime_count"), district_total))


def _rate_sql(key: str, flag: str = "Arrest", flagged: str = "total_arrests", rate: str = "arrest_rate") -> str:
    return f"""
SELECT "{key}", count(*) AS total_crimes,
       count(*) FILTER (WHERE "{flag}") AS {flagged},
       count(*) FILTER (WHERE "{flag}") / count(*) * 100 AS {rate}
FROM ({CLEANED_INCIDENTS_SQL}) cleaned
GROUP BY 1
"""


ARREST_RATE_BY_DISTRICT_SQL = _rate_sql("District")
ARREST_RATE_BY_TYPE_SQL = _rate_sql("Primary_Type")
DOMESTIC_SHARE_BY_DISTRICT_SQL = _rate_sql("District", "Domestic", "domestic_crimes", "domestic_rate")


def arrest_rate_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, arrests and arrest percentage per police district."""
    return rate_by(inputs.cleaned(spark, folder), ["District"], true_flag("Arrest"))


def arrest_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, arrests and arrest percentage per offence category."""
    return rate_by(inputs.cleaned(spark, folder), ["Primary_Type"], true_flag("Arrest"))


def domestic_share_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cleaned incidents flagged domestic, per police district."""
    counts = count_flagged(
        inputs.cleaned(spark, folder), ["District"], true_flag("Domestic"), "total_crimes", "domestic_crimes"
    )
    return counts.withColumn("domestic_rate", percent(F.col("domestic_crimes"), F.col("total_crimes")))
