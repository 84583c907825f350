"""Community-area reports: volume, arrest rate, per-capita rate, index offences, yearly trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.metrics import per_capita, percent
from blotter.operators.aggregates import count_by, top_k
from blotter.plans import inputs
from blotter.plans.cleaning import CLEANED_INCIDENTS_SQL
from blotter.plans.jobs import area_rates, run_area_job
from blotter.sources.incidents import community_areas, iucr_codes
from blotter.workspace import fresh_dir

AREA_ARREST_RATES_SQL = f"""
SELECT "Community_Area", count(*) AS total_crimes,
       count(*) FILTER (WHERE CAST("Arrest" AS VARCHAR) = 'true') AS total_arrests,
       count(*) FILTER (WHERE CAST("Arrest" AS VARCHAR) = 'true') / count(*) * 100 AS arrest_rate
FROM ({CLEANED_INCIDENTS_SQL}) cleaned
GROUP BY 1
"""


def area_arrest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Area job over the cleaning job's CSV output."""
    cleaned_dir = inputs.cleaned_csv_folder(spark, folder)
    return run_area_job(spark, cleaned_dir, fresh_dir(spark, "area_arrest_rates"))


def _area_rates(spark: SparkSession, folder: str) -> DataFrame:
    return area_rates(inputs.cleaned(spark, folder))


TOP_AREAS_BY_ARREST_RATE_SQL = f"""
SELECT * FROM ({AREA_ARREST_RATES_SQL}) a
ORDER BY arrest_rate DESC, "Community_Area" ASC NULLS FIRST LIMIT 5
"""


def top_areas_by_arrest_rate(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` areas with the highest arrest percentage."""
    order = [F.col("arrest_rate").desc(), F.col("Community_Area").asc_nulls_first()]
    return top_k(_area_rates(spark, folder), order, k)


TOP_AREAS_BY_VOLUME_SQL = f"""
SELECT "Community_Area", total_crimes, total_arrests FROM ({AREA_ARREST_RATES_SQL}) a
ORDER BY total_crimes DESC, "Community_Area" ASC NULLS FIRST LIMIT 5
"""


def top_areas_by_volume(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` areas with the most cleaned incidents (three columns)."""
    order = [F.col("total_crimes").desc(), F.col("Community_Area").asc_nulls_first()]
    volume = _area_rates(spark, folder).select("Community_Area", "total_crimes", "total_arrests")
    return top_k(volume, order, k)


BOTTOM_AREAS_BY_VOLUME_SQL = f"""
SELECT "Community_Area", total_crimes, total_arrests FROM ({AREA_ARREST_RATES_SQL}) a
ORDER BY total_crimes ASC, "Community_Area" ASC NULLS FIRST LIMIT 5
"""


def bottom_areas_by_volume(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` areas with the fewest cleaned incidents."""
    order = [F.col("total_crimes").asc(), F.col("Community_Area").asc_nulls_first()]
    volume = _area_rates(spark, folder).select("Community_Area", "total_crimes", "total_arrests")
    return top_k(volume, order, k)


AREA_INCIDENT_RATE_PER_CAPITA_SQL = f"""
WITH counts AS (
    SELECT "Community_Area", count(*) AS n FROM ({CLEANED_INCIDENTS_SQL}) cleaned GROUP BY 1
)
SELECT a.area_number, a.area_name, a.population,
       coalesce(c.n, 0) AS total_crimes,
       CASE WHEN a.population IS NULL OR a.population = 0 THEN NULL
            ELSE coalesce(c.n, 0) / a.population * 100000 END AS crimes_per_100k
FROM community_areas a LEFT JOIN counts c ON c."Community_Area" = CAST(a.area_number AS VARCHAR)
"""


def area_incident_rate_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incidents per 100,000 residents for every community area.

    The cleaned rows are counted per area first; only that small aggregate
    meets the area table, so the join never sees individual incidents.
    """
    counts = count_by(inputs.cleaned(spark, folder), ["Community_Area"], "n")
    areas = community_areas(spark, folder)
    joined = areas.join(
        counts, areas["area_number"].cast("string") == counts["Community_Area"], "left"
    )
    total = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select(
        "area_number",
        "area_name",
        "population",
        total.alias("total_crimes"),
        per_capita(total, F.col("population")).alias("crimes_per_100k"),
    )


INDEX_OFFENCE_COUNTS_BY_AREA_SQL = """
WITH coded AS (
    SELECT community_area,
           CASE WHEN length(iucr) < 4 THEN lpad(iucr, 4, '0') ELSE iucr END AS code
    FROM incident_reports
), flagged AS (
    SELECT c.community_area,
           (c.code IN (SELECT iucr FROM iucr_codes WHERE index_code = 'I')) AS is_index
    FROM coded c
)
SELECT a.area_number, a.area_name,
       count(f.community_area) FILTER (WHERE f.is_index) AS index_crimes,
       count(f.community_area) AS total_crimes
FROM community_areas a LEFT JOIN flagged f ON f.community_area = a.area_number
GROUP BY 1, 2
"""


def index_offence_counts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Index (serious) offences and all incidents per community area.

    Raw rows are first reduced to counts per (area, padded offence code); the
    code table and the area table then join that aggregate, whose size is
    bounded by areas times codes and does not grow with the incident count.
    """
    raw = inputs.raw(spark, folder)
    code = F.col("IUCR")
    padded = F.when(F.length(code) < 4, F.lpad(code, 4, "0")).otherwise(code)
    per_code = count_by(raw.select(F.col("Community Area").alias("area"), padded.alias("code")), ["area", "code"], "n")
    index_codes = iucr_codes(spark, folder).where(F.col("index_code") == "I").select(
        F.col("iucr").alias("code"), F.lit(True).alias("is_index")
    )
    flagged = per_code.join(index_codes, "code", "left")
    per_area = flagged.groupBy("area").agg(
        F.sum(F.when(F.col("is_index"), F.col("n")).otherwise(0)).alias("index_crimes"),
        F.sum("n").alias("total_crimes"),
    )
    areas = community_areas(spark, folder)
    joined = areas.join(per_area, areas["area_number"] == per_area["area"], "left")
    return joined.select(
        "area_number",
        "area_name",
        F.coalesce(F.col("index_crimes"), F.lit(0)).cast("long").alias("index_crimes"),
        F.coalesce(F.col("total_crimes"), F.lit(0)).cast("long").alias("total_crimes"),
    )


YEARLY_AREA_TREND_SQL = f"""
WITH counts AS (
    SELECT "Community_Area", "Year", count(*) AS crime_count
    FROM ({CLEANED_INCIDENTS_SQL}) cleaned WHERE "Year" IS NOT NULL GROUP BY 1, 2
)
SELECT c."Community_Area", c."Year", c.crime_count, p.crime_count AS prev_count,
       (c.crime_count - p.crime_count) / p.crime_count * 100 AS change_pct
FROM counts c LEFT JOIN counts p
  ON p."Community_Area" IS NOT DISTINCT FROM c."Community_Area" AND p."Year" = c."Year" - 1
"""


def yearly_area_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly counts per community area with the change from the year before."""
    rows = inputs.cleaned(spark, folder).where(F.col("Year").isNotNull())
    counts = count_by(rows, ["Community_Area", "Year"], "crime_count")
    prior_year = (
        Window.partitionBy("Community_Area").orderBy(F.col("Year").cast("long")).rangeBetween(-1, -1)
    )
    with_prev = counts.withColumn("prev_count", F.max("crime_count").over(prior_year))
    return with_prev.withColumn(
        "change_pct", percent(F.col("crime_count") - F.col("prev_count"), F.col("prev_count"))
    )
