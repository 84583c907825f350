"""Place reports: hotspots by exact location, place kinds, grid cells and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import nan_text
from blotter.operators.aggregates import count_by, rank_within, top_k
from blotter.operators.places import grid_counts, hotspot_counts
from blotter.operators.sketches import approx_distinct_by, heavy_hitters
from blotter.plans import inputs
from blotter.plans.cleaning import CLEANED_INCIDENTS_SQL, NAN_TEXT_SQL
from blotter.plans.jobs import hotspot_order, run_hotspot_job
from blotter.schema import HOTSPOT_TYPES
from blotter.workspace import fresh_dir

HOTSPOTS_SQL = f"""
SELECT "Primary_Type", "Location", "Location_Description", count(*) AS count
FROM ({CLEANED_INCIDENTS_SQL}) cleaned
WHERE "Primary_Type" IN ('KIDNAPPING', 'ROBBERY') AND NOT {NAN_TEXT_SQL.format('"Location"')}
GROUP BY 1, 2, 3
ORDER BY count DESC, "Primary_Type" ASC NULLS FIRST, "Location" ASC NULLS FIRST,
         "Location_Description" ASC NULLS FIRST
"""


def hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot job over the cleaning job's CSV output; largest first."""
    cleaned_dir = inputs.cleaned_csv_folder(spark, folder)
    return run_hotspot_job(spark, cleaned_dir, fresh_dir(spark, "hotspots"))


TOP_HOTSPOTS_SQL = f"""
SELECT * FROM ({HOTSPOTS_SQL}) h
ORDER BY count DESC, "Primary_Type" ASC NULLS FIRST, "Location" ASC NULLS FIRST,
         "Location_Description" ASC NULLS FIRST
LIMIT 30
"""


def top_hotspots(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    """The ``k`` largest hotspots of both categories together."""
    return top_k(hotspot_counts(inputs.cleaned(spark, folder)), hotspot_order(), k)


TOP_HOTSPOTS_PER_TYPE_SQL = f"""
WITH counts AS (
    SELECT "Primary_Type", "Location", count(*) AS crime_count
    FROM ({CLEANED_INCIDENTS_SQL}) cleaned
    WHERE "Location" IS NOT NULL AND NOT {NAN_TEXT_SQL.format('"Location"')}
    GROUP BY 1, 2
)
SELECT "Primary_Type", "Location", crime_count, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY "Primary_Type" ORDER BY crime_count DESC) AS rnk FROM counts
) WHERE rnk <= 10
"""


def top_hotspots_per_type(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest exact locations of every offence category, ties kept.

    Counts are aggregated first; the rank filter then runs as a per-category
    group limit that Spark applies inside each task before the shuffle, so a
    category with very many locations sends only its top rows onward.
    """
    rows = inputs.cleaned(spark, folder).where(~nan_text(F.col("Location")))
    counts = count_by(rows, ["Primary_Type", "Location"], "crime_count")
    return rank_within(counts, ["Primary_Type"], "crime_count", k)


LOCATION_DESCRIPTION_COUNTS_SQL = f"""
SELECT "Location_Description", count(*) AS crime_count
FROM ({CLEANED_INCIDENTS_SQL}) cleaned
GROUP BY 1 ORDER BY crime_count DESC, "Location_Description" ASC NULLS FIRST
"""


def location_description_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incidents per sanitized kind of place, largest first."""
    counts = count_by(inputs.cleaned(spark, folder), ["Location_Description"], "crime_count")
    return counts.orderBy(F.col("crime_count").desc(), F.col("Location_Description").asc_nulls_first())


GRID_CELL_HOTSPOTS_SQL = """
SELECT CAST(floor(latitude * 100) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 100) AS INTEGER) AS cell_lon,
       count(*) AS crime_count
FROM incident_reports
WHERE primary_type IN ('KIDNAPPING', 'ROBBERY')
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY 1, 2
"""


def grid_cell_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Kidnappings and robberies per 0.01-degree latitude-longitude cell."""
    rows = inputs.raw(spark, folder).where(F.col("Primary Type").isin(list(HOTSPOT_TYPES)))
    return grid_counts(rows, 100)


def approx_distinct_locations_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct exact locations per district (HyperLogLog sketches)."""
    return approx_distinct_by(inputs.raw(spark, folder), ["District"], "Location", "approx_locations")


def approx_heavy_hitter_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Exact locations holding at least 1% of located incidents, with estimated counts."""
    return heavy_hitters(inputs.raw(spark, folder), "Location", support=0.01)
