"""Spatial reports: connected hotspot regions and near-repeat burglaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import strict_stamp_seconds
from blotter.operators.dedupe import latest_versions
from blotter.operators.places import grid_counts, has_coordinates
from blotter.operators.proximity import near_counts
from blotter.operators.spatial import connected_regions
from blotter.plans import inputs
from blotter.plans.quality import DEDUPE_INCIDENTS_SQL
from blotter.workspace import ensure_checkpoint_dir

# DuckDB: seconds of a well-formed 'MM/dd/yyyy hh:mm:ss AM' text on the wall clock.
STAMP_SECONDS_SQL = """(CASE WHEN regexp_full_match({0},
        '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
      AND try_strptime(substr({0}, 1, 10), '%m/%d/%Y') IS NOT NULL
     THEN CAST(epoch(try_strptime({0}, '%m/%d/%Y %I:%M:%S %p')) AS BIGINT) END)"""

HOTSPOT_REGIONS_SQL = """
WITH RECURSIVE cells AS (
    SELECT CAST(floor(latitude * 200) AS INTEGER) AS cell_lat,
           CAST(floor(longitude * 200) AS INTEGER) AS cell_lon,
           count(*) AS crime_count
    FROM incident_reports
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    GROUP BY 1, 2
), hot AS (
    SELECT * FROM cells WHERE crime_count >= 0.01 * (SELECT max(crime_count) FROM cells)
), edges AS (
    SELECT a.cell_lat AS a_lat, a.cell_lon AS a_lon, b.cell_lat AS b_lat, b.cell_lon AS b_lon
    FROM hot a JOIN hot b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
), reach(a_lat, a_lon, b_lat, b_lon) AS (
    SELECT a_lat, a_lon, b_lat, b_lon FROM edges
    UNION
    SELECT r.a_lat, r.a_lon, e.b_lat, e.b_lon FROM reach r JOIN edges e ON r.b_lat = e.a_lat AND r.b_lon = e.a_lon
), label AS (
    SELECT a_lat, a_lon, min(struct_pack(lat := b_lat, lon := b_lon)) AS m FROM reach GROUP BY 1, 2
)
SELECT h.cell_lat, h.cell_lon, h.crime_count, l.m.lat AS region_lat, l.m.lon AS region_lon
FROM hot h JOIN label l ON l.a_lat = h.cell_lat AND l.a_lon = h.cell_lon
"""


def hot_cells(df: DataFrame, cells_per_degree: int = 200, share: float = 0.01) -> DataFrame:
    """Grid cells whose row count is at least ``share`` of the largest cell's count.

    The cell counts are checkpointed once (they are few: one row per occupied
    cell), so the largest count and the filter do not each rescan the input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = grid_counts(df, cells_per_degree).checkpoint(eager=True)
    largest = counts.agg(F.max("crime_count")).scalar()
    return counts.where(F.col("crime_count") >= F.lit(share) * largest)


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Hot 0.005-degree cells grouped into 8-connected regions, labelled by their smallest cell."""
    hot = hot_cells(inputs.raw(spark, folder), 200, 0.01)
    regions = connected_regions(hot)
    return regions.select("cell_lat", "cell_lon", "crime_count", "region_lat", "region_lon")


NEAR_REPEAT_BURGLARIES_SQL = f"""
WITH versions AS (
    {DEDUPE_INCIDENTS_SQL}
), burglaries AS (
    SELECT "ID" AS id, "Latitude" AS lat, "Longitude" AS lon, {STAMP_SECONDS_SQL.format('"Date"')} AS t
    FROM versions
    WHERE "Primary Type" = 'BURGLARY' AND "Latitude" IS NOT NULL AND "Longitude" IS NOT NULL
      AND NOT isnan("Latitude") AND NOT isnan("Longitude")
)
SELECT a.id AS "ID", count(b.id) AS near_count
FROM burglaries a LEFT JOIN burglaries b
  ON b.id <> a.id AND abs(b.t - a.t) <= 604800
 AND 2 * 6371000.0 * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))) <= 200
WHERE a.t IS NOT NULL
GROUP BY a.id
"""


def burglary_events(raw: DataFrame) -> DataFrame:
    """Burglaries of the latest version of every incident: ``ID``, ``lat``, ``lon``, ``t``.

    Only incidents of which some version is a burglary are de-duplicated;
    ``t`` is the well-formed event stamp in seconds on the wall clock.
    """
    ever = raw.where(F.col("Primary Type") == "BURGLARY").select("ID").distinct()
    latest = latest_versions(raw.join(ever, "ID", "left_semi").select(*raw.columns))
    burglaries = latest.where(
        (F.col("Primary Type") == "BURGLARY") & has_coordinates(F.col("Latitude"), F.col("Longitude"))
    ).select(
        "ID",
        F.col("Latitude").alias("lat"),
        F.col("Longitude").alias("lon"),
        strict_stamp_seconds(F.col("Date")).alias("t"),
    )
    return burglaries.where(F.col("t").isNotNull())


def near_repeat_burglaries(spark: SparkSession, folder: str, hot_threshold: int = 64) -> DataFrame:
    """For each burglary, other burglaries within 200 m and seven days (both inclusive)."""
    events = burglary_events(inputs.raw(spark, folder))
    return near_counts(events, 200.0, 7 * 86400, hot_threshold=hot_threshold)
