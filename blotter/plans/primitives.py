"""Reports that exercise one building block each over the raw incidents.

They cover the sources and sinks, projections, filters, the scalar subquery,
grouped and conditional counts, sorts, limits, token and cast expressions,
missing-value fills, sanitizing and percentages that the jobs are made of, so
each block can be checked on its own against the SQL beside it.  Row-level
results keep the incident ``ID`` so every row can be matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import clock_hour
from blotter.functions.metrics import percent
from blotter.functions.text import nan_text, sanitize, token
from blotter.operators.aggregates import column_modes, count_by, count_flagged, top_k, true_flag
from blotter.operators.cleaning import drop_columns, fill_missing, impute_mode, split_datetime, updated_incidents
from blotter.plans import inputs
from blotter.plans.cleaning import NAN_TEXT_SQL
from blotter.schema import DROPPED_COLUMNS, HOTSPOT_TYPES, IMPUTED_COLUMNS, RAW_SCHEMA
from blotter.sources.csv import read_csv, write_csv
from blotter.sources.tables import create_table_as
from blotter.workspace import fresh_dir, fresh_table_name

# DuckDB: raw incidents under their export headers.
RAW_SQL = """
SELECT id AS "ID", case_number AS "Case Number", occurred_on AS "Date", block AS "Block",
       iucr AS "IUCR", primary_type AS "Primary Type", description AS "Description",
       location_description AS "Location Description", arrest AS "Arrest", domestic AS "Domestic",
       beat AS "Beat", district AS "District", ward AS "Ward", community_area AS "Community Area",
       fbi_code AS "FBI Code", x_coordinate AS "X Coordinate", y_coordinate AS "Y Coordinate",
       event_year AS "Year", updated_on AS "Updated On", latitude AS "Latitude",
       longitude AS "Longitude", location AS "Location"
FROM incident_reports
"""

# DuckDB: the most frequent place description (NULL and NaN text never win).
PLACE_MODE_SQL = f"""(SELECT location_description FROM incident_reports
  WHERE location_description IS NOT NULL AND NOT {NAN_TEXT_SQL.format("location_description")}
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1)"""


def _trimmed_text(col: str) -> str:
    return f'nullif(trim({col}), \'\')'


SCAN_CSV_INFERRED_SQL = f"""
SELECT CAST(id AS INTEGER) AS "ID", {_trimmed_text("case_number")} AS "Case Number",
       {_trimmed_text("occurred_on")} AS "Date", {_trimmed_text("block")} AS "Block",
       {_trimmed_text("iucr")} AS "IUCR", {_trimmed_text("primary_type")} AS "Primary Type",
       {_trimmed_text("description")} AS "Description",
       {_trimmed_text("location_description")} AS "Location Description",
       arrest AS "Arrest", domestic AS "Domestic", beat AS "Beat", district AS "District",
       ward AS "Ward", community_area AS "Community Area", {_trimmed_text("fbi_code")} AS "FBI Code",
       x_coordinate AS "X Coordinate", y_coordinate AS "Y Coordinate", event_year AS "Year",
       {_trimmed_text("updated_on")} AS "Updated On", latitude AS "Latitude", longitude AS "Longitude",
       {_trimmed_text("location")} AS "Location"
FROM incident_reports
"""


def scan_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw incidents as CSV, then read them back inferring the column types.

    Inference costs an extra pass over the files before the read; the typed
    reader :func:`blotter.sources.incidents.read_incident_csv` avoids it.
    """
    out = fresh_dir(spark, "incidents_csv")
    write_csv(inputs.raw(spark, folder), out)
    return read_csv(spark, out, infer=True)


SINK_CSV_SQL = RAW_SQL


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw incidents as a lossless CSV folder and read them back typed (exact round trip)."""
    out = fresh_dir(spark, "incidents_exact_csv")
    write_csv(inputs.raw(spark, folder), out, exact=True)
    return read_csv(spark, out, schema=RAW_SCHEMA, exact=True)


CREATE_TABLE_AS_SQL = RAW_SQL


def create_table_as_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw incidents as a named table and scan it back by name."""
    name = fresh_table_name("incidents")
    return create_table_as(inputs.raw(spark, folder), name, fresh_dir(spark, name))


SELECT_COLUMNS_SQL = """
SELECT id AS "ID", occurred_on AS "Date", primary_type AS "Primary Type",
       location_description AS "Location Description", location AS "Location"
FROM incident_reports
"""


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Five named columns, some with spaces, in the given order."""
    return inputs.raw(spark, folder).select("ID", "Date", "Primary Type", "Location Description", "Location")


DROP_COLUMNS_SQL = f"""
SELECT * EXCLUDE ({", ".join('"' + c + '"' for c in DROPPED_COLUMNS)}) FROM ({RAW_SQL}) r
"""


def drop_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incidents without the six identifier and administrative columns."""
    return drop_columns(inputs.raw(spark, folder), DROPPED_COLUMNS)


DERIVE_COLUMN_SQL = f"""
SELECT * REPLACE (string_split("Date", ' ')[1] AS "Date"),
       string_split("Date", ' ')[2] AS "Time", string_split("Date", ' ')[3] AS "AM_PM"
FROM ({RAW_SQL}) r
"""


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incidents with ``Date`` replaced in place and ``Time`` and ``AM_PM`` appended."""
    return split_datetime(inputs.raw(spark, folder))


FILTER_NOT_NULL_SQL = """
SELECT occurred_on AS "Date", primary_type AS "Primary Type", description AS "Description",
       location_description AS "Location Description", arrest AS "Arrest", domestic AS "Domestic",
       beat AS "Beat", district AS "District", community_area AS "Community Area",
       event_year AS "Year", latitude AS "Latitude", longitude AS "Longitude", location AS "Location"
FROM incident_reports WHERE updated_on IS NOT NULL
"""


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that carry an ``Updated On``, with the SQL script's 13 columns."""
    return updated_incidents(inputs.raw(spark, folder))


FILTER_IN_SQL = """
SELECT id AS "ID", primary_type AS "Primary Type" FROM incident_reports
WHERE primary_type IN ('KIDNAPPING', 'ROBBERY')
"""


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose category is exactly KIDNAPPING or ROBBERY."""
    rows = inputs.raw(spark, folder)
    return rows.where(F.col("Primary Type").isin(list(HOTSPOT_TYPES))).select("ID", "Primary Type")


FILTER_NOT_NAN_SQL = f"""
SELECT id AS "ID", location AS "Location" FROM incident_reports
WHERE NOT {NAN_TEXT_SQL.format("location")}
"""


def filter_not_nan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose Location does not read as NaN (NULL is kept)."""
    rows = inputs.raw(spark, folder)
    return rows.where(~nan_text(F.col("Location"))).select("ID", "Location")


SCALAR_SUBQUERY_SQL = f"""
SELECT id AS "ID", location_description AS "Location Description", {PLACE_MODE_SQL} AS place_mode
FROM incident_reports
"""


def scalar_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the table-wide most frequent place description, as a scalar subquery."""
    rows = inputs.raw(spark, folder)
    mode = column_modes(rows, ["Location Description"]).select("`Location Description`.value").scalar()
    return rows.select("ID", "Location Description", mode.alias("place_mode"))


COUNT_BY_SQL = """
SELECT district AS "District", primary_type AS "Primary Type", arrest AS "Arrest", count(*) AS count
FROM incident_reports GROUP BY 1, 2, 3
"""


def count_by_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (District, Primary Type, Arrest), NULL a group of its own."""
    return count_by(inputs.raw(spark, folder), ["District", "Primary Type", "Arrest"], "count")


CONDITIONAL_COUNT_SQL = """
SELECT district AS "District", count(*) AS total_crimes, count(*) FILTER (WHERE arrest) AS total_arrests
FROM incident_reports GROUP BY 1
"""


def conditional_count(spark: SparkSession, folder: str) -> DataFrame:
    """All rows and rows with an arrest per district, in one pass."""
    return count_flagged(inputs.raw(spark, folder), ["District"], true_flag("Arrest"))


SORT_DESC_SQL = """
SELECT primary_type AS "Primary Type", count(*) AS count FROM incident_reports GROUP BY 1
ORDER BY count DESC, "Primary Type" ASC NULLS FIRST
"""


def sort_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per category, largest first (ties by category)."""
    counts = count_by(inputs.raw(spark, folder), ["Primary Type"], "count")
    return counts.orderBy(F.col("count").desc(), F.col("Primary Type").asc_nulls_first())


SORT_MULTI_KEY_SQL = """
SELECT district AS "District", primary_type AS "Primary Type", count(*) AS crime_count
FROM incident_reports GROUP BY 1, 2
ORDER BY "District" ASC NULLS FIRST, crime_count DESC, "Primary Type" ASC NULLS FIRST
"""


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """District and category counts sorted by district, then count descending."""
    counts = count_by(inputs.raw(spark, folder), ["District", "Primary Type"], "crime_count")
    return counts.orderBy(
        F.col("District").asc_nulls_first(), F.col("crime_count").desc(), F.col("Primary Type").asc_nulls_first()
    )


def limit_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Any ``n`` raw rows (a preview; which rows is not fixed)."""
    return inputs.raw(spark, folder).limit(n)


TOP_K_SQL = """
SELECT primary_type AS "Primary Type", count(*) AS count FROM incident_reports GROUP BY 1
ORDER BY count DESC, "Primary Type" ASC NULLS FIRST LIMIT 5
"""


def top_k_report(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent categories (ties by category)."""
    counts = count_by(inputs.raw(spark, folder), ["Primary Type"], "count")
    return top_k(counts, [F.col("count").desc(), F.col("Primary Type").asc_nulls_first()], k)


SPLIT_TOKEN_SQL = """
SELECT id AS "ID", string_split(occurred_on, ' ')[1] AS date_token,
       string_split(occurred_on, ' ')[2] AS clock_token,
       string_split(string_split(occurred_on, ' ')[2], ':')[1] AS hour_token
FROM incident_reports
"""


def split_token(spark: SparkSession, folder: str) -> DataFrame:
    """Space- and colon-separated tokens of the event time, 0-based, NULL past the end."""
    date = F.col("Date")
    clock = token(date, " ", 1)
    return inputs.raw(spark, folder).select(
        "ID", token(date, " ", 0).alias("date_token"), clock.alias("clock_token"), token(clock, ":", 0).alias("hour_token")
    )


CAST_TO_INT_SQL = """
SELECT id AS "ID", string_split(string_split(occurred_on, ' ')[2], ':')[1] AS hour_token,
       try_cast(string_split(string_split(occurred_on, ' ')[2], ':')[1] AS INTEGER) AS hour_value
FROM incident_reports
"""


def cast_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """The clock's hour text and its integer value (NULL when not an integer)."""
    clock = token(F.col("Date"), " ", 1)
    return inputs.raw(spark, folder).select(
        "ID", token(clock, ":", 0).alias("hour_token"), clock_hour(clock).alias("hour_value")
    )


CASE_WHEN_SQL = """
SELECT id AS "ID", CASE WHEN CAST(arrest AS VARCHAR) = 'true' THEN 1 ELSE 0 END AS arrest_flag
FROM incident_reports
"""


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    """1 when the arrest flag reads 'true', else 0 (a NULL test falls through)."""
    flag = F.when(true_flag("Arrest"), F.lit(1)).otherwise(F.lit(0))
    return inputs.raw(spark, folder).select("ID", flag.alias("arrest_flag"))


REPLACE_NAN_SQL = f"""
SELECT id AS "ID",
       CASE WHEN {NAN_TEXT_SQL.format("location_description")}
            THEN coalesce({PLACE_MODE_SQL}, location_description)
            ELSE location_description END AS "Location Description"
FROM incident_reports
"""


def _place_mode(rows: DataFrame):
    return column_modes(rows, ["Location Description"]).select("`Location Description`.value").scalar()


def replace_nan(spark: SparkSession, folder: str) -> DataFrame:
    """Place descriptions with NaN text replaced by the mode; NULL stays NULL."""
    rows = inputs.raw(spark, folder)
    place = F.col("Location Description")
    filled = F.coalesce(fill_missing(place, _place_mode(rows), "nan"), place)
    return rows.select("ID", filled.alias("Location Description"))


COALESCE_NULL_SQL = f"""
SELECT id AS "ID", coalesce(location_description, {PLACE_MODE_SQL}) AS "Location Description"
FROM incident_reports
"""


def coalesce_null(spark: SparkSession, folder: str) -> DataFrame:
    """Place descriptions with NULL replaced by the mode; NaN text stays."""
    rows = inputs.raw(spark, folder)
    place = F.col("Location Description")
    return rows.select("ID", F.coalesce(place, _place_mode(rows)).alias("Location Description"))


SANITIZE_VALUES_SQL = """
SELECT id AS "ID",
       regexp_replace(location_description, '[^a-zA-Z0-9_]', '_', 'g') AS "Location Description",
       regexp_replace(CAST(community_area AS VARCHAR), '[^a-zA-Z0-9_]', '_', 'g') AS "Community Area"
FROM incident_reports
"""


def sanitize_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """Place description and area with characters outside [a-zA-Z0-9_] replaced by '_'."""
    rows = inputs.raw(spark, folder)
    return rows.select("ID", *[sanitize(F.col(c)).alias(c) for c in IMPUTED_COLUMNS])


PERCENT_SQL = """
SELECT district AS "District", count(*) FILTER (WHERE arrest) / count(*) * 100 AS arrest_pct
FROM incident_reports GROUP BY 1
"""


def percent_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest percentage per district: arrests / rows * 100, divided first, unrounded."""
    counts = count_flagged(inputs.raw(spark, folder), ["District"], true_flag("Arrest"))
    return counts.select("District", percent(F.col("total_arrests"), F.col("total_crimes")).alias("arrest_pct"))


IMPUTE_MODE_SQL = f"""
WITH modes AS (
    SELECT {PLACE_MODE_SQL} AS place_mode,
           (SELECT community_area FROM incident_reports WHERE community_area IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1) AS area_mode
)
SELECT r.* REPLACE (
    CASE WHEN r."Location Description" IS NULL OR {NAN_TEXT_SQL.format('r."Location Description"')}
         THEN coalesce(m.place_mode, r."Location Description") ELSE r."Location Description" END
        AS "Location Description",
    coalesce(r."Community Area", m.area_mode) AS "Community Area")
FROM ({RAW_SQL}) r CROSS JOIN modes m
"""


def impute_mode_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incidents with missing place descriptions and areas filled by each column's mode."""
    return impute_mode(inputs.raw(spark, folder), IMPUTED_COLUMNS)
