"""Reports on the cleaning job and its steps.

Each function takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same result in DuckDB SQL over
the stored tables (``incident_reports`` etc., lower-case columns); the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import hour_24
from blotter.operators.aggregates import column_modes
from blotter.operators.cleaning import (
    clean_incidents,
    drop_null_rows,
    rename_spaces,
    sanitize_column_names,
    split_datetime,
)
from blotter.plans import inputs
from blotter.plans.jobs import run_cleaning_job
from blotter.schema import CLEANED_COLUMNS, IMPUTED_COLUMNS
from blotter.sources.csv import read_csv, write_csv
from blotter.sources.incidents import table_path
from blotter.workspace import fresh_dir

# DuckDB: true when a text reads as the number NaN.
NAN_TEXT_SQL = "coalesce(isnan(try_cast({0} AS DOUBLE)), false)"

# DuckDB: the cleaned table, as the cleaning job computes it.
CLEANED_INCIDENTS_SQL = f"""
WITH modes AS (
    SELECT
        (SELECT location_description FROM incident_reports
          WHERE location_description IS NOT NULL
            AND NOT {NAN_TEXT_SQL.format("location_description")}
          GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1) AS place_mode,
        (SELECT community_area FROM incident_reports
          WHERE community_area IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1) AS area_mode
)
SELECT
    string_split(r.occurred_on, ' ')[1] AS "Date",
    r.iucr AS "IUCR",
    r.primary_type AS "Primary_Type",
    r.description AS "Description",
    regexp_replace(
        CASE WHEN r.location_description IS NULL OR {NAN_TEXT_SQL.format("r.location_description")}
             THEN coalesce(m.place_mode, r.location_description)
             ELSE r.location_description END,
        '[^a-zA-Z0-9_]', '_', 'g') AS "Location_Description",
    r.arrest AS "Arrest",
    r.domestic AS "Domestic",
    r.beat AS "Beat",
    r.district AS "District",
    regexp_replace(CAST(coalesce(r.community_area, m.area_mode) AS VARCHAR),
        '[^a-zA-Z0-9_]', '_', 'g') AS "Community_Area",
    r.x_coordinate AS "X_Coordinate",
    r.y_coordinate AS "Y_Coordinate",
    r.event_year AS "Year",
    r.latitude AS "Latitude",
    r.longitude AS "Longitude",
    r.location AS "Location",
    string_split(r.occurred_on, ' ')[2] AS "Time",
    string_split(r.occurred_on, ' ')[3] AS "AM_PM"
FROM incident_reports r CROSS JOIN modes m
WHERE r.location IS NOT NULL
"""

# DuckDB: hour of day from the cleaned Time and AM_PM columns.
HOUR_EXACT_SQL = """(CASE WHEN try_cast(string_split("Time", ':')[1] AS INTEGER) = 12 THEN 0
      ELSE try_cast(string_split("Time", ':')[1] AS INTEGER) END
 + CASE WHEN "AM_PM" = 'AM' THEN 0 ELSE 12 END)"""


def clean_incidents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job into a fresh folder and return the rows it wrote."""
    out = fresh_dir(spark, "clean_incidents")
    return run_cleaning_job(spark, table_path(folder, "incident_reports"), out)


MOST_FREQUENT_VALUE_SQL = f"""
WITH place AS (
    SELECT location_description AS v, count(*) AS n FROM incident_reports
    WHERE location_description IS NOT NULL AND NOT {NAN_TEXT_SQL.format("location_description")}
    GROUP BY 1
), area AS (
    SELECT community_area AS v, count(*) AS n FROM incident_reports
    WHERE community_area IS NOT NULL GROUP BY 1
)
SELECT 'Location Description' AS column_name,
       (SELECT v FROM place ORDER BY n DESC, v ASC LIMIT 1) AS mode_value,
       coalesce((SELECT max(n) FROM place), 0)::BIGINT AS mode_count,
       (SELECT count(*) FROM incident_reports
         WHERE location_description IS NULL OR {NAN_TEXT_SQL.format("location_description")}) AS missing_count
UNION ALL
SELECT 'Community Area',
       CAST((SELECT v FROM area ORDER BY n DESC, v ASC LIMIT 1) AS VARCHAR),
       coalesce((SELECT max(n) FROM area), 0)::BIGINT,
       (SELECT count(*) FROM incident_reports WHERE community_area IS NULL)
"""


def most_frequent_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mode, its count and the missing count of the two columns cleaning fills."""
    modes = column_modes(inputs.raw(spark, folder), IMPUTED_COLUMNS)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}`.value").cast("string").alias("mode_value"),
            F.col(f"`{c}`.count").alias("mode_count"),
            F.col(f"`{c}`.missing").alias("missing_count"),
        )
        for c in IMPUTED_COLUMNS
    ]
    return modes.select(F.inline(F.array(*rows)))


SPLIT_DATETIME_SQL = """
SELECT id AS "ID",
       string_split(occurred_on, ' ')[1] AS "Date",
       string_split(occurred_on, ' ')[2] AS "Time",
       string_split(occurred_on, ' ')[3] AS "AM_PM"
FROM incident_reports
"""


def split_datetime_report(spark: SparkSession, folder: str) -> DataFrame:
    """ID with the date, clock time and marker tokens of the event time."""
    return split_datetime(inputs.raw(spark, folder)).select("ID", "Date", "Time", "AM_PM")


SPLIT_TIME_PARTS_SQL = """
SELECT id AS "ID",
       string_split(occurred_on, ' ')[1] AS "Date",
       string_split(occurred_on, ' ')[2] AS "Time",
       string_split(occurred_on, ' ')[3] AS "AM_PM",
       string_split(string_split(occurred_on, ' ')[2], ':')[1] AS "Hour",
       string_split(string_split(occurred_on, ' ')[2], ':')[2] AS "Minute",
       string_split(string_split(occurred_on, ' ')[2], ':')[3] AS "Second"
FROM incident_reports
"""


def split_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """ID with date, time, marker and the hour, minute and second texts."""
    parts = split_datetime(inputs.raw(spark, folder), parts=True)
    return parts.select("ID", "Date", "Time", "AM_PM", "Hour", "Minute", "Second")


HOUR_24_SQL = f"""
WITH split AS (
    SELECT id AS "ID",
           string_split(occurred_on, ' ')[2] AS "Time",
           string_split(occurred_on, ' ')[3] AS "AM_PM"
    FROM incident_reports
)
SELECT "ID", "Time", "AM_PM", {HOUR_EXACT_SQL} AS hour_exact FROM split
"""


def hour_24_report(spark: SparkSession, folder: str) -> DataFrame:
    """ID, clock time, marker and the hour of day on the 24-hour clock."""
    split = split_datetime(inputs.raw(spark, folder))
    return split.select("ID", "Time", "AM_PM", hour_24("Time", "AM_PM").alias("hour_exact"))


RENAME_SPACES_SQL = """
SELECT id AS "ID", case_number AS "Case_Number", occurred_on AS "Date", block AS "Block",
       iucr AS "IUCR", primary_type AS "Primary_Type", description AS "Description",
       location_description AS "Location_Description", arrest AS "Arrest", domestic AS "Domestic",
       beat AS "Beat", district AS "District", ward AS "Ward", community_area AS "Community_Area",
       fbi_code AS "FBI_Code", x_coordinate AS "X_Coordinate", y_coordinate AS "Y_Coordinate",
       event_year AS "Year", updated_on AS "Updated_On", latitude AS "Latitude",
       longitude AS "Longitude", location AS "Location"
FROM incident_reports
"""


def rename_spaces_report(spark: SparkSession, folder: str) -> DataFrame:
    """All raw rows with spaces in column names replaced by ``_``."""
    return rename_spaces(inputs.raw(spark, folder))


def sanitize_column_names_report(spark: SparkSession, folder: str) -> DataFrame:
    """Position, original and safe name of every raw column; fails on a collision.

    The rename itself is the lazy ``toDF`` of ``sanitize_column_names``; the
    report lists the mapping it applied, read from the renamed table's schema.
    """
    raw = inputs.raw(spark, folder)
    renamed = sanitize_column_names(raw)
    rows = [(i + 1, old, new) for i, (old, new) in enumerate(zip(raw.columns, renamed.columns))]
    return spark.createDataFrame(rows, "position int, original_name string, new_name string")


DROP_NULL_ROWS_SQL = """
SELECT id AS "ID", location AS "Location", latitude AS "Latitude", longitude AS "Longitude"
FROM incident_reports WHERE location IS NOT NULL
"""


def drop_null_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that have a location (ID, Location and coordinates shown)."""
    kept = drop_null_rows(inputs.raw(spark, folder), ["Location"])
    return kept.select("ID", "Location", "Latitude", "Longitude")


SCANNED_COLUMNS = ["Date", "Primary_Type", "Location_Description", "Arrest", "District",
                   "Community_Area", "Location", "Time", "AM_PM"]

SCAN_CSV_STRINGS_SQL = f"""
WITH cleaned AS ({CLEANED_INCIDENTS_SQL})
SELECT nullif(trim("Date"), '') AS "Date",
       nullif(trim("Primary_Type"), '') AS "Primary_Type",
       nullif(trim("Location_Description"), '') AS "Location_Description",
       CAST("Arrest" AS VARCHAR) AS "Arrest",
       CAST("District" AS VARCHAR) AS "District",
       nullif(trim("Community_Area"), '') AS "Community_Area",
       nullif(trim("Location"), '') AS "Location",
       nullif(trim("Time"), '') AS "Time",
       nullif(trim("AM_PM"), '') AS "AM_PM"
FROM cleaned
"""


def scan_csv_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned rows with Spark's default CSV layout and read them back as text.

    The default layout trims values and reads an empty text back as NULL; a
    missing folder raises when the read is planned.
    """
    out = fresh_dir(spark, "cleaned_default_csv")
    write_csv(clean_incidents(inputs.raw(spark, folder)), out)
    text = read_csv(spark, out)
    missing = [c for c in CLEANED_COLUMNS if c not in text.columns]
    if missing:
        raise ValueError(f"cleaned CSV folder lacks columns {missing}")
    return text.select(*SCANNED_COLUMNS)
