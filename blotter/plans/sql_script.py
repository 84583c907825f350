"""The SQL version of the analysis: seven statements that each store a named table.

The statements live in ``sql_script.sql`` next to this module.  Each is a
``CREATE TABLE ... USING parquet LOCATION ... AS SELECT`` whose files go to a
folder under the given root, so later statements read the stored tables by
name and a cluster keeps them on shared storage.  Rerunning drops and
recreates the tables.

These tables differ from the DataFrame jobs on purpose: they keep rows that
carry an ``Updated On`` (not rows that carry a ``Location``), keep spaces in
column names and never sanitize values.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import column_modes
from blotter.plans import inputs
from blotter.sources.tables import quote_name
from blotter.workspace import fresh_dir

SCRIPT_PATH = Path(__file__).with_name("sql_script.sql")

# Stored tables in script order.
SCRIPT_TABLES = [
    "filtered_data",
    "transformed_date_time",
    "filled_location_description",
    "hourly_data",
    "crime_by_hour",
    "kidnapping_robbery_hotspots",
    "crime_type_by_district",
]


def script_statements(root: str) -> list[tuple[str, str]]:
    """(table name, statement) pairs of the script, with ``$root`` filled in."""
    text = Template(SCRIPT_PATH.read_text()).substitute(root=root.rstrip("/"))
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    statements = [s.strip() for s in re.split(r";\s*(?:\n|$)", body) if s.strip()]
    pairs = []
    for stmt in statements:
        name = re.match(r"CREATE TABLE (\w+)", stmt).group(1)
        pairs.append((name, stmt))
    return pairs


def needed_for(table: str, statements: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The statements that ``table`` depends on, itself last."""
    needed, names = [], {table}
    for name, stmt in reversed(statements):
        if name in names:
            needed.append((name, stmt))
            names.update(re.findall(r"FROM (\w+)", stmt))
    return needed[::-1]


def run_sql_script(spark: SparkSession, raw: DataFrame, root: str, only: str | None = None) -> list[str]:
    """Run the script over ``raw`` (registered as ``raw_data``), storing tables under ``root``.

    With ``only``, just that table and those it depends on are created.
    Returns the names of the tables created, in order.
    """
    raw.createOrReplaceTempView("raw_data")
    places = raw.where(F.col("Updated On").isNotNull())
    column_modes(places, ["Location Description"]).createOrReplaceTempView("most_frequent")
    created = []
    statements = script_statements(root)
    for name, stmt in needed_for(only, statements) if only else statements:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
        spark.sql(stmt)
        created.append(name)
    return created


def _stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    run_sql_script(spark, inputs.raw(spark, folder), fresh_dir(spark, "sql_script"), only=table)
    return spark.table(table)


FILTERED_SQL = """
SELECT occurred_on AS "Date", primary_type AS "Primary Type", description AS "Description",
       location_description AS "Location Description", arrest AS "Arrest", domestic AS "Domestic",
       beat AS "Beat", district AS "District", community_area AS "Community Area",
       event_year AS "Year", latitude AS "Latitude", longitude AS "Longitude", location AS "Location"
FROM incident_reports WHERE updated_on IS NOT NULL
"""

SQL_FILTERED_DATA_SQL = FILTERED_SQL


def sql_filtered_data(spark: SparkSession, folder: str) -> DataFrame:
    """The script's filtered table: 13 columns of rows with an update time."""
    return _stored(spark, folder, "filtered_data")


SQL_DATE_TIME_SQL = f"""
SELECT string_split("Date", ' ')[1] AS "Date", string_split("Date", ' ')[2] AS "Time",
       string_split("Date", ' ')[3] AS "AM_PM"
FROM ({FILTERED_SQL}) f
"""


def sql_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """The script's date split of filtered rows: Date, Time and AM_PM."""
    return _stored(spark, folder, "transformed_date_time")


SQL_FILLED_LOCATION_SQL = f"""
WITH f AS ({FILTERED_SQL}),
mode AS (
    SELECT "Location Description" AS place FROM f
    WHERE "Location Description" IS NOT NULL
      AND NOT coalesce(isnan(try_cast("Location Description" AS DOUBLE)), false)
    GROUP BY 1 ORDER BY count(*) DESC, place ASC LIMIT 1
)
SELECT "Date", "Primary Type", "Description",
       coalesce("Location Description", (SELECT place FROM mode)) AS "Location Description",
       "Arrest", "Domestic", "Beat", "District", "Community Area", "Year", "Latitude",
       "Longitude", "Location"
FROM f
"""


def sql_filled_location(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered rows with NULL place descriptions filled by the most frequent one."""
    return _stored(spark, folder, "filled_location_description")


SQL_HOURLY_DATA_SQL = f"""
SELECT *, (CASE WHEN try_cast(string_split("Time", ':')[1] AS INTEGER) = 12 THEN 0
                ELSE try_cast(string_split("Time", ':')[1] AS INTEGER) END
           + CASE WHEN "AM_PM" = 'AM' THEN 0 ELSE 12 END) AS hour_exact
FROM ({SQL_DATE_TIME_SQL}) d
"""


def sql_hourly_data(spark: SparkSession, folder: str) -> DataFrame:
    """The script's hour step: Date, Time, AM_PM and the hour on a 24-hour clock."""
    return _stored(spark, folder, "hourly_data")


SQL_CRIME_BY_HOUR_SQL = f"""
SELECT hour_exact, count(*) AS crime_count FROM ({SQL_HOURLY_DATA_SQL}) h
GROUP BY 1 ORDER BY crime_count DESC, hour_exact ASC NULLS FIRST
"""


def sql_crime_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The script's hourly count, busiest hour first."""
    stored = _stored(spark, folder, "crime_by_hour")
    return stored.orderBy(F.col("crime_count").desc(), F.col("hour_exact").asc_nulls_first())


SQL_HOTSPOTS_TOP20_SQL = f"""
SELECT "Primary Type", "Location", "Location Description", count(*) AS count
FROM ({FILTERED_SQL}) f WHERE "Primary Type" IN ('KIDNAPPING', 'ROBBERY')
GROUP BY 1, 2, 3
ORDER BY count DESC, "Primary Type" ASC NULLS FIRST, "Location" ASC NULLS FIRST,
         "Location Description" ASC NULLS FIRST
LIMIT 20
"""


def sql_hotspots_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The script's 20 largest kidnapping and robbery hotspots, largest first."""
    stored = _stored(spark, folder, "kidnapping_robbery_hotspots")
    return stored.orderBy(
        F.col("count").desc(),
        F.col("Primary Type").asc_nulls_first(),
        F.col("Location").asc_nulls_first(),
        F.col("Location Description").asc_nulls_first(),
    )


SQL_TYPE_BY_DISTRICT_SQL = f"""
SELECT "District", "Primary Type", count(*) AS crime_count FROM ({FILTERED_SQL}) f
GROUP BY 1, 2 ORDER BY "District" ASC NULLS FIRST, crime_count DESC, "Primary Type" ASC NULLS FIRST
"""


def sql_type_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """The script's district and category counts, largest first within a district."""
    stored = _stored(spark, folder, "crime_type_by_district")
    return stored.orderBy(
        F.col("District").asc_nulls_first(),
        F.col("crime_count").desc(),
        F.col("Primary Type").asc_nulls_first(),
    )


SQL_SCRIPT_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) t) AS row_count"
    for name, sql in [
        ("filtered_data", FILTERED_SQL),
        ("transformed_date_time", SQL_DATE_TIME_SQL),
        ("filled_location_description", SQL_FILLED_LOCATION_SQL),
        ("hourly_data", SQL_HOURLY_DATA_SQL),
        ("crime_by_hour", SQL_CRIME_BY_HOUR_SQL),
        ("kidnapping_robbery_hotspots", SQL_HOTSPOTS_TOP20_SQL),
        ("crime_type_by_district", SQL_TYPE_BY_DISTRICT_SQL),
    ]
)


def sql_script_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all seven statements; one row per stored table with its row count."""
    created = run_sql_script(spark, inputs.raw(spark, folder), fresh_dir(spark, "sql_script"))
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in created
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
