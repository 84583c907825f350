"""The table behind the dashboards: incidents by month, district and category, with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.clock import date_part, strict_date
from blotter.plans import inputs
from blotter.plans.quality import DEDUPE_INCIDENTS_SQL
from blotter.sources.tables import create_table_as
from blotter.workspace import fresh_dir, fresh_table_name

DIMENSIONS = ("month", "District", "Primary_Type")

DASHBOARD_SUMMARY_SQL = f"""
WITH incidents AS (
    SELECT CASE WHEN regexp_full_match(string_split("Date", ' ')[1], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                THEN strftime(try_strptime(string_split("Date", ' ')[1], '%m/%d/%Y'), '%Y-%m') END AS month,
           "District", "Primary Type" AS "Primary_Type", "Arrest" AS arrest, nullif("Location", 'NaN') AS place
    FROM ({DEDUPE_INCIDENTS_SQL})
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping("District") = 0 THEN 'District' END,
                                 CASE WHEN grouping("Primary_Type") = 0 THEN 'Primary_Type' END), ''), 'all') AS level,
       month, "District", "Primary_Type", count(*) AS incident_count, count(*) FILTER (arrest) AS arrest_count, count(DISTINCT place) AS location_count
FROM incidents GROUP BY CUBE (month, "District", "Primary_Type")
"""


def _mark_places(counted: DataFrame) -> tuple[DataFrame, Column]:
    """``counted`` with a mark on one row per place and group of each grouping, and the number of places in a row of its cube.

    Every grouping is the beginning of one of three orders of the columns, so
    the rows of a place are sorted three times, not once per grouping.
    """
    marks = {}
    for i in range(len(DIMENSIONS)):
        order = DIMENSIONS[i:] + DIMENSIONS[:i]
        rows = Window.partitionBy("place").orderBy(*order)
        first, found = F.row_number().over(rows) == 1, {}
        for size in range(len(order)):
            if size:
                first = first | ~F.lag(order[size - 1]).over(rows).eqNullSafe(F.col(order[size - 1]))
            kept = frozenset(order[:size])
            if kept not in marks:
                marks[kept] = f"first_{len(marks)}"
                found[marks[kept]] = (first & F.col("place").isNotNull()).cast("int")
        counted = counted.withColumns(found)
    # Rows are already distinct by all columns and the place.
    places = F.count("place")
    for kept, mark in marks.items():
        dropped = sum(1 << i for i, c in enumerate(reversed(DIMENSIONS)) if c not in kept)
        places = F.when(F.grouping_id() == dropped, F.sum(mark)).otherwise(places)
    return counted, places


def summarise(incidents: DataFrame) -> DataFrame:
    """Incidents, arrests and distinct places for every combination of month, district and category, and all subtotals.

    ``level`` names the columns that a row is grouped by; the others are NULL.
    Rows are counted per place first.  One row of each place in a group is then
    marked, so distinct places are a sum, and no task has to hold the places of
    all groupings at once.
    """
    month = F.date_format(strict_date(date_part("Date")), "yyyy-MM").alias("month")
    place = F.when(F.col("Location") != "NaN", F.col("Location")).alias("place")
    rows = incidents.select(month, "District", F.col("Primary Type").alias("Primary_Type"), place, "Arrest")
    counted = rows.groupBy(*DIMENSIONS, "place").agg(F.count(F.lit(1)).alias("n"), F.count_if("Arrest").alias("arrests"))
    marked, locations = _mark_places(counted)
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS])
    cube = marked.cube(*DIMENSIONS).agg(
        named.alias("level"),
        F.sum("n").alias("incident_count"),
        F.sum("arrests").alias("arrest_count"),
        locations.alias("location_count"),
    )
    level = F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level")
    # A table without incidents still has a grand total.
    return cube.select(level, *DIMENSIONS, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("incident_count", "arrest_count", "location_count")])


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary of all incidents as a named table for dashboards; its rows."""
    return create_table_as(summarise(inputs.latest(spark, folder)), fresh_table_name("dashboard_summary"), fresh_dir(spark, "dashboard_summary"))
