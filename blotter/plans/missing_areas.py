"""Fill the community area of incidents from the nearest incident whose area is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.nearest import nearest_points
from blotter.plans import inputs

#: Numbers of the first and last community area.
AREAS = (1, 77)

AREAS_FROM_COORDINATES_SQL = """
WITH placed AS (
    SELECT id, CAST(x_coordinate AS BIGINT) AS x, CAST(y_coordinate AS BIGINT) AS y, community_area AS area,
           coalesce(community_area BETWEEN 1 AND 77, false) AS known
    FROM incident_reports WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND NOT (x_coordinate = 0 AND y_coordinate = 0)
), distances AS (
    SELECT t.x, t.y, k.area, (t.x - k.x) * (t.x - k.x) + (t.y - k.y) * (t.y - k.y) AS square, count(*) AS n
    FROM (SELECT DISTINCT x, y FROM placed WHERE NOT known) t, placed k WHERE k.known GROUP BY ALL
), nearest AS (
    SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY square, n DESC, area) = 1
)
SELECT id AS "ID", n.area AS assigned_area, sqrt(n.square) AS nearest_distance
FROM placed p LEFT JOIN nearest n ON p.x = n.x AND p.y = n.y WHERE NOT known
"""


def is_placed(x: Column, y: Column) -> Column:
    """Both coordinates are there and not both 0, which marks a failed geocode."""
    return x.isNotNull() & y.isNotNull() & ((x != 0) | (y != 0))


def nearest_areas(raw: DataFrame) -> DataFrame:
    """``ID``, ``assigned_area`` and ``nearest_distance`` of every placed row without a valid area.

    Of several areas at the same least distance, the one with most rows there
    wins, then the smallest number.  Both results are NULL if no area is known.
    """
    x, y, area = F.col("X Coordinate"), F.col("Y Coordinate"), F.col("Community Area")
    placed = raw.where(is_placed(x, y)).select("ID", x.cast("long").alias("x"), y.cast("long").alias("y"), area.alias("area"))
    known = F.coalesce(F.col("area").between(*AREAS), F.lit(False))
    # A point with a large share of all rows becomes one row per area.
    rows_at = placed.where(known).groupBy(F.col("x").alias("near_x"), F.col("y").alias("near_y"), "area").agg(F.count(F.lit(1)).alias("n"))
    unknown = placed.where(~known)
    nearest = nearest_points(unknown.select("x", "y"), rows_at.select(F.col("near_x").alias("x"), F.col("near_y").alias("y")))
    votes = nearest.join(rows_at, ["near_x", "near_y"]).groupBy("x", "y", "square", "area").agg(F.sum("n").alias("n"))
    chosen = votes.groupBy("x", "y").agg(F.first("square").alias("square"), F.max(F.struct("n", (-F.col("area")).alias("area"))).alias("most"))
    return unknown.join(chosen, ["x", "y"], "left").select(
        "ID", (-F.col("most.area")).alias("assigned_area"), F.sqrt("square").alias("nearest_distance")
    )


def areas_from_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Community area of incidents that lack one, taken from the nearest incident with a known area."""
    return nearest_areas(inputs.raw(spark, folder))
