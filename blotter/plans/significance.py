"""Where kidnappings and robberies cluster more than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.places import grid_cell, has_coordinates
from blotter.operators.significance import hotspot_scores
from blotter.plans import inputs
from blotter.plans.quality import DEDUPE_INCIDENTS_SQL
from blotter.schema import HOTSPOT_TYPES
from blotter.workspace import ensure_checkpoint_dir

#: Score from which on a cell is hot: 99 % confidence.
HOT_SCORE = 2.576

SIGNIFICANT_HOTSPOTS_SQL = f"""
WITH cells AS (
    SELECT CAST(floor("Latitude" * 200) AS INTEGER) AS cell_lat, CAST(floor("Longitude" * 200) AS INTEGER) AS cell_lon,
           count(*) FILTER ("Primary Type" IN ('KIDNAPPING', 'ROBBERY')) AS x
    FROM ({DEDUPE_INCIDENTS_SQL})
    WHERE "Latitude" IS NOT NULL AND "Longitude" IS NOT NULL AND NOT isnan("Latitude") AND NOT isnan("Longitude")
    GROUP BY 1, 2
), study AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM cells
), near AS (
    SELECT a.cell_lat, a.cell_lon, a.x, count(*) AS w, sum(b.x) AS t
    FROM cells a JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1 GROUP BY ALL
), scored AS (
    SELECT cell_lat, cell_lon, x AS crime_count,
           CASE WHEN n > 1 AND s > 0 AND n > w THEN round((t - m * w) / (s * sqrt((n * w - w * w) / (n - 1))), 4) END AS z_score
    FROM near, study
)
SELECT *, coalesce(z_score >= 2.576, false) AS is_hot FROM scored
"""


def significant_hotspots(spark: SparkSession, folder: str, cells_per_degree: int = 200) -> DataFrame:
    """Kidnappings and robberies per grid cell, with the significance of their number in and around it.

    All cells in which any incident happened take part, as cells without a
    crime of these kinds tell what is normal.
    """
    ensure_checkpoint_dir(spark)
    latest = inputs.latest(spark, folder).where(has_coordinates(F.col("Latitude"), F.col("Longitude")))
    cells = latest.groupBy(
        grid_cell(F.col("Latitude"), cells_per_degree).alias("cell_lat"), grid_cell(F.col("Longitude"), cells_per_degree).alias("cell_lon")
    ).agg(F.count_if(F.coalesce(F.col("Primary Type").isin(*HOTSPOT_TYPES), F.lit(False))).alias("crime_count"))
    scored = hotspot_scores(cells.checkpoint(), "crime_count")
    return scored.withColumn("is_hot", F.coalesce(F.col("z_score") >= HOT_SCORE, F.lit(False)))
