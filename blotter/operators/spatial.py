"""Spatial operators: great-circle distance and connected grid regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.workspace import ensure_checkpoint_dir, stored

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def _propagate(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """One step: take the smallest label among the cell and its neighbours, then the
    label of the cell that label names (pointer jumping)."""
    offered = (
        edges.join(labels.withColumnRenamed("cell_lat", "b_lat").withColumnRenamed("cell_lon", "b_lon"), ["b_lat", "b_lon"])
        .groupBy(F.col("a_lat").alias("cell_lat"), F.col("a_lon").alias("cell_lon"))
        .agg(F.min("label").alias("offer"))
    )
    stepped = labels.join(offered, ["cell_lat", "cell_lon"], "left").select(
        "cell_lat", "cell_lon", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
    )
    targets = stepped.select(F.col("cell_lat").alias("t_lat"), F.col("cell_lon").alias("t_lon"), F.col("label").alias("jump"))
    jumped = stepped.join(targets, (F.col("label.lat") == F.col("t_lat")) & (F.col("label.lon") == F.col("t_lon")), "left")
    return jumped.select(
        "cell_lat", "cell_lon", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label")
    )


def connected_regions(cells: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Label 8-connected groups of grid cells by their smallest cell.

    ``cells`` has one row per cell with integer ``cell_lat`` and ``cell_lon``.
    Two cells are neighbours when both indexes differ by at most 1.  Every
    cell starts with itself as label and repeatedly takes the smallest label
    among itself and its neighbours until no label changes; the label is then
    the region's smallest cell (by ``cell_lat``, then ``cell_lon``).  Each
    step also lets a cell take the label of the cell its label names
    (pointer jumping), which cuts the steps needed on long chains.  Labels
    are stored every two steps so the plan does not grow with the
    rounds, and the loop stops at the first round that changes nothing.

    Returns ``cells`` with ``region_lat`` and ``region_lon``.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    cells = cells.checkpoint(eager=True)
    nodes = cells.select("cell_lat", "cell_lon")
    steps = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    moved = (
        nodes.withColumn("__dl", F.explode(steps))
        .withColumn("__dn", F.explode(steps))
        .where((F.col("__dl") != 0) | (F.col("__dn") != 0))
        .select(
            F.col("cell_lat").alias("a_lat"),
            F.col("cell_lon").alias("a_lon"),
            (F.col("cell_lat") + F.col("__dl")).alias("cell_lat"),
            (F.col("cell_lon") + F.col("__dn")).alias("cell_lon"),
        )
    )
    edges = moved.join(nodes, ["cell_lat", "cell_lon"]).select(
        "a_lat", "a_lon", F.col("cell_lat").alias("b_lat"), F.col("cell_lon").alias("b_lon")
    ).checkpoint(eager=True)
    labels = nodes.select(
        "cell_lat", "cell_lon", F.struct(F.col("cell_lat").alias("lat"), F.col("cell_lon").alias("lon")).alias("label")
    )
    for _ in range(max_rounds):
        # two propagation steps per stored result: half the jobs, at most one idle step at the end
        stepped = _propagate(_propagate(labels, edges), edges)
        old = labels.select("cell_lat", "cell_lon", F.col("label").alias("old"))
        updated = stepped.join(old, ["cell_lat", "cell_lon"]).withColumn("__changed", F.col("label") < F.col("old")).drop("old")
        updated = stored(updated, "connected_regions")
        changed = updated.where(F.col("__changed")).limit(1).count()
        labels = updated.drop("__changed")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"regions did not settle within {max_rounds} rounds")
    return cells.join(
        labels.select("cell_lat", "cell_lon", F.col("label.lat").alias("region_lat"), F.col("label.lon").alias("region_lon")),
        ["cell_lat", "cell_lon"],
    )
