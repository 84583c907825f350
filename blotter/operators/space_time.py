"""Rows that lie near each other in several dimensions, and dense groups of them.

``near_pairs`` joins on grid cells, so only rows of adjacent cells meet.
``dense_series`` never pairs the incidents of a crowded place: a cell is so
small that all in it are near each other.  Once it holds enough of them, they are
known to be dense and in one group, and only their outline matters to others.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.workspace import ensure_checkpoint_dir, stored


def near_pairs(
    points: DataFrame, others: DataFrame, reach: Mapping[str, int], sides: Mapping[str, int] | None = None, ahead: str | None = None
) -> DataFrame:
    """Pairs of a row of ``points`` and one of ``others`` that differ by at most ``reach[c]`` in every column ``c``.

    The columns hold whole numbers.  Those of ``others`` get the prefix ``near_``.
    ``sides`` are the sides of the grid cells, as long as the reach if not given:
    with long ones a point is copied to fewer cells, with short ones it meets
    fewer rows out of reach.  In the column ``ahead``, only others with at least
    the point's value count, so a table paired with itself has half the pairs.
    """
    sides = dict(reach) | dict(sides or {})
    back = {c: 0 if c == ahead else most for c, most in reach.items()}
    probes, held = points, others.select(*[F.col(c).alias(f"near_{c}") for c in others.columns])
    for c, most in reach.items():
        size = max(sides[c], 1)
        cells = F.sequence(F.floor((F.col(c) - back[c]) / size), F.floor((F.col(c) + most) / size))
        probes = probes.withColumn(f"cell_{c}", F.explode(cells))
        held = held.withColumn(f"cell_{c}", F.floor(F.col(f"near_{c}") / size))
    met = probes.join(held, [f"cell_{c}" for c in reach])
    for c, most in reach.items():
        met = met.where((F.col(f"near_{c}") - F.col(c)).between(-back[c], most))
    return met.drop(*[f"cell_{c}" for c in reach])


def square_distance() -> Column:
    """Squared distance in the plane between the two rows of a pair."""
    dx, dy = (F.col(c).cast("long") - F.col(f"near_{c}") for c in ("x", "y"))
    return dx * dx + dy * dy


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that a chain of ``edges`` (``a``, ``b``) connects it to.

    In each round a node takes the smallest group among its neighbours and then
    the group of the node that this names, which shortens long chains quickly.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    groups = nodes.select("node", F.col("node").alias("group"))
    while True:
        offers = both.join(groups, both["b"] == groups["node"]).groupBy("a").agg(F.min("group").alias("offer"))
        stepped = groups.join(offers, groups["node"] == offers["a"], "left").select(
            "node", F.col("group").alias("before"), F.least("group", "offer").alias("group")
        )
        named = stepped.select(F.col("node").alias("group"), F.col("group").alias("further"))
        stepped = stepped.join(named, "group").select("node", "before", F.least("group", "further").alias("group"))
        stepped = stored(stepped, "connected_groups")
        groups = stepped.select("node", "group")
        if stepped.where("group < before").isEmpty():
            return groups


def dense_series(events: DataFrame, distance: int, days: int, least: int) -> DataFrame:
    """Group ``events`` (``ID``, ``x``, ``y``, ``day``, whole numbers, none NULL) that are dense in place and time.

    Events are close if at most ``distance`` and ``days`` apart.  One with
    ``least`` close events, itself included, is core.  Chains of close core
    events form a series, named by its smallest core ID; others close to a core
    event join its series (the smallest, if several) but link nothing.  Returns
    ``ID``, ``series_id`` and ``is_core`` of all events in a series.
    """
    ensure_checkpoint_dir(events.sparkSession)
    reach = {"x": distance, "y": distance, "day": days}
    # The diagonal of a cell is at most the distance, as coordinates are whole numbers.
    side = isqrt(distance * distance // 2) + 1
    cell = ["cx", "cy", "era"]
    at = {"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side), "era": F.floor(F.col("day") / (days + 1))}
    events = events.select("ID", "x", "y", "day").checkpoint()
    # Events at one place and day share all their neighbours; the smallest ID stands for them.
    spots = events.groupBy("x", "y", "day").agg(F.min("ID").alias("spot"), F.count(F.lit(1)).alias("n")).withColumns(at)
    crowds = spots.groupBy(*cell).agg(F.sum("n").alias("crowd"))
    spots = spots.join(crowds, cell).checkpoint()

    # A sparse cell holds fewer than ``least`` events, so any event meets only a bounded number of these.
    near = near_pairs(spots.where(F.col("crowd") < least).select("spot", "x", "y", "day"), spots.select("spot", "x", "y", "day", "n"), reach)
    near = near.where(square_distance() <= distance * distance).select("spot", "near_spot", "near_n").checkpoint()
    core_spots = near.groupBy("spot").agg(F.sum("near_n").alias("close")).where(F.col("close") >= least).select("spot")
    core = spots.where(F.col("crowd") >= least).unionByName(spots.join(core_spots, "spot", "left_semi")).checkpoint()

    # All core events of a cell are close, so cells are linked instead of events.
    nodes = core.groupBy(*cell).agg(F.min("spot").alias("node"))
    # In neighbouring eras the last day at one place and the first at the other are the closest.
    places = core.groupBy(*cell, "x", "y").agg(F.min("day").alias("first"), F.max("day").alias("last")).join(nodes, cell)
    places = places.select("node", "era", "x", "y", "first", "last").checkpoint()
    linked = near_pairs(places, places, {"x": distance, "y": distance, "era": 1}).where("node <> near_node and near_era >= era")
    linked = linked.where((square_distance() <= distance * distance) & (F.col("near_first") - F.col("last") <= days))
    groups = connected_groups(nodes, linked.select(F.col("node").alias("a"), F.col("near_node").alias("b")).distinct())

    in_core = core.join(nodes, cell).join(groups, "node").select("spot", F.col("group").alias("series_id"), F.lit(True).alias("is_core"))
    beside = near.join(in_core.select("spot"), "spot", "left_anti").join(in_core.toDF("near_spot", "series_id", "is_core"), "near_spot")
    beside = beside.groupBy("spot").agg(F.min("series_id").alias("series_id")).withColumn("is_core", F.lit(False))
    placed = spots.select("x", "y", "day", "spot").join(in_core.union(beside), "spot")
    return events.join(placed, ["x", "y", "day"]).select("ID", "series_id", "is_core")
