"""Count, for every event, the other events within a radius and a time window.

``near_counts`` is exact and splits the work by how crowded a place is:

* **Ordinary places** (fewer than ``hot_threshold`` events at the exact
  coordinates): events are keyed by a space-time cell, cubes of edge 2R on
  the Earth-sized sphere times time buckets of 2W.  A probe needs its own cell
  and, per dimension, the one neighbour on its nearer side, so each probe is
  sent to 16 cells and each data event to one; candidate pairs are then
  filtered by great-circle distance and time difference.  The number of
  candidates follows the density of events inside one radius and window,
  not the number of events at the same place over all time.
* **Hot places** (at least ``hot_threshold`` events at the exact coordinates):
  pairs are never formed.  Every event near a hot place is a probe keyed by
  that place, and :func:`blotter.operators.range_count.count_in_ranges`
  counts the place's events inside the window with a sort.  Hot events count
  ordinary neighbours the same way, keyed by their own place.

Hot places are few by construction (at most events / ``hot_threshold``).
Their list is broadcast when its measured size is at most ``broadcast_limit``
places (the neighbour lookup expands it 27-fold, so the default keeps the
broadcast side near 1.4 million small rows) and joined by shuffle otherwise,
where adaptive execution splits the crowded keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.range_count import count_in_ranges
from blotter.operators.spatial import EARTH_RADIUS_M, haversine_m
from blotter.workspace import ensure_checkpoint_dir


def _sphere_xyz(lat: Column, lon: Column) -> list[Column]:
    p, lam = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return [r * F.cos(p) * F.cos(lam), r * F.cos(p) * F.sin(lam), r * F.sin(p)]


def _cell_and_side(value: Column, width: float) -> tuple[Column, Column]:
    """Cell index of ``value`` for cells of ``width`` and the neighbour cell on its nearer side."""
    cell = F.floor(value / F.lit(width))
    nearer = F.when(value - cell * F.lit(width) < F.lit(width / 2), cell - 1).otherwise(cell + 1)
    return cell, nearer


def _space_time_keys(df: DataFrame, radius_m: float, window_s: int) -> DataFrame:
    """Add the own cell (``k0``..``k3``) and the nearer neighbour cells (``n0``..``n3``)."""
    coords = _sphere_xyz(F.col("lat"), F.col("lon")) + [F.col("t").cast("double")]
    widths = [2 * radius_m] * 3 + [2.0 * window_s]
    out = df
    for i, (value, width) in enumerate(zip(coords, widths)):
        cell, nearer = _cell_and_side(value, width)
        out = out.withColumn(f"k{i}", cell).withColumn(f"n{i}", nearer)
    return out


def _ordinary_counts(events: DataFrame, radius_m: float, window_s: int) -> DataFrame:
    """Ordinary-place neighbours of ordinary events: ``ID``, ``n`` (self excluded)."""
    keyed = _space_time_keys(events, radius_m, window_s)
    probes = keyed
    for i in range(4):
        probes = probes.withColumn(f"c{i}", F.explode(F.array(F.col(f"k{i}"), F.col(f"n{i}"))))
    probes = probes.select("ID", "lat", "lon", "t", *[F.col(f"c{i}").alias(f"k{i}") for i in range(4)])
    data = keyed.select(
        F.col("ID").alias("d_id"), F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"),
        F.col("t").alias("d_t"), *[f"k{i}" for i in range(4)],
    )
    pairs = probes.join(data, [f"k{i}" for i in range(4)])
    near = (
        (F.col("d_id") != F.col("ID"))
        & (F.abs(F.col("d_t") - F.col("t")) <= F.lit(window_s))
        & (haversine_m(F.col("lat"), F.col("lon"), F.col("d_lat"), F.col("d_lon")) <= F.lit(radius_m))
    )
    counted = pairs.where(near).groupBy("ID").agg(F.count(F.lit(1)).alias("n"))
    return events.select("ID").join(counted, "ID", "left").select("ID", F.coalesce("n", F.lit(0)).alias("n"))


def _near_hot_places(events: DataFrame, hot: DataFrame, radius_m: float, small: bool) -> DataFrame:
    """(event ``ID``, ``h_lat``, ``h_lon``) for every hot place within the radius of the event.

    The hot side is exploded over the 27 neighbouring cubes of edge R and
    equi-joined on the event's cube; it is broadcast when ``small`` (its size
    was measured), since a shuffle on the cube of a crowded place would put
    all of that place's events in one task.
    """
    cube = [F.floor(v / F.lit(radius_m)) for v in _sphere_xyz(F.col("lat"), F.col("lon"))]
    keyed_events = events.select("ID", "lat", "lon", *[c.alias(f"q{i}") for i, c in enumerate(cube)])
    steps = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    hot_cube = [F.floor(v / F.lit(radius_m)) for v in _sphere_xyz(F.col("h_lat"), F.col("h_lon"))]
    keyed_hot = hot.select("h_lat", "h_lon", *[c.alias(f"b{i}") for i, c in enumerate(hot_cube)])
    for i in range(3):
        keyed_hot = keyed_hot.withColumn(f"s{i}", F.explode(steps))
    keyed_hot = keyed_hot.select(
        "h_lat", "h_lon", *[(F.col(f"b{i}") + F.col(f"s{i}")).alias(f"q{i}") for i in range(3)]
    )
    pairs = keyed_events.join(F.broadcast(keyed_hot) if small else keyed_hot, ["q0", "q1", "q2"])
    close = haversine_m(F.col("lat"), F.col("lon"), F.col("h_lat"), F.col("h_lon")) <= F.lit(radius_m)
    return pairs.where(close).select("ID", "h_lat", "h_lon")


def near_counts(
    events: DataFrame,
    radius_m: float = 200.0,
    window_s: int = 7 * 86400,
    hot_threshold: int = 64,
    broadcast_limit: int = 50_000,
) -> DataFrame:
    """``ID`` and ``near_count``: other events within ``radius_m`` metres and
    ``window_s`` seconds (both inclusive) of each event.

    ``events`` has one row per ``ID`` with ``lat``, ``lon`` (degrees, not NULL
    or NaN) and integer time ``t`` (seconds, not NULL).  They are checkpointed
    once, since every branch below reads them: whatever produced them (such
    as a de-duplication shuffle) runs a single time.
    """
    ensure_checkpoint_dir(events.sparkSession)
    events = events.select("ID", "lat", "lon", "t").checkpoint(eager=True)
    per_place = events.groupBy(F.col("lat").alias("h_lat"), F.col("lon").alias("h_lon")).agg(
        F.count(F.lit(1)).alias("events")
    )
    hot = per_place.where(F.col("events") >= hot_threshold).select("h_lat", "h_lon")
    hot_places = hot.count()
    # sorted streams hold about one row per event and two per probe
    stream_rows = 3 * events.count()
    small = hot_places <= broadcast_limit
    hot_side = F.broadcast(hot) if small else hot

    tagged = events.join(
        hot_side.withColumn("__hot", F.lit(True)),
        (events["lat"] == hot_side["h_lat"]) & (events["lon"] == hot_side["h_lon"]),
        "left",
    ).select("ID", "lat", "lon", "t", F.coalesce(F.col("__hot"), F.lit(False)).alias("hot"))
    ordinary = tagged.where(~F.col("hot")).drop("hot")
    crowded = tagged.where(F.col("hot")).drop("hot")

    counts = _ordinary_counts(ordinary, radius_m, window_s).withColumn("part", F.lit("ordinary"))
    if hot_places > 0:
        # every event (ordinary or hot) against the hot places near it; a hot
        # event's own place is among them, so its own row is counted once there
        near_hot = _near_hot_places(tagged.select("ID", "lat", "lon"), hot, radius_m, small)
        probes = near_hot.join(tagged.select("ID", "t"), "ID")
        data = crowded.select(F.col("lat").alias("h_lat"), F.col("lon").alias("h_lon"), "t")
        hot_hits = count_in_ranges(
            data, probes, ["h_lat", "h_lon"], "t", ["ID"], -window_s, window_s, expected_rows=stream_rows
        )
        own = tagged.select("ID", F.when(F.col("hot"), F.lit(1)).otherwise(F.lit(0)).alias("own"))
        from_hot = (
            hot_hits.groupBy("ID").agg(F.sum("n").alias("n"))
            .join(own, "ID")
            .select("ID", (F.col("n") - F.col("own")).alias("n"), F.lit("hot").alias("part"))
        )
        # hot events against the ordinary events near their own place
        around = near_hot.join(ordinary.select("ID", "t"), "ID").select("h_lat", "h_lon", "t")
        hot_probes = crowded.select("ID", F.col("lat").alias("h_lat"), F.col("lon").alias("h_lon"), "t")
        from_ordinary = count_in_ranges(
            around, hot_probes, ["h_lat", "h_lon"], "t", ["ID"], -window_s, window_s, expected_rows=stream_rows
        )
        counts = counts.unionByName(from_hot).unionByName(
            from_ordinary.select("ID", "n", F.lit("around").alias("part"))
        )
    all_ids = events.select("ID")
    totals = counts.groupBy("ID").agg(F.sum("n").alias("n"))
    return all_ids.join(totals, "ID", "left").select(
        "ID", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("near_count")
    )
