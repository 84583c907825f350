"""Sorted range counting and connected regions against brute force on generated rows."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.operators.range_count import count_in_ranges
from blotter.operators.spatial import connected_regions

keys = st.sampled_from(["a", "b", "c"])
times = st.integers(min_value=0, max_value=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    data=st.lists(st.tuples(keys, times), min_size=0, max_size=40),
    probes=st.lists(st.tuples(keys, times), min_size=1, max_size=15),
    lo=st.integers(min_value=-10, max_value=0),
    hi=st.integers(min_value=0, max_value=10),
)
def test_range_counts_match_brute_force(spark, data, probes, lo, hi):
    data_df = spark.createDataFrame(data, "k string, t long") if data else spark.createDataFrame([], "k string, t long")
    probe_rows = [(i, k, t) for i, (k, t) in enumerate(probes)]
    probe_df = spark.createDataFrame(probe_rows, "pid long, k string, t long")
    got = {r["pid"]: r["n"] for r in count_in_ranges(data_df, probe_df, ["k"], "t", ["pid"], lo, hi, partitions=3).collect()}
    for pid, k, t in probe_rows:
        assert got[pid] == sum(1 for dk, dt in data if dk == k and t + lo <= dt <= t + hi)


def test_hot_key_spread_over_partitions(spark):
    # one key holds most rows; its counts must still be exact
    data = [("hot", t % 50) for t in range(2000)] + [("cold", 5)]
    probes = [(i, "hot", t) for i, t in enumerate(range(0, 50, 7))] + [(100, "cold", 5), (101, None, 5)]
    data_df = spark.createDataFrame(data, "k string, t long")
    probe_df = spark.createDataFrame(probes, "pid long, k string, t long")
    got = {r["pid"]: r["n"] for r in count_in_ranges(data_df, probe_df, ["k"], "t", ["pid"], -3, 3, partitions=8).collect()}
    for pid, k, t in probes:
        assert got[pid] == sum(1 for dk, dt in data if dk == k and t - 3 <= dt <= t + 3)


def test_regions_follow_diagonal_chains(spark):
    # made-up cells: a diagonal chain, a separate pair and a single cell
    cells = [(0, 0), (1, 1), (2, 2), (2, 3), (10, 10), (10, 11), (20, 5)]
    df = spark.createDataFrame([(a, b, 1) for a, b in cells], "cell_lat int, cell_lon int, crime_count long")
    got = {(r["cell_lat"], r["cell_lon"]): (r["region_lat"], r["region_lon"]) for r in connected_regions(df).collect()}
    assert got == {
        (0, 0): (0, 0), (1, 1): (0, 0), (2, 2): (0, 0), (2, 3): (0, 0),
        (10, 10): (10, 10), (10, 11): (10, 10), (20, 5): (20, 5),
    }


def _haversine(a, b):
    import math

    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("hot_threshold,broadcast_limit", [(3, 50_000), (3, 0), (1000, 50_000)])
def test_near_counts_match_brute_force(spark, hot_threshold, broadcast_limit):
    import random

    from blotter.operators.proximity import near_counts

    # made-up events: a crowded place, a ring of places around it, scattered places
    rng = random.Random(5)
    events = []
    for i in range(40):
        events.append((i, 41.0, -87.0, rng.randrange(0, 30 * 86400)))
    for i in range(40, 160):
        lat = 41.0 + rng.uniform(-0.004, 0.004)
        lon = -87.0 + rng.uniform(-0.005, 0.005)
        events.append((i, lat, lon, rng.randrange(0, 30 * 86400)))
    events.append((500, 41.0, -87.0, 7 * 86400))  # exactly one window after the 0 s stamp if present
    df = spark.createDataFrame(events, "ID long, lat double, lon double, t long")
    counts = near_counts(df, 200.0, 7 * 86400, hot_threshold=hot_threshold, broadcast_limit=broadcast_limit)
    got = {r["ID"]: r["near_count"] for r in counts.collect()}
    for eid, lat, lon, t in events:
        expected = sum(
            1 for oid, olat, olon, ot in events
            if oid != eid and abs(ot - t) <= 7 * 86400 and _haversine((lat, lon), (olat, olon)) <= 200.0
        )
        assert got[eid] == expected
