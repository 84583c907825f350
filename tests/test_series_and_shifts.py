"""Crime series, near-repeat pairs, level shifts and live totals against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import assert_same

from blotter.operators.level_shifts import level_periods
from blotter.operators.space_time import connected_groups, dense_series, near_pairs
from blotter.operators.spatial import connected_regions
from blotter.plans import inputs
from blotter.plans.dashboard import summarise
from blotter.plans.level_shifts import weekly_levels
from blotter.plans.series import near_repeat_counts
from blotter.sources.incidents import read_incidents
from blotter.streaming.totals import LIVE_DISTRICT_TOTALS_SQL, apply_changes, district_totals, prepare_totals, start_district_totals

EVENTS = "ID long, x long, y long, day long"


def _events(seed: int, number: int, width: int, days: int) -> list[tuple[int, int, int, int]]:
    """Events around a few crowded places, some of them at the very same place and day, and some far off."""
    rnd = random.Random(seed)
    places = [(rnd.randrange(-width, width), rnd.randrange(-width, width)) for _ in range(6)]
    events = []
    for i in range(number):
        x, y = rnd.choice(places)
        spread = rnd.choice([0, 0, 5, 12, width])
        events.append((1000 - i, x + rnd.randint(-spread, spread), y + rnd.randint(-spread, spread), rnd.randrange(days)))
    return events


def _series_by_pairs(events, distance, days, least):
    near = {e: [o for o in events if (e[1] - o[1]) ** 2 + (e[2] - o[2]) ** 2 <= distance**2 and abs(e[3] - o[3]) <= days] for e in events}
    core = {e for e in events if len(near[e]) >= least}
    series = {}
    for start in sorted(core):
        reached = [start] if start not in series else []
        while reached:
            event = reached.pop()
            if event not in series:
                series[event] = start[0]
                reached += [o for o in near[event] if o in core]
    found = {(e[0], s, True) for e, s in series.items()}
    return found | {(e[0], min(series[o] for o in near[e] if o in core), False) for e in events if e not in core and core & set(near[e])}


@pytest.mark.parametrize("seed,distance,days,least", [(1, 10, 3, 3), (2, 10, 3, 5), (3, 7, 0, 2), (4, 1, 6, 4)])
def test_series_equal_those_found_by_comparing_all_pairs(spark, seed, distance, days, least):
    events = _events(seed, 160, 60, 40)
    found = dense_series(spark.createDataFrame(events, EVENTS), distance, days, least)
    expected = _series_by_pairs(events, distance, days, least)
    assert {s for _, s, _ in expected} and len(expected) < len(events)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_events_give_no_series(spark):
    assert dense_series(spark.createDataFrame([], EVENTS), 10, 3, 3).collect() == []


def test_a_long_chain_is_one_group(spark):
    nodes = spark.range(200).toDF("node")
    edges = spark.createDataFrame([(i, i + 1) for i in range(199) if i != 120], "a long, b long")
    assert {(r["node"], r["group"]) for r in connected_groups(nodes, edges).collect()} == {(i, 0 if i <= 120 else 121) for i in range(200)}


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    chain = spark.range(60)
    groups = connected_groups(chain.toDF("node"), chain.selectExpr("id AS a", "id + 1 AS b").where("b < 60"))
    regions = connected_regions(chain.selectExpr("int(id) AS cell_lat", "int(id) AS cell_lon"))
    for found in (groups, regions):
        found.explain(mode="cost")
        plan = capsys.readouterr().out
        # Spark writes sizes beyond 2,048 EiB with an exponent.
        assert "sizeInBytes=" in plan and "E+" not in plan


@pytest.mark.parametrize("sides", [None, {"x": 3}, {"x": 20, "day": 9}])
def test_near_pairs_meet_once_when_looking_ahead(spark, sides):
    events = [e[1:] for e in _events(9, 90, 40, 30)]
    table = spark.createDataFrame([*events, (None, 1, 1), (1, 1, None)], "x long, y long, day long")
    near = [(*a, *b) for a in events for b in events if abs(a[0] - b[0]) <= 10 and abs(a[2] - b[2]) <= 4]
    both = near_pairs(table, table, {"x": 10, "day": 4}, sides)
    ahead = near_pairs(table, table, {"x": 10, "day": 4}, sides, ahead="x")
    assert sorted(map(tuple, both.collect())) == sorted(near)
    assert sorted(map(tuple, ahead.collect())) == sorted(p for p in near if p[3] >= p[0])


def test_near_repeat_forms_each_pair_once(spark, monkeypatch):
    formed = []

    def watched(*args, **options):
        formed.append(near_pairs(*args, **options))
        return formed[-1]

    monkeypatch.setattr("blotter.plans.series.near_pairs", watched)
    # All within reach of each other, with different coordinates and days.
    near_repeat_counts(spark.createDataFrame([(i, 3 * i, 2 * i, i) for i in range(20)], EVENTS))
    assert [pairs.count() for pairs in formed] == [20 * 21 / 2] * 3


def test_near_repeat_pairs_equal_a_plain_count(spark):
    events = _events(7, 120, 900, 60)
    rows = {(r["max_distance"], r["max_days"]): r for r in near_repeat_counts(spark.createDataFrame(events, EVENTS)).collect()}
    pairs = []
    for a, b in itertools.combinations(events, 2):
        distance = ((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) ** 0.5
        pairs.append((next((d for d in (0, 500, 1000) if distance <= d), None), next((t for t in (7, 14, 21, 28) if abs(a[3] - b[3]) <= t), None)))
    assert len(rows) == 12
    for (distance, days), row in rows.items():
        expected = sum(d == distance for d, _ in pairs) * sum(t == days for _, t in pairs) / len(pairs)
        assert row["pair_count"] == pairs.count((distance, days))
        assert row["expected_count"] == pytest.approx(expected) and row["ratio"] == pytest.approx(row["pair_count"] / expected)


def test_without_pairs_nothing_is_expected(spark):
    for events in ([], [(1, 5, 5, 3)]):
        rows = near_repeat_counts(spark.createDataFrame(events, EVENTS)).collect()
        assert len(rows) == 12 and all(tuple(r)[2:] == (0, None, None) for r in rows)


def _best_division(counts, charge):
    """The best of all divisions, by the rules for ties."""
    n, found = len(counts), []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        starts = [0, *cuts]
        parts = [counts[a:b] for a, b in zip(starts, [*cuts, n])]
        found.append((sum(((p - p.mean()) ** 2).sum() + charge for p in parts), len(parts), starts))
    least = min(f[0] for f in found)
    return min((f[1], f[2]) for f in found if f[0] < least + 1e-6)[1]


def test_level_periods_equal_the_best_of_all_divisions():
    rnd = np.random.default_rng(5)
    for _ in range(60):
        counts, charge = rnd.integers(0, 5, rnd.integers(1, 10)), float(rnd.choice([0, 0.5, 1, 2, 4]))
        periods = level_periods(counts, charge)
        assert [p[0] for p in periods] == _best_division(counts, charge)
        assert all(mean == pytest.approx(counts[start : start + length].mean()) for start, length, mean in periods)


def test_a_shift_is_found_in_the_week_it_happens(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 12, 29)
    days = [(None, first + dt.timedelta(weeks=w)) for w in range(52) for _ in range(2 if w < 30 else 20)]
    days += [(4, last), (4, last + dt.timedelta(days=1)), (5, first - dt.timedelta(days=1))]
    rows = [(district, day.strftime("%m/%d/%Y 10:00:00 PM")) for district, day in days] + [(5, "2024-03-04"), (5, None)]
    levels = weekly_levels(spark.createDataFrame(rows, "District int, Date string"), first, last)
    assert {tuple(r) for r in levels.collect()} == {
        (None, first, 30, 2.0), (None, first + dt.timedelta(weeks=30), 22, 20.0), (4, first, 52, 1 / 52)
    }


def test_live_totals_survive_a_stop_and_any_order(spark, odd):
    source, work = tempfile.mkdtemp(prefix="changes-"), tempfile.mkdtemp(prefix="totals-")
    changes = pq.read_table(f"{odd}/incident_updates.parquet")
    # The newest changes come first, so older versions arrive late.
    changes = changes.take(np.arange(changes.num_rows)[::-1])
    half = changes.num_rows // 2
    prepare_totals(inputs.raw(spark, odd), work)
    pq.write_table(changes.slice(0, half), f"{source}/incident_updates-1.parquet")
    start_district_totals(spark, source, f"{work}/checkpoint", work).awaitTermination()
    # A stop after the stores were written, but before the stream noted it, repeats the batch.
    apply_changes(read_incidents(spark, f"{source}/incident_updates-1.parquet"), 0, work)
    pq.write_table(changes.slice(half), f"{source}/incident_updates-2.parquet")
    pq.write_table(changes.slice(half // 2, half), f"{source}/incident_updates-3.parquet")
    start_district_totals(spark, source, f"{work}/checkpoint", work, max_files_per_trigger=1).awaitTermination()
    assert_same(district_totals(spark, work), odd, LIVE_DISTRICT_TOTALS_SQL)


def test_summary_counts_places_without_holding_them_for_all_groupings(spark, capsys):
    rnd = random.Random(5)
    rows = [
        (rnd.choice(["01/05/2020", "02/05/2020", None]), rnd.choice([1, 2, None]), rnd.choice(["THEFT", "ARSON", None]), rnd.choice(["a", "b", "c", "NaN", None]), True)
        for _ in range(60)
    ]
    found = summarise(spark.createDataFrame(rows, "Date string, District int, `Primary Type` string, Location string, Arrest boolean"))
    places = {}
    for date, district, kind, place, _ in rows:
        values = {"month": date and f"2020-{date[:2]}", "District": district, "Primary_Type": kind}
        for kept in itertools.chain.from_iterable(itertools.combinations(values, n) for n in range(4)):
            group = ("+".join(kept) or "all", *[values[c] if c in kept else None for c in values])
            places.setdefault(group, set()).update({place} - {"NaN", None})
    assert {(r["level"], r["month"], r["District"], r["Primary_Type"]): r["location_count"] for r in found.collect()} == {g: len(p) for g, p in places.items()}

    found.explain()
    keys = re.findall(r"keys=\[([^]]*grouping_id[^]]*)]", capsys.readouterr().out)
    assert keys and not any("place" in k for k in keys)
