"""Publishing results together, loading exports in any form, and two searches against brute force."""

from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.errors import AnalysisException
from test_plans import plan_of

from blotter.operators.aggregates import join_on_keys
from blotter.operators.medians import exact_medians
from blotter.operators.nearest import nearest_points
from blotter.plans import refresh
from blotter.plans.jobs import read_raw, run_district_job
from blotter.schema import RAW_SCHEMA
from blotter.sources.published import TableSet


def test_readers_keep_the_old_results_until_all_new_ones_are_stored(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    assert tables.latest() == {}
    first = tables.start()
    first.write_all({"a": spark.range(1), "b": spark.range(1)})
    first.publish()

    stopped = tables.start()
    stopped.write("a", spark.range(2))
    assert {name: df.count() for name, df in tables.latest().items()} == {"a": 1, "b": 1}

    again = tables.start()
    again.write_all({"a": spark.range(2), "b": spark.range(2)})
    again.publish()
    assert {name: df.count() for name, df in tables.latest().items()} == {"a": 2, "b": 2}


def test_refresh_that_stops_half_way_changes_nothing_and_can_run_again(spark, small, tmp_path, monkeypatch):
    target = str(tmp_path)
    before = refresh.daily_refresh(spark, small, target).collect()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.jobs, "area_rates", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh_results(spark, small, target)
    assert TableSet(spark, target).runs().count() == 1
    assert refresh.summarise_results(TableSet(spark, target).latest()).collect() == before
    assert refresh.daily_refresh(spark, small, target).collect() == before
    assert TableSet(spark, target).runs().count() == 2


def test_exports_in_any_form_give_back_every_value(spark, tmp_path):
    # Made-up descriptions with everything that CSV may garble.
    texts = [None, "", "NaN", " a ", 'say "x"', 'end\\', 'a,"b\\', "two\nlines", "carriage\rreturn", "dos\r\nbreak", "CAFÉ", "\\N", '"', ",", "null", "#"]
    blank = dict.fromkeys(RAW_SCHEMA.names)
    rows = [tuple((blank | {"ID": i, "Description": t, "Block": t, "Latitude": 41.1 + i / 7, "Location": t}).values()) for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1)
    for compression in ("none", "gzip"):
        raw.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
            f"{tmp_path}/{compression}", compression=compression
        )
    files = [str(f) for f in tmp_path.glob("gzip/*.gz")]
    assert sorted(read_raw(spark, f"{tmp_path}/none").collect()) == rows
    assert sorted(read_raw(spark, files).collect()) == rows
    both = [f"{tmp_path}/none", *files]
    assert read_raw(spark, both).count() == 2 * len(rows)
    assert run_district_job(spark, both, f"{tmp_path}/districts").first().crime_count == 2 * len(rows)
    with pytest.raises(AnalysisException):
        read_raw(spark, [*files, f"{tmp_path}/missing"]).count()


@pytest.mark.parametrize("spread", [3, 40, 100_000])
def test_nearest_points_equal_brute_force(spark, spread):
    rng = random.Random(spread)
    points = [(rng.randint(-spread, spread), rng.randint(-spread, spread)) for _ in range(150)]
    targets = [(rng.randint(-3 * spread, 3 * spread), rng.randint(-3 * spread, 3 * spread)) for _ in range(40)] + points[:3]

    def square(t, p):
        return (t[0] - p[0]) ** 2 + (t[1] - p[1]) ** 2

    expected = set()
    for t in targets:
        least = min(square(t, p) for p in points)
        expected |= {(*t, *p, least) for p in points if square(t, p) == least}
    found = nearest_points(spark.createDataFrame(targets, "x int, y int"), spark.createDataFrame(points, "x int, y int")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_nearest_point_of_a_single_or_no_point(spark):
    targets = spark.createDataFrame([(5, 5), (5, 5)], "x int, y int")
    assert [tuple(r) for r in nearest_points(targets, spark.createDataFrame([(2, 1)], "x int, y int")).collect()] == [(5, 5, 2, 1, 25)]
    assert nearest_points(targets, targets.limit(0)).collect() == []


def test_exact_medians_equal_sorting(spark):
    rng = random.Random(1)
    groups = {None: [7], "one": [3, 3], "hot": [rng.randint(-5_000, 5_000) for _ in range(1_001)], "even": [-1, 0, 5_000, 9]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("hot", None), ("none", None)]
    result = exact_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", [1_000, 10, 1])
    assert {r.k: r["median"] for r in result.collect()} == {k: median(v) for k, v in groups.items()}


def test_exact_medians_leave_the_values_where_they_are(spark, monkeypatch):
    narrowed = []

    def watched(left, right, keys, how="inner"):
        joined = join_on_keys(left, right, keys, how)
        if how == "left_semi":
            narrowed.append(plan_of(joined, "simple"))
        return joined

    monkeypatch.setattr("blotter.operators.medians.join_on_keys", watched)
    values = spark.range(5_000).selectExpr("concat('k', id % 7) AS k", "id * 37 % 5000 AS v")
    exact_medians(values, ["k"], "v", [1_000, 10, 1])
    assert len(narrowed) == 2 and all("BroadcastHashJoin" in plan for plan in narrowed)
