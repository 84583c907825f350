"""Plan shape of the main reports, read from ``explain``.

The reports should stay inside Spark's JVM operators (no Python evaluation),
push filters and column pruning into the Parquet scan, take top-k without a
full sort and limit per-group ranks before the shuffle.
"""

from __future__ import annotations

import contextlib
import io

import pytest
from conftest import table_folder

from blotter.plans import areas, districts, hours, places, primitives, quality, regions, trends


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "report",
    [
        hours.hourly_counts_by_type,
        hours.peak_hour_per_district,
        areas.area_incident_rate_per_capita,
        areas.index_offence_counts_by_area,
        areas.yearly_area_trend,
        districts.district_type_share,
        places.top_hotspots_per_type,
        places.approx_heavy_hitter_locations,
        trends.daily_counts_7day_average,
        trends.daily_volume_forecast,
        quality.missing_value_profile,
        quality.case_number_collisions,
        quality.dedupe_incidents,
    ],
)
def test_no_python_evaluation(spark, report):
    plan = plan_of(report(spark, table_folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_unused_mode_is_pruned_and_columns_pruned(spark):
    plan = plan_of(districts.arrest_rate_by_district(spark, table_folder("sf0.001")))
    assert "Subquery" not in plan
    assert "ReadSchema: struct<arrest:boolean,district:int,location:string>" in plan
    assert "PushedFilters: [IsNotNull(location)]" in plan


def test_category_filter_reaches_scan(spark):
    plan = plan_of(places.grid_cell_hotspots(spark, table_folder("sf0.001")))
    assert "In(primary_type, [KIDNAPPING,ROBBERY])" in plan


def test_top_k_without_full_sort(spark):
    plan = plan_of(primitives.top_k_report(spark, table_folder("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_rank_limit_before_shuffle(spark):
    plan = plan_of(places.top_hotspots_per_type(spark, table_folder("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_aggregates_are_partial(spark):
    plan = plan_of(hours.hourly_counts_by_type(spark, table_folder("sf0.001")))
    assert "partial_count" in plan


def test_near_repeat_has_no_cross_join(spark):
    plan = plan_of(regions.near_repeat_burglaries(spark, table_folder("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
