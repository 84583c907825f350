"""Reports over a few made-up incidents, with the expected rows written out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from blotter.plans import areas, places, quality
from blotter.schema import COMMUNITY_AREAS_SCHEMA, EXPORT_HEADERS, IUCR_CODES_SCHEMA, RAW_SCHEMA

USUAL = dict(
    id=1, case_number="A1", occurred_on="01/02/2020 03:04:05 AM", block="B", iucr="0320", primary_type="ROBBERY",
    description="d", location_description="STREET", arrest=False, domestic=False, beat=111, district=1, ward=1,
    community_area=1, fbi_code="03", x_coordinate=1, y_coordinate=1, event_year=2020,
    updated_on="01/03/2020 01:00:00 AM", latitude=41.889, longitude=-87.621, location="(41.889, -87.621)",
)
OTHER_YEAR = dict(occurred_on="01/02/2021 03:04:05 PM", case_number="B2")
REPORTS = [
    dict(iucr="486", primary_type="BATTERY"),
    dict(iucr="486", primary_type="BATTERY", updated_on="01/04/2020 01:00:00 AM"),
    dict(id=2, occurred_on="02/30/2020 03:04:05 AM", description=""),
    OTHER_YEAR | dict(id=3, event_year=2021, beat=212, latitude=41.891, location_description="NaN"),
    OTHER_YEAR | dict(id=4, case_number=None, primary_type="theft", community_area=2, latitude=float("nan"), location=None),
]
UPDATES = [
    dict(id=2, updated_on="12/31/2019 11:00:00 PM", arrest=True),
    dict(id=3, updated_on="05/01/2021 01:00:00 AM", arrest=True),
    dict(id=9),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    out = str(tmp_path_factory.mktemp("tables"))
    stored = T.StructType([T.StructField(name, RAW_SCHEMA[header].dataType) for name, header in EXPORT_HEADERS.items()])
    area_rows = [(1, "North", "N", 1, 2000, 1.0), (2, "South", "S", 1, 0, 1.0), (3, "West", "W", 1, 1000, 1.0)]
    code_rows = [("0486", "BATTERY", "d", "I", "08B", True), ("0320", "ROBBERY", "d", "N", "03", True)]
    tables = {
        "incident_reports": ([tuple((USUAL | r).values()) for r in REPORTS], stored),
        "incident_updates": ([tuple((USUAL | r).values()) for r in UPDATES], stored),
        "community_areas": (area_rows, COMMUNITY_AREAS_SCHEMA),
        "iucr_codes": (code_rows, IUCR_CODES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_yearly_area_trend(spark, folder):
    got = rows(areas.yearly_area_trend(spark, folder))
    assert got == [("1", 2020, 3, None, None), ("1", 2021, 1, 3, pytest.approx(-200 / 3))]


def test_incidents_per_capita(spark, folder):
    got = rows(areas.area_incident_rate_per_capita(spark, folder))
    assert got == [(1, "North", 2000, 4, 200.0), (2, "South", 0, 0, None), (3, "West", 1000, 0, 0.0)]


def test_index_offences_match_codes_without_leading_zero(spark, folder):
    got = rows(areas.index_offence_counts_by_area(spark, folder))
    assert got == [(1, "North", 2, 4), (2, "South", 0, 1), (3, "West", 0, 0)]


def test_grid_cells_round_down_on_both_sides_of_zero(spark, folder):
    assert rows(places.grid_cell_hotspots(spark, folder)) == [(4188, -8763, 1), (4189, -8763, 1)]


def test_validation_reasons(spark, folder):
    got = rows(quality.validate_incidents(spark, folder))
    assert got == [(2, ["bad_date"]), (4, ["bad_type", "no_location", "year_mismatch"])]


def test_missing_value_profile(spark, folder):
    profile = {name: counts for name, *counts in rows(quality.missing_value_profile(spark, folder))}
    assert len(profile) == 22
    missing = {name: counts for name, counts in profile.items() if counts != [5, 0, 0, 0]}
    assert missing == {
        "Case Number": [5, 1, 0, 0],
        "Description": [5, 0, 0, 1],
        "Latitude": [5, 0, 1, 0],
        "Location": [5, 1, 0, 0],
        "Location Description": [5, 0, 1, 0],
    }


def test_case_number_collisions(spark, folder):
    assert rows(quality.case_number_collisions(spark, folder)) == [("A1", 2, [1, 2])]


def test_beat_district_mismatch(spark, folder):
    assert rows(quality.beat_district_mismatch(spark, folder)) == [(3, 212, 1, 2)]


def test_current_incidents_compare_times_not_texts(spark, folder):
    assert rows(quality.current_incidents(spark, folder), "ID", "Updated On", "Arrest") == [
        (1, "01/04/2020 01:00:00 AM", False),
        (2, "01/03/2020 01:00:00 AM", False),
        (3, "05/01/2021 01:00:00 AM", True),
        (4, "01/03/2020 01:00:00 AM", False),
        (9, "01/03/2020 01:00:00 AM", False),
    ]
