"""The batch jobs end to end on a ten-row CSV export with known answers, in order.

The rows are made up for the test; they hold the awkward cases: 12 AM and
12 PM, a missing place description and area, two place labels that sanitize
to one, a quoted comma, a NULL arrest flag, a row without location, a
non-ASCII letter, a date without time and a lower-case category.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from blotter.plans.jobs import (
    read_raw,
    run_area_job,
    run_cleaning_job,
    run_district_job,
    run_hotspot_job,
    run_hour_job,
)

GOLDEN_CSV = """ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location
1,C1,01/01/2024 12:05:00 AM,B1,031A,ROBBERY,D,STREET,true,false,101,1,1,8,08B,10,20,2024,02/01/2024,41.1,-87.1,"(41.1, -87.1)"
2,C2,01/01/2024 12:59:59 AM,B1,031A,ROBBERY,D,STREET,false,false,101,1,1,8,08B,10,20,2024,02/01/2024,41.1,-87.1,"(41.1, -87.1)"
3,C3,01/02/2024 12:00:00 PM,B1,031A,ROBBERY,D,,false,false,101,1,1,8,08B,10,20,2024,02/01/2024,41.1,-87.1,"(41.1, -87.1)"
4,C4,01/02/2024 01:15:00 PM,B2,179A,KIDNAPPING,D,LOT/GARAGE,true,true,201,2,2,25,08B,11,21,2024,02/01/2024,41.2,-87.2,"(41.2, -87.2)"
5,C5,01/03/2024 01:45:00 PM,B2,179A,KIDNAPPING,D,LOT-GARAGE,true,false,201,2,2,25,08B,11,21,2024,02/01/2024,41.2,-87.2,"(41.2, -87.2)"
6,C6,01/03/2024 11:59:59 PM,B3,082A,THEFT,D,"SCHOOL, PUBLIC",false,false,1001,10,3,,08B,12,22,2024,02/01/2024,41.3,-87.3,"(41.3, -87.3)"
7,C7,01/04/2024 01:00:00 AM,B3,082A,THEFT,D,STREET,,false,1001,10,3,30,08B,12,22,2024,,41.3,-87.3,"(41.3, -87.3)"
8,C8,01/04/2024 01:30:00 PM,B4,031A,ROBBERY,D,STREET,true,false,201,2,2,8,08B,,,2024,02/01/2024,,,
9,C9,01/05/2024 01:10:00 PM,B1,048A,BATTERY,D,CAFÉ,true,true,101,1,1,30,08B,10,20,2024,02/01/2024,41.1,-87.1,"(41.1, -87.1)"
10,C10,01/05/2024,B3,031A,robbery,D,ALLEY,false,false,1001,,3,30,08B,12,22,2024,02/01/2024,41.3,-87.3,"(41.3, -87.3)"
"""

L1, L2 = "(41.1, -87.1)", "(41.2, -87.2)"


@pytest.fixture(scope="module")
def golden(spark):
    root = tempfile.mkdtemp(prefix="golden-")
    path = os.path.join(root, "incidents.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_CSV)
    cleaned = os.path.join(root, "cleaned")
    run_cleaning_job(spark, path, cleaned)
    return root, path, cleaned


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning(spark, golden):
    root, path, cleaned = golden
    from blotter.plans.jobs import read_cleaned_typed

    rows = {r["Date"] + " " + str(r["Time"]): r for r in read_cleaned_typed(spark, cleaned).collect()}
    assert len(rows) == 9
    places = sorted((r["Location_Description"], r["Community_Area"]) for r in rows.values())
    assert places == sorted([
        ("STREET", "8"), ("STREET", "8"), ("STREET", "8"), ("LOT_GARAGE", "25"), ("LOT_GARAGE", "25"),
        ("SCHOOL__PUBLIC", "8"), ("STREET", "30"), ("CAF_", "30"), ("ALLEY", "30"),
    ])


def test_hour_job(spark, golden):
    root, _, cleaned = golden
    got = _rows(run_hour_job(spark, cleaned, os.path.join(root, "hours")))
    assert got == [(13, 3), (0, 2), (None, 1), (1, 1), (12, 1), (23, 1)]


def test_area_job_top_rates(spark, golden):
    from pyspark.sql import functions as F

    root, _, cleaned = golden
    rates = run_area_job(spark, cleaned, os.path.join(root, "areas"))
    top = rates.orderBy(F.col("arrest_rate").desc(), F.col("Community_Area").asc_nulls_first()).limit(5)
    assert _rows(top) == [("25", 2, 2, 100.0), ("30", 3, 1, 33.33333333333333), ("8", 4, 1, 25.0)]


def test_hotspot_job(spark, golden):
    root, _, cleaned = golden
    got = _rows(run_hotspot_job(spark, cleaned, os.path.join(root, "hotspots")))
    assert got == [("ROBBERY", L1, "STREET", 3), ("KIDNAPPING", L2, "LOT_GARAGE", 2)]


def test_district_job(spark, golden):
    root, path, _ = golden
    got = _rows(run_district_job(spark, path, os.path.join(root, "districts")))
    assert got == [(None, "robbery", 1), (1, "BATTERY", 1), (1, "ROBBERY", 3), (2, "ROBBERY", 1),
                   (2, "KIDNAPPING", 2), (10, "THEFT", 2)]


def test_partitioned_store_reads_back_unchanged(spark):
    from pyspark.sql import functions as F

    from blotter.plans import inputs
    from blotter.plans.storage import read_store, store_cleaned
    from conftest import table_folder

    cleaned = inputs.cleaned(spark, table_folder("odd"))
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "incidents")
    store_cleaned(cleaned, path)
    back = read_store(spark, path)
    assert back.columns == cleaned.columns
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0
    # a rerun of one year's rows replaces only that year's partitions
    store_cleaned(cleaned.where(F.col("Year") == 2020), path)
    assert read_store(spark, path).count() == cleaned.count()


def test_quarantine_reasons_summary(spark):
    from pyspark.sql import functions as F

    from blotter.operators.quality import count_reasons
    from blotter.plans import quality
    from conftest import table_folder

    quarantined = quality.validate_incidents(spark, table_folder("odd"))
    summary = {r["reason"]: r["rows"] for r in count_reasons(quarantined).collect()}
    assert sum(summary.values()) == quarantined.select(F.sum(F.size("reasons"))).first()[0]
    assert set(summary) <= {"bad_area", "bad_date", "bad_type", "no_location", "year_mismatch"}


def test_missing_csv_folder_is_an_error(spark):
    from pyspark.errors import AnalysisException

    from blotter.sources.csv import read_csv

    missing = os.path.join(tempfile.mkdtemp(prefix="absent-"), "no-such-folder")
    with pytest.raises(AnalysisException):
        read_csv(spark, missing).collect()


def test_command_line_report_by_name(spark):
    from blotter.cli import parse_args, run
    from blotter.plans.catalogue import REPORTS
    from conftest import table_folder

    out = os.path.join(tempfile.mkdtemp(prefix="cli-report-"), "by_type")
    rows = run(spark, parse_args(["report", "--name", "arrest_rate_by_type", "--input", table_folder("sf0.001"),
                                  "--output", out]))
    assert rows == REPORTS["arrest_rate_by_type"](spark, table_folder("sf0.001")).count()
    collisions = os.path.join(tempfile.mkdtemp(prefix="cli-report-"), "collisions")
    rows = run(spark, parse_args(["report", "--name", "case_number_collisions", "--input", table_folder("odd"),
                                  "--output", collisions]))
    assert rows == REPORTS["case_number_collisions"](spark, table_folder("odd")).count()
    with pytest.raises(SystemExit):
        run(spark, parse_args(["report", "--name", "no_such_report", "--input", ".", "--output", out]))


def test_export_with_line_breaks_in_values(spark):
    from blotter.sources.incidents import read_incident_csv

    # made-up export rows; the first description spans two lines inside quotes
    header = GOLDEN_CSV.splitlines()[0]
    body = (
        '1,C1,01/01/2024 12:05:00 AM,B1,031A,ROBBERY,"LINE ONE\nLINE TWO",STREET,true,false,101,1,1,8,08B,'
        '10,20,2024,02/01/2024,41.1,-87.1,"(41.1, -87.1)"\n'
        '2,C2,01/01/2024 12:59:59 AM,B1,031A,ROBBERY,D,STREET,false,false,101,1,1,8,08B,'
        '10,20,2024,02/01/2024,41.1,-87.1,"(41.1, -87.1)"\n'
    )
    path = os.path.join(tempfile.mkdtemp(prefix="multiline-"), "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + body)
    rows = read_incident_csv(spark, path, multi_line=True).orderBy("ID").collect()
    assert [r["ID"] for r in rows] == [1, 2]
    assert rows[0]["Description"] == "LINE ONE\nLINE TWO"
