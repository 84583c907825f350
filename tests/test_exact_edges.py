"""Changed inputs, CSV forms and exact texts that reports must tell apart."""

from __future__ import annotations

import shutil

from blotter.functions.clock import strict_stamp_seconds
from blotter.operators.sketches import approx_distinct_by
from blotter.plans import hours, jobs
from blotter.sources.csv import write_csv
from pyspark.sql import functions as F


def test_reports_follow_a_replaced_table(spark, small, odd, tmp_path):
    table = tmp_path / "incident_reports.parquet"
    shutil.copyfile(f"{small}/incident_reports.parquet", table)
    before = hours.incidents_by_hour(spark, str(tmp_path)).collect()
    table.unlink()
    shutil.copyfile(f"{odd}/incident_reports.parquet", table)
    after = hours.incidents_by_hour(spark, str(tmp_path)).collect()
    assert before != after
    assert after == hours.incidents_by_hour(spark, odd).collect()


def test_jobs_read_csv_folders_compressed_files_and_line_breaks(spark, small, tmp_path):
    raw = jobs.read_raw(spark, f"{small}/incident_reports.parquet").limit(40)
    raw = raw.withColumn("Description", F.lit("two\nlines")).cache()
    write_csv(raw, f"{tmp_path}/parts", exact=True)
    raw.write.option("header", True).option("compression", "gzip").csv(f"{tmp_path}/packed")
    for folder in ("parts", "packed"):
        assert jobs.read_raw(spark, f"{tmp_path}/{folder}", multi_line=True).count() == raw.count()


def test_empty_text_is_a_distinct_value(spark):
    df = spark.createDataFrame([(1, ""), (1, "a"), (2, ""), (3, None)], "k int, v string")
    assert sorted(map(tuple, approx_distinct_by(df, ["k"], "v", "n").collect())) == [(1, 2), (2, 1), (3, 0)]


def test_a_line_break_after_a_date_is_not_well_formed(spark):
    df = spark.createDataFrame([("01/02/2020 03:04:05 AM",), ("01/02/2020 03:04:05 AM\n",)], "d string")
    assert [r[0] is None for r in df.select(strict_stamp_seconds(F.col("d"))).collect()] == [False, True]
