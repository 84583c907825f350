"""Streaming jobs: results equal the batch answer however files arrive and after restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import table_folder

from blotter.streaming.alerts import alert_log, current_alerts, start_robbery_alerts, stream_robbery_alerts
from blotter.streaming.hourly import latest_hour_counts, start_hour_counts, stream_incidents_by_hour
from blotter.streaming.source import STORED_SCHEMA


def _write_parts(table: pa.Table, dest: str, parts: int, first: int, last: int) -> int:
    """Write slices ``first`` to ``last - 1`` of ``table`` cut in ``parts`` as new files; rows written."""
    step = -(-table.num_rows // parts)
    rows = 0
    for i in range(first, last):
        piece = table.slice(i * step, step)
        pq.write_table(piece, os.path.join(dest, f"incident_reports-{i:03d}.parquet"))
        rows += piece.num_rows
    return rows


def _batch_hour_counts(spark, folder: str) -> dict:
    from blotter.plans.cleaning import hour_24_report

    rows = hour_24_report(spark, folder).groupBy("hour_exact").count().collect()
    return {r[0]: r[1] for r in rows}


def test_hour_counts_survive_restart_and_batching(spark):
    table = pq.read_table(os.path.join(table_folder("odd"), "incident_reports.parquet"))
    source = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    first_rows = _write_parts(table, source, 4, 0, 2)
    start_hour_counts(spark, source, f"{work}/ckpt", f"{work}/out", max_files_per_trigger=1).awaitTermination()
    first = {r[0]: r[1] for r in latest_hour_counts(spark, f"{work}/out").collect()}
    assert sum(first.values()) == first_rows
    _write_parts(table, source, 4, 2, 4)
    # restart from the same checkpoint: only the new files are read
    start_hour_counts(spark, source, f"{work}/ckpt", f"{work}/out", max_files_per_trigger=1).awaitTermination()
    final = {r[0]: r[1] for r in latest_hour_counts(spark, f"{work}/out").collect()}
    assert final == _batch_hour_counts(spark, table_folder("odd"))


def _robbery_file(path: str, rows: list[tuple]) -> None:
    # made-up robbery reports: (id, occurred_on, primary_type, location)
    columns = {f.name: [] for f in STORED_SCHEMA.fields}
    for rid, when, kind, loc in rows:
        for name in columns:
            columns[name].append(None)
        columns["id"][-1] = rid
        columns["occurred_on"][-1] = when
        columns["primary_type"][-1] = kind
        columns["location"][-1] = loc
    types = {"id": pa.int64(), "arrest": pa.bool_(), "domestic": pa.bool_(), "latitude": pa.float64(),
             "longitude": pa.float64()}
    int_cols = {"beat", "district", "ward", "community_area", "x_coordinate", "y_coordinate", "event_year"}
    fields = [pa.field(n, types.get(n, pa.int32() if n in int_cols else pa.string())) for n in columns]
    pq.write_table(pa.table(columns, schema=pa.schema(fields)), path)


def test_alerts_raised_once_across_restart(spark):
    source = tempfile.mkdtemp(prefix="alerts-in-")
    work = tempfile.mkdtemp(prefix="alerts-work-")
    day = "03/04/2024 10:00:00 PM"
    _robbery_file(f"{source}/incident_reports-1.parquet", [
        (1, day, "ROBBERY", "(1, 1)"), (2, day, "ROBBERY", "(1, 1)"), (3, day, "THEFT", "(1, 1)"),
        (4, day, "ROBBERY", "NaN"), (5, day, "ROBBERY", None), (6, "2024-03-04T10:00:00", "ROBBERY", "(1, 1)"),
    ])
    start_robbery_alerts(spark, source, f"{work}/ckpt", f"{work}/events").awaitTermination()
    assert alert_log(spark, f"{work}/events").count() == 0
    _robbery_file(f"{source}/incident_reports-2.parquet", [
        (7, day, "ROBBERY", "(1, 1)"), (8, "03/05/2024 01:00:00 AM", "ROBBERY", "(1, 1)"),
    ])
    start_robbery_alerts(spark, source, f"{work}/ckpt", f"{work}/events").awaitTermination()
    _robbery_file(f"{source}/incident_reports-3.parquet", [(9, day, "ROBBERY", "(1, 1)")])
    start_robbery_alerts(spark, source, f"{work}/ckpt", f"{work}/events").awaitTermination()
    log = [(r["Location"], str(r["day"]), r["robbery_count"]) for r in alert_log(spark, f"{work}/events").collect()]
    assert log == [("(1, 1)", "2024-03-04", 3)]
    current = [(r["Location"], str(r["day"]), r["robbery_count"]) for r in current_alerts(spark, f"{work}/events").collect()]
    assert current == [("(1, 1)", "2024-03-04", 4)]


def test_alerts_count_late_rows_of_any_age(spark):
    source = tempfile.mkdtemp(prefix="alerts-late-in-")
    work = tempfile.mkdtemp(prefix="alerts-late-work-")
    old_day, new_day = "03/04/2018 10:00:00 PM", "03/20/2024 10:00:00 PM"
    _robbery_file(f"{source}/incident_reports-1.parquet", [
        (1, old_day, "ROBBERY", "(1, 1)"), (2, old_day, "ROBBERY", "(1, 1)"), (3, new_day, "ROBBERY", "(2, 2)"),
    ])
    start_robbery_alerts(spark, source, f"{work}/ckpt", f"{work}/events").awaitTermination()
    _robbery_file(f"{source}/incident_reports-2.parquet", [(6, old_day, "ROBBERY", "(1, 1)")])
    start_robbery_alerts(spark, source, f"{work}/ckpt", f"{work}/events").awaitTermination()
    got = [(r["Location"], str(r["day"]), r["robbery_count"]) for r in alert_log(spark, f"{work}/events").collect()]
    assert got == [("(1, 1)", "2018-03-04", 3)]


def test_streams_read_a_table_stored_as_a_folder(spark, small):
    source = tempfile.mkdtemp(prefix="folder-table-")
    spark.read.parquet(f"{small}/incident_reports.parquet").repartition(3).write.parquet(f"{source}/incident_reports.parquet")
    for report in (stream_incidents_by_hour, stream_robbery_alerts):
        assert sorted(report(spark, source).collect(), key=str) == sorted(report(spark, small).collect(), key=str)
