"""Reports without a fixed SQL result: sketches, models, forecast, de-duplication."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest
from conftest import table_folder
from pyspark.sql import functions as F

from blotter.functions.clock import strict_stamp_seconds
from blotter.plans import cleaning, inputs, places, primitives, quality, trends


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, scale):
    folder = table_folder(scale)
    raw = inputs.raw(spark, folder)
    exact = {r[0]: r[1] for r in raw.groupBy("District").agg(F.countDistinct("Location")).collect()}
    approx = {r[0]: r[1] for r in places.approx_distinct_locations_by_district(spark, folder).collect()}
    assert set(approx) == set(exact)
    for district, n in exact.items():
        if n == 0:
            assert approx[district] == 0
        else:
            assert abs(approx[district] - n) <= 0.15 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_within_bound(spark, scale):
    folder = table_folder(scale)
    located = inputs.raw(spark, folder).where(F.col("Location").isNotNull())
    n = located.count()
    exact = {r[0]: r[1] for r in located.groupBy("Location").count().collect()}
    got = {r[0]: r[1] for r in places.approx_heavy_hitter_locations(spark, folder).collect()}
    for loc, c in exact.items():
        if c >= 0.01 * n:
            assert loc in got
    for loc, c in got.items():
        assert exact[loc] >= 0.005 * n
        assert abs(c - exact[loc]) <= 0.001 * n


def test_forecast_equals_weekday_mean(spark):
    folder = table_folder("sf0.01")
    forecast = trends.daily_volume_forecast(spark, folder, horizon=7, weeks=8).fillna({"District": -1}).toPandas()
    daily = trends.daily_counts_7day_average(spark, folder).fillna({"District": -1}).toPandas()
    counts = defaultdict(int)
    for r in daily.itertuples():
        counts[(r.District, pd.Timestamp(r.day))] = r.crime_count
    last = pd.Timestamp(daily["day"].max())
    districts = set(daily["District"].tolist())
    assert len(forecast) == 7 * len(districts)
    for r in forecast.itertuples():
        target = pd.Timestamp(r.day)
        assert 1 <= (target - last).days <= 7
        expected = sum(counts[(r.District, target - pd.Timedelta(days=7 * k))] for k in range(1, 9)) / 8
        assert r.forecast_count == pytest.approx(expected)


def test_forecast_beats_overall_mean_on_held_out_week(spark):
    folder = table_folder("sf0.1")
    raw = inputs.raw(spark, folder)
    daily = trends.daily_counts(trends.with_day(cleaning.clean_incidents(raw)), ["District"])
    last = daily.agg(F.max("day")).collect()[0][0]
    history = daily.where(F.col("day") <= F.date_sub(F.lit(last), 7))
    actual = daily.where(F.col("day") > F.date_sub(F.lit(last), 7)).toPandas()
    predicted = trends.seasonal_forecast(history, ["District"], horizon=7, weeks=8).toPandas()
    merged = predicted.merge(actual, on=["District", "day"], how="left").fillna({"crime_count": 0})
    mean = history.groupBy("District").agg(F.avg("crime_count").alias("mean")).toPandas()
    merged = merged.merge(mean, on="District")
    seasonal_error = (merged["forecast_count"] - merged["crime_count"]).abs().mean()
    mean_error = (merged["mean"] - merged["crime_count"]).abs().mean()
    assert seasonal_error <= mean_error * 1.1


@pytest.mark.parametrize("scale", ["odd"])
def test_dedupe_keeps_one_latest_version(spark, scale):
    folder = table_folder(scale)
    raw = inputs.raw(spark, folder)
    latest = quality.dedupe_incidents(spark, folder)
    assert latest.count() == raw.select("ID").distinct().count()
    assert latest.columns == raw.columns
    stamps = raw.groupBy("ID").agg(F.max(strict_stamp_seconds(F.col("Updated On"))).alias("best"))
    chosen = latest.select("ID", strict_stamp_seconds(F.col("Updated On")).alias("mine")).join(stamps, "ID")
    assert chosen.where(~F.col("mine").eqNullSafe(F.col("best"))).count() == 0
    assert latest.exceptAll(raw).count() == 0


def test_column_name_report(spark):
    folder = table_folder("sf0.001")
    rows = cleaning.sanitize_column_names_report(spark, folder).collect()
    assert len(rows) == 22
    mapping = {r["original_name"]: r["new_name"] for r in rows}
    assert mapping["Case Number"] == "Case_Number" and mapping["ID"] == "ID"
    assert [r["position"] for r in rows] == list(range(1, 23))


def test_limit_rows_counts(spark):
    assert primitives.limit_rows(spark, table_folder("sf0.001")).count() == 20
