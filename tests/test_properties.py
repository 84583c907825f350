"""Laws the reports obey on every input: totals, ranges, idempotence, invariance."""

from __future__ import annotations

import pytest
from conftest import table_folder
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.clock import hour_24, marker_part, time_part
from blotter.functions.text import sanitize
from blotter.operators.cleaning import clean_incidents
from blotter.plans import areas, districts, hours, inputs, places, trends


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_sum_to_their_input(spark, scale):
    folder = table_folder(scale)
    raw_rows = inputs.raw(spark, folder).count()
    cleaned_rows = inputs.cleaned(spark, folder).count()
    assert districts.type_by_district(spark, folder).agg(F.sum("crime_count")).first()[0] == raw_rows
    assert hours.incidents_by_hour(spark, folder).agg(F.sum("crime_count")).first()[0] == cleaned_rows
    assert areas.area_arrest_rates(spark, folder).agg(F.sum("total_crimes")).first()[0] == cleaned_rows
    by_type = hours.hourly_counts_by_type(spark, folder).groupBy("hour_exact").agg(F.sum("crime_count").alias("n"))
    by_hour = hours.incidents_by_hour(spark, folder).withColumnRenamed("crime_count", "n")
    assert by_type.exceptAll(by_hour).count() == 0 and by_hour.exceptAll(by_type).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rates_and_shares_in_range(spark, scale):
    folder = table_folder(scale)
    for df, col in [
        (areas.area_arrest_rates(spark, folder), "arrest_rate"),
        (districts.arrest_rate_by_district(spark, folder), "arrest_rate"),
        (districts.domestic_share_by_district(spark, folder), "domestic_rate"),
        (districts.district_type_share(spark, folder), "share_pct"),
    ]:
        low, high = df.agg(F.min(col), F.max(col)).first()
        assert 0.0 <= low <= high <= 100.0
    sums = districts.district_type_share(spark, folder).groupBy("District").agg(F.sum("share_pct").alias("s"))
    assert sums.where(F.abs(F.col("s") - 100.0) > 1e-9).count() == 0


def test_trailing_average_is_bounded_by_window_sum(spark):
    folder = table_folder("sf0.01")
    daily = trends.daily_counts_7day_average(spark, folder)
    assert daily.where(F.col("avg_7d") * 7 < F.col("crime_count")).count() == 0


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_sanitizing_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = df.select(sanitize("s").alias("s"))
    twice = once.select(sanitize("s").alias("s"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]
    assert all(len(a) == len(b) for a, b in zip(texts, [r[0] for r in once.collect()]))


def test_hour_matches_timestamp_parse_for_wellformed_stamps(spark):
    raw = inputs.raw(spark, table_folder("sf0.01"))
    wellformed = raw.where(F.col("Date").rlike(r"^\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):\d{2}:\d{2} (AM|PM)$"))
    parsed = F.hour(F.to_timestamp(F.col("Date"), "MM/dd/yyyy hh:mm:ss a"))
    derived = hour_24(time_part(F.col("Date")), marker_part(F.col("Date")))
    assert wellformed.count() > 0
    assert wellformed.where(~parsed.eqNullSafe(derived)).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_results_survive_repartitioning(spark, parts):
    folder = table_folder("odd")
    raw = inputs.raw(spark, folder)
    shuffled = raw.repartition(parts, F.rand(seed=3))
    a = clean_incidents(raw).groupBy("Community_Area", "Location_Description").count()
    b = clean_incidents(shuffled).groupBy("Community_Area", "Location_Description").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    top = places.top_hotspots_per_type(spark, folder)
    assert top.where(F.col("rank") > 10).count() == 0
