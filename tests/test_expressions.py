"""Edge cases of the column expressions and cleaning steps on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.functions.clock import hour_24, strict_date, strict_stamp_seconds
from blotter.functions.text import nan_text, sanitize, token
from blotter.operators.aggregates import column_modes, rank_within, rate_by, true_flag
from blotter.operators.cleaning import clean_incidents, impute_mode, sanitize_column_names


def test_hour_24_rule(spark):
    # made-up clock texts and markers
    rows = [("12:00:00", None), ("01:00:00", "am"), ("13:00:00", "PM"), ("xx:00:00", "AM"),
            ("12:30:00", "AM"), ("12:30:00", "PM"), ("07:15:00", "AM"), (None, "AM")]
    df = spark.createDataFrame(rows, "t string, m string")
    got = [r[0] for r in df.select(hour_24("t", "m")).collect()]
    assert got == [12, 13, 25, None, 0, 12, 7, None]


def test_token_past_end_and_double_space(spark):
    df = spark.createDataFrame([("a",), ("a  b",), (None,)], "s string")
    assert [r[0] for r in df.select(token(F.col("s"), " ", 1)).collect()] == [None, "", None]


def test_nan_text(spark):
    df = spark.createDataFrame([("NaN",), ("nan",), (" NAN ",), ("STREET",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(nan_text(F.col("s"))).collect()] == [True, True, True, False, False, False]


def test_sanitize_keeps_case_and_null(spark):
    df = spark.createDataFrame([("CAFÉ",), ("LOT/GARAGE",), ("a_b9",), (None,)], "s string")
    assert [r[0] for r in df.select(sanitize("s")).collect()] == ["CAF_", "LOT_GARAGE", "a_b9", None]


def test_strict_dates(spark):
    df = spark.createDataFrame(
        [("02/29/2020",), ("02/30/2020",), ("2/3/2020",), ("2020-02-03",), ("12/31/2019",)], "s string"
    )
    got = [r[0] for r in df.select(strict_date("s").cast("string")).collect()]
    assert got == ["2020-02-29", None, None, None, "2019-12-31"]


def test_strict_stamp_seconds(spark):
    df = spark.createDataFrame(
        [("01/01/1970 12:00:00 AM",), ("01/01/1970 12:00:01 PM",), ("01/02/1970 01:00:00 AM",),
         ("01/01/1970 13:00:00 PM",), ("01/01/1970 01:00:00 pm",), ("01/01/1970  01:00:00 PM",)],
        "s string",
    )
    got = [r[0] for r in df.select(strict_stamp_seconds("s")).collect()]
    assert got == [0, 12 * 3600 + 1, 86400 + 3600, None, None, None]


def test_mode_ignores_missing_and_breaks_ties_low(spark):
    df = spark.createDataFrame([("b", 10), ("a", 9), (None, 10), (None, 9), ("NaN", None)], "s string, n int")
    row = column_modes(df, ["s", "n"]).collect()[0]
    assert (row["s"]["value"], row["s"]["count"], row["s"]["missing"]) == ("a", 1, 3)
    # integers compare as integers: 9 < 10 although "10" < "9" as text
    assert (row["n"]["value"], row["n"]["count"], row["n"]["missing"]) == (9, 2, 1)
    counted = column_modes(df, ["s"], count_missing=True).collect()[0]
    assert counted["s"]["value"] is None and counted["s"]["count"] == 3


def test_impute_mode_fill_kinds(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("NaN",)], "s string")
    assert [r[0] for r in impute_mode(df, ["s"]).collect()] == ["a", "a", "a", "a"]
    assert [r[0] for r in impute_mode(df, ["s"], fill="nan").collect()] == ["a", "a", None, "a"]
    assert [r[0] for r in impute_mode(df, ["s"], fill="null").collect()] == ["a", "a", "a", "NaN"]


def test_impute_mode_without_values_leaves_column(spark):
    df = spark.createDataFrame([(None,), ("NaN",)], "s string")
    assert [r[0] for r in impute_mode(df, ["s"]).collect()] == [None, "NaN"]
    empty = spark.createDataFrame([], "s string")
    assert impute_mode(empty, ["s"]).count() == 0


RAW_DDL = (
    "`ID` bigint, `Case Number` string, `Date` string, `Block` string, `IUCR` string, "
    "`Primary Type` string, `Description` string, `Location Description` string, `Arrest` boolean, "
    "`Domestic` boolean, `Beat` int, `District` int, `Ward` int, `Community Area` int, `FBI Code` string, "
    "`X Coordinate` int, `Y Coordinate` int, `Year` int, `Updated On` string, `Latitude` double, "
    "`Longitude` double, `Location` string"
)


def _raw_row(i, area, location, place="STREET"):
    # made-up incident row
    return (i, f"C{i}", "01/01/2024 01:00:00 AM", "B", "031A", "ROBBERY", "D", place, True, False,
            101, 1, 1, area, "08B", 1, 2, 2024, "02/01/2024", 41.1, -87.1, location)


def test_clean_takes_modes_before_dropping_rows(spark):
    rows = [_raw_row(1, 2, None), _raw_row(2, 2, None), _raw_row(3, 1, "L"), _raw_row(4, None, "L")]
    cleaned = clean_incidents(spark.createDataFrame(rows, RAW_DDL))
    assert sorted(r["Community_Area"] for r in cleaned.collect()) == ["1", "2"]
    assert cleaned.columns[-2:] == ["Time", "AM_PM"] and len(cleaned.columns) == 18


def test_rate_on_text_flags(spark):
    df = spark.createDataFrame([("1", "true"), ("1", "TRUE"), ("1", "false"), ("1", None)], "a string, f string")
    row = rate_by(df, ["a"], true_flag("f")).collect()[0]
    assert (row["total_crimes"], row["total_arrests"], row["arrest_rate"]) == (4, 1, 25.0)


def test_safe_names_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`1st col` int, `b` int")
    assert sanitize_column_names(df).columns == ["_st_col", "b"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        sanitize_column_names(clash)


def test_rank_keeps_ties(spark):
    df = spark.createDataFrame([(1, "A", 5), (1, "B", 5), (1, "C", 1), (None, "A", 2)], "d int, t string, n long")
    got = sorted((r["d"] or 0, r["t"], r["rank"]) for r in rank_within(df, ["d"], "n", 1).collect())
    assert got == [(0, "A", 1), (1, "A", 1), (1, "B", 1)]


def test_cluster_settings_scale_with_input():
    from blotter.settings import cluster_settings

    small = cluster_settings(10 * 1024 * 1024, total_cores=8)
    big = cluster_settings(100 * 1024**4, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024 * 1024)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_settings_sets_runtime_keys_only(spark):
    from blotter.settings import apply_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_settings(spark, {"spark.sql.shuffle.partitions": "13", "spark.executor.memory": "1g"})
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "13"
        assert spark.conf.get("spark.executor.memory", None) != "1g"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
