"""Data-quality checks on raw incident rows.

Each check is one scan: profiles aggregate every column in a single
``agg``; validation computes all reasons per row in one projection and writes
passing and failing rows in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.clock import strict_stamp_seconds
from blotter.functions.text import nan_text
from blotter.operators.aggregates import count_by


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: all rows, NULLs, NaN values (or NaN text) and empty texts.

    One aggregate over the whole table computes every count, then ``inline``
    turns the single result row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        dtype = field.dataType
        aggs.append(F.count_if(c.isNull()).alias(f"null{i}"))
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan{i}"))
        elif isinstance(dtype, T.StringType):
            aggs.append(F.count_if(nan_text(c)).alias(f"nan{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan{i}"))
        if isinstance(dtype, T.StringType):
            aggs.append(F.count_if(c == F.lit("")).alias(f"empty{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"empty{i}"))
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col("rows").alias("row_count"),
            F.col(f"null{i}").cast("long").alias("null_count"),
            F.col(f"nan{i}").cast("long").alias("nan_count"),
            F.col(f"empty{i}").cast("long").alias("empty_count"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return totals.select(F.inline(F.array(*rows)))


def shared_keys(df: DataFrame, key: str, member: str, count_name: str, list_name: str) -> DataFrame:
    """Values of ``key`` used by at least two distinct ``member`` values, with those members.

    The keys with two different members are found first, by their least and
    greatest one; only these gather their members.
    """
    pairs = df.where(F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").alias("k"), F.col(f"`{member}`").alias("m")
    )
    shared = pairs.groupBy("k").agg(F.min("m").alias("low"), F.max("m").alias("high")).where("low < high")
    per_key = pairs.join(shared, "k", "left_semi").distinct().groupBy("k").agg(
        F.count(F.col("m")).alias(count_name), F.sort_array(F.collect_list(F.col("m"))).alias(list_name)
    )
    return per_key.where(F.col(count_name) >= 2)


def beat_district(beat: Column) -> Column:
    """The district a beat belongs to: its number divided by 100, rounded down."""
    return F.floor(beat / F.lit(100)).cast("int")


# Reason codes of the validation rules, in ascending order.
REASON_CODES = ["bad_area", "bad_date", "bad_type", "no_location", "year_mismatch"]


def validation_reasons(raw: DataFrame) -> Column:
    """Array of the rule codes a raw row fails, distinct and ascending; empty when it passes.

    * ``bad_date``: Date is not ``MM/dd/yyyy hh:mm:ss AM|PM`` naming a real day;
    * ``bad_type``: Primary Type is NULL, empty or not trimmed upper case;
    * ``no_location``: Location is NULL or the text ``NaN``;
    * ``bad_area``: Community Area is NULL or outside 1 to 77;
    * ``year_mismatch``: Date is valid and Year is set but names another year.
    """
    stamp = strict_stamp_seconds(F.col("Date"))
    ptype = F.col("Primary Type")
    area = F.col("Community Area")
    year = F.col("Year")
    date_year = F.substring(F.col("Date"), 7, 4).try_cast("int")
    tests = {
        "bad_area": area.isNull() | (area < 1) | (area > 77),
        "bad_date": stamp.isNull(),
        "bad_type": ptype.isNull() | (ptype == "") | (ptype != F.upper(F.trim(ptype))),
        "no_location": F.col("Location").isNull() | (F.col("Location") == "NaN"),
        "year_mismatch": stamp.isNotNull() & year.isNotNull() & (year != date_year),
    }
    return F.array_compact(F.array(*[F.when(tests[code], F.lit(code)) for code in REASON_CODES]))


def count_reasons(quarantined: DataFrame, reasons: str = "reasons") -> DataFrame:
    """Failing rows per reason code."""
    return count_by(quarantined.select(F.explode(F.col(reasons)).alias("reason")), ["reason"], "rows")
