"""The five batch jobs: cleaning, peak hour, area rates, hotspots, district types.

Each job reads its input from a path and publishes a CSV folder with a header
row, replacing earlier output.  The cleaning job reads the raw export; the
hour, area and hotspot jobs read the cleaning job's CSV folder back with every
column as text (so they run unchanged on any earlier cleaned export); the
district job reads the raw export itself.

Compared with a job that re-infers types and recomputes its result for every
display, each job here scans its input once for the result (plus one pass of
the mode aggregate in cleaning), writes it once, and returns the written rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.clock import hour_24
from blotter.operators.aggregates import count_by, rate_by, true_flag
from blotter.operators.cleaning import clean_incidents, rename_spaces
from blotter.operators.places import hotspot_counts
from blotter.schema import CLEANED_SCHEMA
from blotter.sources.csv import read_csv, write_csv
from blotter.sources.incidents import read_incident_csv, read_incidents

HOUR_COUNTS_SCHEMA = T.StructType(
    [T.StructField("hour_exact", T.IntegerType()), T.StructField("crime_count", T.LongType())]
)
AREA_RATES_SCHEMA = T.StructType(
    [
        T.StructField("Community_Area", T.StringType()),
        T.StructField("total_crimes", T.LongType()),
        T.StructField("total_arrests", T.LongType()),
        T.StructField("arrest_rate", T.DoubleType()),
    ]
)
HOTSPOTS_SCHEMA = T.StructType(
    [
        T.StructField("Primary_Type", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Location_Description", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
TYPE_BY_DISTRICT_SCHEMA = T.StructType(
    [
        T.StructField("District", T.IntegerType()),
        T.StructField("Primary_Type", T.StringType()),
        T.StructField("crime_count", T.LongType()),
    ]
)


def hour_order() -> list:
    """Busiest hour first, then hour ascending with NULL first."""
    return [F.col("crime_count").desc(), F.col("hour_exact").asc_nulls_first()]


def hotspot_order() -> list:
    """Largest count first, then category, location and description ascending, NULL first."""
    return [
        F.col("count").desc(),
        F.col("Primary_Type").asc_nulls_first(),
        F.col("Location").asc_nulls_first(),
        F.col("Location_Description").asc_nulls_first(),
    ]


def read_raw(spark: SparkSession, path: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Raw incidents from Parquet (stored names) or CSV exports (headers).

    ``path`` is a file, a folder of parts, or a list of either; CSV files may be
    compressed.  Paths that end in ``.parquet`` are Parquet, all others CSV.
    Clear ``multi_line`` for a large CSV export without line breaks in values.
    """
    paths = [path] if isinstance(path, str) else list(path)
    stored = [p for p in paths if p.rstrip("/").endswith(".parquet")]
    exported = [p for p in paths if p not in stored]
    parts = [read_incidents(spark, stored)] if stored else []
    parts += [read_incident_csv(spark, exported, multi_line)] if exported else []
    return reduce(DataFrame.unionByName, parts)


def read_cleaned_text(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job's output with every column as text."""
    return read_csv(spark, folder, exact=True)


def read_cleaned_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job's output with the cleaned column types."""
    return read_csv(spark, folder, schema=CLEANED_SCHEMA, exact=True)


def run_cleaning_job(spark: SparkSession, raw_path: str | Sequence[str], out_dir: str, multi_line: bool = True) -> DataFrame:
    """Clean the raw export and publish it as a lossless CSV folder."""
    write_csv(clean_incidents(read_raw(spark, raw_path, multi_line)), out_dir, exact=True)
    return read_cleaned_typed(spark, out_dir)


def hour_counts(cleaned: DataFrame) -> DataFrame:
    """Rows per hour of day (``hour_exact``), busiest first, NULL hour a group."""
    with_hour = cleaned.select(hour_24(F.col("Time"), F.col("AM_PM")).alias("hour_exact"))
    return count_by(with_hour, ["hour_exact"], "crime_count").orderBy(*hour_order())


def run_hour_job(spark: SparkSession, cleaned_dir: str, out_dir: str) -> DataFrame:
    """Peak-hour job: counts per hour of day, busiest first."""
    write_csv(hour_counts(read_cleaned_text(spark, cleaned_dir)), out_dir, exact=True)
    return read_csv(spark, out_dir, schema=HOUR_COUNTS_SCHEMA, exact=True).orderBy(*hour_order())


def area_rates(cleaned: DataFrame) -> DataFrame:
    """Incidents, arrests and arrest percentage per community area."""
    return rate_by(cleaned, ["Community_Area"], true_flag("Arrest"))


def run_area_job(spark: SparkSession, cleaned_dir: str, out_dir: str) -> DataFrame:
    """Area job: incidents, arrests and arrest percentage per community area."""
    write_csv(area_rates(read_cleaned_text(spark, cleaned_dir)), out_dir, exact=True)
    return read_csv(spark, out_dir, schema=AREA_RATES_SCHEMA, exact=True)


def run_hotspot_job(spark: SparkSession, cleaned_dir: str, out_dir: str) -> DataFrame:
    """Hotspot job: kidnapping and robbery counts per place, largest first."""
    result = hotspot_counts(read_cleaned_text(spark, cleaned_dir)).orderBy(*hotspot_order())
    write_csv(result, out_dir, exact=True)
    return read_csv(spark, out_dir, schema=HOTSPOTS_SCHEMA, exact=True).orderBy(*hotspot_order())


def type_by_district_order() -> list:
    """District ascending (NULL first), then count ascending, then category."""
    return [
        F.col("District").asc_nulls_first(),
        F.col("crime_count").asc(),
        F.col("Primary_Type").asc_nulls_first(),
    ]


def type_counts_by_district(raw_underscored: DataFrame) -> DataFrame:
    """Rows per (District, Primary_Type) over all raw rows."""
    return count_by(raw_underscored, ["District", "Primary_Type"], "crime_count")


def run_district_job(spark: SparkSession, raw_path: str | Sequence[str], out_dir: str, multi_line: bool = True) -> DataFrame:
    """District job: every raw incident counted per district and offence category."""
    counts = type_counts_by_district(rename_spaces(read_raw(spark, raw_path, multi_line)))
    write_csv(counts.orderBy(*type_by_district_order()), out_dir, exact=True)
    return read_csv(spark, out_dir, schema=TYPE_BY_DISTRICT_SCHEMA, exact=True).orderBy(
        *type_by_district_order()
    )
