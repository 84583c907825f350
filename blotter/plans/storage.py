"""A partitioned columnar store of cleaned incidents for later analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import count_by
from blotter.plans import inputs
from blotter.plans.cleaning import CLEANED_INCIDENTS_SQL
from blotter.schema import CLEANED_SCHEMA
from blotter.sources.tables import write_partitioned
from blotter.workspace import fresh_dir

STORE_PARTITIONS = ["Year", "District"]


def store_cleaned(cleaned: DataFrame, path: str) -> None:
    """Write cleaned rows as Parquet partitioned by Year and District.

    NULL values form their own partition (``__HIVE_DEFAULT_PARTITION__``).  A
    rerun replaces exactly the partitions it writes, and a stopped run leaves
    no half-written partition (dynamic partition overwrite stages files and
    moves them at job commit).
    """
    write_partitioned(cleaned, path, STORE_PARTITIONS)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store back with the cleaned column types and order."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(path).select(*CLEANED_SCHEMA.fieldNames())


PARTITIONED_INCIDENT_STORE_SQL = f"""
SELECT "Year", "District", count(*) AS row_count
FROM ({CLEANED_INCIDENTS_SQL}) cleaned GROUP BY 1, 2
"""


def partitioned_incident_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store cleaned incidents partitioned by Year and District; rows per partition.

    The counts are read back from the written store: grouping by partition
    columns only needs the partition values, not the data columns.
    """
    path = fresh_dir(spark, "incident_store")
    store_cleaned(inputs.cleaned(spark, folder), path)
    stored = spark.read.schema(CLEANED_SCHEMA).parquet(path)
    return count_by(stored, [F.col(c) for c in STORE_PARTITIONS], "row_count")
