"""Inputs shared by the reports: raw, cleaned and de-duplicated incidents.

Every report takes the folder holding the tables (``incident_reports.parquet``
and its lookup tables) and derives what it needs lazily, so Catalyst sees
the whole plan from the Parquet scan to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import clean_incidents, rename_spaces
from blotter.operators.dedupe import latest_versions
from blotter.plans.jobs import run_cleaning_job
from blotter.sources.incidents import incident_reports, table_path
from blotter.workspace import fresh_dir


def raw(spark: SparkSession, folder: str) -> DataFrame:
    """All incident_reports rows under export headers, repeats included."""
    return incident_reports(spark, folder)


def raw_underscored(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with spaces in column names replaced by ``_``."""
    return rename_spaces(raw(spark, folder))


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per incident, its latest exported version, under export headers."""
    return latest_versions(raw(spark, folder))


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table (18 typed columns), computed lazily from the raw rows."""
    return clean_incidents(raw(spark, folder))


def cleaned_csv_folder(spark: SparkSession, folder: str) -> str:
    """Run the cleaning job over ``folder``'s incidents; the new folder of its CSV output."""
    out = fresh_dir(spark, "cleaned_incidents")
    run_cleaning_job(spark, table_path(folder, "incident_reports"), out)
    return out
