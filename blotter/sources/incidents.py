"""Readers for the incident export and its two lookup tables.

The export arrives either as Parquet with lower-case stored names or as the
city's CSV with its original headers.  Both readers return the same 22 columns
under the export headers, with the types of a typed read, so every later step
addresses ``Primary Type`` no matter where the rows came from.  The Parquet
reader only renames (a ``Project`` over the scan), so Catalyst still prunes
columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import COMMUNITY_AREAS_SCHEMA, EXPORT_HEADERS, IUCR_CODES_SCHEMA, RAW_SCHEMA
from blotter.sources.csv import csv_reader


def table_path(folder: str, table: str) -> str:
    """Path of ``<table>.parquet`` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def with_export_headers(stored: DataFrame) -> DataFrame:
    """Rename the stored lower-case columns to export headers, in export order."""
    return stored.select([F.col(name).alias(header) for name, header in EXPORT_HEADERS.items()])


def read_incidents(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read incident tables stored as Parquet, under their export headers."""
    return with_export_headers(spark.read.parquet(*([path] if isinstance(path, str) else path)))


def read_incident_csv(spark: SparkSession, path: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Read CSV exports (header row) with the typed export schema.

    ``path`` is a file, a folder of parts, or a list of either; files may be
    compressed.  Every value comes back as exported: an empty field is NULL, a
    quoted ``""`` the empty text, and a quote within a value is doubled.  An
    explicit schema saves the extra pass that type inference would cost.

    Values may hold line breaks, so one task reads each file from its start.
    Clear ``multi_line`` for an export without any, and large plain files split.
    """
    return csv_reader(spark, exact=True).option("multiLine", multi_line).option("escape", '"').schema(RAW_SCHEMA).csv(path)


def read_community_areas(spark: SparkSession, path: str) -> DataFrame:
    """The 77 community areas with names, covering district and population."""
    return spark.read.schema(COMMUNITY_AREAS_SCHEMA).parquet(path)


def read_iucr_codes(spark: SparkSession, path: str) -> DataFrame:
    """The offence-code table (IUCR code, category, index flag)."""
    return spark.read.schema(IUCR_CODES_SCHEMA).parquet(path)


def incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """``incident_reports`` of a folder of tables, under export headers."""
    return read_incidents(spark, table_path(folder, "incident_reports"))


def incident_updates(spark: SparkSession, folder: str) -> DataFrame:
    """``incident_updates`` (the change feed) of a folder of tables, under export headers."""
    return read_incidents(spark, table_path(folder, "incident_updates"))


def incident_entries(spark: SparkSession, folder: str) -> DataFrame:
    """``incident_entries``, the record system's log: when a version of an incident was typed in."""
    return spark.read.parquet(table_path(folder, "incident_entries"))


def community_areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_community_areas(spark, table_path(folder, "community_areas"))


def iucr_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_iucr_codes(spark, table_path(folder, "iucr_codes"))
