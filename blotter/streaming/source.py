"""The incident file stream: new export files in a folder, read as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.schema import EXPORT_HEADERS, RAW_SCHEMA
from blotter.sources.incidents import with_export_headers

# Stored (Parquet) schema of an incident file: lower-case names, export types.
STORED_SCHEMA = T.StructType(
    [T.StructField(name, RAW_SCHEMA[header].dataType) for name, header in EXPORT_HEADERS.items()]
)


def incident_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "incident_reports*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming rows of the Parquet files, or folders of them, in ``folder`` whose names match ``pattern``.

    Files are picked up as they appear; each file is read exactly once per
    checkpoint.  Rows come under their export headers.
    """
    reader = spark.readStream.schema(STORED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_export_headers(reader.parquet(f"{folder.rstrip('/')}/{pattern}"))
