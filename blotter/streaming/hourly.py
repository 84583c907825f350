"""Keep an hour-of-day incident count up to date as incident files arrive.

A streaming aggregation counts rows per hour of day.  Its state (one counter
per distinct hour) lives in the checkpoint, together with the list of files
already read, so a restart neither loses nor double-counts rows.  After every
micro-batch the complete count table is written as a new version
``<result>/batch=<id>``; rewriting a version on replay is idempotent, and
readers take the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.clock import hour_24, marker_part, time_part
from blotter.operators.aggregates import count_by
from blotter.plans.cleaning import HOUR_24_SQL
from blotter.streaming.source import incident_stream
from blotter.workspace import fresh_dir


def hour_counts_stream(rows: DataFrame) -> DataFrame:
    """Streaming counts per hour of day of raw rows (hour taken from the Date text)."""
    date = F.col("Date")
    hours = rows.select(hour_24(time_part(date), marker_part(date)).alias("hour_exact"))
    return count_by(hours, ["hour_exact"], "crime_count")


def start_hour_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    result: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    pattern: str = "incident_reports*.parquet",
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every present file is read."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result}/batch={batch_id}")

    counts = hour_counts_stream(incident_stream(spark, source, pattern, max_files_per_trigger))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_hour_counts(spark: SparkSession, result: str) -> DataFrame:
    """The newest complete count table written by the stream."""
    versions = spark.read.parquet(result)
    newest = versions.agg(F.max("batch")).scalar()
    return versions.where(F.col("batch") == newest).select("hour_exact", "crime_count")


STREAM_INCIDENTS_BY_HOUR_SQL = f"""
SELECT hour_exact, count(*) AS crime_count FROM ({HOUR_24_SQL}) h GROUP BY 1
"""


def stream_incidents_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hour-count stream over the incident files of ``folder`` and return its result."""
    work = fresh_dir(spark, "stream_incidents_by_hour")
    query = start_hour_counts(spark, folder, f"{work}/checkpoint", f"{work}/result")
    query.awaitTermination()
    return latest_hour_counts(spark, f"{work}/result")
