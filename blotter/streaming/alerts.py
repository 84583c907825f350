"""Raise an alert when one exact location sees three or more robberies on one day.

A streaming aggregation counts robbery rows per (Location, day).  After every
micro-batch the pairs whose count changed and reached the threshold are
written to ``<events>/batch=<id>``: as an ``alert`` the first time, as a
``count`` from then on.  Counts and the list of files read live in the
checkpoint, so a restart resumes where the last committed batch ended.
Replaying a batch rewrites the same folder and looks only at the batches
before it, so no alert is raised twice.

Late rows of any age count, so the state holds one counter for every
(location, day) that has seen a robbery; on a large feed use a state store
backed by RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.clock import date_part, strict_date
from blotter.operators.aggregates import count_by
from blotter.streaming.source import incident_stream
from blotter.workspace import fresh_dir

ALERT_THRESHOLD = 3


def robbery_rows(rows: DataFrame) -> DataFrame:
    """Robberies with an exact location (not 'NaN') and a well-formed MM/dd/yyyy day."""
    day = strict_date(date_part(F.col("Date")))
    located = (F.col("Primary Type") == "ROBBERY") & F.col("Location").isNotNull() & (F.col("Location") != "NaN")
    return rows.where(located).select("Location", day.alias("day")).where(F.col("day").isNotNull())


def start_robbery_alerts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    events: str,
    threshold: int = ALERT_THRESHOLD,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    pattern: str = "incident_reports*.parquet",
) -> StreamingQuery:
    """Start the alert stream over the incident files arriving in ``source``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        reached = batch.where(F.col("robbery_count") >= threshold)
        known = F.lit(False)
        if batch_id > 0:
            earlier = batch.sparkSession.read.parquet(events).where(F.col("batch") < batch_id)
            raised = earlier.select("Location", "day", F.lit(True).alias("known")).distinct()
            reached, known = reached.join(raised, ["Location", "day"], "left"), F.col("known").isNotNull()
        kind = F.when(known, "count").otherwise("alert")
        rows = reached.select("Location", "day", "robbery_count", kind.alias("kind"))
        rows.write.mode("overwrite").parquet(f"{events}/batch={batch_id}")

    robberies = robbery_rows(incident_stream(spark, source, pattern, max_files_per_trigger))
    counts = count_by(robberies, ["Location", "day"], "robbery_count")
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def alert_log(spark: SparkSession, events: str) -> DataFrame:
    """Every alert raised, once each: location, day, count when raised and batch."""
    return spark.read.parquet(events).where(F.col("kind") == "alert").drop("kind")


def current_alerts(spark: SparkSession, events: str) -> DataFrame:
    """One row per alerted (Location, day) with its latest robbery count."""
    return (
        spark.read.parquet(events)
        .groupBy("Location", "day")
        .agg(F.max("robbery_count").alias("robbery_count"))
    )


STREAM_ROBBERY_ALERTS_SQL = """
SELECT location AS "Location", CAST(try_strptime(string_split(occurred_on, ' ')[1], '%m/%d/%Y') AS DATE) AS day,
       count(*) AS robbery_count
FROM incident_reports
WHERE primary_type = 'ROBBERY' AND location IS NOT NULL AND location <> 'NaN'
  AND regexp_full_match(string_split(occurred_on, ' ')[1], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND try_strptime(string_split(occurred_on, ' ')[1], '%m/%d/%Y') IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def stream_robbery_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert stream over the incident files of ``folder``; current alerts."""
    work = fresh_dir(spark, "stream_robbery_alerts")
    query = start_robbery_alerts(spark, folder, f"{work}/checkpoint", f"{work}/events")
    query.awaitTermination()
    return current_alerts(spark, f"{work}/events")
