"""Keep incidents and arrests per district right while changed versions of incidents arrive.

Two stores lie side by side, each with a part per micro-batch:

* ``versions`` holds the version of every incident that counts.  A batch appends
  the versions it brings to count and what their incidents counted for before.
  Incidents are kept in blocks of neighbouring IDs, and a batch reads only the
  blocks it has news about, which for a feed of recent changes are few.
* ``totals`` holds one row per district.  A batch takes off what the replaced
  versions had counted and adds what the new ones do.

A batch reads only the parts before its own and replaces its own, so one that is
repeated after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.aggregates import count_flagged
from blotter.operators.dedupe import latest_versions
from blotter.plans import inputs
from blotter.plans.quality import CURRENT_INCIDENTS_SQL
from blotter.streaming.source import incident_stream
from blotter.workspace import fresh_dir

#: Incident IDs per block.
BLOCK = 1_000_000
#: Part that holds the state before the first batch.
_START = -1
_COUNTS = ("total_crimes", "total_arrests")


def _store_versions(versions: DataFrame, folder: str, part: int) -> DataFrame:
    """Write the part of a batch and read it back."""
    path = f"{folder}/versions/batch={part}"
    blocks = versions.withColumn("id_block", F.floor(F.col("ID") / BLOCK))
    blocks.write.mode("overwrite").partitionBy("id_block").parquet(path)
    return versions.sparkSession.read.schema(versions.schema).parquet(path)


def _count(rows: DataFrame, district: Column, arrest: Column) -> DataFrame:
    return count_flagged(rows, [district.alias("District")], arrest, *_COUNTS)


def prepare_totals(incidents: DataFrame, folder: str) -> None:
    """Store the state at the start: the latest version of all ``incidents``, and the totals per district."""
    before = F.lit(None).cast("struct<district: int, arrest: boolean>").alias("before")
    stored = _store_versions(latest_versions(incidents).select("*", before), folder, _START)
    _count(stored, F.col("District"), F.col("Arrest")).write.mode("overwrite").parquet(f"{folder}/totals/batch={_START}")


def apply_changes(changes: DataFrame, batch_id: int, folder: str) -> None:
    """Bring the stores in ``folder`` up to date with a batch of changed incidents; their ``ID`` is never NULL."""
    spark, columns = changes.sparkSession, changes.columns
    arrived = latest_versions(changes)
    # One number per million IDs.
    blocks = [row[0] for row in changes.select(F.floor(F.col("ID") / BLOCK)).distinct().collect()]
    earlier = spark.read.parquet(f"{folder}/versions").where((F.col("batch") < batch_id) & F.col("id_block").isin(blocks))
    counted = latest_versions(earlier.select(*columns).join(arrived.select("ID"), "ID", "left_semi").select(*columns))
    before = counted.select("ID", F.struct(F.col("District").alias("district"), F.col("Arrest").alias("arrest")).alias("before"))
    news = latest_versions(arrived.unionByName(counted)).join(before, "ID", "left").select(*columns, "before")
    news = _store_versions(news, folder, batch_id)

    totals = spark.read.parquet(f"{folder}/totals").where(F.col("batch") < batch_id)
    added = _count(news, F.col("District"), F.col("Arrest"))
    taken = _count(news.where("before is not null"), F.col("before.district"), F.col("before.arrest"))
    taken = taken.select("District", *[(-F.col(c)).alias(c) for c in _COUNTS])
    summed = _newest(totals).union(added).union(taken).groupBy("District").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    summed.where("total_crimes > 0").write.mode("overwrite").parquet(f"{folder}/totals/batch={batch_id}")


def _newest(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("batch") == totals.agg(F.max("batch")).scalar()).select("District", *_COUNTS)


def start_district_totals(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    folder: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    pattern: str = "incident_updates*.parquet",
) -> StreamingQuery:
    """Start the stream over the change files arriving in ``source``, on top of :func:`prepare_totals` in ``folder``."""
    changes = incident_stream(spark, source, pattern, max_files_per_trigger)
    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: apply_changes(batch, batch_id, folder)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def district_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and arrests per district after the latest batch."""
    return _newest(spark.read.parquet(f"{folder}/totals"))


LIVE_DISTRICT_TOTALS_SQL = f"""
SELECT "District", count(*) AS total_crimes, count(*) FILTER ("Arrest") AS total_arrests FROM ({CURRENT_INCIDENTS_SQL}) GROUP BY 1
"""


def live_district_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run the change feed of ``folder`` on top of its exported incidents; the totals per district."""
    work = fresh_dir(spark, "live_district_totals")
    prepare_totals(inputs.raw(spark, folder), work)
    start_district_totals(spark, folder, f"{work}/checkpoint", work).awaitTermination()
    return district_totals(spark, work)
