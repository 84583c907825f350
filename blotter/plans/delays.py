"""How late incidents are reported, and what that means for the latest days.

The record system logs when each incident was typed in.  Entries can repeat,
so the earliest one of an incident counts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.clock import date_part, strict_date, strict_stamp_seconds
from blotter.functions.metrics import percent
from blotter.operators.medians import exact_medians
from blotter.operators.aggregates import join_on_keys
from blotter.plans import inputs
from blotter.plans.quality import DEDUPE_INCIDENTS_SQL
from blotter.sources.incidents import incident_entries
from blotter.workspace import ensure_checkpoint_dir

_HOUR, _SECOND = 3_600_000_000, 1_000_000

_FIRST_ENTRIES_SQL = "SELECT incident_id, min(entered_on) AS entered FROM incident_entries WHERE entered_on IS NOT NULL GROUP BY 1"

REPORTING_DELAY_BY_TYPE_SQL = f"""
WITH delays AS (
    SELECT "Primary Type" AS "Primary_Type",
           (epoch_us(entered) - epoch_us(try_strptime("Date", '%m/%d/%Y %I:%M:%S %p'))) / 3600000000.0 AS hours
    FROM ({DEDUPE_INCIDENTS_SQL}) d JOIN ({_FIRST_ENTRIES_SQL}) e ON d."ID" = e.incident_id
    WHERE regexp_full_match("Date", '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
      AND try_strptime(substr("Date", 1, 10), '%m/%d/%Y') IS NOT NULL
)
SELECT "Primary_Type", count(*) AS incident_count, median(hours) AS median_hours,
       count(*) FILTER (hours <= 168) / count(*) * 100 AS within_7_days_pct,
       count(*) FILTER (hours <= 720) / count(*) * 100 AS within_30_days_pct
FROM delays GROUP BY 1
"""


def first_entries(entries: DataFrame) -> DataFrame:
    """``ID`` and ``entered``, the earliest known time of entry, of every incident in the log."""
    known = entries.where(F.col("entered_on").isNotNull())
    return known.groupBy(F.col("incident_id").alias("ID")).agg(F.min("entered_on").alias("entered"))


def _microseconds(wall_clock: str):
    """Microseconds since 1970 of a time without zone; no clock change gets in the way."""
    since = F.expr(f"{wall_clock} - timestamp_ntz'1970-01-01 00:00:00'")
    return (since.cast("interval second").cast("decimal(20, 6)") * _SECOND).cast("long")


def reporting_delay_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Median reporting delay in hours per offence category, and the shares reported within 7 and 30 days."""
    ensure_checkpoint_dir(spark)
    happened = inputs.latest(spark, folder).select("ID", F.col("Primary Type").alias("Primary_Type"), strict_stamp_seconds("Date").alias("happened"))
    known = happened.where("happened is not null").join(first_entries(incident_entries(spark, folder)), "ID")
    delays = known.select("Primary_Type", (_microseconds("entered") - F.col("happened") * _SECOND).alias("delay")).checkpoint()
    count = F.count(F.lit(1))

    def within(days: int):
        return percent(F.count_if(F.col("delay") <= days * 24 * _HOUR), count).alias(f"within_{days}_days_pct")

    shares = delays.groupBy("Primary_Type").agg(count.alias("incident_count"), within(7), within(30))
    medians = exact_medians(delays, ["Primary_Type"], "delay", [_HOUR, _SECOND, 1])
    return join_on_keys(shares, medians, ["Primary_Type"]).select(
        "Primary_Type", "incident_count", (F.col("median") / _HOUR).alias("median_hours"), "within_7_days_pct", "within_30_days_pct"
    )


RECENT_DAYS_COMPLETENESS_SQL = f"""
WITH entered AS (
    SELECT CAST(try_strptime(string_split("Date", ' ')[1], '%m/%d/%Y') AS DATE) AS event_day, entered
    FROM ({DEDUPE_INCIDENTS_SQL}) d JOIN ({_FIRST_ENTRIES_SQL}) e ON d."ID" = e.incident_id
    WHERE regexp_full_match(string_split("Date", ' ')[1], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
), days AS (
    SELECT CAST(DATE '2025-01-01' - CAST(a AS INTEGER) AS DATE) AS event_day, CAST(a AS INTEGER) AS age FROM range(1, 31) t(a)
), shares AS (
    SELECT age, count(e.event_day) FILTER (CAST(entered AS DATE) - e.event_day < age) / nullif(count(e.event_day), 0) AS expected_share
    FROM days LEFT JOIN entered e ON e.event_day < DATE '2022-01-01' GROUP BY 1
)
SELECT d.event_day, d.age, count(e.event_day) AS reported_count, s.expected_share, count(e.event_day) / nullif(s.expected_share, 0) AS estimated_count
FROM days d JOIN shares s USING (age)
LEFT JOIN entered e ON e.event_day = d.event_day AND e.entered < TIMESTAMP '2025-01-01' GROUP BY d.event_day, d.age, s.expected_share
"""


def completeness(entered: DataFrame, report_on: date, days: int, settled_before: date) -> DataFrame:
    """How many incidents of each of the last ``days`` days are reported, and how many to expect in the end.

    ``entered`` has the ``event_day`` and first time of entry (``entered``) of
    every incident.  The share to expect at some age of a day comes from all
    incidents before ``settled_before``, whose late reports are in by now.
    """
    spark = entered.sparkSession
    ages = spark.range(1, days + 1).select(F.col("id").cast("int").alias("age"))
    recent = ages.select(F.date_sub(F.lit(report_on), F.col("age")).alias("event_day"), "age")
    delay = F.datediff(F.col("entered").cast("date"), "event_day")
    # One pass gives both: reports of the recent days by day, and settled incidents by delay.
    settled = F.col("event_day") < F.lit(settled_before)
    shown = F.col("event_day").between(F.lit(report_on - timedelta(days)), F.lit(report_on - timedelta(1)))
    counted = (
        entered.select(
            F.when(shown & (F.col("entered") < F.lit(report_on).cast("timestamp_ntz")), F.col("event_day")).alias("event_day"),
            F.when(settled, F.greatest(F.lit(0), F.least(delay, F.lit(days)))).alias("delay"),
        )
        .where("event_day is not null or delay is not null")
        .groupBy("event_day", "delay")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    by_day = counted.groupBy("event_day").agg(F.sum("n").alias("reported"))
    by_delay = counted.where("delay is not null").groupBy("delay").agg(F.sum("n").alias("n"))
    # At most days + 1 rows: delays are cut off at both ends.
    total, so_far = Window.partitionBy(), Window.orderBy("age").rangeBetween(Window.unboundedPreceding, 0)
    arrived = by_delay.select((F.col("delay") + 1).alias("age"), "n").unionByName(ages.select("age", F.lit(0).cast("long").alias("n")))
    shares = arrived.groupBy("age").agg(F.sum("n").alias("n"))
    shares = shares.select("age", F.try_divide(F.sum("n").over(so_far), F.sum("n").over(total)).alias("expected_share"))
    return (
        recent.join(by_day, "event_day", "left")
        .join(shares, "age")
        .select("event_day", "age", F.coalesce("reported", F.lit(0)).alias("reported_count"), "expected_share")
        .withColumn("estimated_count", F.try_divide("reported_count", "expected_share"))
    )


def recent_days_completeness(spark: SparkSession, folder: str, report_on: date = date(2025, 1, 1)) -> DataFrame:
    """Reported and expected incidents of the 30 days before the report."""
    ensure_checkpoint_dir(spark)
    latest = inputs.latest(spark, folder).select("ID", strict_date(date_part("Date")).alias("event_day"))
    entered = latest.where("event_day is not null").join(first_entries(incident_entries(spark, folder)), "ID")
    return completeness(entered, report_on, 30, date(report_on.year - 3, 1, 1))
