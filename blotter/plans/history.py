"""Every version of every incident: how long it was valid and what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.clock import strict_stamp_seconds
from blotter.plans import inputs
from blotter.schema import EXPORT_HEADERS
from blotter.sources.incidents import incident_updates
from blotter.workspace import fresh_dir


#: Keys are dealt into this many slices to find out where rows crowd.
_SLICES = 1000


def version_chains(rows: DataFrame, key: str = "ID", stamp: str = "Updated On", crowd: int = 100_000) -> DataFrame:
    """All distinct versions of every ``key``, with all columns of ``rows``.

    Rows with equal key and well-formed ``stamp`` are one version (those without
    one are a version too, the first); the greatest such row counts, column by
    column with NULL lowest.  Adds ``version`` (from 1), ``valid_from``,
    ``valid_to`` (start of the next version), ``is_current`` and ``changed``: the
    columns but ``stamp`` whose values differ from the version before.

    Rows are shuffled once, by key, which serves both steps.  Keys that hold over
    a hundredth of all rows, and more than ``crowd``, may do so by mere repeats,
    so theirs are first brought down to versions within the tasks that read them.
    """
    columns = rows.columns
    seconds = strict_stamp_seconds(F.col(f"`{stamp}`"))
    # Positions instead of names: names may hold spaces and dots.
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])

    def greatest(some: DataFrame) -> DataFrame:
        return some.groupBy(F.col(f"`{key}`").alias("key"), seconds.alias("stamp")).agg(F.max(row).alias("row"))

    part = F.pmod(F.hash(F.col(f"`{key}`")), F.lit(_SLICES))
    sizes = {r["part"]: r["count"] for r in rows.groupBy(part.alias("part")).count().collect()}
    crowded = [k for k, n in sizes.items() if n > max(crowd, sum(sizes.values()) // 100)]
    if crowded:
        combined = greatest(rows.where(part.isin(crowded))).select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(columns)])
        rows = rows.where(~part.isin(crowded)).unionByName(combined)
    versions = greatest(rows.repartition(F.col(f"`{key}`")))
    chain = Window.partitionBy("key").orderBy(F.asc_nulls_first("stamp"))
    linked = versions.select(
        "row",
        "stamp",
        F.row_number().over(chain).alias("version"),
        F.lag("row").over(chain).alias("before"),
        F.lead("stamp").over(chain).alias("until"),
        F.lead(F.lit(True), 1, False).over(chain).alias("followed"),
    )
    differs = [
        F.when(~F.col(f"row.c{i}").eqNullSafe(F.col(f"before.c{i}")), F.lit(c)) for i, c in enumerate(columns) if c not in (key, stamp)
    ]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return linked.select(
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(columns)],
        "version",
        _wall_clock("stamp").alias("valid_from"),
        _wall_clock("until").alias("valid_to"),
        (~F.col("followed")).alias("is_current"),
        changed.alias("changed"),
    )


def _wall_clock(seconds: str):
    """A time without zone from seconds since 1970."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds})")


def store_history(versions: DataFrame, folder: str) -> DataFrame:
    """Store version chains so that readers of current rows skip older ones; returns the stored table."""
    versions.write.partitionBy("is_current").parquet(folder)
    return versions.sparkSession.read.schema(versions.schema).parquet(folder)


_COMPARED = [c for c in EXPORT_HEADERS if c not in ("id", "updated_on")]

INCIDENT_HISTORY_SQL = f"""
WITH stamped AS (
    SELECT *, CASE WHEN regexp_full_match(updated_on, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
                   THEN CAST(try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) END AS stamp
    FROM (SELECT * FROM incident_reports UNION ALL SELECT * FROM incident_updates)
), versions AS (
    SELECT * FROM stamped QUALIFY row_number() OVER (PARTITION BY id, stamp ORDER BY
        {", ".join(f"{c} DESC NULLS LAST" for c in EXPORT_HEADERS)}) = 1
), chained AS (
    SELECT *, row_number() OVER chain AS version, lead(stamp) OVER chain AS valid_to, lead(id) OVER chain IS NULL AS is_current,
           {", ".join(f"lag({c}) OVER chain AS old_{c}" for c in _COMPARED)}
    FROM versions WINDOW chain AS (PARTITION BY id ORDER BY stamp NULLS FIRST)
)
SELECT id AS "ID", CAST(version AS INTEGER) AS version, stamp AS valid_from, valid_to, is_current,
       CASE WHEN version = 1 THEN [] ELSE list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{EXPORT_HEADERS[c]}' END" for c in _COMPARED)}], lambda c: c IS NOT NULL) END AS changed
FROM chained
"""


def incident_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store all versions of all incidents of the export and its change feed; their validity and changes."""
    rows = inputs.raw(spark, folder).unionByName(incident_updates(spark, folder))
    stored = store_history(version_chains(rows), fresh_dir(spark, "incident_history"))
    return stored.select("ID", "version", "valid_from", "valid_to", "is_current", "changed")
