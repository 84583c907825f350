"""Data-quality reports on the raw export: validation, profile, collisions, mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.dedupe import latest_versions
from blotter.sources.incidents import incident_updates
from blotter.operators.quality import beat_district, missing_profile, shared_keys, validation_reasons
from blotter.plans import inputs
from blotter.schema import EXPORT_HEADERS, RAW_SCHEMA
from blotter.workspace import fresh_dir


VALIDATION_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("status", T.StringType())]
)


def validate(raw: DataFrame, out_dir: str) -> None:
    """Write passing rows to the validated table ``<out_dir>/status=validated`` and
    failing rows, with a ``reasons`` array, to the quarantine table
    ``<out_dir>/status=quarantined``.

    Both tables come from one scan and one write: every row is tagged with its
    reasons and the write is partitioned by the pass/fail status.
    """
    tagged = raw.withColumn("reasons", validation_reasons(raw)).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("validated")).otherwise(F.lit("quarantined"))
    )
    tagged.write.mode("overwrite").partitionBy("status").parquet(out_dir)


def read_validated(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    """Rows of one table of :func:`validate` (``validated`` or ``quarantined``).

    Reading the parent folder with a status filter prunes to that partition and
    gives an empty result, not an error, when no row had that status.
    """
    return spark.read.schema(VALIDATION_SCHEMA).parquet(out_dir).where(F.col("status") == status).drop("status")

VALIDATE_INCIDENTS_SQL = """
WITH checked AS (
    SELECT id, occurred_on, primary_type, location, community_area, event_year,
           coalesce(regexp_full_match(occurred_on,
               '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
               AND try_strptime(substr(occurred_on, 1, 10), '%m/%d/%Y') IS NOT NULL, false) AS good_date
    FROM incident_reports
), reasons AS (
    SELECT id AS "ID", list_filter([
        CASE WHEN community_area IS NULL OR community_area < 1 OR community_area > 77 THEN 'bad_area' END,
        CASE WHEN NOT good_date THEN 'bad_date' END,
        CASE WHEN primary_type IS NULL OR primary_type = '' OR primary_type <> upper(trim(primary_type))
             THEN 'bad_type' END,
        CASE WHEN location IS NULL OR location = 'NaN' THEN 'no_location' END,
        CASE WHEN good_date AND event_year IS NOT NULL
                  AND event_year <> CAST(substr(occurred_on, 7, 4) AS INTEGER) THEN 'year_mismatch' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM checked
)
SELECT "ID", reasons FROM reasons WHERE len(reasons) > 0
"""


def validate_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw incidents; return the quarantined rows' IDs and reasons."""
    out = fresh_dir(spark, "validated_incidents")
    validate(inputs.raw(spark, folder), out)
    return read_validated(spark, out, "quarantined").select("ID", "reasons")


def _profile_sql() -> str:
    parts = []
    for name, header in EXPORT_HEADERS.items():
        dtype = RAW_SCHEMA[header].dataType
        if isinstance(dtype, T.DoubleType):
            nan = f"count(*) FILTER (WHERE isnan({name}))"
        elif isinstance(dtype, T.StringType):
            nan = f"count(*) FILTER (WHERE coalesce(isnan(try_cast({name} AS DOUBLE)), false))"
        else:
            nan = "CAST(0 AS BIGINT)"
        empty = f"count(*) FILTER (WHERE {name} = '')" if isinstance(dtype, T.StringType) else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{header}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS null_count, {nan} AS nan_count, "
            f"{empty} AS empty_count FROM incident_reports"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = _profile_sql()


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, NaN and empty-text counts of every raw column, in one scan."""
    return missing_profile(inputs.raw(spark, folder))


CASE_NUMBER_COLLISIONS_SQL = """
SELECT case_number, count(DISTINCT id) AS id_count, list_sort(list(DISTINCT id)) AS ids
FROM incident_reports WHERE case_number IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def case_number_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Case numbers shared by two or more incident IDs, with those IDs ascending."""
    return shared_keys(inputs.raw(spark, folder), "Case Number", "ID", "id_count", "ids").withColumnRenamed(
        "k", "case_number"
    )


BEAT_DISTRICT_MISMATCH_SQL = """
SELECT id AS "ID", beat AS "Beat", district AS "District",
       CAST(floor(beat / 100) AS INTEGER) AS beat_district
FROM incident_reports
WHERE beat IS NOT NULL AND district IS NOT NULL AND CAST(floor(beat / 100) AS INTEGER) <> district
"""


def beat_district_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose beat's leading digits name another district."""
    raw = inputs.raw(spark, folder).where(F.col("Beat").isNotNull() & F.col("District").isNotNull())
    tagged = raw.select("ID", "Beat", "District", beat_district(F.col("Beat")).alias("beat_district"))
    return tagged.where(F.col("beat_district") != F.col("District"))


def dedupe_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per incident ID: the version with the latest well-formed update time."""
    return latest_versions(inputs.raw(spark, folder))


def _latest_sql(source: str) -> str:
    order = ", ".join(f"{name} DESC NULLS LAST" for name in EXPORT_HEADERS)
    stamp = """(CASE WHEN regexp_full_match(updated_on,
        '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
      AND try_strptime(substr(updated_on, 1, 10), '%m/%d/%Y') IS NOT NULL
     THEN CAST(epoch(try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) AS BIGINT) END)"""
    columns = ", ".join(f'{name} AS "{header}"' for name, header in EXPORT_HEADERS.items())
    return f"""
SELECT {columns} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {stamp} DESC NULLS LAST, {order}) AS version_rank
    FROM ({source}) s
) WHERE version_rank = 1
"""


DEDUPE_INCIDENTS_SQL = _latest_sql("SELECT * FROM incident_reports")

CURRENT_INCIDENTS_SQL = _latest_sql("SELECT * FROM incident_reports UNION ALL SELECT * FROM incident_updates")


def current_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every incident: exported rows merged with the change feed.

    ``incident_updates`` carries newer versions (arrest made, place corrected,
    offence reclassified) and incidents not yet exported.  Both tables are
    unioned and every ID keeps its latest version, as :func:`dedupe_incidents`
    does for the export alone; repeated feed rows collapse.
    """
    versions = inputs.raw(spark, folder).unionByName(incident_updates(spark, folder))
    return latest_versions(versions)

