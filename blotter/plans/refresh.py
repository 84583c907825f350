"""All jobs as one scheduled run: merge the latest changes, clean, and renew every result together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import clean_incidents, rename_spaces
from blotter.operators.places import hotspot_counts
from blotter.plans import jobs
from blotter.plans.areas import AREA_ARREST_RATES_SQL
from blotter.plans.cleaning import CLEANED_INCIDENTS_SQL
from blotter.plans.districts import TYPE_BY_DISTRICT_SQL
from blotter.plans.hours import INCIDENTS_BY_HOUR_SQL
from blotter.plans.places import HOTSPOTS_SQL
from blotter.plans.quality import CURRENT_INCIDENTS_SQL, current_incidents
from blotter.schema import EXPORT_HEADERS
from blotter.sources.published import TableSet
from blotter.workspace import fresh_dir

#: Published results, each with its column that counts incidents; rows of the first are incidents themselves.
RESULTS = {
    "clean_incidents": None,
    "incidents_by_hour": "crime_count",
    "area_arrest_rates": "total_crimes",
    "hotspots": "count",
    "type_by_district": "crime_count",
}

_RESULTS_SQL = {
    "clean_incidents": CLEANED_INCIDENTS_SQL,
    "incidents_by_hour": INCIDENTS_BY_HOUR_SQL,
    "area_arrest_rates": AREA_ARREST_RATES_SQL,
    "hotspots": HOTSPOTS_SQL,
    "type_by_district": TYPE_BY_DISTRICT_SQL,
}

# The merged incidents take the name of the table that the SQL of every job reads.
DAILY_REFRESH_SQL = f"""
WITH incident_reports AS (
    SELECT {", ".join(f'"{header}" AS {name}' for name, header in EXPORT_HEADERS.items())}
    FROM ({CURRENT_INCIDENTS_SQL.replace("incident_reports", "main.incident_reports")})
)
{" UNION ALL ".join(
    f"SELECT '{name}' AS result_name, count(*) AS row_count, "
    f"CAST({f'coalesce(sum({RESULTS[name]}), 0)' if RESULTS[name] else 'count(*)'} AS BIGINT) AS incident_count FROM ({sql})"
    for name, sql in _RESULTS_SQL.items()
)}
"""


def refresh_results(spark: SparkSession, folder: str, target: str) -> TableSet:
    """Renew the tables published under ``target`` from the incidents and changes in ``folder``.

    Readers of ``target`` get the former tables until all new ones are stored.
    A run that stops before leaves them in place, and the next run starts anew.
    """
    tables = TableSet(spark, target)
    run = tables.start()
    incidents = run.write("incidents", current_incidents(spark, folder))
    cleaned = run.write("clean_incidents", clean_incidents(incidents))
    run.write_all(
        {
            "incidents_by_hour": jobs.hour_counts(cleaned),
            "area_arrest_rates": jobs.area_rates(cleaned),
            "hotspots": hotspot_counts(cleaned),
            "type_by_district": jobs.type_counts_by_district(rename_spaces(incidents)),
        }
    )
    run.publish()
    return tables


def summarise_results(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each published result, and the number of incidents they stand for."""
    rows = F.count(F.lit(1))
    summaries = [
        tables[name].agg(
            F.lit(name).alias("result_name"),
            rows.alias("row_count"),
            (F.coalesce(F.sum(count), F.lit(0)) if count else rows).cast("long").alias("incident_count"),
        )
        for name, count in RESULTS.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def daily_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run all jobs over the merged incidents, publish their results together and summarise them."""
    tables = refresh_results(spark, folder, target or fresh_dir(spark, "results"))
    return summarise_results(tables.latest())
