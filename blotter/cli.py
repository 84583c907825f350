"""Command line for the batch jobs, for ``spark-submit`` or ``python -m blotter``.

Each job reads from and writes to explicit paths::

    spark-submit blotter/cli.py clean  --input raw.csv        --output cleaned/
    spark-submit blotter/cli.py hours  --input cleaned/       --output by_hour/
    spark-submit blotter/cli.py areas  --input cleaned/       --output by_area/
    spark-submit blotter/cli.py hotspots --input cleaned/     --output hotspots/
    spark-submit blotter/cli.py districts --input raw.csv     --output by_district/
    spark-submit blotter/cli.py sql    --input raw.parquet    --output tables/
    spark-submit blotter/cli.py report --name hotspots --input tables/ --output out/

``report`` runs any report of :mod:`blotter.plans.catalogue` over a folder of
tables and writes its rows as Parquet (typed, and able to hold the list
columns some reports have).

The raw input may be the CSV export (``.csv``) or Parquet with stored names.
Session settings come from ``spark-submit``; ``--input-bytes`` additionally
sizes shuffle partitions to the input (see :mod:`blotter.settings`).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from blotter.plans import jobs
from blotter.plans.catalogue import REPORTS
from blotter.plans.sql_script import run_sql_script
from blotter.settings import apply_settings, cluster_settings

JOBS = {
    "clean": jobs.run_cleaning_job,
    "hours": jobs.run_hour_job,
    "areas": jobs.run_area_job,
    "hotspots": jobs.run_hotspot_job,
    "districts": jobs.run_district_job,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="blotter", description="Incident cleaning and analysis jobs")
    parser.add_argument("job", choices=[*JOBS, "sql", "report"])
    parser.add_argument("--name", default=None, help="report name (with the report job)")
    parser.add_argument("--input", required=True, help="raw export (clean, districts, sql) or cleaned folder")
    parser.add_argument("--output", required=True, help="output folder (replaced)")
    parser.add_argument("--input-bytes", type=int, default=None, help="input size, to size shuffle partitions")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one job; returns the number of rows it wrote (tables created for ``sql``)."""
    if args.input_bytes:
        apply_settings(spark, cluster_settings(args.input_bytes, spark.sparkContext.defaultParallelism))
    if args.job == "sql":
        return len(run_sql_script(spark, jobs.read_raw(spark, args.input), args.output))
    if args.job == "report":
        if args.name not in REPORTS:
            raise SystemExit(f"unknown report {args.name!r}; choose from {', '.join(sorted(REPORTS))}")
        REPORTS[args.name](spark, args.input).write.mode("overwrite").parquet(args.output)
        return spark.read.parquet(args.output).count()
    return JOBS[args.job](spark, args.input, args.output).count()


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"blotter-{args.job}").getOrCreate()
    written = run(spark, args)
    print(f"{args.job}: {written} rows written to {args.output}")


if __name__ == "__main__":
    main()
