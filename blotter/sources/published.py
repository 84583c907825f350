"""Publish several tables together, so that readers see all old or all new ones.

A run writes its tables to a folder of its own that no reader knows.  Only
when all of them are complete does it add one row to the list of published
runs, a single file that appears in one step.  Readers look the latest run up
once and read everything from its folder.  A run that stops before has changed
nothing for them, and its rerun starts in a new folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUNS = "number long, run string, tables array<string>"


class TableSet:
    """Tables that are renewed together under one folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def runs(self) -> DataFrame:
        """One row per published run; the greatest ``number`` is the latest."""
        try:
            return self.spark.read.schema(_RUNS).parquet(f"{self.folder}/published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _RUNS)

    def latest(self) -> dict[str, DataFrame]:
        """The tables of the latest published run; none before the first one."""
        last = self.runs().orderBy(F.desc("number"), F.desc("run")).first()
        return {name: self.spark.read.parquet(f"{self.folder}/{last.run}/{name}") for name in last.tables} if last else {}

    def start(self) -> Run:
        return Run(self)


class Run:
    """One renewal of a :class:`TableSet`; nothing is visible until :meth:`publish`."""

    def __init__(self, tables: TableSet):
        self.tables, self.name, self.written = tables, f"run-{uuid.uuid4().hex[:12]}", []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store one table of the run; returns it as stored."""
        path = f"{self.tables.folder}/{self.name}/{name}"
        df.write.parquet(path)
        self.written.append(name)
        return self.tables.spark.read.parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return {name: self.write(name, df) for name, df in tables.items()}

    def publish(self) -> None:
        """Make all tables written so far the ones that readers get."""
        last = self.tables.runs().agg(F.max("number")).first()[0]
        row = [((last or 0) + 1, self.name, self.written)]
        self.tables.spark.createDataFrame(row, _RUNS).coalesce(1).write.mode("append").parquet(f"{self.tables.folder}/published")
