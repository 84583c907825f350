"""Named tables and partitioned stores.

``create_table_as`` stores a query result as a catalog table that later
statements scan by name (``CREATE TABLE ... AS SELECT``).  The table's files
live at an explicit location, so a cluster keeps them on shared storage rather
than in a local warehouse folder.

``write_partitioned`` stores rows as Parquet partitioned by columns, with
dynamic partition overwrite: a rerun replaces exactly the partitions it
writes.  Spark stages the new files and moves each partition into place at job
commit, so a stopped run leaves no half-written partition behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_name(name: str) -> str:
    """Back-quote a table or column name for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def create_table_as(df: DataFrame, name: str, location: str) -> DataFrame:
    """Store ``df`` as table ``name`` at ``location``, replacing an earlier one.

    Returns ``spark.table(name)`` so callers continue from the stored rows.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write Parquet partitioned by ``partition_cols``, replacing only touched partitions.

    Rows are shuffled by the partition columns with Spark's ``rebalance``
    hint: each task then writes one or a few partition values (few files),
    and adaptive execution splits a partition value holding a large share of
    the rows into advisory-sized pieces instead of leaving it to one task,
    and merges small ones.  Unlike a range repartition it needs no sampling
    pass over the input.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned store; partition columns come back from the folder names."""
    return spark.read.parquet(path)
