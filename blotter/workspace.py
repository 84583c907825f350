"""Where jobs put the folders and tables they write when no path is given.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder Spark uses for ``checkpoint()``), so
every executor can read it and nothing lands on a machine-local disk.  Each
call of :func:`fresh_dir` returns a new, unused sub-folder; the library never
removes folders it did not make in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBFOLDER = "blotter"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (for example on the "
            "cluster's distributed file system) so jobs can write intermediate tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder path ``<checkpoint root>/blotter/<name>-<random>`` (not yet created)."""
    return f"{checkpoint_root(spark)}/{_SUBFOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(name: str) -> str:
    """A catalog-safe table name that no earlier run used."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read from there, so that Spark knows how large it is.

    A checkpoint keeps the size that was estimated before it ran.  Where each
    round of a loop joins the result of the last with itself, these estimates
    double their digits every round, until they fill the driver's memory.
    """
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
