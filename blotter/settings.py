"""Spark settings sized to the input, for running the jobs on a cluster.

The jobs leave session settings to the caller.  ``cluster_settings`` gives a
starting point derived from the input size: shuffle partitions of about
``target_partition_bytes`` each (adaptive execution merges small ones and
splits skewed join partitions at run time), scan splits of the same size, and
a RocksDB state store for the streaming jobs, whose state can outgrow memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MIB = 1024 * 1024

# Settings that can change in a running session (the state store provider is
# read when a streaming query starts).
RUNTIME_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.shuffle.partitions",
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.streaming.stateStore.providerClass",
)


def cluster_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * MIB) -> dict[str, str]:
    """Settings for jobs reading ``input_bytes`` of (compressed) input on ``total_cores`` cores.

    Shuffle partitions: enough for ``target_partition_bytes`` per partition of
    the input volume, and at least two per core so every core stays busy.
    Broadcast joins stay limited to 64 MiB tables; the jobs only broadcast
    sides whose size they measured.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = max(2 * total_cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set the runtime-changeable entries of ``settings`` on the session."""
    for key, value in settings.items():
        if key in RUNTIME_KEYS:
            spark.conf.set(key, value)
