"""Find texts that are identical but for the case of A-Z, by Grace hash partitioning.

First every batch of rows finds its own copies, so a text that fills a third
of the corpus leaves a batch once.  What is left is partitioned by hash until
each bucket fits a hash table in memory that compares complete texts: texts
that no longer fit are written out and partitioned again with another hash.
Intermediate tables lie in the shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.text import read_table, text_or_empty
from blotter.workspace import fresh_dir

#: Bytes of distinct texts that one bucket's table holds.
TABLE_BYTES = 96 * 2**20
#: Bytes that an entry takes besides its text.
_ENTRY_BYTES = 400
_BATCH_COLUMNS = "number long, first long, n long, best long, best_number long, text_sha256 string"
_MATCHED = "first long, n long, best long, best_number long, rest binary"


def _better(a: tuple, b: tuple) -> tuple:
    """The larger key, NULL lowest; of equal keys the row that comes first."""
    return max(a, b, key=lambda x: (x[0] is not None, x[0] or 0, -x[1]))


def _match_in_batches(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Add to each row its number, the number of its text's first row in the batch, and there what the batch has of it."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        row, keys, texts = batch.columns
        table: dict[bytes, list] = {}
        entries = []
        for i, (key, text) in enumerate(zip(keys.to_pylist(), texts.to_pylist()), number):
            text = text.lower()
            entry = table.get(text)
            if entry is None:
                entry = table[text] = [i, 0, (key, i), hashlib.sha256(text).hexdigest()]
            entry[1] += 1
            entry[2] = _better(entry[2], (key, i))
            entries.append(entry)
        numbers = range(number, number + len(entries))
        summed = [e if e[0] == i else (None, None, (None, None)) for i, e in zip(numbers, entries)]
        yield pa.RecordBatch.from_arrays(
            [
                row,
                pa.array(numbers, pa.int64()),
                pa.array([e[0] for e in entries], pa.int64()),
                pa.array([e[1] for e in summed], pa.int64()),
                pa.array([e[2][0] for e in summed], pa.int64()),
                pa.array([e[2][1] for e in summed], pa.int64()),
                pa.array([e[3] for e in entries], pa.string()),
            ],
            names=names,
        )
        number += len(entries)


def _match_bucket(table_bytes: int):
    """Match the texts of one bucket; texts beyond ``table_bytes`` come back in ``rest``."""
    names = ["first", "n", "best", "best_number", "rest"]
    types = [pa.int64()] * 4 + [pa.binary()]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        used = 0
        for batch in batches:
            rest = []
            for first, n, best, best_number, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.lower()
                entry = table.get(text)
                if entry is None:
                    if table and used + len(text) > table_bytes:
                        rest.append((first, n, best, best_number, text))
                        continue
                    entry = table[text] = [[], 0, (best, best_number)]
                    used += len(text) + _ENTRY_BYTES
                entry[0].append(first)
                entry[1] += n
                entry[2] = _better(entry[2], (best, best_number))
            if rest:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rest), types)], names=names)
        found = list(table.values())
        table.clear()
        for at in range(0, len(found), 10_000):
            rows = [(first, n, *best, None) for firsts, n, best in found[at : at + 10_000] for first in firsts]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return match


def match_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every row of ``docs`` with the copy of its text that stays.

    Returns ``row`` (a struct of all columns of ``docs``), ``keep`` (the
    largest ``key`` among the copies), ``group_size``, ``kept`` and
    ``text_sha256`` (of the text with A-Z in lower case).  ``key`` holds whole
    numbers; NULL counts as the smallest.  NULL texts count as empty.  Where
    rows repeat key and text, exactly one of them is kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), docs[key].cast("long").alias("key"), text_or_empty(docs[text]).cast("binary").alias("txt"))
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(_BATCH_COLUMNS).fields])
    names = schema.names
    folder = fresh_dir(spark, "exact_copies")
    numbered = rows.mapInArrow(lambda batches: _match_in_batches(batches, names), schema)
    numbered.write.option("compression", "zstd").parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")

    open_texts = stored.where("number = first").select(
        "first", "n", "best", "best_number", text_or_empty(F.col("row")[text]).cast("binary").alias("txt"), "text_sha256"
    )
    matched, level = [], 0
    while True:
        size = open_texts.agg(F.sum(F.octet_length("txt") + _ENTRY_BYTES)).first()[0]
        if not size and matched:
            break
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(1.5 * (size or 0) / table_bytes))
        dealt = open_texts.repartition(buckets, F.xxhash64(F.lit(level), "text_sha256")).drop("text_sha256")
        dealt.mapInArrow(_match_bucket(table_bytes), _MATCHED).write.parquet(f"{folder}/level={level}")
        result = spark.read.schema(_MATCHED).parquet(f"{folder}/level={level}")
        matched.append(result.where("rest is null").drop("rest"))
        open_texts = result.where("rest is not null").withColumnRenamed("rest", "txt").withColumn("text_sha256", F.sha2("txt", 256))
        level += 1
    classes = matched[0]
    for more in matched[1:]:
        classes = classes.unionByName(more)
    # Only texts with copies need to be looked up.  Stored, so that Spark sees how few they are and leaves the other texts where they lie.
    copied = classes.where("n > 1").select("first", F.col("n").alias("group_size"), F.col("best").alias("keep"), F.col("best_number").alias("keep_number"))
    copied.write.parquet(f"{folder}/copied")
    return (
        stored.select("row", "number", "first", "best", "text_sha256")
        .join(spark.read.schema(copied.schema).parquet(f"{folder}/copied"), "first", "left")
        .select(
            "row",
            F.coalesce("keep", "best").alias("keep"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce(F.col("number") == F.col("keep_number"), F.lit(True)).alias("kept"),
            "text_sha256",
        )
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every document of ``documents`` stays."""
    matched = match_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return matched.select("row.doc_id", F.col("keep").alias("keep_id"), "group_size", "kept", "text_sha256")
