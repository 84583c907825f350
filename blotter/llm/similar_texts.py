"""Group texts whose five-word shingles overlap by 80 % or more.

Sets of shingles meet under PartEnum signatures.  Each signature's sets are
compared with one of them, the hub: the set that meets most others, usually
the text that the others were edited from.  Sets that are not connected by then
are held against each other, first by short sketches, which rule out nearly all
pairs that are not similar and none that are, then by whole texts.

Where few sets share a signature, sketches settle the comparison with the hub
as well, before any text is moved.  Where many do, holding all against each
other would take too long.  But two similar sets that the hub leaves apart both
have some shingle besides it or both lack one of its own, so they meet again
under these.  Every pair of similar texts ends in one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.shingles import PERCENT, SKETCH, beyond, linked, set_key, shingle_set, signatures, sketch
from blotter.llm.text import read_table, text_or_empty
from blotter.workspace import ensure_checkpoint_dir, fresh_dir

#: Pairs of 64-bit keys that are few enough to copy their nodes to every task.
FEW_PAIRS = 2_000_000
#: Sets under one signature that are few enough to be held against each other right away.
FEW_SETS = 6
#: Why two sets are compared: neither is the hub, one is the hub of few sets, or of many.
_ASIDE, _FEW, _MANY = 0, 1, 2
_SIGNED = "number long, n_shingles long, node long, signatures array<long>, sketch array<long>"
_COMPARED = "node long, hub long, linked boolean, signatures array<long>"


def _sign(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Number the rows; give the size and key of their sets, and once for equal sets of a batch signatures and a sketch."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        row, texts = batch.columns
        sizes, nodes, signed, sketches, seen = [], [], [], [], set()
        for text in texts:
            shingles = shingle_set(text.as_py())
            node = set_key(shingles) if len(shingles) else None
            sizes.append(len(shingles))
            nodes.append(node)
            new = node is not None and node not in seen
            signed.append(signatures(shingles) if new else None)
            sketches.append(sketch(shingles) if new else None)
            seen.add(node)
        numbers = pa.array(range(number, number + len(sizes)), pa.int64())
        columns = [row, numbers, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
        columns += [pa.array(lists, pa.list_(pa.int64())) for lists in (signed, sketches)]
        yield pa.RecordBatch.from_arrays(columns, names=names)
        number += len(sizes)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sets with their hubs; where a hub has many, sign how they differ from it."""
    known = lru_cache(maxsize=64)(shingle_set)
    for batch in batches:
        same, besides = [], []
        for hub, why, text, hub_text in zip(batch["hub"].to_pylist(), batch["why"].to_pylist(), batch["text"], batch["hub_text"]):
            shingles, others = shingle_set(text.as_py()), known(hub_text.as_py())
            shared = len(np.intersect1d(shingles, others, assume_unique=True))
            same.append(linked(shared, len(shingles), len(others)))
            besides.append(beyond(shingles, others, shared, hub) if why == _MANY else None)
        columns = [batch["node"], batch["hub"], pa.array(same), pa.array(besides, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["node", "hub", "linked", "signatures"])


def _meetings(signed: DataFrame) -> DataFrame:
    """Distinct pairs of ``node`` and ``hub`` that share a signature, and ``why`` to compare them."""
    members = Window.partitionBy("signature")
    met = signed.select("node", F.explode("signatures").alias("signature"))
    met = met.withColumn("members", F.count(F.lit(1)).over(members)).where("members > 1")
    met = met.withColumn("meets", F.sum("members").over(Window.partitionBy("node")))
    met = met.withColumn("hub", F.max(F.struct("meets", "node")).over(members)["node"])
    following = [F.lead("node", i).over(members.orderBy("node")) for i in range(1, FEW_SETS)]
    met = met.withColumn("others", F.when(F.col("members").between(3, FEW_SETS), F.array(*following))).where("node <> hub")

    def pair(other: Column, why: Column) -> Column:
        return F.struct(other.alias("other"), why.alias("why"))

    to_hub = F.array(pair(F.col("hub"), F.when(F.col("members") <= FEW_SETS, _FEW).otherwise(_MANY)))
    aside = F.transform(F.filter("others", lambda o: o != F.col("hub")), lambda o: pair(o, F.lit(_ASIDE)))
    pairs = met.select("node", F.inline(F.concat(to_hub, F.coalesce(aside, F.array().cast("array<struct<other: long, why: int>>")))))
    return pairs.where("node <> other").groupBy("node", F.col("other").alias("hub")).agg(F.max("why").alias("why"))


def _may_link() -> Column:
    """Whether the sketches of two sets allow that they are similar."""
    apart = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("hub_sketch")[i])) for i in range(SKETCH // 64))
    return (100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("size") + F.col("hub_size"))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs of ``node`` and ``hub`` that are not connected yet."""
    ends = pairs.join(roots, "node", "left").join(roots.toDF("hub", "hub_root"), "hub", "left")
    return ends.where(F.coalesce("root", "node") != F.coalesce("hub_root", "hub")).select("node", "hub")


def _left_apart(compared: DataFrame, roots: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Pairs (``node`` and ``hub``) that may be similar, of all nodes that meet besides their hubs and are not connected yet."""
    rooted = compared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    met = rooted.select("node", "root", F.explode("signatures").alias("signature"))
    several = met.groupBy("signature").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    # Stored, so that Spark can split the join of a signature with many members.
    met.join(several, "signature", "left_semi").join(sets, "node").write.parquet(folder)
    one = compared.sparkSession.read.schema("node long, root long, signature long, size long, sketch array<long>").parquet(folder)
    other = one.toDF("hub", "hub_root", "signature", "hub_size", "hub_sketch")
    return one.join(other, "signature").where("node < hub and root <> hub_root").where(_may_link()).select("node", "hub")


def _compare_texts(pairs: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Compare the texts of all pairs of ``node`` and ``hub``; the results are stored in ``folder``."""
    pairs = pairs.checkpoint()
    wanted = pairs.select("node").union(pairs.select("hub")).distinct()
    if pairs.count() <= FEW_PAIRS:  # then only the texts to compare are moved
        wanted = F.broadcast(wanted)
    needed = texts.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    both = pairs.join(needed, "node").join(needed.toDF("hub", "hub_text"), "hub").select("node", "hub", "why", "text", "hub_text")
    both.mapInArrow(_compare, _COMPARED).write.parquet(folder)
    return pairs.sparkSession.read.schema(_COMPARED).parquet(folder)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node) of every node in ``links`` (pairs of nodes) but the roots.

    Every node is linked to the smallest of its neighbours in turn, first the
    larger and then the smaller ones, until all point at their root.
    """
    edges, before = links.toDF("a", "b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), None
    least = F.min("v").over(Window.partitionBy("u"))
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        larger = both.withColumn("m", F.least(least, "u")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = larger.withColumn("m", least)
        edges = smaller.select("u", "m").union(smaller.where("v <> m").select("v", "m")).toDF("u", "v").distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 2**31)).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group of similar texts.

    Returns ``row`` (a struct of all columns of ``docs``), ``n_shingles``,
    ``component`` (the smallest ``key`` in the group, NULL counting as the
    largest) and ``kept``, true for one row with that key.  Texts are
    compared with A-Z in lower case.  One without words is a group of its own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = fresh_dir(spark, "similar_texts")
    rows = docs.select(F.struct("*").alias("row"), text_or_empty(docs[text]).cast("binary").alias("txt"))
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(_SIGNED).fields])
    names = schema.names
    rows.mapInArrow(lambda batches: _sign(batches, names), schema).write.option("compression", "zstd").parquet(f"{folder}/rows")
    stored = spark.read.schema(schema).parquet(f"{folder}/rows")
    # Equal sets of different batches are one node; any of their texts will do.
    signed = stored.where("signatures is not null")
    texts = signed.select("node", text_or_empty(F.col("row")[text]).cast("binary").alias("text"))
    sets = signed.groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))

    met = _meetings(signed).join(sets, "node").join(sets.toDF("hub", "hub_size", "hub_sketch"), "hub")
    met = met.where((F.col("why") == _MANY) | _may_link()).select("node", "hub", "why").checkpoint()
    compared = _compare_texts(met.where(F.col("why") != _ASIDE), texts, f"{folder}/with_hubs")
    roots = connected(compared.where("linked").select("node", "hub"))
    again = _left_apart(compared.where("signatures is not null"), roots, sets, f"{folder}/met_again")
    again = again.union(_apart(met.where(F.col("why") == _ASIDE), roots)).distinct()
    rest = _compare_texts(again.withColumn("why", F.lit(_ASIDE)), texts, f"{folder}/left_apart")
    roots = connected(rest.where("linked").select("node", "hub").union(roots))

    placed = stored.select("number", F.col("row")[key].alias("key"), "node").join(roots, "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    first = F.struct(F.col("key").isNull().alias("unknown"), "key", "number")
    groups = placed.where("root is not null").groupBy("root").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n"))
    grouped = placed.join(groups.where("n > 1"), "root").select(
        "number", F.col("first.key").alias("component"), (F.col("first.number") == F.col("number")).alias("kept")
    )
    # Stored, so that Spark sees how few rows are in a group with others and leaves the other texts where they lie.
    grouped.write.parquet(f"{folder}/grouped")
    decided = spark.read.schema(grouped.schema).parquet(f"{folder}/grouped")
    return stored.join(decided, "number", "left").select(
        "row",
        "n_shingles",
        F.coalesce("component", F.col("row")[key]).alias("component"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and group of similar texts of every document of ``documents``."""
    grouped = group_similar(read_table(spark, folder, "documents").select("doc_id", "text"))
    return grouped.select("row.doc_id", "n_shingles", F.col("component").alias("component_id"))
