"""Find the hard negatives of labelled vectors: near an anchor, but of another label.

All vectors are placed in a tree (:mod:`blotter.llm.vector_tree`) that is built
from a bounded sample.  The sample also tells how good the wanted results are
at least.  So each anchor visits only leaves that can hold better ones, first
for its positives, then for the negatives below each of them.  Leaves are
searched completely: anchors and leaf rows meet by leaf in blocks of bounded
size, and results equal a comparison with every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.vector_tree import VectorTree
from blotter.workspace import fresh_dir

#: Rows that the tree is built from.
SAMPLE = 8192
#: Most rows of a leaf, and anchors that visit it, in one group.
LEAF_ROWS, ANCHOR_ROWS = 65_536, 16_384
#: Scores that are held in memory at once.
_SCORES = 4_000_000
_WINDOWS = "windows array<struct<place int, least long, most long>>"
_HITS = "anchor long, place int, score long, key long"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of float64, or of int64 where sums could lose digits."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(flat), len(values) // max(1, len(flat))).astype(np.int64 if values.dtype == np.int64 else float)


def _blocks(rows: int, width: int) -> Iterator[slice]:
    step = max(1, _SCORES // max(1, width))
    return (slice(at, at + step) for at in range(0, rows, step))


def _whole_vectors(vectors: DataFrame, anchors: Column, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``key``, ``label``, ``anchor`` and ``vec`` (whole numbers, zeros at the end of shorter vectors) of the rows that take part."""
    numbers = F.transform(vectors[vector], lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vectors[vector], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & vectors[label].isNotNull() & vectors[key].isNotNull()).select(
        vectors[key].cast("long").alias("key"), vectors[label].alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), numbers.alias("vec")
    )
    size, most = rows.agg(F.max(F.size("vec")), F.max(F.array_max(F.transform("vec", F.abs)))).first()
    padded = F.concat("vec", F.array_repeat(F.lit(0).cast("long"), F.lit(max(size or 0, 1)) - F.size("vec")))
    return rows.withColumn("vec", padded.cast("array<short>" if (most or 0) < 2**15 else "array<long>"))


def _place(tree: VectorTree, names: list[str]):
    """Number the rows and find their leaves; the last row of a task holds the ranges of its vectors."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, last = TaskContext.get().partitionId() << 33, None
        for batch in batches:
            leaves = tree.place(_matrix(batch["vec"]))
            columns = [*batch.columns, pa.array(range(number, number + len(leaves)), pa.int64()), pa.array(leaves)]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(leaves), _RANGES)], names=names)
            number, last = number + len(leaves), columns
        if last:
            ranges = [dict(zip(("node", "point", "child", "least", "most"), r)) for r in tree.ranges()]
            yield pa.RecordBatch.from_arrays([*[pa.nulls(1, c.type) for c in last], pa.array([ranges], _RANGES)], names=names)

    return place


_RANGES = pa.list_(
    pa.struct([("node", pa.int32()), ("point", pa.int32()), ("child", pa.int32()), ("least", pa.float64()), ("most", pa.float64())])
)
_PLACED = "number long, leaf int, ranges array<struct<node int, point int, child int, least double, most double>>"


def _visits(tree: VectorTree, sample: pa.Table, same: bool, wanted: int):
    """Narrow each anchor's windows by the sample, and list the leaves that can hold a score inside."""

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, labels, keys = _matrix(sample["vec"]), sample["label"].to_numpy(), sample["key"].to_numpy()
        for batch in batches:
            anchors, own, ids = _matrix(batch["vec"]), batch["label"].to_numpy(zero_copy_only=False), batch["key"].to_numpy()
            windows = batch["windows"].to_pylist()
            leaves = np.zeros((len(anchors), tree.leaves), dtype=bool)
            for block in _blocks(len(anchors), len(vectors)):
                scores = (anchors[block] @ vectors.T).astype(float)
                alike = own[block, None] == labels
                fits = alike & (ids[block, None] != keys) if same else ~alike
                for k in range(max(len(w) for w in windows[block])):
                    # An anchor with fewer windows has an empty one here.
                    least = np.array([w[k]["least"] if k < len(w) else 1 for w in windows[block]], dtype=float)
                    most = np.array([w[k]["most"] if k < len(w) else 0 for w in windows[block]], dtype=float)
                    if len(vectors) >= wanted:
                        inside = np.where(fits & (scores >= least[:, None]) & (scores <= most[:, None]), scores, -np.inf)
                        least = np.maximum(least, np.partition(inside, -wanted, axis=1)[:, -wanted])
                    leaves[block] |= tree.reach(anchors[block].astype(float), least, most)
                    for window, bound in zip(windows[block], least):
                        if k < len(window):
                            window[k]["least"] = int(bound)
            visited = pa.array([np.flatnonzero(row).astype(np.int32) for row in leaves], pa.list_(pa.int32()))
            columns = [*batch.columns[:-1], pa.array(windows, batch["windows"].type), visited]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "leaves"])

    return visits


def _search(same: bool, wanted: int):
    """The best ``wanted`` scores in each window of each anchor, among the rows of one part of a leaf."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(4)]
        if len(rows) and len(anchors):
            vectors, queries = _matrix(rows["vec"]), _matrix(anchors["vec"])
            labels, own = rows["label"].to_numpy(), anchors["label"].to_numpy()
            keys, numbers, asking = (t.to_numpy() for t in (rows["key"], rows["number"], anchors["number"]))
            windows = anchors["windows"].to_pylist()
            for block in _blocks(len(queries), len(vectors)):
                scores = queries[block] @ vectors.T
                alike = own[block, None] == labels
                fits = alike & (asking[block, None] != numbers) if same else ~alike
                for place in sorted({w["place"] for listed in windows[block] for w in listed}):
                    bounds = [next(((w["least"], w["most"]) for w in listed if w["place"] == place), (1, 0)) for listed in windows[block]]
                    least, most = np.array(bounds).T
                    at, row = np.nonzero(fits & (scores >= least[:, None]) & (scores <= most[:, None]))
                    score = scores[at, row].astype(np.int64)
                    order = np.lexsort((keys[row], -score, at))
                    first = np.searchsorted(at[order], at[order])
                    order = order[np.arange(len(order)) - first < wanted]
                    hits = (asking[block][at[order]], np.full(len(order), place), score[order], keys[row[order]])
                    for column, values in zip(found, hits):
                        column.append(values)
        anchor, place, score, key = (np.concatenate(c) for c in found)
        return pa.table({"anchor": anchor, "place": place.astype(np.int32), "score": score, "key": key})

    return search


def mine_negatives(
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    sample_rows: int = SAMPLE,
    leaf_rows: int = LEAF_ROWS,
    anchor_rows: int = ANCHOR_ROWS,
) -> DataFrame:
    """The best negatives of every anchor and positive, one row each.

    Scores are inner products of vectors whose components were multiplied by
    ``scale`` and rounded down.  Rows where the condition ``anchors`` holds are
    anchors; their positives are the ``positives`` best other rows of the same
    label.  Negatives have another label and ``least_percent`` to 100 % of the
    positive's score.  Equal scores rank by smaller ``key``.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows take no part if key, label, vector or a component
    is NULL or a component is not finite.  Shorter vectors count as filled up
    with zeros.  Repeated rows are rows like any other.  Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "hard_negatives")
    rows = _whole_vectors(vectors, anchors, key, vector, label, scale)
    share = F.pmod(F.xxhash64("key", "vec"), F.lit(2**20)) < 2**20 * sample_rows / max(1, rows.count())
    sample = rows.where(share).select("key", "label", "vec").limit(2 * sample_rows).toArrow()
    tree = VectorTree(_matrix(sample["vec"]))

    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in rows.schema), *T._parse_datatype_string(_PLACED).fields])
    rows.mapInArrow(_place(tree, schema.names), schema).write.parquet(f"{folder}/placed")
    stored = spark.read.schema(schema).parquet(f"{folder}/placed")
    placed = stored.where("number is not null").drop("ranges")
    ranges = stored.select(F.explode("ranges").alias("r")).select("r.*").groupBy("node", "point", "child")
    tree.widen([tuple(r) for r in ranges.agg(F.min("least"), F.max("most")).collect()])

    # A leaf with many rows has several parts, and so have the anchors.
    sizes = dict(placed.groupBy("leaf").count().collect())
    parts = F.element_at(F.lit([ceil(sizes.get(leaf, 1) / leaf_rows) for leaf in range(tree.leaves)]), F.col("leaf") + 1)
    asking = placed.where("anchor").select("number", "key", "label", "vec")
    groups = F.lit(ceil(max(1, asking.count()) / anchor_rows))

    def dealt(among: Column) -> Column:
        """One of ``among`` groups, of the same type as a sequence of them: both sides of a cogroup are hashed as they are."""
        return F.pmod(F.xxhash64("number"), among).cast("int")

    leaf_parts = placed.withColumns({"part": dealt(parts), "visitors": F.explode(F.sequence(F.lit(0), groups - 1))})
    leaf_parts = leaf_parts.select("leaf", "part", "visitors", "number", "key", "label", "vec")

    def best(searching: DataFrame, same: bool, wanted: int) -> DataFrame:
        visiting = T.StructType([*searching.schema.fields, T.StructField("leaves", T.ArrayType(T.IntegerType()))])
        visits = searching.mapInArrow(_visits(tree, sample, same, wanted), visiting)
        visits = visits.withColumn("leaf", F.explode("leaves")).drop("leaves")
        visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        visits = visits.withColumn("visitors", dealt(groups))
        group = ["leaf", "part", "visitors"]
        hits = leaf_parts.groupBy(group).cogroup(visits.groupBy(group)).applyInArrow(_search(same, wanted), _HITS)
        order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "key")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    everything = F.array(F.struct(F.lit(0).alias("place"), F.lit(-(2**62)).alias("least"), F.lit(2**62).alias("most")))
    near = best(asking.withColumn("windows", everything), True, positives)
    near.write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")
    lowest = F.ceil(F.col("score") * least_percent / 100)
    windows = near.groupBy(F.col("anchor").alias("number")).agg(
        F.collect_list(F.struct(F.col("rank").alias("place"), lowest.alias("least"), F.col("score").alias("most"))).alias("windows")
    )
    hits = best(asking.join(windows, "number"), False, negatives)
    chosen = near.select("anchor", F.col("rank").alias("place"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        hits.join(chosen, ["anchor", "place"])
        .join(asking.select(F.col("number").alias("anchor"), F.col("key").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
