"""Score the quality of texts with logistic regression on hashed word n-grams.

The model learns from a bounded sample of labelled documents, one document at
a time, by follow-the-regularised-leader updates.  These keep most weights at
exactly zero.  A score is the sparse dot product of a text's n-grams with the
weights, so scoring is one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp, sqrt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import read_table, text_or_empty

#: Hashed features; the weights are four bytes each.
BUCKETS = 2**18
#: Labelled documents that the model learns from, and how often it sees them.
SAMPLE_ROWS, EPOCHS = 10_000, 2
#: Step size, its smoothing, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
#: Words and runs of other signs.
_TOKEN = re.compile(r"\w+|[^\w\s]+")


class _Hashes(dict):
    """Hash of each token seen, emptied when it grows beyond 300,000 tokens."""

    def __missing__(self, token: str) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[token] = crc32(token.encode("utf-8", "surrogatepass"))
        return value


_hashes = _Hashes()


def features(text: str) -> np.ndarray:
    """Distinct buckets of a text's words and word pairs; 0 stands for the intercept.

    A word that repeats the one before it counts as one special word.
    """
    tokens = _TOKEN.findall(text)
    words = np.fromiter(map(_hashes.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    if len(words) > 1:
        words[1:][words[1:] == words[:-1]] = 1
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    mixed = np.concatenate((words, pairs)) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(np.append(mixed >> np.uint64(46), np.uint64(0))).astype(np.int64)


def learn(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes over (buckets, label) pairs in their order."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(epochs):
        for buckets, label in examples:
            w, value = weights(z[buckets], n[buckets]), 1 / sqrt(len(buckets))
            slope = (_probability(w.sum() * value) - label) * value
            grown = n[buckets] + slope * slope
            z[buckets] += slope - (np.sqrt(grown) - np.sqrt(n[buckets])) / ALPHA * w
            n[buckets] = grown
    return weights(z, n).astype(np.float32)


def _probability(margin: float) -> float:
    return 1 / (1 + exp(-max(-35.0, min(35.0, margin))))


def score(text: str, weights: np.ndarray) -> float:
    buckets = features(text)
    return _probability(float(weights[buckets].sum()) / sqrt(len(buckets)))


def train(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learnt from the ``rows`` labelled documents with the smallest hash of doc_id.

    ``labelled`` has doc_id, text and label (1 or 0; NULL labels are ignored).
    Without any labelled row all weights are 0 and every score is 0.5.
    """
    sample = labelled.where("label is not null").withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(rows)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [
            (order, features(text), label)
            for batch in batches
            for order, text, label in zip(batch["order"], batch["text"], batch["label"])
        ]
        examples.sort(key=lambda e: e[0])
        yield pd.DataFrame({"weights": [learn([(x, y) for _, x, y in examples]).tobytes()]})

    texts = sample.select("order", text_or_empty("text").alias("text"), F.col("label").cast("int").alias("label"))
    learnt = texts.repartition(1).mapInPandas(fit, "weights binary").first()
    return np.frombuffer(learnt[0], dtype=np.float32) if learnt else np.zeros(BUCKETS, dtype=np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) and ``score``, 0 to 1; NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([score(t, shared.value) for t in batch], dtype="float64")

    return docs.select(F.struct("*").alias("row"), scores(text_or_empty(docs[text])).alias("score"))


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the quarter that the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of ``documents``, learnt from three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id") & F.col("quality").isNotNull())
    # The sample is taken from the labels, so only its own texts are looked up.
    chosen = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    weights = train(docs.join(F.broadcast(chosen), "doc_id"))
    return score_quality(docs, weights).select(
        "row.doc_id",
        held_out("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
