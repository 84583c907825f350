"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept.  Its result is
written to the shared checkpoint folder and read again, so a lost executor
costs at most one stage.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.exact_copies import match_copies
from blotter.llm.mixture import repeat_documents
from blotter.llm.packing import pack_documents
from blotter.llm.quality_rules import judge_quality
from blotter.llm.similar_texts import group_similar
from blotter.llm.text import read_table
from blotter.workspace import fresh_dir


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep to all quality thresholds."""
    return judge_quality(docs).where("kept").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return match_copies(docs).where("kept").select("row.*")


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return group_similar(docs).where("kept").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target proportions; documents repeat where a source is taken more than once."""
    return repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, laid into sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_poor_text),
    ("exact_copies", drop_exact_copies),
    ("similar_texts", drop_similar_texts),
    ("source_mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder of tables; the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
