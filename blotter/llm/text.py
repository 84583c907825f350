"""Words, ASCII case and table access shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.incidents import table_path

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(column: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def word_list(text: bytes) -> list[bytes]:
    """Words of UTF-8 text with A-Z in lower case; bytes.split() cuts at exactly the six ASCII spaces."""
    return text.lower().split()
