"""Count the tokens of texts without tokenizing them.

A piece of this tokenizer never reaches from a character into the white space
after it.  So a text's count is the sum over its pre-tokens, each a run of
spaces with the characters behind it.  Every distinct pre-token is counted
once and joined to the pre-token frequencies of each text.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import read_table, text_or_empty

#: Texts whose frequency tables are held at once.
TEXTS_AT_ONCE = 200
#: Distinct pre-tokens, and longest of them, remembered between such groups.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 40
_SPACE = "▁"
_PRE_TOKEN = re.compile(f"{_SPACE}+[^{_SPACE}]*")


@lru_cache(maxsize=1)
def _model(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path), {}


def pre_tokens(text: str) -> Counter:
    """Frequencies of the pre-tokens; the tokenizer puts one space before a text."""
    return Counter(_PRE_TOKEN.findall(_SPACE + text.replace(" ", _SPACE))) if text else Counter()


def count_pieces(texts: list[str], model_file: str) -> list[int]:
    """Tokens of each text, as the tokenizer gives them for the whole text."""
    model, known = _model(model_file)
    totals = []
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        frequencies = [pre_tokens(t) for t in texts[first : first + TEXTS_AT_ONCE]]
        new = list(set().union(*frequencies).difference(known))
        # The model adds the first space itself; a space alone is one piece.
        known.update(zip(new, (max(1, len(ids)) for ids in model.encode([t[1:] for t in new], num_threads=1))))
        totals += [sum(n * known[t] for t, n in f.items()) for f in frequencies]
        if len(known) > REMEMBERED:
            known.clear()
        for t in new:
            if len(t) > LONGEST_REMEMBERED:
                known.pop(t, None)
    return totals


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``model_file`` is a BPE model of the sentencepiece library that every
    executor can open.  NULL counts as an empty text, which has no tokens.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(count_pieces(batch.tolist(), model_file), dtype="int64")

    txt = text_or_empty(docs[text])
    counted = docs.select(F.struct("*").alias("row"), F.octet_length(txt).cast("long").alias("n_bytes"), tokens(txt).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document of ``documents``, and whether it exceeds 4096 tokens."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), model_file)
    return counted.select("row.doc_id", "n_bytes", "n_tokens", "over_limit")
