"""Pack tokenized documents into training sequences of fixed length.

The documents of a partition form one stream of token ids, in their order.
Dynamic programming chooses where to cut it into windows: after a document for
free, after a sentence at a small price, elsewhere at a higher one.  It
minimises these prices plus the padding.  The best start of a window that ends
at a given cut is the minimum over the cuts within one window length before
it, which a monotone queue keeps at hand, so the work is linear.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.text import read_table, text_or_empty

#: Token id put after every document.
END_OF_DOCUMENT = 0
#: Price, in padded tokens, of a cut after a sentence and of one inside it.
SENTENCE_CUT, INNER_CUT = 2, 12
#: Tokens after which a sentence without an end may be cut inside.
INNER_STEP = 32
#: Tokens that are packed at once.
STREAM_TOKENS = 4_000_000
_SPECIAL = "<|endoftext|>"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks_file: str):
    """The tokenizer, and for each of its ids whether a sentence may end there."""
    import base64

    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_SPECIAL: len(ranks)})
    ends = np.zeros(len(ranks) + 1, dtype=bool)
    ends[[rank for token, rank in ranks.items() if token.rstrip(b" \"')")[-1:] in (b".", b"!", b"?", b"\n")]] = True
    return encoding, ends


def encode(text: str, ranks_file: str) -> np.ndarray:
    return _encoding(ranks_file)[0].encode_to_numpy(text, allowed_special="all")


def best_cuts(positions: np.ndarray, prices: np.ndarray, length: int) -> list[int]:
    """Ends of the windows that cost least.

    ``positions`` are the allowed cuts in ascending order, from 0 to the end
    of the stream, at most ``length`` apart; ``prices`` is what each costs.
    """
    at, price = positions.tolist(), prices.tolist()
    before = [0] * len(at)
    # A window from i to j pads length - (at[j] - at[i]); cost[i] + at[i] is the part that depends on i.
    starts = deque([(0, 0)])
    for j in range(1, len(at)):
        end = at[j]
        while end - at[starts[0][1]] > length:
            starts.popleft()
        least, before[j] = starts[0]
        value = least + length - end + price[j] + end
        while starts and starts[-1][0] >= value:
            starts.pop()
        starts.append((value, j))
    cuts, j = [], len(at) - 1
    while j > 0:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def plan_windows(ids: np.ndarray, document_ends: np.ndarray, sentence_end: np.ndarray, length: int) -> np.ndarray:
    """Ends of the windows of one stream.

    What is left for the last window is cut at powers of two, which need no padding.
    """
    price = np.full(len(ids) + 1, -1, dtype=np.int64)  # -1: no cut here
    price[1:][sentence_end[ids]] = SENTENCE_CUT
    price[0] = 0
    price[document_ends] = 0
    natural = np.flatnonzero(price >= 0)
    steps = np.diff(natural) - 1
    for step in range(INNER_STEP, int(steps.max(initial=0)) + 1, INNER_STEP):
        price[natural[:-1][steps >= step] + step] = INNER_CUT
    positions = np.flatnonzero(price >= 0)
    prices = price[positions]
    cuts = best_cuts(positions, prices, length)
    start, end = (cuts[-2] if len(cuts) > 1 else 0), cuts[-1]
    tail = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        tail.append(start)
    return np.array(cuts[:-1] + tail, dtype=np.int64)


def _pieces(ids: np.ndarray, sizes: np.ndarray, sentence_end: np.ndarray, length: int) -> dict:
    """Pieces of a stream of documents with these numbers of ids."""
    ends = np.cumsum(sizes)
    windows = plan_windows(ids, ends, sentence_end, length)
    stops = np.flatnonzero(np.bincount(np.concatenate((ends, windows))))
    starts = np.concatenate(([0], stops[:-1]))
    document = np.searchsorted(ends, starts, side="right")
    window = np.searchsorted(windows, starts, side="right")
    window_start = np.concatenate(([0], windows[:-1]))[window]
    return {
        "document": document,
        "start": starts - (ends - sizes)[document],
        "tokens": sizes[document],
        "window": window,
        "offset": starts - window_start,
        "ids": [ids[a:b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())],
        "length": stops - starts,
        "n_windows": len(windows),
    }


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 1024, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pieces of all documents, laid into sequences of at most ``length`` tokens.

    Returns for each piece the document's ``key``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian 32-bit unsigned),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in that sequence).
    Each document ends in id 0, so a NULL or empty text still has one piece.
    Repeated rows are packed as documents of their own.  ``length`` is a power
    of two.  ``ranks_file`` holds a byte-level BPE vocabulary as ranks.
    """
    rows = docs.select(docs[key].alias("key"), text_or_empty(docs[text]).alias("txt"))
    columns = ["start long", "length long", "ids binary", "doc_tokens long", "sequence_id long", "offset long"]
    schema = T.StructType([T.StructField("key", rows.schema["key"].dataType)] + T._parse_datatype_string(", ".join(columns)).fields)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, sentence_end = _encoding(ranks_file)
        end = np.array([END_OF_DOCUMENT], dtype="<u4")
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            keys, texts = batch.columns
            waiting, size, first = [], 0, 0
            for i in range(len(texts) + 1):
                if i < len(texts):
                    ids = np.append(encode(texts[i].as_py(), ranks_file), end)
                    waiting.append(ids)
                    size += len(ids)
                if waiting and (size >= STREAM_TOKENS or i == len(texts)):
                    out = _pieces(np.concatenate(waiting), np.array([len(ids) for ids in waiting]), sentence_end, length)
                    yield pa.RecordBatch.from_arrays(
                        [
                            keys.take(pa.array(out["document"] + first)),
                            pa.array(out["start"], pa.int64()),
                            pa.array(out["length"], pa.int64()),
                            pa.array(out["ids"], pa.binary()),
                            pa.array(out["tokens"], pa.int64()),
                            pa.array(out["window"] + sequence, pa.int64()),
                            pa.array(out["offset"], pa.int64()),
                        ],
                        names=schema.names,
                    )
                    sequence += out["n_windows"]
                    waiting, size, first = [], 0, i + 1

    return rows.mapInArrow(pack, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document of ``documents`` lies, with a checksum of its ids."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_table(spark, folder, "documents"), ranks_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
