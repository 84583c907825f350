"""Find passages of test questions and answers in documents.

Test items are cut into windows of consecutive words in lower case, and all
windows go into one Aho-Corasick automaton whose letters are words.  It reads
every document once, whatever the number of windows.  The words it hits are
then looked up in the original text, so passages are given by their place
there.  Windows that would take too much memory together are spread over
several automatons, which read the documents in turn.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.text import ascii_lower, read_table, text_or_empty
from blotter.workspace import ensure_checkpoint_dir

#: A word in lower case: ASCII letters and digits, and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a window.
WINDOW = 10
#: Windows that one automaton holds, about 100 MB of memory.
MOST_WINDOWS = 200_000
_CASED_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Turns UTF-8 text into lower-case words between spaces.
_TO_WORDS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_FOUND = "n_words long, passages array<struct<first int, last int, start int, end int>>, items array<string>"


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct pairs of ``words`` (a window, joined by spaces) and ``item``; a shorter item is one window, an empty one has none."""
    words = items.select(
        text_or_empty(items[key].cast("string")).alias("item"),
        F.regexp_extract_all(ascii_lower(text_or_empty(items[text])), F.lit(WORD), F.lit(0)).alias("w"),
    ).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    windows = F.transform(starts, lambda i: F.array_join(F.slice("w", i, window), " "))
    return words.select(F.explode(windows).alias("words"), "item").distinct()


class Matcher:
    """One automaton over windows of words."""

    def __init__(self, windows: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        by_words = defaultdict(list)
        for words, item in windows:
            by_words[tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words.encode().split(b" "))].append(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, items in by_words.items():
            self.automaton.add_word(key, (len(key), items))
        if by_words:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Places (first and last word) of all windows in ``words``, by their ends, and the items that they belong to."""
        if not self.numbers:
            return [], set()
        places, items = [], set()
        number = self.numbers.get
        for last, (size, owners) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            places.append((last - size + 1, last))
            items.update(owners)
        return places, items


def merged(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Passages that ``places`` cover together; places that touch become one."""
    passages: list[tuple[int, int]] = []
    for first, last in sorted(places):
        if passages and first <= passages[-1][1] + 1:
            passages[-1] = (passages[-1][0], max(last, passages[-1][1]))
        else:
            passages.append((first, last))
    return passages


def spans(text: str, passages: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and end (code points, end exclusive) in the original ``text`` of passages given by word numbers."""
    words = [m.span() for m in _CASED_WORD.finditer(text)]
    return [(words[first][0], words[last][1]) for first, last in passages]


def _scan(windows: list[tuple[str, str]], names: list[str]):
    """Add the passages and items of ``windows`` to those that each text has already."""
    place = pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(windows)
        for batch in batches:
            row, texts, passages, items = batch.columns
            sizes, covered, owners = [], [], []
            for text, before, known in zip(texts, passages.to_pylist(), items.to_pylist()):
                text = text.as_py()
                words = text.translate(_TO_WORDS).split()
                places, found = matcher.find(words)
                if places:
                    stretches = merged([(p["first"], p["last"]) for p in before] + places)
                    before = [
                        {"first": a, "last": b, "start": start, "end": end}
                        for (a, b), (start, end) in zip(stretches, spans(text.decode(), stretches))
                    ]
                sizes.append(len(words))
                covered.append(before)
                owners.append(sorted(found.union(known)))
            columns = [row, pa.array(sizes, pa.int64()), pa.array(covered, pa.list_(place)), pa.array(owners, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return scan


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    most_windows: int = MOST_WINDOWS,
) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) and what each text shares with the test ``items``.

    ``n_words`` counts its words.  ``passages`` lists each stretch covered by
    windows of items: numbers of its first and last word (from 0), start and end
    in the text (code points, end exclusive).  ``items`` holds the keys of these
    items as text, in order.  NULL and empty texts
    have no words and no windows.  Items that repeat a key count as one, and
    those without a key together as one named ''.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    windows = item_windows(items, item_key, item_text, window).checkpoint()
    parts = max(1, ceil(windows.count() / most_windows))
    rows = docs.select(F.struct("*").alias("row"))
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(_FOUND).fields])
    nothing = [F.expr(f"cast(array() as {schema[name].dataType.simpleString()})").alias(name) for name in ("passages", "items")]
    found = rows.select("row", *nothing)
    for part in range(parts):
        chosen = windows.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part) if parts > 1 else windows
        scan = _scan([tuple(r) for r in chosen.collect()], schema.names)
        if part:
            found = found.checkpoint()
        texts = found.select("row", text_or_empty(F.col("row")[text]).cast("binary").alias("txt"), "passages", "items")
        found = texts.mapInArrow(scan, schema)
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of ``documents`` stand in passages of ``benchmark`` items, and of which ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1)
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )
