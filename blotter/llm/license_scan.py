"""Find licence texts in documents by patience alignment.

A template and a stretch of a document are anchored on the words that occur
once in both.  The longest run of anchors in the same order is kept, and the
gaps between them are aligned in the same way.  The share of the template's
words that find their place is its coverage, which bears small edits,
insertions and other line breaks.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.license_texts import LICENSES, NAMES
from blotter.llm.text import read_table, text_or_empty

#: Least share of a template's words that must be found.
COVERAGE = 0.8
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
FOUND = "array<struct<license string, start int, end int, coverage double>>"


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest sequence of pairs (in order of the first number) whose second numbers rise."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        tops[pile : pile + 1], last[pile : pile + 1] = [b], [i]
        before[i] = last[pile - 1] if pile else -1
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(template: list[str], words: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words, in order: (place in ``template``, place in ``words``)."""
    aligned, todo = [], [(0, len(template), 0, len(words))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and template[a] == words[b]:
            aligned.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and template[a_end - 1] == words[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            aligned.append((a_end, b_end))
        here, there = Counter(template[a:a_end]), Counter(words[b:b_end])
        place = {w: i for i, w in enumerate(words[b:b_end], b) if there[w] == 1}
        anchors = _rising([(i, place[w]) for i, w in enumerate(template[a:a_end], a) if here[w] == 1 and w in place])
        for i, j in anchors:
            aligned.append((i, j))
            todo.append((a, i, b, j))
            a, b = i + 1, j + 1
        if anchors:
            todo.append((a, a_end, b, b_end))
    return sorted(aligned)


def _apart(finds: list[tuple], rank: Callable[[tuple], tuple]) -> list[tuple]:
    """The finds (name, start, end, words in place) that overlap none of a better rank, by place."""
    chosen: list[tuple] = []
    for find in sorted(finds, key=rank):
        i = bisect_left(chosen, find[1], key=lambda c: c[1])
        if (i == 0 or chosen[i - 1][2] <= find[1]) and (i == len(chosen) or find[2] <= chosen[i][1]):
            chosen.insert(i, find)
    return chosen


def _holds(words: list[str], phrases: list[list[str]]) -> bool:
    """Every phrase stands in ``words`` without others in between."""
    return all(any(words[i : i + len(p)] == p for i in range(len(words) - len(p) + 1)) for p in phrases)


def _copies(
    name: str, template: list[str], words: list[str], places: dict[str, list[int]], coverage: float, phrases: list[list[str]]
) -> list[tuple]:
    """Copies of one template that hold its ``phrases``: name, start, end and number of words in place."""
    size, slack = len(template), len(template) // 4 + 2
    least = max(1, ceil(coverage * size - 1e-9))
    # A copy lacks at most size - least words, so it holds one of any size - least + 1.
    rarest = sorted(range(size), key=lambda q: len(places.get(template[q], ())))[: size - least + 1]
    wanted, finds = Counter(template), set()
    for start in sorted({p - q for q in rarest for p in places.get(template[q], ())}):
        around = Counter(words[max(0, start - size - slack) : start + 2 * size + slack])
        if sum(min(n, around[w]) for w, n in wanted.items()) < least:
            continue
        # As it stands, with small edits, and with up to a template's length of other words after or before.
        close, wide = [(0, 0), (slack, slack)], [(slack, size + slack), (size + slack, slack)]
        for stretches in (close, wide):
            before = len(finds)
            for ahead, behind in stretches:
                first = max(0, start - ahead)
                pairs = align(template, words[first : max(0, start + size + behind)])
                if len(pairs) >= least:
                    begin, end = first + pairs[0][1], first + pairs[-1][1] + 1
                    if _holds(words[begin:end], phrases):
                        finds.add((name, begin, end, len(pairs)))
            if len(finds) > before:
                break
    # Other words in between count against a find, else parts of two copies could pass for one.
    return _apart(list(finds), lambda f: (f[2] - f[1] - 2 * f[3], f[1]))


def split_words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def scan(
    text: str, templates: dict[str, list[str]], coverage: float = COVERAGE, names: dict[str, list[str]] = NAMES
) -> list[tuple[str, int, int, float]]:
    """Licences in a text: name, start and end (code points) and coverage, by place.

    Stretches are aligned around so many of a template's words, the rarest in
    the text, that every copy holds one of them.  Of overlapping finds the one
    with more words in place stays.  ``names`` lists the phrases that a copy of
    a licence must hold, so that none passes for a relative.
    """
    tokens = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in tokens]
    there = set(words)
    places: dict[str, list[int]] = {}
    found = []
    for name, template in templates.items():
        if not template or sum(w in there for w in template) < coverage * len(template):
            continue
        if not places:
            for i, w in enumerate(words):
                places.setdefault(w, []).append(i)
        found += _copies(name, template, words, places, coverage, [split_words(p) for p in names.get(name, ())])
    chosen = _apart(found, lambda f: (-f[3], f[1], f[0]))
    return [(name, tokens[a][0], tokens[b - 1][1], n / len(templates[name])) for name, a, b, n in chosen]


def find_licenses(
    docs: DataFrame,
    licenses: dict[str, str] = LICENSES,
    text: str = "text",
    coverage: float = COVERAGE,
    names: dict[str, list[str]] = NAMES,
) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) and ``found``: the licences in each text.

    NULL and empty texts have an empty list; repeated rows are scanned one by one.
    """
    templates = {name: split_words(t) for name, t in licenses.items()}

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fields = ("license", "start", "end", "coverage")
        for batch in batches:
            yield pd.Series([[dict(zip(fields, f)) for f in scan(t, templates, coverage, names)] for t in batch], dtype="object")

    return docs.select(F.struct("*").alias("row"), found(text_or_empty(docs[text])).alias("found"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in every document of ``documents``: how many, their names in order, and the best coverage."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        F.size("found").cast("long").alias("n_licenses"),
        F.col("found.license").alias("licenses"),
        F.array_max("found.coverage").alias("coverage"),
        "found",
    )
