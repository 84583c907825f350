"""Fill-in-middle, passages of test items, and hard negatives against brute force, over small made-up rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import decontamination, fill_in_middle, hard_negatives
from blotter.llm.vector_tree import VectorTree

# Column names that the operators use themselves must not disturb them.
COLUMNS = "doc_id long, text string, row string, n int, form string, items string, txt string"
TEXTS = [None, "", " ", "a", "é𝄞\r\nb", "has <P> in it", "ends in <", "S>ab<M", "$1 \\ {2}", "𝄞" * 3000, "line\n" * 20_000, "x" * 70_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "r", 1, "f", "i", "t") for i, t in enumerate(TEXTS * 8)]
    return spark.createDataFrame([*rows, rows[4], (None, "no key", None, None, None, None, None)], COLUMNS).repartition(3)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(key, text, seed):
    """Length, form, part lengths and output, written down plainly."""
    n, digest = len(text), sha(f"{seed}:{'' if key is None else key}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("seed", [1, 7])
def test_texts_are_rearranged_and_restored(docs, seed):
    moved = fill_in_middle.fill_in_middle(docs, seed=seed)
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    got = moved.select("row.doc_id", "row.text", "n", "form", "prefix_chars", "middle_chars", "output", restored).collect()
    assert len(got) == docs.count() and {r[3] for r in got} == {"plain", "psm", "spm"}
    for key, text, *found, back in got:
        assert tuple(found) == rearranged(key, text or "", seed) and back == (text or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_middle_report(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = fill_in_middle.middle_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    for key, *found in got.collect():
        *parts, output = rearranged(key, TEXTS[key] or "", 1)
        assert found == [*parts, sha(output), sha(TEXTS[key] or "")]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def item_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shared_words(text, items, size=10):
    """Word count, numbers of hit words and keys of the items they belong to, by trying every window everywhere."""
    words, hit, owners = item_words(text), set(), set()
    for key, item in items:
        w = item_words(item)
        for window in [w[i : i + size] for i in range(max(1, len(w) - size + 1))] if w else []:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    owners.add("" if key is None else str(key))
    return len(words), hit, sorted(owners)


# Made up for the test: items that overlap, repeat, are short or empty.
COUNTING = " ".join(f"w{i}" for i in range(30))
ITEMS = [(1, COUNTING), (10, "W5, w6-w7 " + COUNTING[18:60]), (2, "Ünïque Frage?"), (2, "other text of it"), (3, ""), (4, None), (None, "no key here"), (5, "w1"), (1, COUNTING)]
PAGES = [
    None, "", "...", COUNTING, COUNTING.upper() + "!", "x " + COUNTING[:40] + " y", "Say: “no KEY   here” -- ünïque frage; ÜNÏQUE frage", "w1w2 w1",
    "a b " * 5000 + COUNTING[10:80] + " c" * 5000, f"{COUNTING[:50]} gap {COUNTING[40:]}",
]


@pytest.mark.parametrize("most_windows", [200_000, 9])
def test_passages_of_test_items(spark, most_windows):
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(PAGES)] * 2, "doc_id long, text string, items string, n_words int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.find_passages(docs, items, most_windows=most_windows).select("row.doc_id", "n_words", "passages", "items").collect()
    assert len(found) == 2 * len(PAGES)
    for key, n_words, passages, owners in found:
        words, hit, expected = shared_words(PAGES[key], ITEMS)
        assert (n_words, owners) == (words, expected)
        assert {i for p in passages for i in range(p["first"], p["last"] + 1)} == hit
        for p in passages:
            assert item_words(PAGES[key][p["start"] : p["end"]]) == item_words(PAGES[key])[p["first"] : p["last"] + 1]


def test_leak_report(spark, tmp_path):
    spark.createDataFrame(list(enumerate(PAGES)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    for key, *found in decontamination.document_leaks(spark, str(tmp_path)).collect():
        words, hit, owners = shared_words(PAGES[key], ITEMS)
        assert found == [words, len(hit), len(owners), sha(",".join(owners)), bool(hit)]
    none = decontamination.find_passages(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0))
    assert [tuple(r)[1:] for r in none.collect()] == [(1, [], [])]


def negatives(rows, anchors):
    """Hard negatives by sorting all rows for every anchor."""
    found = []
    for a, (anchor, own, vector) in enumerate(rows):
        if anchor % anchors:
            continue
        scored = [(-int(np.dot(vector, v)), key, label) for i, (key, label, v) in enumerate(rows) if i != a]
        for positive, positive_id, _ in sorted(s for s in scored if s[2] == own)[:5]:
            near = sorted(s for s in scored if s[2] != own and -80 * positive <= -100 * s[0] <= -100 * positive)
            found += [(anchor, positive_id, rank, key, -positive, -score) for rank, (score, key, _) in enumerate(near[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("sample_rows,leaf_rows,anchor_rows", [(8192, 65_536, 16_384), (600, 40, 7)])
def test_hard_negatives(spark, sample_rows, leaf_rows, anchor_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    vectors = np.floor(64 * (centres[rng.integers(12, size=900)] + 0.3 * rng.normal(size=(900, 6)))) / 64
    vectors[300:600] = vectors[300]  # a third of the rows are equal
    vectors[5] = 0
    rows = [(i, i % 4, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, [1.0] * 6, 1), (1005, 1, None, 1), (1010, 1, [None] * 6, 1), (1015, 1, [float("nan")] * 6, 1), (1020, 1, [float("inf")] * 6, 1), (None, 1, [1.0] * 6, 1)]
    short = [(901, 1, [3.0, 2.0], None), (902, 2, [], None)]
    df = spark.createDataFrame(rows + short + odd, "vec_id long, label int, embedding array<double>, leaf int").repartition(4)
    got = hard_negatives.mine_negatives(df, F.col("vec_id") % 15 == 0, sample_rows=sample_rows, leaf_rows=leaf_rows, anchor_rows=anchor_rows)
    whole = [(key, label, np.floor(256 * np.pad(np.array(v, dtype=float), (0, 6 - len(v)))).astype(int)) for key, label, v, _ in rows + short]
    expected = negatives(whole, 15)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 500
    assert hard_negatives.mine_negatives(df.limit(0), F.lit(True)).count() == 0


def test_tree_leaves_out_only_leaves_without_wanted_scores():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 9, size=(40, 3))[rng.integers(40, size=6000)] * 20 + rng.integers(-3, 3, size=(6000, 3))
    tree = VectorTree(vectors[:3000])
    leaves, scores = tree.place(vectors.astype(float)), vectors[:200] @ vectors.T
    most = np.quantile(scores, 0.99, axis=1)
    least = 0.8 * most
    reached = tree.reach(vectors[:200].astype(float), least, most)
    at, row = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]))
    assert reached[at, leaves[row]].all() and reached.mean() < 0.6
