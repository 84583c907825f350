"""Corpus operators against brute force over small made-up rows with odd values."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.llm import (
    credentials,
    exact_copies,
    license_scan,
    mixture,
    packing,
    quality_model,
    quality_rules,
    shingles,
    similar_texts,
    token_counts,
    url_rules,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = [f"w{i * 7919 % 997}" for i in range(400)]
TEXTS = [
    None, "", "  \n ", "one", "ONE", "two words", " ".join(PROSE[:120]), " ".join(PROSE[:120]).upper(),
    " ".join(PROSE[:118] + ["x", "y"]), " ".join(PROSE[60:180]), "the the the\nsame line\nsame line\n" * 9, "É é ｆ " * 30, "a" * 5000,
    " ".join(PROSE * 20),
]
# Column names that the operators use themselves must not disturb them.
COLUMNS = "doc_id long, text string, source string, row string, number long, size string, kept int, n int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a"][i % 3], "r", 1, "s", 0, None) for i, t in enumerate(TEXTS)]
    rows += [rows[6], rows[6], (None, "one", "a", None, None, None, None, None), (99, TEXTS[6], "b", "r", 1, "s", 0, None)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return docs.select("doc_id", "text").collect()


def lower(text):
    return (text or "").encode().lower().decode()


@pytest.mark.parametrize("table_bytes", [2**24, 2000])
def test_exact_copies(docs, rows, table_bytes):
    groups = defaultdict(list)
    for i, text in rows:
        groups[lower(text)].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = Counter((i, keep[lower(t)], len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in rows)
    got = exact_copies.match_copies(docs, table_bytes=table_bytes).cache()
    assert Counter(map(tuple, got.select("row.doc_id", "keep", "group_size", "text_sha256").collect())) == expected
    kept = got.where("kept").select("row.*")
    assert kept.columns == docs.columns
    assert sorted(lower(r["text"]) for r in kept.collect()) == sorted(groups)


def test_similar_texts(docs, rows):
    def shingles(text):
        words = lower(text).encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = similar_texts.group_similar(docs).cache()
    expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, got.select("row.doc_id", "n_shingles", "component").collect())) == expected
    assert got.where("kept").count() == len(set(group))


def edited_copies(seed):
    """200 made-up texts, each edited from an earlier one."""
    rng, texts = np.random.default_rng(seed), [[f"w{i}" for i in range(60)]]
    while len(texts) < 200:
        words = list(texts[rng.integers(len(texts))])
        at = rng.integers(len(words))
        words[at : at + rng.integers(4)] = [f"e{len(texts)}x{k}" for k in range(rng.integers(4))]
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("seed", [5, 9])
def test_families_of_edited_copies_are_whole(spark, seed):
    texts = edited_copies(seed)
    sets, group = [set(shingles.shingle_set(t.encode()).tolist()) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = similar_texts.group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert dict(got.select("row.doc_id", "component").collect()) == dict(enumerate(group))


def test_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in (1, 50, 700, 5000):
        one = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        other = np.unique(np.append(one[size // 9 :], rng.integers(0, 2**64, size // 9, dtype=np.uint64)))
        bits = int(np.bitwise_count(shingles.sketch(one) ^ shingles.sketch(other)).sum())
        assert bits <= len(np.setxor1d(one, other))


def test_linked_sets_meet_again_unless_the_hub_connects_them():
    rng, met = np.random.default_rng(7), 0

    def edited(base, cut, new):
        return np.unique(np.append(rng.permutation(base)[cut:], rng.integers(0, 2**64, new, dtype=np.uint64)))

    def link(a, b):
        return shingles.linked(len(np.intersect1d(a, b)), len(a), len(b))

    for _ in range(3000):
        hub = np.unique(rng.integers(0, 2**64, rng.integers(1, 80), dtype=np.uint64))
        one = edited(hub, rng.integers(0, len(hub)), rng.integers(1, 12) if rng.random() < 0.5 else 0)
        other = edited(one, rng.integers(0, len(one) // 6 + 1), rng.integers(0, 4))
        if link(one, other) and not (link(one, hub) and link(other, hub)):
            again = [shingles.beyond(s, hub, len(np.intersect1d(s, hub)), -5) for s in (one, other)]
            assert len(np.intersect1d(*again))
            met += 1
    assert met > 1000


def test_quality_measures(docs, rows):
    def measures(text):
        words, places = WORD.findall(text or ""), defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = {k for p in places.values() if len(p) > 1 for i in p for k in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return len(words), len("".join(words)), len(lines) - len(set(lines)), len(repeated)

    judged = quality_rules.judge_quality(docs).cache()
    got = judged.select("row.doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter((i, *measures(t)) for i, t in rows)
    assert quality_rules.judge_quality(docs).where("kept").select("row.*").columns == docs.columns


def test_secrets_by_themselves_and_in_company(spark):
    # Made-up credentials, none of them real.
    mixed = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG5hJ7k"
    texts = [
        "password = hunter2hunter2 é", "secret=api_key: abcdefghijklmnop", f"id AKIA{'Q' * 16} and {mixed}", f"only {mixed}",
        "user=maria pwd token: short1 at https://db.example/x", "user=maria alone", "0123456789abcdef0", None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: [tuple(f) for f in r[1]] for r in credentials.find_secrets(df).select("row.doc_id", "found").collect()}
    assert found[0] == [("assign", 0, 25)] and found[1] == [] and found[3] == [] and found[5] == [] and found[7] == []
    assert found[2] == [("access", 3, 23), ("mixed", 28, 28 + len(mixed))]
    assert [f[0] for f in found[4]] == ["login", "short", "endpoint"]
    assert found[6] == [("hex", 0, 17)]


def test_url_rules(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "Example.com", "/en/a")]
    urls = [None, "", "no scheme", "http://example.com", "https://WWW.Example.com/en/b?x", "http://a.example.com/en/ab#c",
            "http://myexample.com/en/", "http://example.com/en", "x://://com/", "http://example.org/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id long, url string")
    rule_table = spark.createDataFrame(rules, "action string, host string, path string")
    got = Counter((r[0], r[1], r[2]) for r in url_rules.match_url_rules(pages, rule_table).select("row.page_id", "rule", "verdict").collect())
    expected = [None, None, None, None, "www.example.com/en/", "example.com/en/a", "com/", "com/", None, None]
    assert {(i, rule) for i, rule, _ in got} == set(enumerate(expected)) and set(got.values()) == {2}
    assert url_rules.match_url_rules(pages, rule_table.limit(0)).where("verdict = 'allow' and rule is null").count() == 20


def test_mixture_meets_its_targets(spark, docs):
    sizes = spark.createDataFrame([(i, f"s{i % 4}" if i % 5 else None, i % 37) for i in range(3000)] + [(None, "tiny", 3)], "doc_id long, source string, size long")
    got = mixture.mix_sources(sizes).collect()
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert len(got) == 3001 and abs(sum(target.values()) - sum(r["size"] for r in got)) < 1e-3
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    mixed = mixture.repeat_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r["text"] or "")) for r in mixed.collect())
    assert abs(words - sum(len(WORD.findall(r["text"] or "")) for r in docs.collect())) <= 5
    assert mixture.mix_sources(sizes.limit(0)).count() == 0


def test_tokens_equal_the_tokenizer(docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts.count_tokens(docs, path).select("row.doc_id", "n_tokens").collect()
    assert Counter(map(tuple, got)) == Counter((i, len(model.encode(t or ""))) for i, t in rows)
    odd = [" a", "a ", "  a  b  ", "▁", "<s> </s>", "a\x00b", "\t\n ", "日本語 テキスト"]
    assert token_counts.count_pieces(odd, path) == [len(model.encode(t)) for t in odd]


def test_packing_is_a_round_trip(docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.where("number is null or doc_id <> 6"), os.path.join(folder, "byte_bpe_50k.tiktoken"), length=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], p["ids"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in rows:
        if i != 6:
            ids = np.frombuffer(b"".join(bytes(x) for _, x in sorted(by_doc[i])), dtype="<u4").tolist()
            assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256


def test_cuts_cost_least():
    rng = np.random.default_rng(3)
    for _ in range(40):
        positions = np.concatenate(([0], np.cumsum(rng.integers(1, 9, 12))))
        prices = rng.integers(0, 6, len(positions))

        def cost(cuts):
            return sum(16 - (b - a) + prices[np.searchsorted(positions, b)] for a, b in zip([0, *cuts], cuts))

        best = {0: 0}
        for j in range(1, len(positions)):
            best[j] = min(best[i] + 16 - positions[j] + positions[i] + prices[j] for i in range(j) if positions[j] - positions[i] <= 16)
        assert cost(packing.best_cuts(positions, prices, 16)) == best[len(positions) - 1]


def test_quality_scores_on_held_out_texts(spark):
    rng = np.random.default_rng(5)

    def text(good):
        words = rng.choice(PROSE, 60)
        return " ".join(words) if good else " ".join(f"{w} |" for w in words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality_model.train(df.where("doc_id < 400"))
    scored = quality_model.score_quality(df.where("doc_id >= 400"), weights).select("row.label", "score").collect()
    assert np.mean([(s >= 0.5) == bool(label) for label, s in scored]) > 0.95
    assert not quality_model.train(df.limit(0)).any()


def test_licenses_survive_edits_and_repeats():
    templates = {n: [w.lower() for w in re.findall(r"\w+(?:[.-]\w+)*", t)] for n, t in license_scan.LICENSES.items()}
    mit = license_scan.LICENSES["MIT"]
    edited = "intro words " + mit.replace("free of charge", "entirely free of charge").replace("merge, ", "") + " more prose"
    notice = "Released under the MIT License."
    assert [f[0] for f in license_scan.scan(edited, templates)] == ["MIT"]
    assert [f[:3] for f in license_scan.scan(f"{notice}\nx y\n{notice}", templates)] == [("MIT notice", 0, 30), ("MIT notice", 36, 66)]
    assert license_scan.scan("the license of the software is a word", templates) == [] == license_scan.scan("", templates)


def test_every_license_copy_is_found():
    templates = {n: [w.lower() for w in re.findall(r"\w+(?:[.-]\w+)*", t)] for n, t in license_scan.LICENSES.items()}
    mit = license_scan.LICENSES["MIT"]
    changed = mit.replace("merge", "combine")
    assert [f[0] for f in license_scan.scan("\n".join([changed, mit, changed, changed]), templates)] == ["MIT"] * 4
    notice = "Distributed under the MIT License."
    assert [f[:3] for f in license_scan.scan(f"{notice} {'x ' * 40} released", templates)] == [("MIT notice", 12, 33)]
    middle = len(mit) // 2 + mit[len(mit) // 2 :].index(" ")
    assert [f[0] for f in license_scan.scan(mit[:middle] + " other" * 80 + mit[middle:], templates)] == ["MIT"]
