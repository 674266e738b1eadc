"""Lexical search, resampling and license scans against plain Python over whole small tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from creditlens.llm import jobs, lexical_search, licenses, resampling, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, word string, score double, rank int, row int, label string, run long"

# Made-up texts: nulls, blanks, repeats, ties and signs beyond ASCII.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \n-"), (4, "Ärger über İstanbul 42"), (5, "MIT License"), (6, "mit-license; MIT\nlicense"),
    (7, "mit licenses"), (8, "CC-BY cc by GNU General Public Licence"), (9, "gnu general public license " * 3), (10, "MIT License"),
    (11, "alpha beta gamma " * 30), (12, "alpha beta gamma " * 30), (13, "word " * 5000), (None, "alpha"),
]
ITEMS = [(1, "alpha gamma gamma 42"), (2, None), (3, "nowhere"), (4, "license MIT"), (4, "über"), (None, "alpha")]


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_search(rows, items, most=20):
    docs = [(i, Counter(tokens(t))) for i, t in rows]
    docs = [(i, c, c.total()) for i, c in docs if c]
    n_docs, n_words = len(docs), sum(n for *_, n in docs)
    held = Counter(t for _, c, _ in docs for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c, n in docs:
            m = 75 + 25 * n * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in tokens(text)
                if t in c
            )
            if score and i is not None:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)}
    return out


def expected_draw(rows, target, runs=1, buckets=10_000, percent=10, least=20):
    def features(text):
        w = tokens(text)
        return [crc32(" ".join(w[a : a + n]).encode()) % buckets for n in range(1, runs + 1) for a in range(len(w) - n + 1)]

    s = Counter(f for _, text in rows for f in features(text))
    t = Counter(f for text in target for f in features(text))

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))

    out, order = [], []
    for i, text in rows:
        own = features(text)
        weight = sum(map(gain, own))
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        if len(tokens(text)) >= least:
            order.append((-score, i, len(out)))
        out.append([i, len(own), weight, score, None])
    for rank, (*_, at) in enumerate(sorted(order)[: percent * len(order) // 100], 1):
        out[at][4] = rank
    return sorted(map(tuple, out), key=str)


def expected_phrases(text):
    w = tokens(text)
    places = [
        (at, label)
        for phrase, label in licenses.PHRASES.items()
        for at in range(len(w))
        if w[at : at + len(phrase.split())] == phrase.split()
    ]
    starts = [at for at, _ in places] or [None]
    return len(w), len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places}))


@pytest.fixture(scope="module")
def documents(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    return [tuple(r) for r in rows]


@pytest.fixture(scope="module")
def benchmark_items(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).select("item_id", "text").collect()
    return {r[0]: r[1] for r in rows}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "x", 1.0, 2, 3, "y", 4) for r in ODD_ROWS], SCHEMA)


def test_search_of_the_sample(spark, sf001, documents, benchmark_items):
    found = jobs.documents_for_items(spark, sf001).collect()
    assert set(map(tuple, found)) == expected_search(documents, benchmark_items)
    assert len(found) == len(set(map(tuple, found)))


def test_search_of_odd_rows(spark, odd, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    want = expected_search(ODD_ROWS, {1: ITEMS[0][1], 3: "nowhere", 4: "license MIT"}, 3)
    assert set(map(tuple, lexical_search.search_documents(odd, items, 3).collect())) == want
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 12)
    assert set(map(tuple, lexical_search.search_documents(odd, items, 3).collect())) == want


def test_search_without_rows(spark, odd):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search_documents(odd.where("false"), items).count() == 0
    assert lexical_search.search_documents(odd, items.where("false")).count() == 0


def test_grid_finds_the_best_sums():
    import numpy as np

    rng = np.random.default_rng(3)
    impacts = np.where(rng.random((60, 500)) < 0.1, rng.integers(1, 50, (60, 500)), 0)
    term, doc = np.nonzero(impacts)
    grid = lexical_search.ImpactGrid(term, doc, impacts[term, doc], 9)
    for _ in range(50):
        terms, counts = rng.choice(60, 5, replace=False), rng.integers(1, 4, 5)
        scores = counts @ impacts[terms]
        least = np.sort(scores)[-7]
        docs, found = grid.search(terms, counts, 7, 1)
        assert set(np.flatnonzero(scores >= max(least, 1))) <= set(docs) and (scores[docs] == found).all()


def test_search_counts_long_texts_in_parts(monkeypatch):
    import numpy as np
    import pyarrow as pa

    text = " ".join(f"w{i % 7}" for i in range(1000))
    part = pa.RecordBatch.from_arrays([pa.array([text])], ["text"])
    vocabulary = np.unique(words.Words(pa.array(["w1 w3 other"])).hashes())
    whole = lexical_search._term_counts(part, vocabulary)
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 50)
    for got, want in zip(lexical_search._term_counts(part, vocabulary), whole):
        assert (got == want).all()


def test_draw_from_the_sample(spark, sf001, documents, benchmark_items):
    found = jobs.benchmark_like_documents(spark, sf001).collect()
    assert sorted(map(tuple, found), key=str) == expected_draw(documents, list(benchmark_items.values()))


def test_draw_with_runs_of_words(odd, spark):
    target = spark.createDataFrame([("alpha beta",), (None,)], "text string")
    found = resampling.resample(odd, target, percent=60, least_words=2, longest_run=3, buckets=97).collect()
    want = expected_draw(ODD_ROWS, ["alpha beta", None], 3, 97, 60, 2)
    assert sorted(map(tuple, found), key=str) == want


def test_features_of_long_texts(monkeypatch):
    text = " ".join(f"w{random.Random(i).randrange(50)}" for i in range(500)).encode()
    whole = Counter(f for sums in resampling._features(text, 3) for f in sums)
    for size in (1, 7, 100):
        monkeypatch.setattr(resampling, "PIECE_BYTES", size)
        assert Counter(f for sums in resampling._features(text, 3) for f in sums) == whole


def test_drawn_rows_stay_whole(odd, spark):
    target = spark.createDataFrame([("alpha beta",)], "text string")
    drawn = resampling.draw_documents(odd, target, percent=50)
    assert drawn.columns == odd.columns and drawn.count() == 1
    assert resampling.resample(odd.where("false"), target).count() == 0


def test_licenses_of_the_sample(spark, sf001, documents):
    found = {r["doc_id"]: r for r in jobs.document_licenses(spark, sf001).collect()}
    assert len(found) == len(documents)
    for i, text in documents:
        r = found[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == expected_phrases(text)
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert (r["score"] > 0) == (r["labels"] != "")


def test_licenses_of_odd_rows(odd):
    found = sorted((tuple(r)[:6] for r in licenses.find_licenses(odd).collect()), key=str)
    assert found == sorted(((i, *expected_phrases(text)) for i, text in ODD_ROWS), key=str)
    assert licenses.find_licenses(odd.where("false")).count() == 0


def test_notices_with_changed_words(spark):
    # Made-up texts: a notice with words added and changed, half a notice, and prose with the same common words.
    permission = next(text for text, label in licenses.NOTICES.items() if label == "mit").split()
    changed = [*permission[:9], "kind", "reader", *permission[9:15], "this", *permission[16:]]
    rows = [
        (1, "x " * 40 + " ".join(changed) + " y" * 40),
        (2, " ".join(permission[:10])),
        (3, "to any person who is granted a copy of the files free of rights and charge " * 5),
        (4, ("z " * 600_000) + " ".join(permission) + " released under the MIT License"),
    ]
    found = {r["doc_id"]: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i]["labels"] for i in (1, 2, 3, 4)] == ["mit", "", "", "mit"]
    assert 0.6 <= found[1]["score"] < 1 and found[1]["n_base"] == 0
    long_text = expected_phrases(rows[3][1])
    assert tuple(found[4])[1:6] == long_text


def test_long_texts_are_cut_between_words():
    text = "Ä-b " * 5 + "c" * 30
    for size in (1, 5, 1000):
        parts = list(words.text_pieces(text, size, words.LETTERS))
        assert "".join(parts) == text and sum((tokens(p) for p in parts), []) == tokens(text)
