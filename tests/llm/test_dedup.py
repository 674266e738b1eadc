"""Duplicate removal compared with plain Python over whole small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from creditlens.llm import jobs
from creditlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from creditlens.llm.near_dedup import drop_near_duplicates, near_duplicates
from creditlens.llm.substring_dedup import remove_repeated_passages

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, content string, found boolean, root long"

LONG = " ".join(f"w{i}" for i in range(400))
# Made-up texts: nulls, blanks, repeats, near copies and one very long text.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "one  two"), (6, "onetwo"), (7, "One two"),
    (8, LONG), (9, LONG + " tail"), (10, "head " + LONG), (11, LONG.upper()), (12, " x y"),
    (13, "z " * 60), (14, "z " * 70), (15, LONG.replace("w7 ", "other ")), (16, LONG * 40), (17, "one two"),
]


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_exact(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), i))
    return {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest())
        for t, g in groups.items()
        for _, i in g
    }


def expected_passages(rows, window=50):
    first = {}
    for i, text in sorted(rows):
        w = words(text)
        for at in range(len(w) - window + 1):
            first.setdefault(tuple(w[at : at + window]), i)
    out = {}
    for i, text in rows:
        w = words(text)
        gone = set()
        for at in range(len(w) - window + 1):
            if first[tuple(w[at : at + window])] < i:
                gone.update(range(at, at + window))
        kept = " ".join(x for at, x in enumerate(w) if at not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def expected_components(rows):
    sets = {}
    for i, text in rows:
        w = words(lower(text))
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(len(w) - 4, 1))} if w else set()
    ids = sorted(sets)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_size = sorted((len(s), i) for i, s in sets.items() if s)
    for k, (size, a) in enumerate(by_size):
        for other, b in by_size[k + 1 :]:
            if 4 * size < 3 * other:
                break
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * (size + other - both):
                ra, rb = find(a), find(b)
                root[max(ra, rb)] = min(ra, rb)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def by_id(df):
    rows = df.collect()
    out = {r[0]: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module")
def documents(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    return [tuple(r) for r in rows]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "x", True, 5) for r in ODD_ROWS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups_of_the_sample(spark, sf001, documents):
    assert by_id(jobs.exact_duplicate_groups(spark, sf001)) == expected_exact(documents)


def test_passages_of_the_sample(spark, sf001, documents):
    assert by_id(jobs.repeated_passages(spark, sf001)) == expected_passages(documents)


def test_components_of_the_sample(spark, sf001, documents):
    assert by_id(jobs.near_duplicate_groups(spark, sf001)) == expected_components(documents)


def test_odd_rows(odd):
    assert by_id(exact_duplicates(odd, digest_col="sha")) == expected_exact(ODD_ROWS)
    assert by_id(near_duplicates(odd)) == expected_components(ODD_ROWS)
    want = expected_passages(ODD_ROWS)
    for row in remove_repeated_passages(odd).collect():
        kept = hashlib.sha256(row["kept_text"].encode()).hexdigest()
        assert (row["n_words"], row["n_removed"], kept) == want[row["doc_id"]]


def test_dropping_keeps_rows_whole(odd):
    exact, near = expected_exact(ODD_ROWS), expected_components(ODD_ROWS)
    kept = drop_exact_duplicates(odd)
    assert kept.columns == odd.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, v in exact.items() if v[2]}
    assert {r["doc_id"] for r in drop_near_duplicates(odd).collect()} == {i for i, v in near.items() if v[2]}


def test_missing_and_repeated_ids(spark):
    rows = [(None, LONG), (1, LONG), (1, LONG), (2, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert exact_duplicates(docs).count() == 5
    assert near_duplicates(docs).count() == 5
    removed = remove_repeated_passages(docs).select("doc_id", "n_removed").collect()
    assert len(removed) == 5 and not any(r["n_removed"] for r in removed)


def test_empty_table(nothing):
    assert exact_duplicates(nothing).count() == 0
    assert near_duplicates(nothing).count() == 0
    assert remove_repeated_passages(nothing).count() == 0
    assert drop_near_duplicates(nothing).columns == nothing.columns


def test_a_chain_of_near_copies_is_one_component(spark):
    # Made-up texts: each replaces three more words of the one before it.
    base, rows = [f"a{i}" for i in range(300)], []
    for i in range(60):
        for k in range(3):
            base[(i * 3 + k) * 97 % 300] = f"b{i}_{k}"
        rows.append((i, " ".join(base)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert by_id(near_duplicates(docs)) == expected_components(rows)


def test_short_texts_with_a_common_opening_find_each_other(spark):
    # Made-up texts: per opening two that add one word, among many that add seven.
    rows = []
    for k in range(10):
        opening = " ".join(f"o{k}_{i}" for i in range(10))
        for i in range(300):
            own = 1 if i in (100, 200) else 7
            rows.append((k * 300 + i, opening + "".join(f" w{k}_{i}_{j}" for j in range(own))))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    dropped = {r["doc_id"]: r["component_id"] for r in found.where("not kept").collect()}
    assert dropped == {k * 300 + 200: k * 300 + 100 for k in range(10)}


def test_similar_texts_with_a_common_opening_find_each_other(spark):
    # Made-up texts: 5,000 share their first 60 words; two of them most of the rest as well.
    opening = " ".join(f"o{i}" for i in range(60))
    rows = [(i, opening + "".join(f" w{i}_{j}" for j in range(60 + i % 70))) for i in range(5000)]
    twin = rows[1234][1].split()
    twin[70] = "other"
    rows[4321] = (4321, " ".join(twin))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(r["doc_id"], r["component_id"]) for r in found.where("not kept").collect()] == [(4321, 1234)]


def test_long_lists_are_compared_block_by_block(spark, monkeypatch):
    from creditlens.llm import near_dedup

    # Made-up texts: copies of one text, each with zero to six words of its own, and sketches that hold no set whole.
    monkeypatch.setattr(near_dedup, "BLOCK_SIZE", 16)
    rng, rows = random.Random(5), []
    for i in range(150):
        text = [f"a{k}" for k in range(90)]
        for at in rng.sample(range(90), i % 7):
            text[at] = f"b{rng.randrange(40)}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert by_id(near_duplicates(docs)) == expected_components(rows)


def test_estimates_never_decide_alone(spark):
    from creditlens.llm.near_dedup import _similar_members

    # Sets larger than a sketch: clear pairs, unclear pairs and strangers.
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 6000).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[cut:], rng.integers(0, 2**63, cut).astype(np.uint64)])) for cut in (0, 100, 780, 3000)]
    pairs = _similar_members(np.arange(4), np.array([len(s) for s in sets]), [s[:1024] for s in sets])
    assert (0, 1, False) in pairs and not any(exact for *_, exact in pairs)
    assert any(2 in pair[:2] for pair in pairs) and not any(3 in pair[:2] for pair in pairs)


def test_cutting_leaves_everything_else_in_place(spark):
    from creditlens.llm.substring_dedup import cut_repeated_passages

    # Made-up texts: a shared passage between own lines.
    shared = " ".join(f"s{i}" for i in range(60))
    rows = [(1, shared, "x"), (2, f"own\tfirst line\n{shared}\nown  last", "y"), (3, None, "z"), (4, shared, None)]
    kept = cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], (2, "own\tfirst line\nown  last", "y"), rows[2], (4, "", None)]
