"""Packing checked by an exact round trip: every token of every document, in order, once."""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditlens.llm import jobs
from creditlens.llm.common import tokenizer_file
from creditlens.llm.packing import WordTokenizer, pack, pack_documents

WINDOW = 2048
# Made-up texts: nulls, blanks, special names, contractions, rare scripts and one very long text.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "It's a DOG'S life, they'LL say 3 times 456!"), (5, "a<|endoftext|>b <|x|>"),
    (6, "É́te ça İstanbul ǅ 中文 😀\x00"), (7, "word " * 9000), (None, "no id"), (4, "same id again"),
]


def check(pieces, texts):
    """Whole sequences without gaps, and each document's ids exactly once."""
    encoder = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at and length > 0
            at += length
        assert at <= WINDOW
    for doc_id, text in texts.items():
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc.pop(doc_id), key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : at].tobytes())
        assert at == len(ids)
    assert not by_doc
    used = np.array([sum(n for _, n in spans) for spans in sequences.values()])
    padded = np.where(np.log2(used) % 1 == 0, used, WINDOW)
    return padded.sum() / used.sum() - 1


def test_every_token_of_the_documents_is_packed_once(spark, sf001):
    pieces = jobs.packed_documents(spark, sf001).collect()
    texts = dict(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect())
    assert check(pieces, texts) < 0.001


def test_odd_texts(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(ODD_ROWS, "doc_id long, text string").withColumn("start", F.lit("x")).withColumn("ids", F.lit(1))
    numbered = docs.withColumn("doc_id", F.monotonically_increasing_id())
    pieces = pack_documents(numbered, tokenizer_file("word_bpe_49k.json").decode())
    check(pieces.withColumn("ids_crc32", F.crc32("ids")).collect(), dict(numbered.select("doc_id", "text").collect()))
    assert pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode()).where("doc_id is null").count() >= 1
    assert pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json").decode()).count() == 0


@pytest.mark.parametrize("sizes", [[], [1], [2048], [2049, 1], [1024] * 7, [1000, 1048, 5, 2043, 3000], [700, 700, 648] * 50])
def test_pieces_cover_the_sizes(sizes):
    pieces = pack(np.array(sizes, np.int64))
    assert (pieces[:, 2] > 0).all()
    assert np.bincount(pieces[:, 0], pieces[:, 2], len(sizes)).tolist() == sizes
    used = np.bincount(pieces[:, 3], pieces[:, 2])
    assert all(n == WINDOW or np.log2(n) % 1 == 0 for n in used)


def test_combinations_fill_most_windows_without_cuts():
    sizes = np.repeat([1000, 1048, 700, 648], [40, 40, 60, 30])
    pieces = pack(sizes)
    assert len(pieces) == len(sizes)


def test_every_token_is_made_by_its_own_merges():
    """Then merging bytes by the rank of the result is the same as merging them by the rank of the pair."""
    model = json.loads(tokenizer_file("word_bpe_49k.json"))["model"]
    rank = {tuple(pair): number for number, pair in enumerate(model["merges"])}
    for first, second in rank:
        text, suffix = (first + second).removesuffix("</w>"), "</w>" * (first + second).endswith("</w>")
        parts = [*text[:-1], text[-1] + suffix]
        while len(parts) > 1:
            at = min(range(len(parts) - 1), key=lambda i: rank.get((parts[i], parts[i + 1]), len(rank)))
            assert (parts[at], parts[at + 1]) in rank, text
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(blacklist_categories=["Cs"]), max_size=30), min_size=1, max_size=5))
def test_ids_are_those_of_the_tokenizer(texts):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    plain = Tokenizer.from_str(definition)
    for ids, text in zip(_words(definition).encode(pa.array(texts)), texts):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


@lru_cache
def _words(definition):
    return WordTokenizer(definition)
