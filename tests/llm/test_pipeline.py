"""Every stage of the corpus pipeline against plain Python, each on what the stage before it kept."""

from __future__ import annotations

import hashlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from creditlens.llm.common import tokenizer_file, work_table
from creditlens.sources.tables import table_path
from test_dedup import expected_components, expected_exact, expected_passages, words


def test_stages_keep_what_they_should(spark, sf001):
    docs = spark.read.parquet(table_path(sf001, "documents"))
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(work_table(stage(spark, results[-1], sf001), name.replace(" ", "-")))
    assert all(result.columns == docs.columns for result in results[:-1])
    given, good, distinct, apart, cut = ({r["doc_id"]: r["text"] for r in result.collect()} for result in results[:-1])

    assert set(good) < set(given) and len(good) > 0.7 * len(given)
    assert distinct == {i: good[i] for i, (*_, kept, _) in expected_exact(good.items()).items() if kept}
    assert apart == {i: distinct[i] for i, (*_, kept) in expected_components(distinct.items()).items() if kept}
    want = {i: digest for i, (_, _, digest) in expected_passages(apart.items()).items()}
    assert {i: hashlib.sha256(" ".join(words(text)).encode()).hexdigest() for i, text in cut.items()} == want

    # Every document's ids are in the sequences, also the end alone of one that only repeated others.
    encoder, packed = Tokenizer.from_str(tokenizer_file(corpus_pipeline.VOCABULARY).decode()), {}
    for piece in results[-1].orderBy("doc_id", "start").collect():
        packed[piece["doc_id"]] = packed.get(piece["doc_id"], b"") + piece["ids"]
    assert packed == {
        i: np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, text in cut.items()
    }
