"""Nearest vectors compared with a plain search over all pairs."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from creditlens.llm import jobs
from creditlens.llm.top_k import exact_top_k


def expected(rows, is_query, k=5):
    whole = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for q, a in whole:
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).select("vec_id", "embedding").collect()
    found = jobs.nearest_vectors(spark, sf001).collect()
    assert {tuple(r) for r in found} == expected(rows, lambda i: i % 50 == 0)


def test_odd_vectors_in_several_blocks(spark):
    # Made-up vectors: ties, nulls, non-finite components and different lengths.
    rows = [(i, [float(i % 7), -1.5, 0.001 * (i % 3)]) for i in range(60)]
    rows += [(100, None), (110, [1.0, None, 2.0]), (120, [float("nan"), 1.0]), (130, [float("inf")]), (140, [2.0]), (150, []), (None, [9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    want = expected(rows, lambda i: i % 10 == 0)
    for block in (3, 1000):
        found = exact_top_k(vectors, F.col("vec_id") % 10 == 0, query_block=block).collect()
        assert {tuple(r) for r in found} == want
    assert exact_top_k(vectors.limit(0), F.lit(True)).count() == 0
    assert {tuple(r) for r in exact_top_k(vectors.where("vec_id < 3"), F.col("vec_id") == 0).collect()} == expected(rows[:3], lambda i: i == 0)
