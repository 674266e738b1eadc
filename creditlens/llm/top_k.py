"""Exact nearest neighbours by integer inner product, in three phases.

Queries are taken in blocks of bounded size; every block is compared with all
vectors where they lie, and no vector is shuffled.

1. Every task sends the list of its best scores for each query, without ids.
2. The k-th best score of all lists is a safe cutoff: k rows reach it. It goes
   back to all tasks.
3. Every task sends the rows that reach the cutoff, at most k for a query.

The first two phases use fast floating-point products, the cutoff is lowered
by their error bound, and the rows collected in the third are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import work_table

SCALE = 256
# Queries compared at a time: their vectors are sent to every task.
QUERY_BLOCK = 16_384
# Vectors and queries multiplied at a time.
ROWS = 4096
QUERIES = 1024


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; missing components count as 0."""
    out = np.zeros((len(vectors), width), np.int64)
    sizes = np.diff(np.asarray(vectors.offsets))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), sizes)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, at] = flat
    return out


def _best(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids, without rows of the id ``own``."""
    order = np.lexsort((ids, -scores))
    return order[ids[order] != own][:k]


class _Search:
    """One block of queries, as every task uses it."""

    def __init__(self, queries: list, width: int, k: int):
        self.ids = np.array([q["vec_id"] for q in queries], np.int64)
        self.vectors = np.zeros((len(queries), width), np.int64)
        for row, q in zip(self.vectors, queries):
            row[: len(q["vector"])] = q["vector"]
        self.k, self.width = k, width
        self.cutoff = np.full(len(queries), -np.inf)

    def _blocks(self, batches: Iterator[pa.RecordBatch]):
        """Approximate scores of some queries for some rows, with their error bound."""
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                part = batch.slice(lo, ROWS)
                ids = part.column("vec_id").to_numpy()
                vectors = _matrix(part.column("vector"), self.width)
                fast = vectors.astype(np.float32)
                longest = np.sqrt((vectors.astype(float) ** 2).sum(1).max(initial=0))
                for q in range(0, len(self.ids), QUERIES):
                    asked = self.vectors[q : q + QUERIES]
                    error = np.sqrt((asked.astype(float) ** 2).sum(1)) * longest * (self.width + 2) * 2.0**-23
                    yield q, ids, vectors, asked.astype(np.float32) @ fast.T, error

    def lists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(self.ids), self.k), -np.inf)
        for q, ids, _, scores, error in self._blocks(batches):
            scores[self.ids[q : q + QUERIES, None] == ids] = -np.inf
            n = min(self.k, len(ids))
            top = np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n :] - error[:, None]
            held = np.concatenate([best[q : q + QUERIES], top], 1)
            best[q : q + QUERIES] = np.partition(held, n, axis=1)[:, n:]
        at, rank = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(best[at, rank])], ["query", "score"])

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q, ids, vectors, scores, error in self._blocks(batches):
            reaches = scores + error[:, None] >= self.cutoff[q : q + QUERIES, None]
            rows = []
            for i in np.flatnonzero(reaches.any(1)):
                at = np.flatnonzero(reaches[i])
                exact = vectors[at] @ self.vectors[q + i]
                best = _best(ids[at], exact, self.ids[q + i], self.k)
                rows.append(np.stack([np.full(len(best), self.ids[q + i]), ids[at][best], exact[best]]))
            found = np.concatenate([*rows, np.zeros((3, 0), np.int64)], 1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` marks.

    Components are ``floor(256 * x)``; scores are whole numbers and must fit
    64 bits. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores go to the smaller id. A query is not compared
    with rows of its own id.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id. Shorter vectors count as padded with 0. Queries
    with fewer than ``k`` other rows return all of them; an empty table gives
    an empty result. Rows that repeat an id are ranked each on its own; as a
    query, the smallest of their vectors counts.
    """
    x = F.col(vector_col)
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * SCALE)).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    whole = work_table(whole, "whole-vectors")
    spark = vectors.sparkSession
    size = whole.agg(F.count_if("is_query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    n_blocks = -(-size["queries"] // query_block)

    found = []
    for block in range(n_blocks):
        in_block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block
        asked = whole.where("is_query").where(in_block).groupBy("vec_id").agg(F.min("vector").alias("vector")).collect()
        search = _Search(asked, size["width"], k)
        lists = whole.select("vec_id", "vector").mapInArrow(search.lists, "query long, score double")
        by_rank = Window.partitionBy("query").orderBy(F.desc("score"))
        cutoffs = lists.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") == k)
        for row in cutoffs.select("query", "score").collect():
            search.cutoff[row["query"]] = row["score"]
        entries = whole.select("vec_id", "vector").mapInArrow(search.entries, "query_id long, vec_id long, score long")
        found.append(work_table(entries, "top-entries"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.union, found)
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
