"""Ranked search for words, exact, over a grid of terms and documents.

The impact of a term on a document's score is a number in a grid of terms and
documents. The grid is kept as a K2-treap: halving both sides again and again
gives a tree of square cells, of which only those with entries are stored,
each with the largest impact inside it.

1. One scan counts documents, words and how many documents hold each term of
   the queries.
2. A second scan builds the treap of each block of documents inside its task.
   The row paths of a query's terms descend the tree together: the sum of
   their cells bounds every score in a range of documents. The best ranges
   are followed first and give a score to beat; then all ranges that could
   beat it are followed. That score is kept from block to block.
3. The best documents of all tasks are merged per query.

Texts never leave their task. What is sent to the tasks are the terms of the
queries, in groups of bounded size with scans of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import SLICE_BYTES, slices
from creditlens.llm.words import LETTERS, Words, text_pieces

# Characters of queries that are searched in one scan.
QUERY_CHARS = 4_000_000
# Documents in a block: 2**12.
BLOCK_LEVELS = 12

# Score of a term: saturation and length normalisation of its occurrences.
SATURATION_PERCENT, LENGTH_PERCENT = 120, 25

_DOCUMENTS, _WORDS = -1, -2


class ImpactGrid:
    """Impacts of terms (rows) on documents (columns) with the maxima of all cells above them."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, levels: int):
        self.levels = []
        for level in range(levels + 1):
            code = (term >> level << 32) | doc >> level
            order = np.argsort(code, kind="stable")
            code = code[order]
            first = np.flatnonzero(np.diff(code, prepend=-1))
            code, impact = code[first], np.maximum.reduceat(impact[order], first) if len(first) else impact
            self.levels.append((code, impact))
            # Cells of the next level are made of the cells of this one.
            term, doc = code >> 32 << level, (code & 0xFFFFFFFF) << level

    def cells(self, level: int, terms: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Largest impact of each term's cell in each range of documents; 0 without entries."""
        codes, impacts = self.levels[level]
        wanted = (terms[:, None] >> level << 32) | ranges
        at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
        return np.where(codes[at] == wanted, impacts[at], 0)

    def search(self, terms: np.ndarray, counts: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score of ``least`` or more that may be among the ``most`` best, and their scores."""
        if not len(self.levels[0][0]):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        for width in (2 * most, None):
            ranges = np.zeros(1, np.int64)
            for level in reversed(range(len(self.levels) - 1)):
                ranges = np.concatenate([2 * ranges, 2 * ranges + 1])
                bound = counts @ self.cells(level, terms, ranges)
                keep = np.flatnonzero(bound >= least)
                if width and len(keep) > width:
                    keep = keep[np.argpartition(-bound[keep], width)[:width]]
                ranges, bound = ranges[keep], bound[keep]
            if width and len(bound) >= most:
                least = max(least, int(np.partition(bound, -most)[-most]))
        return ranges, bound


def _term_counts(part: pa.RecordBatch, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term, occurrences)`` for the terms of a vocabulary, and the number of words of each text."""
    texts = part.column("text")
    if part.num_rows == 1 and part.nbytes > 2 * SLICE_BYTES:
        parts = [pa.array([piece]) for piece in text_pieces(texts[0].as_py(), SLICE_BYTES, LETTERS)]
    else:
        parts = [texts]
    n_words, found = np.zeros(part.num_rows, np.int64), []
    for piece in parts:
        words = Words(piece, lower=True, kinds=LETTERS)
        n_words += np.diff(words.first)
        hashes, owner = words.hashes(), words.text_of_word()
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[at] == hashes
        found.append(np.stack(np.unique(owner[known] << 32 | at[known], return_counts=True)))
    pairs = np.concatenate(found, axis=1)
    keys, where = np.unique(pairs[0], return_inverse=True)
    return keys >> 32, keys & 0xFFFFFFFF, np.bincount(where, pairs[1], len(keys)).astype(np.int64), n_words


def _statistics(vocabulary: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_by, documents, words = np.zeros(len(vocabulary), np.int64), 0, 0
        for part in slices(batches, "text"):
            _, term, _, n_words = _term_counts(part, vocabulary)
            held_by += np.bincount(term, minlength=len(vocabulary))
            documents += int(np.count_nonzero(n_words))
            words += int(n_words.sum())
        term = np.flatnonzero(held_by)
        yield pa.RecordBatch.from_arrays(
            [pa.array([_DOCUMENTS, _WORDS, *term.tolist()]), pa.array([documents, words, *held_by[term].tolist()])], ["term", "n"]
        )

    return rows


class _Best:
    """The best documents of every query so far."""

    def __init__(self, queries: list[tuple[int, np.ndarray, np.ndarray]], most: int):
        self.queries, self.most = queries, most
        self.ids = [np.zeros(0, np.int64) for _ in queries]
        self.scores = [np.zeros(0, np.int64) for _ in queries]

    def add(self, grid: ImpactGrid, ids: np.ndarray) -> None:
        for number, (_, terms, counts) in enumerate(self.queries):
            scores = self.scores[number]
            docs, found = grid.search(terms, counts, self.most, int(scores[-1]) if len(scores) == self.most else 1)
            if len(docs):
                all_ids, all_scores = np.concatenate([self.ids[number], ids[docs]]), np.concatenate([scores, found])
                order = np.lexsort((all_ids, -all_scores))[: self.most]
                self.ids[number], self.scores[number] = all_ids[order], all_scores[order]

    def rows(self) -> pa.RecordBatch:
        items = np.repeat([number for number, *_ in self.queries], [len(ids) for ids in self.ids])
        columns = [items.astype(np.int64), np.concatenate(self.ids), np.concatenate(self.scores)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])


def _search(vocabulary: np.ndarray, weights: np.ndarray, documents: int, words: int, queries: list, most: int):
    # Neighbouring rows of the grid have similar weights, so their common cells bound them well.
    order = np.argsort(weights, kind="stable")
    row_of = np.empty_like(order)
    row_of[order] = np.arange(len(order))
    queries = [(number, row_of[terms], counts) for number, terms, counts in queries]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, block, size = _Best(queries, most), [], 0

        def search_block() -> None:
            doc, row, impact, ids = (np.concatenate(column) for column in zip(*block))
            # Documents stand in the order of their strongest term: ranges of similar ones.
            strongest = np.zeros(len(ids), np.int64)
            np.maximum.at(strongest, doc, impact << 20 | row)
            place = np.argsort(strongest & 0xFFFFF, kind="stable")
            new = np.empty_like(place)
            new[place] = np.arange(len(place))
            best.add(ImpactGrid(row, new[doc], impact, max(BLOCK_LEVELS, int(len(vocabulary)).bit_length())), ids[place])

        for part in slices(batches, "text"):
            part = part.filter(part.column("doc_id").is_valid())
            for at in range(0, part.num_rows, 1 << BLOCK_LEVELS):
                some = part.slice(at, 1 << BLOCK_LEVELS)
                if size + some.num_rows > 1 << BLOCK_LEVELS:
                    search_block()
                    block, size = [], 0
                doc, term, times, n_words = _term_counts(some, vocabulary)
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n_words * documents // max(words, 1)
                share = 10**9 * times // (1000 * times + SATURATION_PERCENT // 10 * length[doc])
                block.append((doc + size, row_of[term], weights[term] * share, some.column("doc_id").to_numpy()))
                size += some.num_rows
        if block:
            search_block()
        yield best.rows()

    return rows


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    most: int = 20,
    id_col: str = "doc_id",
    query_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``most`` best documents for each query, by the words that they share.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for
    scores above 0; equal scores rank by the smaller id. A word is a run of
    letters, digits and signs beyond ASCII; A-Z count as lower case. Rare
    words count more, repeated ones less each time, and words of long
    documents less. All arithmetic after the weights is in whole numbers.

    Null and empty texts hold no words: they match nothing, and as documents
    they are not counted. Rows of ``docs`` that repeat an id are documents of
    their own; rows without an id count in the statistics and are not
    returned. A repeated query id is searched once, with its first text in
    alphabetical order. Empty tables give an empty result. Other columns are
    not read. Long texts are read in parts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = (
        queries.where(F.col(query_id_col).isNotNull())
        .groupBy(F.col(query_id_col).alias("item_id"))
        .agg(F.min(text_col).alias("text"))
        .where("text is not null")
    )
    id_type = asked.schema["item_id"].dataType.simpleString()
    spark = docs.sparkSession
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(1, -(-chars // QUERY_CHARS))
    found = None
    for group in range(groups):
        items = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        words = Words(pa.array([item["text"] for item in items], pa.string()), lower=True, kinds=LETTERS)
        vocabulary, term = np.unique(words.hashes(), return_inverse=True)
        terms = [np.unique(term[lo:hi], return_counts=True) for lo, hi in zip(words.first[:-1], words.first[1:])]
        if not len(vocabulary):
            continue
        counted = texts.select("text").mapInArrow(_statistics(vocabulary), "term long, n long")
        counts = dict(map(tuple, counted.groupBy("term").agg(F.sum("n")).collect()))
        documents = counts.get(_DOCUMENTS, 0)
        weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64
        )
        numbered = [(number, *of_item) for number, of_item in enumerate(terms) if len(of_item[0])]
        names = spark.createDataFrame([(number, items[number]["item_id"]) for number, *_ in numbered], f"query long, item_id {id_type}")
        best = texts.mapInArrow(
            _search(vocabulary, weights, documents, counts.get(_WORDS, 0), numbered, most), "query long, doc_id long, score long"
        ).join(F.broadcast(names), "query")
        found = best if found is None else found.union(best)
    if found is None:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("item_id", "rank", "doc_id", "score")
    )
