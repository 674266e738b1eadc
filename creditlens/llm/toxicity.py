"""Toxicity by the nearest labelled examples, with votes weighted by distance.

1. Every document is a TF-IDF vector of all its words, with document
   frequencies of the whole table. Words that are more frequent in toxic
   examples weigh more, the surer that is; no word is left out.
2. The most similar examples by exact cosine are found with an inverted index
   in blocks: the largest weight of each term in a block bounds every score in
   it, and blocks that cannot reach the best scores so far are skipped.
3. The nearer an example, the more its vote counts: a copy of a labelled text
   is decided by that text, however rare its words are. Votes are calibrated
   on the examples, each one without its own vote.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import slices, work_table
from creditlens.llm.labels import labelled_sample
from creditlens.llm.words import LETTERS, Spans, Words

# Labelled documents that serve as examples, at most.
SAMPLE_ROWS = 5_000
# Weight of a word that does not mark toxic examples, beside 1 for one that surely does,
# and the evidence (log-likelihood ratio) that makes a word half sure.
PLAIN_WEIGHT = 0.02
HALF_SURE = 30.0
NEIGHBOURS = 10
BLOCK = 256
# The longest inverted lists, kept as full rows, and examples that a search compares one by one at most.
LONG_LISTS = 512
COMPARED = 64
# Added to the distance of each neighbour; a copy has none.
LEAST_DISTANCE = 0.02
# Vote of the average example.
PRIOR_WEIGHT = 0.2
LEAST_SCORE = 0.5


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and where each text begins and ends."""
    words = Words(pc.utf8_lower(pc.fill_null(texts, "")), kinds=LETTERS)
    return words.hashes(), words.first


def _vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct words of each text and how often they occur."""
    hashes, first = _words(texts)
    for lo, hi in zip(first[:-1], first[1:]):
        yield np.unique(hashes[lo:hi], return_counts=True)


def _example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word vectors of the examples, with one hash of the whole text and one that near copies mostly share."""
    for part in slices(batches, "text"):
        hashes, first = _words(part.column("text"))
        spans, whole, near, terms, counts = Spans(hashes), [], [], [], []
        for lo, hi in zip(first[:-1], first[1:]):
            term, count = np.unique(hashes[lo:hi], return_counts=True)
            at = np.arange(lo, max(hi - 4, lo + 1))
            whole.append(int(spans.hash(np.array([lo]), np.array([hi]))[0].view(np.int64)))
            near.append(int(spans.hash(at, np.minimum(at + 5, hi)).min().view(np.int64)))
            terms.append(term.tobytes())
            counts.append(count.astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("label"), pa.array(whole), pa.array(near), pa.array(terms), pa.array(counts)],
            ["doc_id", "label", "whole", "near", "terms", "counts"],
        )


def _frequency_rows(vocabulary: np.ndarray):
    """In how many texts of a task each word of the vocabulary occurs; number -1 counts the texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_by, texts = np.zeros(len(vocabulary), np.int64), 0
        for part in slices(batches, "text"):
            hashes, first = _words(part.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == hashes)
            doc = np.searchsorted(first, known, "right") - 1
            held_by += np.bincount(np.unique(doc << 32 | at[known]) & 0xFFFFFFFF, minlength=len(vocabulary))
            texts += part.num_rows
        word = np.flatnonzero(held_by)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(word, -1)), pa.array(np.append(held_by[word], texts))], ["word", "held_by"]
        )

    return rows


def _telling(terms: list[np.ndarray], labels: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """How surely each word marks toxic examples, from 0 to 1."""
    n = [max(int((labels == label).sum()), 1) for label in (1, 0)]
    held = [
        np.bincount(np.searchsorted(vocabulary, np.concatenate([*(t for t, own in zip(terms, labels) if own == label), vocabulary[:0]])), minlength=len(vocabulary))
        for label in (1, 0)
    ]
    share = (held[0] + held[1]) / sum(n)
    evidence = np.zeros(len(vocabulary))
    for count, size in zip(held, n):
        evidence += 2 * count * np.log(np.maximum(count, 1) / np.maximum(share * size, 1e-9))
    evidence[held[0] / n[0] <= held[1] / n[1]] = 0
    return (evidence / (evidence + HALF_SURE)) ** 2


class ExampleIndex:
    """Labelled vectors in blocks, with the largest weight of every term in each block.

    ``vocabulary`` holds the sorted terms of all examples and ``weight`` theirs;
    other terms have ``unknown_weight``. ``common`` tells how frequent each term
    is: examples with the same frequent term share a language, hence a block.
    """

    def __init__(self, ids, vectors, labels, vocabulary: np.ndarray, weight: np.ndarray, unknown_weight: float, common: np.ndarray):
        self.vocabulary, self.weight, self.unknown_weight = vocabulary, weight.astype(np.float32), unknown_weight
        weighted = [self.weights(terms, counts) for terms, counts in vectors]
        strongest = [int(terms[values.argmax()]) if values.max() > 0.5 else -1 for terms, values in weighted]
        usual = [int(terms[common[terms].argmax()]) for terms, _ in weighted]
        order = sorted(range(len(ids)), key=lambda i: (strongest[i], usual[i], ids[i]))
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.labels = np.array([labels[i] for i in order], float)
        sizes = [len(weighted[i][0]) for i in order]
        self.begins = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.terms = np.concatenate([*(weighted[i][0] for i in order), np.zeros(0, np.int64)]).astype(np.int32)
        self.values = np.concatenate([*(weighted[i][1] for i in order), np.zeros(0)]).astype(np.float32)
        self.n_blocks = -(-len(ids) // BLOCK)
        self.block_of = np.arange(len(ids)) // BLOCK
        # Inverted lists: the examples that hold each term, cut into blocks with their largest weight.
        by_term = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(order), dtype=np.int32), sizes)[by_term]
        self.held = self.values[by_term]
        self.lists = np.searchsorted(self.terms[by_term], np.arange(len(vocabulary) + 1))
        cell = self.terms[by_term].astype(np.int64) * max(self.n_blocks, 1) + self.holders // BLOCK
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        self.most = np.maximum.reduceat(self.held, first) if len(first) else self.held
        self.most_block = (cell[first] % max(self.n_blocks, 1)).astype(np.int32)
        self.most_lists = np.searchsorted(cell[first], np.arange(len(vocabulary) + 1) * max(self.n_blocks, 1))
        # The longest lists have an entry for most examples, so they are kept as rows.
        self.row_of = np.full(len(vocabulary), -1)
        longest = np.argsort(-np.diff(self.lists), kind="stable")[:LONG_LISTS]
        self.row_of[longest] = np.arange(len(longest))
        self.rows = np.zeros((len(longest), len(ids)), np.float32)
        at, n = self._entries(self.lists, longest)
        self.rows[np.repeat(np.arange(len(longest)), n), self.holders[at]] = self.held[at]
        self._query = np.zeros(0, np.float32)

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text and their weights, in a vector of length one with the unknown ones."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), max(len(self.vocabulary) - 1, 0))
        known = self.vocabulary[at] == terms if len(self.vocabulary) else np.zeros(len(terms), bool)
        weights = 1 + np.log(counts)
        weights[~known] *= self.unknown_weight
        weights[known] *= self.weight[at[known]]
        return at[known], weights[known] / np.linalg.norm(weights)

    @staticmethod
    def _entries(lists: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all entries of some lists, and the length of each list."""
        first = lists[terms]
        n = lists[terms + 1] - first
        return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n), n

    def nearest(self, terms: np.ndarray, counts: np.ndarray, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of the nearest examples other than ``own``.

        Short lists, those of rarer terms, are added up first. The block maxima
        of the others bound what they can still add. If few examples may then
        be among the nearest, these are compared one by one.
        """
        terms, weights = self.weights(terms, counts)
        long = self.row_of[terms] >= 0
        at, n = self._entries(self.lists, terms[~long])
        scores = np.zeros(len(self.ids)) + np.bincount(self.holders[at], np.repeat(weights[~long], n) * self.held[at], len(self.ids))
        others = self.ids != own
        at, n = self._entries(self.most_lists, terms[long])
        # A little more than the sum, as single precision rounds.
        rest = np.bincount(self.most_block[at], np.repeat(weights[long], n) * self.most[at], self.n_blocks) * (1 + 1e-5)
        likely = np.flatnonzero((scores + rest[self.block_of] >= self._least(scores, others)) & others)
        if len(likely) <= COMPARED:
            scores[likely] = self._compare(likely, terms, weights)
        else:
            scores += weights[long].astype(np.float32) @ self.rows[self.row_of[terms[long]]]
            likely = np.flatnonzero((scores >= self._least(scores, others)) & others)
        likely = likely[scores[likely] > 0]
        order = np.lexsort((likely, -scores[likely]))[:NEIGHBOURS]
        return likely[order], scores[likely[order]]

    @staticmethod
    def _least(scores: np.ndarray, others: np.ndarray) -> float:
        """A score that the nearest examples reach at least."""
        found = scores[others]
        return float(np.partition(found, -NEIGHBOURS)[-NEIGHBOURS]) if len(found) > NEIGHBOURS else 0.0

    def _compare(self, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The full similarity of some examples."""
        if len(self._query) != len(self.vocabulary):
            self._query = np.zeros(len(self.vocabulary), np.float32)
        self._query[terms] = weights
        at, n = self._entries(self.begins, examples)
        products = self._query[self.terms[at]] * self.values[at]
        self._query[terms] = 0
        return np.bincount(np.repeat(np.arange(len(examples)), n), products, len(examples))

    def vote(self, at: np.ndarray, similarities: np.ndarray, prior: float) -> float:
        """The log odds of the votes, weighted by distance."""
        weights = similarities / (np.maximum(1 - similarities, 0) + LEAST_DISTANCE) ** 2
        share = (weights @ self.labels[at] + PRIOR_WEIGHT * prior) / (weights.sum() + PRIOR_WEIGHT)
        return float(np.log(share / (1 - share)))


def _calibrated(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn votes into log odds, by logistic regression."""
    x, w = np.stack([votes, np.ones_like(votes)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        # A weak pull towards the raw vote keeps separable examples finite.
        gradient = x.T @ (p - labels) + (w - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
        w = w - step * min(1.0, 2 / max(np.abs(step).max(), 1e-9))
    return float(w[0]), float(w[1])


def _example_index(examples: DataFrame, texts: DataFrame) -> ExampleIndex | None:
    """The index of a table of :func:`_example_rows`; None without examples that hold words."""
    rows = sorted(examples.collect(), key=lambda row: row["doc_id"])
    vectors = [(np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.int32)) for row in rows]
    if not rows:
        return None
    labels = np.array([row["label"] for row in rows])
    vocabulary = np.unique(np.concatenate([terms for terms, _ in vectors]))
    held_by = np.zeros(len(vocabulary) + 1, np.int64)
    counted = texts.mapInArrow(_frequency_rows(vocabulary), "word long, held_by long").groupBy("word").agg(F.sum("held_by"))
    found = counted.toArrow()
    held_by[found.column(0).to_numpy()] = found.column(1).to_numpy()
    n_docs = int(held_by[-1])
    # A text copied many times must not turn its own words into marks of toxic texts.
    groups = {(row["near"], row["label"]): i for i, row in reversed(list(enumerate(rows)))}
    once = sorted(groups.values())
    telling = _telling([vectors[i][0] for i in once], labels[once], vocabulary)
    idf = np.log1p(n_docs / np.maximum(held_by[:-1], 1))
    weight = idf * (PLAIN_WEIGHT + telling)
    return ExampleIndex(
        [row["doc_id"] for row in rows], vectors, labels, vocabulary, weight, PLAIN_WEIGHT * np.log1p(n_docs), held_by[:-1]
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The probability that each whole text is toxic: ``doc_id``, ``score`` and ``evidence``.

    ``labels`` holds ``doc_id`` and a column of 0 and 1; about ``sample_rows``
    of these documents at most serve as examples, equal texts with the same
    label as one. ``evidence`` lists the ids of the nearest examples, most
    similar first.

    One row per input row. Null, empty and blank texts get the share of toxic
    examples. Without any labelled document every score is 0. An empty table
    gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col)
    known = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    prior = (known[1] + 0.5) / (known[0] + 1)
    schema = "doc_id long, label int, whole long, near long, terms binary, counts binary"
    examples = work_table(
        sample.mapInArrow(_example_rows, schema).where("length(terms) > 0").dropDuplicates(["doc_id"]).dropDuplicates(["whole", "label"]),
        "examples",
    )
    index = _example_index(examples, texts)
    if index is None:
        nothing = prior if known[0] else 0.0
        return texts.select("doc_id", F.lit(nothing).alias("score"), F.array().cast("array<long>").alias("evidence"))
    sent = spark.sparkContext.broadcast(index)

    def own_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = []
            for doc_id, terms, counts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "terms", "counts"))):
                at, similarity = sent.value.nearest(np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.int32), doc_id)
                votes.append(sent.value.vote(at, similarity, prior))
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.float64()), batch.column("label")], ["vote", "label"])

    votes = examples.repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(own_votes, "vote double, label int").toArrow()
    slope, intercept = _calibrated(votes.column(0).to_numpy(), votes.column(1).to_numpy().astype(float))

    def score(terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        if not len(terms):
            return prior, []
        index = sent.value
        at, similarity = index.nearest(terms, counts)
        odds = slope * index.vote(at, similarity, prior) + intercept
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500)))), index.ids[at].tolist()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            scored = [score(*vector) for vector in _vectors(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([s for s, _ in scored], pa.float64()),
                    pa.array([e for _, e in scored], pa.list_(pa.int64())),
                ],
                ["doc_id", "score", "evidence"],
            )

    return texts.mapInArrow(rows, "doc_id long, score double, evidence array<long>")
