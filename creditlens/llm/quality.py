"""Text quality by pooled random-indexing vectors and a small neural network.

1. Texts are split into runs of letters and runs of signs. Every run has a
   fixed random index vector; its word vector is the sum of the index vectors
   of its neighbours, so runs used alike get similar vectors.
2. A document is the mean of its word vectors and the mean product of
   neighbouring ones, which tells repeated words from prose.
3. A network of two layers turns these into a score, and a temperature fitted
   on rows kept apart makes the score a probability.

The vectors and the network are fitted on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import slices
from creditlens.llm.labels import labelled_sample
from creditlens.llm.words import LETTERS_AND_SIGNS, Words

# Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
# Tasks that add up word vectors; each sends one table of them.
SAMPLE_TASKS = 12
WORD_BITS = 14
DIMENSIONS = 32
HIDDEN = 32
# Lower scores are rejected.
LEAST_SCORE = 0.3


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector number of every word, and where the words of each text begin and end."""
    words = Words(texts, kinds=LETTERS_AND_SIGNS)
    return (words.hashes() >> np.uint64(64 - WORD_BITS)).astype(np.int64), words.first


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the index vectors of each word's neighbours, and how often the word occurs."""
    size = 1 << WORD_BITS
    index = np.random.default_rng(0).choice([-1.0, 1.0], (size, DIMENSIONS))
    sums, seen = np.zeros((size, DIMENSIONS)), np.zeros(size)
    for part in slices(batches, "text"):
        slots, first = _slots(part.column("text"))
        inside = np.ones(max(len(slots) - 1, 0), bool)
        borders = first[1:-1]
        inside[borders[(borders > 0) & (borders < len(slots))] - 1] = False
        before, after = slots[:-1][inside], slots[1:][inside]
        seen += np.bincount(slots, minlength=size)
        for d in range(DIMENSIONS):
            # The two sides use different parts of the index, so that word order counts.
            sums[:, d] += np.bincount(before, index[after, d], size) + np.bincount(after, index[before, d - 1], size)
    table = np.concatenate([sums, seen[:, None]], 1).astype("<f4")
    yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], ["vectors"])


def _word_vectors(sample: DataFrame) -> np.ndarray:
    parts = sample.select("text").repartition(SAMPLE_TASKS).mapInArrow(_context_rows, "vectors binary").collect()
    total = np.zeros((1 << WORD_BITS, DIMENSIONS + 1))
    for row in parts:
        total += np.frombuffer(row["vectors"], "<f4").reshape(total.shape)
    sums, seen = total[:, :-1], total[:, -1:]
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return (vectors - (vectors * seen).sum(0) / max(seen.sum(), 1)).astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: mean word vector, mean product of neighbours; zeros without words."""
    slots, first = _slots(texts)
    out = np.zeros((len(first) - 1, 2 * DIMENSIONS), np.float32)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        found = vectors[slots]
        pairs = np.zeros_like(found)
        np.multiply(found[1:], found[:-1], out=pairs[1:])
        pairs[first[filled]] = 0
        for columns, values in ((slice(0, DIMENSIONS), found), (slice(DIMENSIONS, None), pairs)):
            out[filled, columns] = np.add.reduceat(values, first[filled], axis=0) / np.diff(first)[filled, None]
    return out


class Network:
    """Two layers with a temperature: probabilities of label 1 from pooled vectors."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.01):
        self.center, self.scale = x.mean(0), x.std(0) + 1e-6
        rng = np.random.default_rng(0)
        self.weights = [rng.normal(0, 0.15, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.15, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        apart = rng.random(len(y)) < 0.2
        x_fit, y_fit = (x[~apart] - self.center) / self.scale, y[~apart]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, steps + 1):
            a, b, c, d = self.weights
            hidden = np.tanh(x_fit @ a + b)
            error = (1 / (1 + np.exp(-(hidden @ c + d))) - y_fit) / max(len(y_fit), 1)
            back = np.outer(error, c) * (1 - hidden**2)
            gradients = [x_fit.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            for w, g, m in zip(self.weights, gradients, moments):
                g = g + 1e-4 * w
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g**2
                w -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
        if apart.any():
            raw, known = self._raw(x[apart]), y[apart]
            tried = np.geomspace(0.5, 20, 60)
            loss = [np.logaddexp(0, np.where(known == 1, -raw, raw) / t).mean() for t in tried]
            self.temperature = float(tried[int(np.argmin(loss))])

    def _raw(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.center) / self.scale @ a + b) @ c + d

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw(x) / self.temperature, -500, 500)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> Callable[[pa.Array], np.ndarray]:
    """Fit the model on at most about ``sample_rows`` labelled documents.

    ``labels`` holds ``doc_id`` and a column of 0 and 1. Returns a function
    for use inside tasks: a column of texts to their probabilities of label 1.
    Without any labelled document every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col)
    vectors = docs.sparkSession.sparkContext.broadcast(_word_vectors(sample))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = [r.tobytes() for r in _pooled(part.column("text"), vectors.value)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column("label")], ["pooled", "label"])

    fitted = sample.select("text", "label").mapInArrow(pooled, "pooled binary, label int").collect()
    if not fitted:
        return lambda texts: np.full(len(texts), 0.5)
    x = np.stack([np.frombuffer(r["pooled"], np.float32) for r in fitted]).astype(float)
    network = Network(x, np.array([r["label"] for r in fitted], float))
    return lambda texts: network.scores(_pooled(texts, vectors.value))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **fit) -> DataFrame:
    """The probability that each whole text has label 1: ``doc_id`` and ``score``.

    One row per input row; null and empty texts are scored as texts without
    words. Other columns are not read. ``fit`` goes to :func:`fit_quality`.
    """
    score = fit_quality(docs, labels, id_col=id_col, text_col=text_col, **fit)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score(part.column("text")))], ["doc_id", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, score double")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    least_score: float = LEAST_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
    **fit,
) -> DataFrame:
    """``docs`` without the rows whose text scores below ``least_score``, all columns unchanged."""
    score = fit_quality(docs, labels, id_col=id_col, text_col=text_col, **fit)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            yield part.filter(pa.array(score(part.column(text_col)) >= least_score))

    return docs.mapInArrow(rows, docs.schema)
