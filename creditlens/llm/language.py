"""Language of texts by unigram models over the pieces of a public vocabulary.

Every language gives each piece a probability. The probability of a word is
the sum over all ways to cut it into pieces, found by a forward pass; that of
a text is the product over its words. The probabilities are learned by
expectation maximisation from the words of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import slices, work_table
from creditlens.llm.pieces import SPACE, WIDTH, Characters, PieceTree, distinct_rows, read_pieces
from creditlens.llm.words import Spans, mix

# Words that the model of each language is learned from: its most frequent ones.
WORDS_PER_LANGUAGE = 15_000
# Bytes of text whose words are counted before they are passed on.
COUNTED_BYTES = 1 << 20
LEARNING_STEPS = 4
# Probability of a character that no piece covers, in every language.
UNKNOWN = 1e-7
UNDETERMINED = "und"

_LOWER = np.arange(0x110000, dtype=np.uint32)
_IS_LETTER = np.zeros(0x110000, bool)


def _fill_tables() -> None:
    """Lower case and letters of all characters, once in every Python process."""
    if _IS_LETTER[ord("a")]:
        return
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            _IS_LETTER[code] = True
            lower = character.lower()
            if len(lower) == 1:
                _LOWER[code] = ord(lower)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case characters, begin and end of each word, and the text it is in.

    A word is a run of letters with a space mark before it. Words longer than
    ``WIDTH`` are cut; the rest counts as a further word.
    """
    _fill_tables()
    found = Characters(texts, before=SPACE)
    codes = _LOWER[found.codes]
    letter = _IS_LETTER[codes]
    letter[found.first[:-1]] = False
    begins = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter & ~np.append(letter[1:], False)) + 1
    codes[begins - 1] = ord(SPACE)
    begins = begins - 1
    parts = -(-(ends - begins) // WIDTH)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(begins, parts) + nth * WIDTH
    return codes, starts, np.minimum(starts + WIDTH, np.repeat(ends, parts)), np.searchsorted(found.first, starts, "right") - 1


class LanguageModel:
    """Piece probabilities of every language, as ``probability[node, language]``."""

    def __init__(self, tree: PieceTree, languages: list[str]):
        self.tree, self.languages = tree, languages
        self.probability = np.zeros((tree.n_nodes, len(languages)))
        self.probability[tree.node_of] = 1 / len(tree.node_of)

    def forward(self, rows: np.ndarray, lengths: np.ndarray, arcs: list | None = None) -> np.ndarray:
        """Probabilities of all prefixes of all words: ``[position, word, language]``."""
        total = np.zeros((rows.shape[1] + 1, len(rows), len(self.languages)))
        total[0] = 1
        for start in range(rows.shape[1]):
            reached = total[start]
            inside = np.searchsorted(-lengths, -start, "left")
            total[start + 1, :inside] += reached[:inside] * UNKNOWN

            def step(words: np.ndarray, end: int, nodes: np.ndarray) -> None:
                total[end, words] += reached[words] * self.probability[nodes]
                if arcs is not None:
                    arcs.append((start, words, end, nodes))

            self.tree.walk(rows, lengths, start, step)
        return total

    def learn(self, rows: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> None:
        """One step of expectation maximisation from words and how often each language has them."""
        expected = np.zeros_like(self.probability)
        expected[self.tree.node_of] = 0.01
        for lo in range(0, len(rows), 8192):
            part = slice(lo, lo + 8192)
            arcs: list = []
            length = lengths[part]
            ahead = self.forward(rows[part, : length[0]], length, arcs)
            behind = np.zeros_like(ahead)
            behind[length, np.arange(len(length))] = 1
            weight = counts[part] / ahead[length, np.arange(len(length))]
            for start in range(length[0] - 1, -1, -1):
                inside = np.searchsorted(-length, -start, "left")
                behind[start, :inside] += behind[start + 1, :inside] * UNKNOWN
                while arcs and arcs[-1][0] == start:
                    _, words, end, nodes = arcs.pop()
                    onward = self.probability[nodes] * behind[end, words]
                    behind[start, words] += onward
                    share = ahead[start, words] * onward * weight[words]
                    for i in range(len(self.languages)):
                        expected[:, i] += np.bincount(nodes, share[:, i], len(expected))
        self.probability = expected / expected.sum(0)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability for every text."""
        evidence = np.zeros((len(texts), len(self.languages)))
        codes, starts, ends, text = _words(texts)
        if len(starts) and self.languages:
            rows, lengths, _, number = distinct_rows(self.tree.classes[codes], starts, ends, codes)
            scores = np.log(self.forward(rows, lengths)[lengths, np.arange(len(rows))])
            for i in range(len(self.languages)):
                evidence[:, i] = np.bincount(text, scores[number, i], len(texts))
        has_letters = np.bincount(text, minlength=len(texts)) > 0
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best = evidence.argmax(1)
        share = 1 / np.exp(evidence - evidence.max(1, keepdims=True)).sum(1)
        names = [self.languages[b] if known else UNDETERMINED for b, known in zip(best, has_letters)]
        return names, np.where(has_letters, share, 0.0)


def _word_rows(languages: list[str]):
    """How often each language has each word, counted over a part of the texts at a time."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", COUNTED_BYTES):
            codes, starts, ends, text = _words(part.column("text"))
            hashes = Spans(mix(codes.astype(np.uint64) + np.uint64(1))).hash(starts, ends)
            _, shown, number = np.unique(hashes, return_index=True, return_inverse=True)
            language = pc.index_in(part.column("lang"), pa.array(languages, pa.string())).to_numpy()[text]
            pair, count = np.unique(number * len(languages) + language, return_counts=True)
            words = [codes[a:b].tobytes().decode("utf-32-le", "replace") for a, b in zip(starts[shown], ends[shown])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()).take(pa.array(pair // len(languages))), pa.array(pair % len(languages)), pa.array(count)],
                ["word", "language", "n"],
            )

    return rows


def fit_languages(
    docs: DataFrame,
    vocabulary: bytes,
    text_col: str = "text",
    lang_col: str = "lang",
    words_per_language: int = WORDS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn one model for each value of ``lang_col``.

    Words are counted over all texts of ``docs`` that have a language. Each
    language brings its ``words_per_language`` most frequent words, so one with
    few texts is not crowded out. ``vocabulary`` is the content of a
    SentencePiece file; its pieces of lower-case letters are used. An empty
    table gives a model that knows no language.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    languages = sorted(r["lang"] for r in texts.select("lang").distinct().collect())
    pieces = {SPACE + p.removeprefix(SPACE) if p.startswith(SPACE) else p for _, p, _ in read_pieces(vocabulary)}
    tree = PieceTree(sorted(p for p in pieces if p == SPACE or p.removeprefix(SPACE).isalpha() and p == p.lower()))
    model = LanguageModel(tree, languages)
    if not languages:
        return model
    counts = texts.mapInArrow(_word_rows(languages), "word string, language long, n long").groupBy("word")
    columns = [F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))]
    counted = work_table(counts.agg(*columns), "word-counts")
    frequent_rows = {
        row["word"]: row
        for i in range(len(languages))
        for row in counted.where(f"n{i} > 0").orderBy(F.desc(f"n{i}"), "word").limit(words_per_language).collect()
    }
    frequent = [frequent_rows[word] for word in sorted(frequent_rows)]
    if not frequent:
        return model
    found = Characters(pa.array([r["word"] for r in frequent]))
    rows, lengths, shown, _ = distinct_rows(tree.classes[found.codes], found.first[:-1], found.first[1:], found.codes)
    seen = np.array([list(r)[1:] for r in frequent], float)[shown]
    for _ in range(LEARNING_STEPS):
        model.learn(rows, lengths, seen)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (its probability).

    One row per input row. Texts that are null or have no letter are ``und``
    with score 0, as is everything if no language was learned. Other columns
    are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            names, scores = sent.value.predict(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, lang_pred string, score double")
