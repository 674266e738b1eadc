"""Removal of passages that repeat across documents, by reference blocks.

Every document is cut into blocks of overlapping windows at content-defined
anchors, and the first document that holds a block becomes its reference. All
documents are compared with all reference blocks in one join: what copies a
whole block of an earlier document is a duplicate at once. Where a copied
passage begins or ends inside a block, the windows of that block are looked
up one by one, so a passage is found to the exact word however it is embedded.

A block is the stretch of neighbouring windows with the same anchor, the
smallest hash of a few words inside the window. Equal windows have equal
anchors, so equal passages are cut alike in every document. There is about
one block per half window of text; single windows are only written for
blocks that differ although they share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import KeyFilter, key_bitmap, slices, work_table
from creditlens.llm.words import Spans, Words, sliding_min

WINDOW = 50
ANCHOR_WORDS = 5


class _Blocks:
    """The blocks of a slice of texts: runs of windows with one anchor."""

    def __init__(self, texts: pa.Array, window: int):
        self.words = Words(texts)
        self.spans = Spans(self.words.hashes())
        n, gram = len(self.words), min(ANCHOR_WORDS, window)
        self.text = self.first_window = self.n_windows = np.zeros(0, np.int64)
        self.anchor = self.block = np.zeros(0, np.uint64)
        if n < window:
            return
        at = np.arange(n - gram + 1)
        grams = self.spans.hash(at, at + gram)
        # The low bits hold the position, so that ties go to the leftmost words.
        low = np.uint64((1 << int(n).bit_length()) - 1)
        best = sliding_min((grams & ~low) | at.astype(np.uint64), window - gram + 1) & low
        text = self.words.text_of_word()
        start = np.arange(n - window + 1)
        whole = start + window <= self.words.first[text[start] + 1]
        begins = whole.copy()
        begins[1:] &= ~whole[:-1] | (best[1:] != best[:-1])
        ends = whole.copy()
        ends[:-1] &= ~whole[1:] | (best[1:] != best[:-1])
        self.first_window = np.flatnonzero(begins)
        last = np.flatnonzero(ends)
        self.n_windows = last - self.first_window + 1
        self.text = text[self.first_window]
        self.anchor = grams[best[self.first_window].astype(np.int64)]
        self.block = self.spans.hash(self.first_window, last + window)

    def start(self) -> np.ndarray:
        """Position of each block's first word within its text."""
        return self.first_window - self.words.first[self.text]


def _block_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = _Blocks(part.column("text"), window)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.anchor.view(np.int64)),
                    pa.array(found.block.view(np.int64)),
                    pa.array(ids[found.text].astype(np.int64)),
                    pa.array(found.start().astype(np.int32)),
                    pa.array(found.n_windows.astype(np.int32)),
                ],
                ["anchor", "block", "doc_id", "start", "n_windows"],
            )

    return rows


def _window_rows(window: int, unclear: KeyFilter):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = _Blocks(part.column("text"), window)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            wanted = np.flatnonzero(unclear.may_contain(found.block.view(np.int64) ^ ids[found.text]))
            count = found.n_windows[wanted]
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(found.first_window[wanted], count) + within
            text = np.repeat(found.text[wanted], count)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.spans.hash(at, at + window).view(np.int64)),
                    pa.array(ids[text]),
                    pa.array((at - found.words.first[text]).astype(np.int32)),
                ],
                ["block", "doc_id", "start"],
            )

    return rows


def duplicate_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    filter_log2_bits: int = 27,
) -> DataFrame:
    """Windows of words that a document with a smaller id has as well.

    Returns ``doc_id``, ``start`` (word position) and ``n_windows``: that many
    windows of ``window`` words, each starting one word after the other, occur
    in documents with smaller ids. Spans may overlap. Null ids and texts have
    no spans.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    blocks = work_table(
        texts.mapInArrow(
            _block_rows(window), "anchor long, block long, doc_id long, start int, n_windows int"
        ),
        "text-blocks",
    )
    reference = blocks.groupBy("block").agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last"), F.min("anchor").alias("anchor")
    )
    # Written first, so that Spark can split the join where very many documents share a passage.
    repeated = work_table(reference.where("source < last").select("block", "source"), "repeated-blocks")
    copied = blocks.join(repeated, "block").where("source < doc_id")

    # Different blocks with one anchor may still share some of their windows.
    disputed = reference.groupBy("anchor").count().where("count > 1").select("anchor")
    unclear = reference.join(disputed, "anchor", "left_semi").select(
        F.col("block").bitwiseXOR(F.col("source")).alias("key")
    )
    unclear = KeyFilter(key_bitmap(unclear, "key", filter_log2_bits), filter_log2_bits)
    windows = work_table(
        texts.mapInArrow(_window_rows(window, unclear), "block long, doc_id long, start int"),
        "text-windows",
    )
    first = work_table(
        windows.groupBy("block")
        .agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
        .where("source < last")
        .select("block", "source"),
        "repeated-windows",
    )
    boundary = windows.join(first, "block").where("source < doc_id")
    return copied.select("doc_id", "start", "n_windows").unionByName(
        boundary.select("doc_id", "start", F.lit(1).alias("n_windows"))
    )


def _repeated(n_words: int, spans: list | None, window: int) -> np.ndarray:
    """Which of the words of a text are covered by its spans."""
    change = np.zeros(n_words + 1, np.int64)
    for span in spans or ():
        start = min(span["start"], n_words)
        change[start] += 1
        change[min(start + span["n_windows"] + window - 1, n_words)] -= 1
    return np.cumsum(change[:-1]) > 0


def _kept_words(text: str | None, spans: list | None, window: int) -> tuple[str, int, int]:
    """The words outside all spans joined by one space, their former and removed number."""
    words = (text or "").encode().split()
    if not spans:
        return b" ".join(words).decode(), len(words), 0
    kept = np.flatnonzero(~_repeated(len(words), spans, window))
    return b" ".join([words[i] for i in kept]).decode(), len(words), len(words) - len(kept)


def _cut(text: str | None, spans: list | None, window: int) -> str | None:
    """The text without the words inside its spans; all other characters stay."""
    if not spans:
        return text
    words = Words(pa.array([text]))
    gone = np.concatenate([[False], _repeated(len(words), spans, window), [False]])
    begins, ends = np.flatnonzero(gone[1:] & ~gone[:-1]), np.flatnonzero(gone[:-1] & ~gone[1:])
    data, starts = text.encode(), np.append(words.start, len(text.encode()))
    borders = [0, *np.stack([starts[begins], starts[ends]], 1).ravel().tolist(), len(data)]
    return b"".join(data[lo:hi] for lo, hi in zip(borders[::2], borders[1::2])).decode()


def _spans_by_document(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    return (
        duplicate_spans(docs, id_col, text_col, window)
        .groupBy(F.col("doc_id").alias("__span_id"))
        .agg(F.collect_set(F.struct("start", "n_windows")).alias("__spans"))
    )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``kept_text`` (the kept words
    joined by one space), ``n_words`` and ``n_removed``. Windows are judged on
    the texts as given, not on what is left of them.

    A null text has no words. A text shorter than a window stays whole, as do
    repeats within one document. Rows without an id stay whole and are no
    reference for others; rows that repeat an id count as one document. Other
    columns are not read.
    """
    spans = _spans_by_document(docs, id_col, text_col, window)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    joined = texts.join(spans, texts["doc_id"] == spans["__span_id"], "left").select("doc_id", "text", "__spans")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            kept = [
                _kept_words(text, found, window)
                for text, found in zip(part.column("text").to_pylist(), part.column("__spans").to_pylist())
            ]
            text, n_words, n_removed = zip(*kept)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(text, pa.string()),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                ],
                ["doc_id", "kept_text", "n_words", "n_removed"],
            )

    return joined.mapInArrow(rows, "doc_id long, kept_text string, n_words long, n_removed long")


def cut_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with the passages of :func:`remove_repeated_passages` cut out of their texts.

    Rows, other columns and white space between kept words stay as they are. A
    text that only repeats others becomes empty.
    """
    spans = _spans_by_document(docs, id_col, text_col, window)
    joined = docs.join(spans, docs[id_col].cast("long") == spans["__span_id"], "left").select(docs["*"], "__spans")
    names = docs.columns
    at = names.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            texts = [_cut(t, s, window) for t, s in zip(part.column(at).to_pylist(), part.column("__spans").to_pylist())]
            columns = part.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(rows, docs.schema)
