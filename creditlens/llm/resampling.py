"""Draw the documents that most resemble a target collection (importance resampling).

A feature is a run of one or more consecutive words, hashed into a fixed
number of buckets. Words are cut out of the UTF-8 bytes: one table turns A-Z
into lower case and every other ASCII sign into a space, then the bytes are
split. The checksum of a run continues the checksum of the run before it.

1. Counters of the buckets, one per task, are summed for both collections.
2. A bucket's gain is the logarithm of how much more frequent it is in the
   target. A document weighs as much as its features gain.
3. Gumbel noise from the document's id makes the highest scores a random
   draw without replacement, in proportion to the weights. The scores are
   ranked by range, so no task and no driver sees them all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import rows_with_ids, slices, work_table

# Bytes of words stay, in lower case; all other ASCII signs become spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Bytes of a long text that are split at a time.
PIECE_BYTES = 1 << 20
# Different features that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 1 << 20


def _features(text: bytes, longest_run: int) -> Iterator[list[int]]:
    """Checksums of all runs of up to ``longest_run`` words, in lists of bounded length."""
    text = text.translate(_WORD_BYTES)
    done, before = 0, []
    while done < len(text):
        end = text.find(b" ", done + PIECE_BYTES)
        end = len(text) if end < 0 else end
        words = before + text[done:end].split()
        sums = [crc32(word) for word in words]
        yield sums[len(before) :]
        for length in range(2, longest_run + 1):
            sums = [crc32(b" " + word, start) for start, word in zip(sums, words[length - 1 :])]
            # Runs that end among the words carried over were counted with them.
            yield sums[max(len(before) - length + 1, 0) :]
        before = words[len(words) - longest_run + 1 :] if longest_run > 1 else []
        done = end


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for part in slices(batches, "text"):
        yield part, [text or b"" for text in part.column("text").cast(pa.binary()).to_pylist()]


def _bucket_counts(longest_run: int, buckets: int):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)

        def pass_on(counted: Counter) -> None:
            sums = np.fromiter(counted.keys(), np.int64, len(counted))
            np.add.at(total, sums % buckets, np.fromiter(counted.values(), np.int64, len(counted)))
            counted.clear()

        counted: Counter = Counter()
        for _, texts in _texts(batches):
            for text in texts:
                for sums in _features(text, longest_run):
                    counted.update(sums)
                if len(counted) > COUNTED_AT_ONCE:
                    pass_on(counted)
        pass_on(counted)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    return counts


def _weights(gains: np.ndarray, longest_run: int):
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _texts(batches):
            found = []
            for text in texts:
                words = features = weight = 0
                for number, sums in enumerate(_features(text, longest_run)):
                    features += len(sums)
                    words += len(sums) if number % longest_run == 0 else 0
                    weight += int(gains[np.array(sums, np.int64) % len(gains)].sum())
                found.append((words, features, weight))
            columns = [pa.array(column, pa.int64()) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])

    return weights


def feature_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How often the features of each bucket occur in a column ``text``; one number per bucket."""
    counts = np.zeros(buckets, np.int64)
    counted = texts.select("text").mapInArrow(_bucket_counts(longest_run, buckets), "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the source."""
    buckets = len(source)
    all_source, all_target = float(source.sum() + buckets), float(target.sum() + buckets)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())],
        np.int64,
    )


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with a column ``rank`` from 1 in the given order, without bringing them into one task."""
    placed = work_table(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "ranges",
    )
    # The upper bits of a place number the range, the lower ones the row in it.
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    start, starts = 0, []
    for number, size in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((number, start))
        start += size
    before = rows.sparkSession.createDataFrame(starts, "part long, before long")
    return (
        placed.withColumn("part", part)
        .join(F.broadcast(before), "part")
        .withColumn("rank", F.col("before") + row + 1)
        .drop("part", "before", "place")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of them.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (1 for the highest score; null for what
    is not drawn). Only documents with ``least_words`` words can be drawn.
    Equal scores rank by the smaller id, and the same seed draws the same
    documents again.

    Null and empty texts have no features and weigh nothing. Rows that repeat
    an id are scored each on their own; a null id counts as an empty one. An
    empty table gives an empty result, an empty target the same weights for
    frequent and rare words alike. Other columns are not read. What goes
    through the driver is one number per bucket and one per range of scores.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(
        feature_counts(texts, longest_run, buckets),
        feature_counts(target.select(F.col(text_col).alias("text")), longest_run, buckets),
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    noise = F.conv(
        F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10
    ).cast("long")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / F.lit(4294967296.0))))
    scored = work_table(
        texts.mapInArrow(_weights(gains, longest_run), f"doc_id {id_type}, n_words long, n_features long, weight long").withColumn(
            "score", F.col("weight") + gumbel
        ),
        "resampling-scores",
    )
    eligible = F.col("n_words") >= least_words
    in_order = ranked(scored.where(eligible), F.desc("score"), F.asc("doc_id"))
    drawn = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    return in_order.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(
        scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def draw_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The drawn rows of ``docs``, all columns unchanged."""
    drawn = resample(docs, target, id_col=id_col, **options).where("rank is not null")
    return rows_with_ids(docs, drawn.select("doc_id"), id_col)
