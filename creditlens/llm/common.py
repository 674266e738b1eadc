"""Helpers shared by the text operators: work tables, row filters, Arrow slices."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import work_path

# Text handled at a time inside a Python task; numpy temporaries take about
# fifty times as much.
SLICE_BYTES = 512 * 1024

# Bits in one row of Spark's bitmap functions.
BITMAP_BITS = 32768


# Rows and bytes that Spark hands to a Python task at a time; texts make them large.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def bound_batches(spark: SparkSession) -> SparkSession:
    """Keep the batches of texts that Python tasks get small."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Cuts the lineage with a copy that every executor can read, so a lost
    executor costs a reread and not the steps before.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in the first column of ``ids`` (null matches null)."""
    wanted = ids.select(F.col(ids.columns[0]).alias("__wanted_id"))
    return docs.join(wanted, docs[id_col].eqNullSafe(wanted["__wanted_id"]), "left_semi")


def key_bitmap(keys: DataFrame, key: str, log2_bits: int) -> DataFrame:
    """A bitmap of 64-bit keys with at most ``2**log2_bits`` bits: rows ``(bucket, bits)``.

    It answers "may this key be in the set?": every key of the set is found,
    others rarely. Its size is bounded whatever the number of keys, so it may
    be sent to every task; what it lets through must still be checked.
    """
    slot = key_slot(F.col(key), log2_bits)
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )


def key_slot(key: Column, log2_bits: int) -> Column:
    """The bit number of a key, from 1."""
    return key.bitwiseAND(F.lit((1 << log2_bits) - 1)) + F.lit(1)


class KeyFilter:
    """The bitmap of :func:`key_bitmap` as one numpy array for use inside tasks."""

    def __init__(self, bitmap: DataFrame, log2_bits: int):
        bits = np.zeros((1 << log2_bits) // 8 + BITMAP_BITS // 8 * 2, np.uint8)
        for row in bitmap.collect():
            at = (row["bucket"] - 1) * (BITMAP_BITS // 8)
            found = np.frombuffer(bytes(row["bits"]), np.uint8)
            bits[at : at + len(found)] = found
        self._mask = (1 << log2_bits) - 1
        self._bits = bitmap.sparkSession.sparkContext.broadcast(bits)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        # Bit numbers start at 1: number s is bit (s - 1) % 32768 of bucket (s - 1) // 32768 + 1.
        slot = keys.astype(np.int64) & self._mask
        return (self._bits.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def slices(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names.

    Read where the job is started; tasks get the content.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
