"""Bounded samples of labelled documents for training, and the folds that hold rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import work_table

_SHARES = 1 << 30


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row falls into one of ``folds`` equal parts by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def hash_share(key: Column, most: int, rows: int) -> Column:
    """Keeps about ``most`` of ``rows`` rows, chosen by a hash of their key."""
    return F.pmod(F.xxhash64(key), F.lit(_SHARES)) < int(_SHARES * min(1.0, most / max(rows, 1)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str, text_col: str) -> DataFrame:
    """About ``most`` labelled documents at most, as a table ``doc_id, text, label``.

    ``labels`` holds an id and a column ``label`` of 0 and 1; other values are
    ignored. An id labelled twice counts once, by its larger label. The chosen
    labels are few, so they are sent to the documents and no text is moved.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).cast("long").alias("labelled_id"))
        .agg(F.max(label).cast("int").alias("label"))
    )
    chosen = known.where(hash_share(F.col("labelled_id"), most, known.count()))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")
    return work_table(found, "labelled-sample")
