"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Texts are equal when they are identical after all white space is deleted.
The first scan gives each text its length and a hash of its first
characters. Only texts that share both with another one are hashed in full,
so content is compared for the few candidates and not for the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import BITMAP_BITS, key_bitmap, key_slot, rows_with_ids, work_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _bit_is_set(bits: Column, slot: Column) -> Column:
    """Whether a bitmap row has the bit of ``slot`` set; no row means no."""
    position = F.pmod(slot - 1, F.lit(BITMAP_BITS)).cast("int")
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest_col: str | None = None,
    prefix_chars: int = 256,
    filter_log2_bits: int = 26,
) -> DataFrame:
    """Group equal texts; one row per input row.

    Returns ``doc_id``, ``keep_id`` (the row that stays: the longest original
    text, then the smallest id), ``group_size`` and ``kept``. ``digest_col``
    names a further column with the SHA-256 of each text without white space.

    A null text is an empty one; all empty texts are equal. Rows that repeat
    an id belong to the same document and share its decision. A null id sorts
    before all others. An empty table gives an empty result. Other columns
    of ``docs`` are not read.

    The candidates found by the first scan are passed on as a bitmap of at
    most ``2**filter_log2_bits`` bits (8 MB by default). A fuller bitmap lets
    more texts through to the full hash; it never changes the result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
    )
    brief = content.select(
        "*",
        F.length("content").alias("length"),
        F.xxhash64(F.substring("content", 1, prefix_chars)).alias("prefix"),
    )
    shared = brief.groupBy("length", "prefix").count().where("count > 1")
    candidates = key_bitmap(
        shared.select(F.xxhash64("length", "prefix").alias("key")), "key", filter_log2_bits
    )

    slot = key_slot(F.xxhash64("length", "prefix"), filter_log2_bits)
    full = F.sha2("content", 256)
    hashed = (
        brief.withColumn("slot", slot)
        .withColumn("bucket", F.bitmap_bucket_number("slot"))
        .join(F.broadcast(candidates), "bucket", "left")
        .select(
            "doc_id",
            "n_chars",
            F.when(_bit_is_set(F.col("bits"), F.col("slot")), full).alias("full_hash"),
            *([full.alias("digest")] if digest_col else []),
        )
    )
    hashed = work_table(hashed, "exact-hashes")

    # Written first, so that Spark can split the join where one text has very many copies.
    groups = work_table(
        hashed.where("full_hash is not null")
        .groupBy("full_hash")
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct((-F.col("n_chars")).alias("longest"), "doc_id")).alias("best"),
        )
        .where("group_size > 1")
        .select(F.col("full_hash").alias("join_key"), "group_size", F.col("best.doc_id").alias("keep_id"), F.lit(True).alias("found")),
        "exact-groups",
    )
    # Rows without candidates get keys of their own, so that they spread over all tasks.
    keyed = hashed.withColumn("join_key", F.coalesce("full_hash", F.xxhash64("doc_id").cast("string")))
    keep_id = F.when(F.col("found"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return keyed.join(groups, "join_key", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        *([F.col("digest").alias(digest_col)] if digest_col else []),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns unchanged."""
    found = exact_duplicates(docs, id_col, text_col)
    return rows_with_ids(docs, found.where("kept").select("doc_id"), id_col)
