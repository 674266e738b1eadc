"""From raw documents to training sequences: filter, deduplicate, pack.

Each stage takes all documents that its predecessor kept and returns what it
keeps; its result is written to the shared work folder before the next stage
starts, so an interrupted run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import bound_batches, tokenizer_file, work_table
from creditlens.llm.exact_dedup import drop_exact_duplicates
from creditlens.llm.jobs import learnable_labels
from creditlens.llm.near_dedup import drop_near_duplicates
from creditlens.llm.packing import pack_documents
from creditlens.llm.quality import drop_low_quality
from creditlens.llm.substring_dedup import cut_repeated_passages
from creditlens.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    bound_batches(spark)
    return drop_low_quality(docs, learnable_labels(spark, sf_dir))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    bound_batches(spark)
    return drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    bound_batches(spark)
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has as well.

    One that only repeats others stays with an empty text, and is packed as an
    end token alone.
    """
    bound_batches(spark)
    return cut_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into training sequences."""
    bound_batches(spark)
    return pack_documents(docs, tokenizer_file(VOCABULARY).decode())


STAGES = [
    ("quality filter", good_quality),
    ("exact deduplication", distinct_texts),
    ("near deduplication", dissimilar_texts),
    ("passage deduplication", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    kept = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        kept = work_table(stage(spark, kept, sf_dir), name.replace(" ", "-"))
    return kept
