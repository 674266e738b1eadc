"""The text operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import (
    encoding,
    exact_dedup,
    html_text,
    language,
    lexical_search,
    licenses,
    near_dedup,
    packing,
    quality,
    resampling,
    substring_dedup,
    top_k,
    toxicity,
)
from creditlens.llm.common import bound_batches, tokenizer_file
from creditlens.llm.labels import in_fold
from creditlens.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return bound_batches(spark).read.parquet(table_path(tables_dir, name))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the copy that stays, the size of its group and a digest of its text."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"), digest_col="text_sha256")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how many of its words repeat earlier documents, and a digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its number of shingles and its component of near duplicates."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a digest of its ids."""
    definition = tokenizer_file("word_bpe_49k.json").decode()
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), definition)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by exact inner product."""
    return top_k.exact_top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


# One part in five of the labelled documents is held out, to measure classifiers on.
FOLDS, HELD_OUT_FOLD = 5, 0


def learnable_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that classifiers may learn from."""
    return _table(spark, tables_dir, "labels").where(~in_fold("doc_id", FOLDS, HELD_OUT_FOLD))


def _predicted(scores: DataFrame, least_score: float, *more: str) -> DataFrame:
    return scores.select(
        "doc_id",
        in_fold("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= least_score).cast("int").alias("predicted"),
        *more,
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the probability that it is of good quality."""
    scores = quality.score_quality(_table(spark, tables_dir, "documents"), learnable_labels(spark, tables_dir))
    return _predicted(scores, quality.LEAST_SCORE)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the probability that it is toxic, and the examples that say so."""
    scores = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), learnable_labels(spark, tables_dir))
    return _predicted(scores, toxicity.LEAST_SCORE, "evidence")


# One document in four is held out from learning languages.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
PIECE_VOCABULARY = "piece_bpe_32k.model"


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, told from its text alone."""
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
    model = language.fit_languages(docs.where(~held_out), tokenizer_file(PIECE_VOCABULARY))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, with a checksum of the text that they decode to."""
    model = tokenizer_file(PIECE_VOCABULARY)
    encoded = encoding.encode_documents(_table(spark, tables_dir, "documents"), model)
    decoded = encoding.decode_documents(encoded, model)
    return decoded.select("doc_id", "text_number", "part", "n_tokens", "ids", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by rare words."""
    return lexical_search.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A draw of every tenth document, in favour of those that resemble the benchmark texts."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the licenses that it names or whose notices it holds."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))
