"""Classifiers by held-out accuracy, the encoder by round trips and the library's own search."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditlens.llm import jobs
from creditlens.llm.common import tokenizer_file
from creditlens.llm.encoding import Encoder, decode_documents, encode_documents
from creditlens.llm.language import fit_languages, identify_languages
from creditlens.llm.quality import drop_low_quality, score_quality
from creditlens.llm.toxicity import ExampleIndex, score_toxicity

MODEL = "piece_bpe_32k.model"
# Made-up texts: nulls, blanks, repeated ids, signs, rare scripts, one very long word and one very long text.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "a  b\r\n   c "), (4, "same id"), (None, "no id"), (5, "中文 😀 ▁ \x00é"),
    (6, "x" * 5000), (7, "words and more words " * 9000), (8, "!!! ??? 123"), (9, "thequickbrownfox" * 40),
]
ODD_SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, ODD_SCHEMA).withColumn("score", F.lit("x")).withColumn("label", F.lit(7))


@pytest.fixture(scope="module")
def larger(data_root):
    return os.path.join(data_root, "sf0.1")


def held_out(spark, found, folder, label):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", F.col(label).alias("truth"))
    rows = found.where("held_out").join(labels.where("truth is not null"), "doc_id").collect()
    assert rows and all(0 <= r["score"] <= 1 for r in rows)
    right = [r["predicted"] == r["truth"] for r in rows]
    caught = [r["predicted"] for r in rows if r["truth"] == 1]
    return np.mean(right), np.mean(caught)


def test_quality_on_held_out_documents(spark, larger):
    right, kept = held_out(spark, jobs.quality_scores(spark, larger), larger, "quality")
    assert right > 0.98 and kept > 0.99


def test_toxicity_on_held_out_documents(spark, larger):
    right, caught = held_out(spark, jobs.toxicity_scores(spark, larger), larger, "toxic")
    assert right > 0.96 and caught > 0.85


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = jobs.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_rows_are_scored(spark, odd):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 10)] + [(4, None, 5)], "doc_id long, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        for known in (labels, labels.limit(0)):
            rows = score(odd, known).collect()
            assert len(rows) == len(ODD_ROWS) and all(0 <= r["score"] <= 1 for r in rows)
        assert score(odd.limit(0), labels).count() == 0
    assert drop_low_quality(odd, labels, least_score=0.0).collect() == odd.collect()


def test_a_language_with_few_documents_is_not_crowded_out(spark):
    # Made-up texts: two large languages with many words, and one with a single short text.
    rng = np.random.default_rng(6)
    rows = [(f"{'bdg'[i % 2]}{'aeiou'[k % 5]}n" * 2 + "".join(rng.choice(list("xyzk"), 4)), "ab"[i % 2]) for i in range(4000) for k in range(3)]
    docs = spark.createDataFrame([*rows, ("schuh flug wurst zug schiff", "c")], "text string, lang string")
    model = fit_languages(docs, tokenizer_file(MODEL), words_per_language=500)
    assert model.languages == ["a", "b", "c"]
    asked = spark.createDataFrame([(1, "flug zug schuh"), (2, "banbanxyzk"), (3, "dendenkkzy")], "doc_id long, text string")
    assert [r["lang_pred"] for r in identify_languages(asked, model).orderBy("doc_id").collect()] == ["c", "a", "b"]


def test_texts_without_letters_have_no_language(spark, odd):
    model = tokenizer_file(MODEL)
    learned = fit_languages(odd.withColumn("lang", F.lit("xx")), model)
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(odd, learned).collect()}
    assert {i for i, lang in found.items() if lang == "und"} == {1, 2, 3, 8}
    nothing = fit_languages(odd.withColumn("lang", F.lit(None).cast("string")), model)
    assert {r["lang_pred"] for r in identify_languages(odd, nothing).collect()} == {"und"}


def test_block_bounds_give_the_nearest_examples():
    rng = np.random.default_rng(1)
    vectors = [(np.sort(rng.choice(40, rng.integers(1, 6), False)).astype(np.uint64), None) for _ in range(1500)]
    vectors = [(terms, rng.integers(1, 5, len(terms))) for terms, _ in vectors]
    known, weight = np.arange(30, dtype=np.uint64), rng.uniform(1, 5, 30)
    examples = [v for v in vectors if v[0][0] < 30]
    index = ExampleIndex(list(range(len(examples))), examples, [0] * len(examples), known, weight, 2.0, np.arange(30))

    def dense(terms, counts):
        out = np.zeros(40)
        out[terms.astype(int)] = (1 + np.log(counts)) * np.append(weight, [2.0] * 10)[terms.astype(int)]
        return out / np.linalg.norm(out)

    # Terms that no example holds lengthen a vector and meet nothing.
    matrix = np.array([dense(*v) for v in examples])[:, :30]
    for i in range(0, len(examples), 7):
        _, found = index.nearest(*examples[i], own=i)
        want = np.sort(np.delete(matrix @ matrix[i], i))[::-1][: len(found)]
        assert np.allclose(found, want, atol=1e-5)


def test_a_copy_of_a_toxic_text_is_found_by_that_text(spark):
    # Made-up texts: everyday words, and in each toxic text one insult that no other text has.
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"w{k}" for k in rng.zipf(1.3, 60) % 500) + f" insult{i}" * (i % 10 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in rows], "doc_id long, toxic int")
    copies = [(1000 + i, text) for i, text in rows[::10]]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert all(found[i]["score"] > 0.5 and found[i]["evidence"][0] == i - 1000 for i, _ in copies)


def test_texts_survive_encoding(spark, odd):
    model = tokenizer_file(MODEL)
    numbered = odd.withColumn("doc_id", F.monotonically_increasing_id())
    for size in (1 << 20, 1000):
        texts: dict[int, str] = {}
        for row in decode_documents(encode_documents(numbered, model, part_characters=size), model).orderBy("doc_id", "part").collect():
            assert row["n_tokens"] == len(row["ids"])
            texts[row["doc_id"]] = texts.get(row["doc_id"], "") + row["text"]
        assert texts == {r["doc_id"]: r["text"] or "" for r in numbered.collect()}
    assert encode_documents(odd.limit(0), model).count() == 0


def test_a_text_without_spaces_is_shared_by_tasks(spark):
    """Parts cut anywhere, in words and in runs of spaces, score as well as the text in one piece."""
    model = tokenizer_file(MODEL)
    encoder, rng = Encoder(model), np.random.default_rng(5)
    # Made-up texts; two of them share an id.
    some = ["international", "ization", "the", "中文", "😀", "\n", "x" * 30, "hello"]
    texts = ["".join(rng.choice(some, 3000)), "".join(rng.choice([*some, " ", "   "], 800)), "".join(rng.choice([*some, " "], 800))]
    docs = spark.createDataFrame([(min(i, 1), text) for i, text in enumerate(texts)], "doc_id long, text string")
    found: dict[int, list] = {}
    for row in encode_documents(docs, model, part_characters=480).orderBy("text_number", "part").collect():
        found.setdefault(row["text_number"], []).append(row["ids"])
    assert len(found) == 3 and all(len(parts) > 5 for parts in found.values())
    score = np.full(len(encoder.content), -40.0)
    score[encoder.id_of[encoder.id_of >= 0]] = encoder.score[encoder.id_of >= 0]
    got = {encoder.decode(ids): score[ids].sum() for ids in map(np.concatenate, found.values())}
    want = {text: score[ids].sum() for text, ids in zip(texts, encoder.encode(pa.array(texts)))}
    assert got == pytest.approx(want)


def test_segmentation_has_the_best_score():
    """The library searches the same scored pieces when its model is declared a unigram model."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as files

    encoder, file = Encoder(tokenizer_file(MODEL)), files.ModelProto()
    file.ParseFromString(tokenizer_file(MODEL))
    file.trainer_spec.model_type = 1
    for piece in file.pieces:
        if piece.type in (1, 4):
            piece.score = -float(np.log(2 - piece.score))
    library = SentencePieceProcessor(model_proto=file.SerializeToString())
    texts = ["hello world", "thequickbrownfoxjumpsoverthelazydog" * 30, "internationalization" * 9 + " and  more\nlines", "x" * 99]
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        scores = [sum(file.pieces[int(i)].score for i in found) for found in (ids, library.encode(text))]
        assert scores[0] == pytest.approx(scores[1], abs=1e-3)
