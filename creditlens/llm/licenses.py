"""License notices in texts, found by diagonal voting.

Known notices are templates. Every run of ``k`` words of a text is hashed and
joined to the places that it has in the templates. A place in the text less
the place in the template is a diagonal: all words of an undisturbed notice
vote for the same one.

* A phrase names a license. It must stand word by word, so all of its runs
  must vote for one diagonal.
* A notice may have words changed, added or left out, which moves the words
  after them to a neighbouring diagonal. Its votes are therefore counted over
  bands of neighbouring diagonals. Bands overlap by half, so that votes that
  lie close together are whole in one of them.

A span is verified by the share of the template that stands in it, and by its
length in the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import SLICE_BYTES, slices
from creditlens.llm.words import LETTERS, Spans, Words, text_pieces

# Names of licenses, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of the notices that these licenses ask for.
NOTICES = {
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    " General Public License as published by the Free Software Foundation": "gpl",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}

# Words in a run: two find the shortest phrases, three keep everyday prose out of the votes for notices.
PHRASE_RUN, NOTICE_RUN = 2, 3
# Neighbouring diagonals in a band, and the share of a notice that must stand in a span.
BAND = 16
LEAST_SHARE = 0.6
# Words in all templates together; their places are sent to every task.
MOST_TEMPLATE_WORDS = 100_000

# Each text also sends its number of words, under a key that the table of places has as well.
_WORD_COUNT = 0


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    start = np.arange(max(len(hashes) - length + 1, 0))
    return Spans(hashes).hash(start, start + length).view(np.int64)


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all runs of words, as lists with the number of their first word."""

    def result(rows: pa.Array, ids: pa.Array, first: list[int], runs: list[np.ndarray]) -> pa.RecordBatch:
        offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(runs)))
        return pa.RecordBatch.from_arrays([rows, ids, pa.array(first, pa.int64()), lists], ["row", "doc_id", "first", "runs"])

    marker = np.array([_WORD_COUNT], np.int64)
    for part in slices(batches, "text"):
        rows, ids = part.column("row"), part.column("doc_id")
        if part.num_rows == 1 and part.nbytes > 2 * SLICE_BYTES:
            n_words, tail = 0, np.zeros(0, np.uint64)
            for piece in text_pieces(part.column("text")[0].as_py(), SLICE_BYTES, LETTERS):
                own = Words(pa.array([piece]), lower=True, kinds=LETTERS).hashes()
                for length in (PHRASE_RUN, NOTICE_RUN):
                    before = tail[max(len(tail) - length + 1, 0) :]
                    yield result(rows, ids, [n_words - len(before)], [_runs(np.concatenate([before, own]), length)])
                n_words += len(own)
                tail = np.concatenate([tail, own])[-NOTICE_RUN + 1 :]
            yield result(rows, ids, [n_words], [marker])
            continue
        words = Words(part.column("text"), lower=True, kinds=LETTERS)
        hashes = words.hashes()
        spans = list(zip(words.first[:-1].tolist(), words.first[1:].tolist()))
        for length in (PHRASE_RUN, NOTICE_RUN):
            runs = _runs(hashes, length)
            yield result(rows, ids, [0] * len(spans), [runs[lo : max(hi - length + 1, lo)] for lo, hi in spans])
        yield result(rows, ids, [hi - lo for lo, hi in spans], [marker] * len(spans))


def _template_places(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """Where each run of words stands in the templates."""
    rows = [(_WORD_COUNT, -1, "", True, 0, 1)]
    templates = [(text, label, True, PHRASE_RUN) for text, label in phrases.items()]
    templates += [(text, label, False, NOTICE_RUN) for text, label in notices.items()]
    for number, (text, label, phrase, length) in enumerate(templates):
        runs = _runs(Words(pa.array([text]), lower=True, kinds=LETTERS).hashes(), length).tolist()
        if not runs:
            raise ValueError(f"a template needs at least {length} words: {text!r}")
        rows += [(run, number, label, phrase, place, len(runs)) for place, run in enumerate(runs)]
    if len(rows) > MOST_TEMPLATE_WORDS:
        raise ValueError(f"templates hold more than {MOST_TEMPLATE_WORDS} words")
    return spark.createDataFrame(rows, "run long, template int, label string, phrase boolean, place int, n_runs int")


def license_spans(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every place where a template stands in a text, one row each.

    Returns ``row`` (a number for the input row, as ids may repeat),
    ``doc_id``, ``template``, ``label``, ``phrase`` (whether it must stand
    word by word), ``first_word`` and ``share`` (of the template that stands
    there). A notice may be reported by two overlapping bands. Template -1
    gives the number of words of each text as its ``first_word``, so texts
    without any license have a row as well.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_word_runs, f"row long, doc_id {id_type}, first long, runs array<long>")
    votes = (
        found.select("row", "doc_id", "first", F.posexplode("runs").alias("at", "run"))
        .join(F.broadcast(_template_places(docs.sparkSession, phrases, notices)), "run")
        .withColumn("word", F.col("first") + F.col("at"))
        .withColumn("diagonal", F.col("word") - F.col("place"))
    )
    # Bands of even number start at multiples of their width, odd ones half a width later.
    bands = F.array(
        F.floor(F.col("diagonal") / BAND) * 2,
        F.floor((F.col("diagonal") - BAND // 2) / BAND) * 2 + 1,
    )
    template = ["row", "doc_id", "template", "label", "phrase", "n_runs", "band"]
    return (
        votes.withColumn("band", F.explode(F.when(F.col("phrase"), F.array("diagonal")).otherwise(bands)))
        .groupBy(*template, "place")
        .agg(F.min("word").alias("low"), F.max("word").alias("high"))
        .groupBy(*template)
        .agg(F.count(F.lit(1)).alias("votes"), F.min("low").alias("first_word"), F.max("high").alias("last"))
        .withColumn("share", F.col("votes") / F.col("n_runs"))
        .where(
            F.when(F.col("phrase"), F.col("votes") == F.col("n_runs")).otherwise(
                (F.col("share") >= LEAST_SHARE) & (F.col("last") - F.col("first_word") < F.col("n_runs") + BAND)
            )
        )
        .select("row", "doc_id", "template", "label", "phrase", "first_word", "share")
    )


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **templates: Mapping[str, str]) -> DataFrame:
    """The licenses of every document, one row per input row.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (the first and last of these places,
    words from 0), ``base_labels`` (labels of phrases), ``labels`` (of phrases
    and notices; both sorted and joined by commas) and ``score`` (the largest
    share of a template that stands in the text: 1 with a phrase, else that of
    the best notice, 0 without one).

    A word is a run of letters, digits and signs beyond ASCII; A-Z count as
    lower case. Null and empty texts have no words and no labels, and places
    are null where no phrase stands. Rows that repeat an id are scanned each
    on their own. An empty table gives an empty result. Other columns are not
    read. Long texts are read in parts, so memory does not grow with them.
    """
    spans = license_spans(docs, id_col=id_col, text_col=text_col, **templates)
    counted = F.col("template") < 0
    base = F.col("phrase") & ~counted

    def labels(kind: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.collect_set(F.when(kind, F.col("label")))))

    return (
        spans.groupBy("row", "doc_id")
        .agg(
            F.max(F.when(counted, F.col("first_word"))).alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(base, F.col("first_word"))).alias("last_word"),
            labels(base).alias("base_labels"),
            labels(~counted).alias("labels"),
            F.coalesce(F.max(F.when(~counted, F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
