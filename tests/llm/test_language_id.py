"""Tests for document-level language identification and word-level tagging of code-switched text."""

import zlib

import numpy as np
from pyspark.sql.functions import col, lit, when

from lakewarden.llm.language_id import fit_language_identifier, identify_languages
from lakewarden.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    stored_table,
)
from tests.samples import index_by_key


def test_identifies_language_of_held_out_documents(spark, small_dir):
    predictions = index_by_key(document_languages(spark, small_dir), "doc_id")
    rows = [
        predictions.pop(row["doc_id"]) | row
        for row in stored_table(small_dir, "documents").to_pylist()
    ]
    assert not predictions and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        >= 0.98
    )


def test_identifies_word_languages_in_unseen_code_switched_text(spark, small_dir):
    identifier = fit_language_identifier(
        read_table(spark, small_dir, "documents").where("doc_id >= 300")
    )
    held_out = [
        row
        for row in stored_table(small_dir, "documents").to_pylist()
        if row["doc_id"] < 300
    ]
    words = [
        (word, row["lang"])
        for row in held_out
        for word in row["text"].split()[30:45]
        if word.isalpha()
    ]

    spans = (
        identify_languages(
            make_documents_df(spark, [" ".join(word for word, _ in words)]), identifier
        )
        .first()
        .spans
    )
    predicted = [span.lang for span in spans for _ in range(span.start, span.end)]
    assert (
        np.mean(
            [
                lang_pred == lang
                for lang_pred, (_, lang) in zip(predicted, words, strict=True)
            ]
        )
        >= 0.95
    )
    assert (
        identifier.field.transitions.argmax(axis=1)
        == np.arange(len(identifier.languages))
    ).all()


def test_handles_edge_case_rows(spark):
    cyrillic = "жи ра ду по лю"
    train_rows = [
        (doc_id, " ".join(generate_words(doc_id, 60, *[cyrillic] * (doc_id % 2))))
        for doc_id in range(20)
    ]
    lang_col = when(col("doc_id") % 2 == 1, "cy").when(col("doc_id") > 0, "la")
    identifier = fit_language_identifier(
        make_documents_df(spark, train_rows * 2 + [(21, None)]).withColumn(
            "lang", lang_col
        )
    )

    texts = [
        *EDGE_CASE_TEXTS,
        (20, "12 + 3 = ½ 😀"),
        *[(None, " ".join(generate_words(1, 100_000, cyrillic)).upper())] * 2,
    ]
    result_df = identify_languages(
        make_documents_df(spark, texts).withColumn("lang", lit("la")), identifier
    ).orderBy("doc_id")
    long_row, duplicate_row, *edge_rows, no_letters_row = result_df.collect()
    assert (
        long_row == duplicate_row
        and long_row.spans == [("cy", 0, 100_000)]
        and long_row.score > 0.99
    )
    assert [tuple(row)[1:] for row in [*edge_rows[:3], no_letters_row]] == [
        ("und", 0, [])
    ] * 4
    assert all(row.lang_pred in ("cy", "la") for row in edge_rows[3:])


def test_predicts_undetermined_with_empty_training_set(spark):
    identifier = fit_language_identifier(
        make_documents_df(spark, []).withColumn("lang", lit("en"))
    )
    assert (
        identify_languages(make_documents_df(spark, ["word"]), identifier)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), identifier).isEmpty()
