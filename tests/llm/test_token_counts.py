"""Check that the count-only search matches the token counts of a full unigram tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from lakewarden.llm.queries import token_counts
from lakewarden.llm.tasks import resolve_vocabulary_path
from lakewarden.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    stored_table,
)

MODEL = "piece_bpe_32k.model"


def test_stored_document_counts_match_reference(spark, small_dir, counts_of):
    expected = [
        (row["doc_id"], *counts_of(row["text"]))
        for row in stored_table(small_dir, "documents").to_pylist()
    ]
    assert sorted(map(tuple, token_counts(spark, small_dir).collect())) == sorted(
        expected
    )


def test_edge_case_counts_match_reference(spark, counts_of):
    whitespace_cases = ["a" + " " * width + "b\n\n c\n" for width in range(20)]
    rows = [
        (None, "a"),
        (None, "a"),
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *whitespace_cases,
                " ".join(generate_words(1, 100_000)),
                "z" * 50_000,
            ]
        ),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        resolve_vocabulary_path(MODEL),
        compare_encoder=True,
    ).orderBy("doc_id")
    assert list(map(tuple, counts_df.collect())) == [
        (doc_id, *counts_of(text)) for doc_id, text in rows
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=12,
    ),
    st.text("abé€", max_size=14),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, text, byte_fallback
):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Tokenizer(
        Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)
    )
    assert PieceCounter(scores, byte_fallback).count(text) == len(
        tokenizer.encode(text).ids
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        make_documents_df(spark, []), resolve_vocabulary_path(MODEL)
    ).isEmpty()
