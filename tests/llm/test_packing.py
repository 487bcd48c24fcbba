"""Check that packed sequences contain every token exactly once and leave little unused capacity."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lakewarden.llm.packing import best_fit, pack_pieces, assemble_sequences
from lakewarden.llm.queries import packed_pieces
from lakewarden.llm.tasks import resolve_vocabulary_path
from lakewarden.llm.token_pieces import tokenize_into_pieces
from lakewarden.llm.words import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    stored_table,
)
from tests.samples import records, make_df_from_tuples


def compute_expected_pieces(
    texts: dict, vocabulary_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary_name))
    pieces = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [
            (start, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        ]
        pieces += [
            (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    return sorted(pieces)


def get_sequence_lengths(packed_rows: list[dict], capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that it has no gaps and fits within `capacity`."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row["offset"], row["length"] or 0)):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"] or 0
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_packs_stored_documents_losslessly_with_high_utilization(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in stored_table(small_dir, "documents").to_pylist()
    }
    packed_rows = records(packed_pieces(spark, small_dir))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_expected_pieces(texts, "word_bpe_49k.json", 2048)
    ]
    assert sorted(tuple(row.values())[:5] for row in packed_rows) == expected
    assert np.mean(get_sequence_lengths(packed_rows, 2048)) > 0.99 * 2048


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_token_ids_match_reference_tokenizer(spark, name, word_by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (14, 15, 16, 31)),
        " ".join(generate_words(1, 50_000)),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, texts),
        resolve_vocabulary_path(name),
        16,
        word_by_word=word_by_word,
    )
    assert sorted(
        tuple(row.values()) for row in records(pieces_df)
    ) == compute_expected_pieces(dict(enumerate(texts)), name, 16)


def test_assembled_sequences_preserve_pieces_with_duplicate_and_null_doc_ids(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (1, "a b c"), (None, "d " * 20), (None, None)]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, resolve_vocabulary_path("word_bpe_49k.json"), 8),
        8,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(map(len, sequences.values())) == [24, 32, 32, 32]
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_merges_underfull_bins_hierarchically(spark, no_broadcasts):
    rng = Random(3)
    lengths = [(item_id, rng.randint(1, 30)) for item_id in range(160)] + [(160, None)]
    pieces_df = make_df_from_tuples(
        spark, lengths, "item long, length long"
    ).withColumns({"offset": lit(-1), "a.b": lit(1)})
    packed_rows = records(
        pack_pieces(pieces_df, capacity=1000, items_per_task=10, fan_in=3)
    )
    assert sorted(row["item"] for row in packed_rows) == list(range(161))
    assert len(get_sequence_lengths(packed_rows, 1000)) <= 4


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([8, 7, 6, 3, 2, 2], 10) == ([0, 1, 2, 1, 0, 2], [0, 0, 0, 7, 8, 6])
    with pytest.raises(ValueError, match="does not fit"):
        best_fit([11], 10)


def test_full_word_cache_retains_frequent_words_and_returns_correct_values():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or pa.array(map(len, words), pa.int32()),
        capacity=40,
    )
    for words in (["bb", "a"], ["a", "bb", "c", "d", "eee"], ["c", "bb"]):
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == ["bb", "a", "c", "d", "eee", "c"]


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, []), resolve_vocabulary_path("word_bpe_49k.json")
        )
    ).isEmpty()
