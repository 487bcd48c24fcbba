"""Document tokenization and chunking to fit the training sequence length."""

import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lakewarden.llm.corpus import sanitised_text
from lakewarden.llm.ragged import (
    Ragged,
    to_list_array,
    offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from lakewarden.llm.tasks import map_slices, broadcast_vocabulary
from lakewarden.llm.words import WordCache, as_list, split_words

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 100
# Gathering a text's token ids uses roughly 20 times its size in memory.
_ENCODE_BATCH_BYTES = 1 << 20


def tokenize_into_pieces(
    documents_df: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most `max_length` tokens.

    Returns one row per chunk: `doc_id`, `piece` (zero-based chunk index), `start`, `length` and `ids` (packed as
    little-endian uint32).

    Each document is encoded with the `tokenizers` file at `tokenizer_path`, and `end_id` is appended. Documents longer
    than `max_length` are split into full chunks and a remainder. Set `word_by_word` if the tokenizer discards
    whitespace and encodes words independently: each distinct word is then encoded once, which is several times faster.

    A null or empty text yields one chunk containing only `end_id`. Rows are chunked independently, regardless of id.
    """
    tokenizer_broadcast = broadcast_vocabulary(
        documents_df.sparkSession, tokenizer_path
    )

    def tokenize_and_chunk(batch: pa.RecordBatch) -> list:
        encoded = _get_encoder(tokenizer_broadcast.value, word_by_word)(batch["text"])
        ids = np.insert(encoded.values, offsets(encoded.lengths)[1:], end_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        doc_lengths = encoded.lengths + 1
        chunk_counts = -(-doc_lengths // max_length)
        row_idx = parent_indices(chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        chunk_lengths = np.minimum(
            doc_lengths[row_idx] - chunk_idx * max_length, max_length
        )
        byte_offsets = (offsets(chunk_lengths) * _TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        packed_ids = pa.Array.from_buffers(
            pa.binary(),
            len(row_idx),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        return [
            batch["doc_id"].take(row_idx),
            chunk_idx,
            chunk_idx * max_length,
            chunk_lengths,
            packed_ids,
        ]

    output_ddl = f"{documents_df.select('doc_id').schema.toDDL()}, piece int, start long, length long, ids binary"
    return map_slices(
        documents_df.select("doc_id", sanitised_text()),
        tokenize_and_chunk,
        output_ddl,
        _ENCODE_BATCH_BYTES,
    )


class _Encoder:
    def __init__(self, definition: bytes, word_by_word: bool):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if word_by_word:
            # Words never contain a newline, so it can serve as a separator token when encoding many words in one call.
            self._tokenizer.add_special_tokens(["\n"])
            self._memo = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> Ragged:
        if self._memo is None:
            return Ragged.from_arrow(
                pa.array(self._encode(as_list(texts)), pa.list_(pa.uint32()))
            )
        words = split_words(texts)
        ids = Ragged.from_arrow(self._memo(words.distinct)).take(words.codes)
        return Ragged(ids.values, segment_sums(ids.lengths, words.lengths))

    def _encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]

    def _encode_words(self, words: list[str]) -> pa.Array:
        batches = (
            "\n".join([*words[i : i + _WORDS_PER_CALL], ""])
            for i in range(0, len(words) + 1, _WORDS_PER_CALL)
        )
        ids = np.concatenate(self._encode(batches))
        is_separator = ids == self._tokenizer.token_to_id("\n")
        return to_list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes, word_by_word: bool) -> _Encoder:
    """Return the worker process's cached encoder so that its word cache is reused across tasks.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition, word_by_word)
