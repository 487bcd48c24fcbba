"""Token counting for unigram tokenizers without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi search over those matches tracks
only the best score and its token count, so it needs no backpointers or token ids. It follows the `tokenizers`
library's unigram model: scores are summed in double precision, and ties go to the path with the longer last piece.
An out-of-vocabulary character scores 10 below the lowest-scoring piece and counts as one token per UTF-8 byte.
Without byte fallback, each run of such characters counts as a single token.
"""

import math
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from lakewarden.llm.corpus import sanitised_text
from lakewarden.llm.ragged import offsets, segment_sums
from lakewarden.llm.tasks import map_texts, broadcast_vocabulary
from lakewarden.llm.words import WordCache, Words, as_list

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
# Protobuf for `normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }`.
# Appending it to a serialised model overrides those settings.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


def count_tokens(
    documents_df: DataFrame, model_path: str, compare_encoder: bool = False
) -> DataFrame:
    """Return `doc_id` and `n_tokens`, the token count of the highest-scoring segmentation, for each input row.

    The vocabulary, scores and normalisation come from the SentencePiece model at `model_path`. `compare_encoder`
    adds `n_encoder_tokens`, the count from the model's own encoder, which can differ for BPE models.

    Texts are not truncated. Null and empty texts have 0 tokens, and control token names are treated as plain
    text. Rows are counted independently, regardless of id. Empty input produces empty output.
    """
    model_broadcast = broadcast_vocabulary(documents_df.sparkSession, model_path)

    def count_text_tokens(texts: pa.Array) -> list[np.ndarray]:
        counter = _get_text_counter(model_broadcast.value, compare_encoder)
        words = counter.split(texts)
        tokens_per_word = counter.memo(words.distinct).flatten()
        return [
            segment_sums(counts.to_numpy()[words.codes], words.lengths)
            for counts in tokens_per_word
        ]

    output_ddl = (
        "n_tokens long, n_encoder_tokens long" if compare_encoder else "n_tokens long"
    )
    return map_texts(
        documents_df.select("doc_id", sanitised_text()), count_text_tokens, output_ddl
    )


class PieceCounter:
    """Counts tokens using a Viterbi search over vocabulary pieces and their `scores`."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of a normalised text."""
        best_scores = [0.0] + [-math.inf] * len(text)
        token_counts = [0] * (len(text) + 1)
        unknown_run_end = -1
        # Matches are ordered by end position, longest first, so a strict comparison favours the longer piece on ties.
        for last_idx, (length, score, num_tokens) in self._matches(text):
            end = last_idx + 1
            candidate_score = best_scores[end - length] + score
            if candidate_score > best_scores[end]:
                if not num_tokens:
                    num_tokens = (
                        len(text[last_idx].encode())
                        if self._byte_fallback
                        else int(unknown_run_end != last_idx)
                    )
                    unknown_run_end = end
                best_scores[end], token_counts[end] = (
                    candidate_score,
                    token_counts[end - length] + num_tokens,
                )
        return token_counts[-1]

    def _matches(self, text: str):
        """Return matches as (last index, (length, score, token count)). A count of 0 marks an unknown character."""
        if self._characters.issuperset(text):
            return self._automaton.iter(text)
        unknown = [
            (i, (1, self._unknown_score, 0))
            for i, char in enumerate(text)
            if char not in self._characters
        ]
        return sorted(
            [*self._automaton.iter(text), *unknown], key=lambda match: match[0]
        )


class _TextCounter:
    """Splits texts at boundaries that no vocabulary piece can span and caches the token count of each word."""

    def __init__(self, model: bytes, compare_encoder: bool):
        self._normaliser = sentencepiece.SentencePieceProcessor(model_proto=model)
        encoder = sentencepiece.SentencePieceProcessor(
            model_proto=model + _PRESERVE_WHITESPACE_SPEC
        )
        ids = range(len(encoder))
        special_checks = (
            encoder.is_control,
            encoder.is_unknown,
            encoder.is_byte,
            encoder.is_unused,
        )
        scores = {
            encoder.id_to_piece(i): encoder.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        byte_fallback = any(map(encoder.is_byte, ids))
        counter = PieceCounter(scores, byte_fallback)

        self._cut_at_spaces = _SPACE_MARKER in scores and not any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", p) for p in scores
        )
        self._cut_at_lines = byte_fallback and not any(
            "\n" in piece for piece in scores
        )

        def count_word_tokens(words: list[str]) -> pa.Array:
            counts = {"viterbi": list(map(counter.count, words))}
            if compare_encoder:
                counts["encoder"] = list(map(len, encoder.encode(words, num_threads=1)))
            return pa.StructArray.from_arrays(
                [pa.array(values, pa.int32()) for values in counts.values()],
                list(counts),
            )

        self.memo = WordCache(count_word_tokens)

    def split(self, texts: pa.Array) -> Words:
        normalised = [
            self._normaliser.normalize(text).encode() for text in as_list(texts)
        ]
        text_offsets = offsets(np.array(list(map(len, normalised)), np.int64))
        data = np.frombuffer(b"".join(normalised), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cut_at_spaces:
            first, second, third = _SPACE_MARKER.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[space_offsets[np.diff(space_offsets, prepend=-4) != 3]] = True
        if self._cut_at_lines:
            is_boundary[:-1] |= data == ord("\n")
            is_boundary[1:] |= data == ord("\n")
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.diff(np.searchsorted(word_offsets, text_offsets)),
        )


@lru_cache(maxsize=1)
def _get_text_counter(model: bytes, compare_encoder: bool) -> _TextCounter:
    """Return the worker process's cached counter so that its word cache is reused across tasks."""
    return _TextCounter(model, compare_encoder)
