"""Language-agnostic text features for distinguishing prose from spam, lists and repetitive content."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewarden.llm.ragged import offsets, parent_indices, segment_sums
from lakewarden.llm.words import (
    Words,
    code_points,
    hash_words,
    in_unicode_categories,
    split_words,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "upper_case_characters",
    "digit_characters",
    "symbol_characters",
    "words_without_letters",
    "words_ending_in_symbol",
    "words_ending_sentence",
    "short_words",
    "line_breaks",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_trigrams",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. All but the two log features are ratios; all are 0 if it has no words."""
    words = split_words(texts)
    num_words = np.maximum(words.lengths, 1)
    num_chars, *counts = (
        segment_sums(feature[words.codes], words.lengths)
        for feature in _word_features(words.distinct)
    )
    return np.column_stack(
        [
            np.log1p(words.lengths),
            np.log1p(num_chars / num_words),
            *(count / np.maximum(num_chars, 1) for count in counts[:3]),
            *(count / num_words for count in counts[3:]),
            np.minimum(pc.count_substring(texts, "\n").to_numpy(), words.lengths)
            / num_words,
            *(count / num_words for count in _repetition_features(words)),
        ]
    )


def _word_features(words: pa.Array) -> list[np.ndarray]:
    """Return each word's length, its uppercase, digit and symbol counts, and four word-type flags."""
    chars, lengths = code_points(words)
    last_idx = offsets(lengths)[1:] - 1
    is_symbol = in_unicode_categories(chars, "P", "S", "C")
    num_letters = segment_sums(in_unicode_categories(chars, "L"), lengths)
    num_symbols = segment_sums(is_symbol, lengths)
    ends_sentence = np.isin(chars[last_idx], list(map(ord, ".!?。"))) & (
        num_symbols == 1
    )
    char_counts = (
        segment_sums(in_unicode_categories(chars, "Lu"), lengths),
        segment_sums(in_unicode_categories(chars, "N"), lengths),
        num_symbols,
    )
    return [
        lengths,
        *char_counts,
        num_letters == 0,
        is_symbol[last_idx],
        ends_sentence,
        (num_letters > 0) & (lengths <= 3),
    ]


def _repetition_features(words: Words) -> list[np.ndarray]:
    """Count each text's distinct words, repeats of its most frequent word, consecutive repeats and repeated trigrams."""
    text_ids = parent_indices(words.lengths)
    num_texts = len(words.lengths)
    text_word_keys, counts = np.unique(text_ids << 32 | words.codes, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_word_keys >> 32, counts - 1)
    is_consecutive_repeat = (words.codes[1:] == words.codes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )

    hashes = hash_words(words.distinct)[words.codes]
    trigrams = ((hashes[:-2] + 3 * hashes[1:-1] + 7 * hashes[2:]) >> 24).view(np.int64)
    trigrams = np.sort((text_ids[2:] << 40 | trigrams)[text_ids[2:] == text_ids[:-2]])
    return [
        np.bincount(text_word_keys >> 32, minlength=num_texts),
        max_repeats,
        np.bincount(text_ids[1:][is_consecutive_repeat], minlength=num_texts),
        np.bincount(
            trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40, minlength=num_texts
        ),
    ]
