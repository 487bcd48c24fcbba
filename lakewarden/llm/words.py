"""Tokenise and dictionary-encode a batch of texts, so each distinct word is processed only once."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakewarden.llm.ragged import Ragged

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded texts: the `distinct` words, `codes` indexing them in text order, and word counts per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values. Adding another hash to the result gives a hash of the sequence."""
    return (hashes ^ (hashes >> 29)) * _GOLDEN_RATIO


def as_list(strings: pa.Array) -> list[str]:
    """Convert an Arrow string array to a Python list."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def code_points(strings: pa.Array) -> Ragged:
    """Return the Unicode code points of each string."""
    points = np.frombuffer("".join(as_list(strings)).encode("utf-32-le"), "<u4")
    return Ragged(points, pc.utf8_length(strings).to_numpy().astype(np.int64))


def in_unicode_categories(points: np.ndarray, *categories: str) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with one of `categories`."""
    lookup = np.bincount(points) > 0
    for point in np.flatnonzero(lookup).tolist():
        lookup[point] = unicodedata.category(chr(point)).startswith(categories)
    return lookup[points]


class WordCache:
    """Cache the results of an expensive per-word function in Arrow arrays, several times more compact than a dict.

    When the cache exceeds `capacity` bytes, the least frequently used half is evicted.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 16 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._results = compute([])
        self._uses = np.zeros(0, np.int32)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the result for each word, computing any cache misses. The words must be distinct."""
        distinct_words = distinct_words.cast(pa.string())
        input_positions = pc.index_in(self._words, distinct_words)
        hit_indices = pc.indices_nonzero(input_positions.is_valid()).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_positions.drop_null().to_numpy()] = hit_indices
        self._uses[hit_indices] += 1

        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._results = pa.concat_arrays(
            [self._results, self._compute(as_list(misses))]
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._uses = np.append(self._uses, np.ones(len(misses), np.int32))
        results = self._results.take(cache_indices)

        while self._words.nbytes + self._results.nbytes > self._capacity:
            retained = np.sort(
                np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
            )
            self._words, self._results, self._uses = (
                self._words.take(retained),
                self._results.take(retained),
                self._uses[retained],
            )
        return results
