"""Word shingle sets for measuring document similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewarden.llm.ragged import Ragged, offsets, concat_ranges
from lakewarden.llm.words import hash_words, mix, split_words


@dataclass(frozen=True)
class Likeness:
    """Two documents match when their sets of `words`-word shingles have a Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of this size has with any matching set."""
        return -(-self.percent * size // 100)

    def links(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Check whether sets with these sizes and overlap meet the threshold, using exact integer arithmetic."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters.

    A text with fewer than `shingle_size` words yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    starts = offsets(words.lengths + shingle_size - 1)
    padded_hashes = np.zeros(starts[-1] + shingle_size - 1, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.lengths)] = hash_words(
        words.distinct
    )[words.codes]
    window_hashes = padded_hashes[: starts[-1]]
    for shift in range(1, shingle_size):
        window_hashes = mix(window_hashes) + padded_hashes[shift : starts[-1] + shift]

    counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - shingle_size + 1, 1), 0
    )
    shingles = Ragged(
        window_hashes[concat_ranges(starts[:-1], counts)].view(np.int64), counts
    )
    for text_shingles in shingles.each():
        text_shingles.sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[offsets(counts)[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)
