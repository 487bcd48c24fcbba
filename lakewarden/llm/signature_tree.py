"""Set similarity join using a dual-tree traversal of signature trees.

Each leaf represents one set. A node stores the bitwise OR of its leaves' token bitmaps and the range of their sizes.
A node pair is expanded only if the upper bound on its overlap lets its smallest sets meet the similarity threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from lakewarden.llm.ragged import (
    Ragged,
    offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from lakewarden.llm.shingles import Likeness

_FAN_OUT = 4
_BITS_PER_TOKEN = 8
_MOST_BITMAP_WORDS = 1 << 21
_WORDS_PER_STEP = 1 << 20

IndexPairs = tuple[np.ndarray, np.ndarray]


class Level(NamedTuple):
    """The nodes at one level of a signature tree.

    Each node summarises the sets in its subtree: their combined `bitmap`, the minimum set size (`least`), the maximum
    number of shared tokens in a set (`most`), and the maximum number of tokens a set loses to bit collisions (`hidden`).
    """

    bitmap: np.ndarray
    least: np.ndarray
    most: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        """Aggregate these nodes into their parent level."""
        group_starts = np.arange(0, len(self.least), _FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return Level(
            *(
                reducer.reduceat(field, group_starts)
                for reducer, field in zip(reducers, self)
            )
        )

    def take(self, indices: np.ndarray) -> "Level":
        """Select the nodes at the given indices."""
        return Level(*(field[indices] for field in self))


class SetSimilarityJoin:
    """Finds matches between the sets marked `is_right` and the rest, or runs a self-join if none are marked."""

    def __init__(self, sets: Ragged, is_right: np.ndarray, similarity: Likeness):
        self._sizes = sets.lengths
        self._likeness = similarity
        self._is_self_join = not is_right.any()
        self._shared = _filter_shared_tokens(
            sets, None if self._is_self_join else is_right
        )
        leaves = _build_leaf_level(self._shared, sets.lengths)
        size_order = np.argsort(sets.lengths, kind="stable")
        self._left = size_order[~is_right[size_order]]
        self._right = (
            self._left if self._is_self_join else size_order[is_right[size_order]]
        )
        self._levels = [(leaves.take(self._left), leaves.take(self._right))]
        while any(len(level.least) > 1 for level in self._levels[-1]):
            self._levels.append(tuple(level.parents() for level in self._levels[-1]))

    def candidates(self) -> Iterator[IndexPairs]:
        """Yield each candidate pair that survives pruning exactly once, in batches of bounded size."""
        batch_size = max(
            _WORDS_PER_STEP // (self._levels[0][0].bitmap.shape[1] * _FAN_OUT**2), 1
        )
        root = np.zeros(min(len(self._left), 1), np.int64)
        stack = [
            (len(self._levels) - 1, *self._prune(len(self._levels) - 1, root, root))
        ]
        while stack:
            height, left, right = stack.pop()
            if height == 0:
                yield self._left[left], self._right[right]
            elif len(left):
                stack.append((height, left[batch_size:], right[batch_size:]))
                stack.append(
                    (
                        height - 1,
                        *self._prune(
                            height - 1,
                            *_child_pairs(left[:batch_size], right[:batch_size])
                        ),
                    )
                )

    def verified(self, left: np.ndarray, right: np.ndarray) -> IndexPairs:
        """Return the candidate pairs whose exact overlap meets the similarity threshold."""
        is_match = self._likeness.links(
            intersection_sizes(self._shared, left, right),
            self._sizes[left],
            self._sizes[right],
        )
        return left[is_match], right[is_match]

    def _prune(self, height: int, left: np.ndarray, right: np.ndarray) -> IndexPairs:
        left_level, right_level = self._levels[height]
        is_valid = (left < len(left_level.least)) & (right < len(right_level.least))
        if self._is_self_join:
            is_valid &= left <= right if height else left < right
        left, right = left[is_valid], right[is_valid]
        lhs = left_level.take(left)
        rhs = right_level.take(right)
        common_bits = np.bitwise_count(lhs.bitmap & rhs.bitmap).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            common_bits + np.minimum(lhs.hidden, rhs.hidden),
            np.minimum(lhs.most, rhs.most),
        )
        is_candidate = self._likeness.links(max_overlap, lhs.least, rhs.least)
        return left[is_candidate], right[is_candidate]


def intersection_sizes(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the intersection size for each pair of sets. Tokens must be small non-negative integers."""
    overlaps = np.zeros(len(left), np.int64)
    bounds = offsets(sets.lengths)
    pairs = np.flatnonzero((sets.lengths[left] > 0) & (sets.lengths[right] > 0))
    pairs = pairs[np.argsort(left[pairs], kind="stable")]
    group_starts = np.flatnonzero(np.diff(left[pairs], prepend=-1))
    in_left = np.zeros(sets.values.max(initial=0) + 1, bool)
    for left_idx, group in zip(
        left[pairs[group_starts]], np.split(pairs, group_starts[1:])
    ):
        left_tokens = sets.values[bounds[left_idx] : bounds[left_idx + 1]]
        lengths = sets.lengths[right[group]]
        in_left[left_tokens] = True
        overlaps[group] = segment_sums(
            in_left[sets.values[concat_ranges(bounds[right[group]], lengths)]], lengths
        )
        in_left[left_tokens] = False
    return overlaps


def _filter_shared_tokens(sets: Ragged, is_right: np.ndarray | None) -> Ragged:
    """Keep only tokens that also occur in a potential match, renumbered from 0. Other tokens cannot affect overlap."""
    token_ids, _ = pd.factorize(sets.values)
    set_counts = np.bincount(token_ids)
    if is_right is None:
        is_shared = set_counts > 1
    else:
        right_counts = np.bincount(
            token_ids[np.repeat(is_right, sets.lengths)], minlength=len(set_counts)
        )
        is_shared = (right_counts > 0) & (right_counts < set_counts)
    return Ragged((np.cumsum(is_shared) - 1)[token_ids], sets.lengths).where(
        is_shared[token_ids]
    )


def _build_leaf_level(shared: Ragged, sizes: np.ndarray) -> Level:
    num_tokens = shared.values.max(initial=0) + 1
    num_bits = min(num_tokens, _BITS_PER_TOKEN * shared.lengths.max())
    num_words = max(min(-(-num_bits // 64), _MOST_BITMAP_WORDS // len(sizes)), 1)
    # Tokens in a set have adjacent ids. Permute them so that unrelated sets do not collide on the same bit ranges.
    bit = np.random.default_rng(0).permutation(num_tokens)[shared.values] % (
        64 * num_words
    )
    bitmap = np.zeros(len(sizes) * num_words, np.uint64)
    np.bitwise_or.at(
        bitmap,
        parent_indices(shared.lengths) * num_words + bit // 64,
        np.uint64(1) << (bit % 64).astype(np.uint64),
    )
    bitmap = bitmap.reshape(-1, num_words)
    return Level(
        bitmap,
        sizes,
        shared.lengths,
        shared.lengths - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64),
    )


def _child_pairs(left: np.ndarray, right: np.ndarray) -> IndexPairs:
    """Return the Cartesian product of children for each node pair. Some indices may be out of bounds for their level."""
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    return (
        np.add.outer(left * _FAN_OUT, left_child).ravel(),
        np.add.outer(right * _FAN_OUT, right_child).ravel(),
    )
