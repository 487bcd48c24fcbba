"""Ragged arrays: variable-length lists stored as a flat array of values and an array of lengths."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list of numbers, booleans or matrix rows. Empty lists sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets(lengths)[:-1][non_empty], axis=0, dtype=dtype
    )
    return totals


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total weight, excluding the last item, is at most `limit`."""
    starts = np.flatnonzero(
        np.diff(offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(weights)])
    ]


class Ragged(NamedTuple):
    """Variable-length numeric lists, stored as flat `values` and per-list `lengths`."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Convert an Arrow list array, treating null lists as empty."""
        return cls(
            list_array.flatten().to_numpy(),
            list_array.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at the given indices, which may repeat."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(offsets(self.lengths)[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each list using a boolean mask over the flat array."""
        return Ragged(self.values[mask], segment_sums(mask, self.lengths))

    def each(self) -> list[np.ndarray]:
        """Return a view of each list."""
        bounds = offsets(self.lengths).tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)
