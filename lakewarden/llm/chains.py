"""The scaled forward-backward algorithm, vectorized over a batch of sequences."""

import numpy as np

from lakewarden.llm.ragged import offsets, concat_ranges


class PackedSequences:
    """Variable-length sequences packed in time-major order: all first items, then all second items, and so on.

    Sequences are sorted by descending length, so those active at a time step are a prefix of those at the previous
    one, and each step is one matrix product. `slots` maps each item, in sequence-major order, to its packed index.
    """

    def __init__(self, lengths: np.ndarray):
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        batch_sizes = np.cumsum(np.bincount(lengths, minlength=2)[::-1])[::-1][1:]
        step_offsets = offsets(batch_sizes)
        self.slots = step_offsets[concat_ranges(0, lengths)] + np.repeat(rank, lengths)
        self.first, *self._later = map(
            slice, step_offsets[:-1].tolist(), step_offsets[1:].tolist()
        )

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Reorder per-item values from sequence-major order into the packed layout."""
        packed = np.empty_like(values)
        packed[self.slots] = values
        return packed

    def forward(
        self, start: np.ndarray, transition: np.ndarray, emission: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return each slot's filtered state distribution and scaling factor.

        `emission` holds the weight of each state in each slot. The product of a sequence's scaling factors is the
        total weight of all its state paths.
        """
        alpha = np.empty_like(emission)
        scale = np.empty((len(emission), 1))
        ones = np.ones((len(start), 1))
        predicted = start[np.newaxis]
        for step in (self.first, *self._later):
            weights = emission[step] * predicted[: step.stop - step.start]
            scale[step] = total = weights @ ones
            predicted = np.divide(weights, total, out=alpha[step]) @ transition
        return alpha, scale[:, 0]

    def forward_backward(
        self, start: np.ndarray, transition: np.ndarray, emission: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each slot's posterior state distribution, the expected transition counts, and the scaling factors."""
        posterior, scale = self.forward(start, transition, emission)
        beta = np.ones((self.first.stop, len(start)))
        pair_weights = np.zeros_like(transition)
        for prev_step, step in reversed(
            list(zip((self.first, *self._later), self._later))
        ):
            active_beta = beta[: step.stop - step.start]
            weighted_beta = emission[step] * active_beta / scale[step, np.newaxis]
            pair_weights += posterior[prev_step][: len(active_beta)].T @ weighted_beta
            posterior[step] *= active_beta
            np.matmul(weighted_beta, transition.T, out=active_beta)
        posterior[self.first] *= beta
        return posterior, pair_weights * transition, scale
