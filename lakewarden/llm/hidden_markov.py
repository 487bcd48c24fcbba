"""Hidden Markov model for symbol sequences, with distributed Baum-Welch training."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakewarden.llm.chains import PackedSequences
from lakewarden.llm.ragged import Ragged, segment_sums
from lakewarden.llm.tasks import iter_slices, sum_over_partitions

SYMBOL_DTYPE = np.dtype("<u2")
# Pseudocount added to each state, split by corpus frequency, so that no emission has zero probability.
_PRIOR_PSEUDOCOUNT = 100.0
# Limits how much data a task trains on at once. Each probability array takes four times this many bytes.
_SLICE_BUDGET = 12 << 20


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: initial state, `transition[from, to]` and `emission[symbol, state]` probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, n_states: int, seed: int = 0
    ) -> "HiddenMarkovModel":
        """Initialise with high self-transition probabilities and random emissions, so states specialise quickly."""
        random_weights = (
            np.random.default_rng(seed).gamma(0.3, size=(len(frequencies), n_states))
            + 1e-3
        )
        transition = 0.9 * np.eye(n_states) + 0.1 / n_states
        return cls(
            np.full(n_states, 1 / n_states),
            transition,
            _normalise(frequencies[:, np.newaxis] * random_weights, axis=0),
        )

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Compute the exact log10 likelihood of each sequence, marginalised over all state paths."""
        packed = PackedSequences(sequences.lengths)
        _, scale = packed.forward(
            self.start, self.transition, self.emission[packed.arrange(sequences.values)]
        )
        return segment_sums(np.log10(scale)[packed.slots], sequences.lengths)

    def expected_counts(self, sequences: Ragged) -> np.ndarray:
        """Compute expected counts (E-step), stacked as one row of initial states, then transitions, then emissions."""
        packed = PackedSequences(sequences.lengths)
        symbols = packed.arrange(sequences.values).astype(np.intp)
        posterior, transitions, _ = packed.forward_backward(
            self.start, self.transition, self.emission[symbols]
        )
        emissions = np.column_stack(
            [
                np.bincount(symbols, state_probs, len(self.emission))
                for state_probs in posterior.T
            ]
        )
        return np.vstack([posterior[packed.first].sum(axis=0), transitions, emissions])

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> "HiddenMarkovModel":
        """Estimate parameters from expected counts (M-step), with light smoothing."""
        start, transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        emissions = (
            emissions
            + _PRIOR_PSEUDOCOUNT * _normalise(frequencies, axis=0)[:, np.newaxis]
        )
        return cls(
            _normalise(start[0] + 1, axis=0),
            _normalise(transitions + 1, axis=1),
            _normalise(emissions, axis=0),
        )


def baum_welch(
    sequences: DataFrame,
    model: HiddenMarkovModel,
    frequencies: np.ndarray,
    iterations: int,
) -> HiddenMarkovModel:
    """Train `model` on all rows of `sequences`, whose `symbols` column holds `SYMBOL_DTYPE` arrays as raw bytes.

    `frequencies` must have a positive weight for every symbol. Each iteration scans the data once and sums the
    expected counts per partition. Model size depends only on the number of states and symbols (at most 65,536 symbols).
    """
    for _ in range(iterations):
        model = HiddenMarkovModel.from_counts(
            _expected_counts(sequences, model), frequencies
        )
    return model


def _expected_counts(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(model)

    def compute_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in iter_slices(
            batches, "symbols", _SLICE_BUDGET // len(broadcast_model.value.start)
        ):
            buffers = batch["symbols"].to_pylist()
            lengths = np.array(list(map(len, buffers))) // SYMBOL_DTYPE.itemsize
            yield broadcast_model.value.expected_counts(
                Ragged(np.frombuffer(b"".join(buffers), SYMBOL_DTYPE), lengths)
            )

    n_symbols, n_states = model.emission.shape
    return sum_over_partitions(
        sequences.select("symbols"),
        compute_counts,
        (1 + n_states + n_symbols, n_states),
    )


def _normalise(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
