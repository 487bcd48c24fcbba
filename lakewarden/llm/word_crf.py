"""A linear-chain conditional random field (CRF) that labels words from character features and neighbouring labels."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lakewarden.llm.chains import PackedSequences
from lakewarden.llm.ragged import (
    Ragged,
    offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from lakewarden.llm.words import code_points, in_unicode_categories, mix, split_words

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
_WORD_BOUNDARY = ord(" ")
_LEXICON_MIN_COUNT = 3
# Separate rates for the feature weights (dozens are active per word) and the transition weights.
_LEARNING_RATES = (0.1, 0.5)


def encode_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each distinct word's lower-case letters and each text's word indices, skipping words with no letters."""
    words = split_words(texts)
    characters = code_points(pc.utf8_lower(words.distinct))
    letters = characters.where(in_unicode_categories(characters.values, "L"))
    return letters, Ragged(words.codes, words.lengths).where(
        (letters.lengths > 0)[words.codes]
    )


@dataclass(frozen=True)
class WordCrf:
    """CRF parameters: `weights[feature, label]`, `transitions[from, to]` and a lexicon (`known` -> `labels_seen`)."""

    weights: np.ndarray
    transitions: np.ndarray
    known: pd.Index
    labels_seen: np.ndarray

    def features(self, spellings: Ragged) -> tuple[Ragged, np.ndarray]:
        """Extract hashed features: the character n-grams ending at each position, and word-level features.

        Word-level features are prefixes and suffixes of one to three letters, the word itself, and its lexicon entry.
        """
        lengths = spellings.lengths + 2
        bounds = offsets(lengths)
        padded = np.full(bounds[-1], _WORD_BOUNDARY, np.uint64)
        padded[concat_ranges(bounds[:-1] + 1, spellings.lengths)] = spellings.values
        ngrams, affixes = [mix(padded)], []
        for lookback in range(1, _MAX_NGRAM_LENGTH):
            shifted = np.roll(ngrams[-1], 1)
            shifted[bounds[:-1]] = lookback
            ngrams.append(mix(shifted + padded))
            affixes += [
                ngrams[-1][np.minimum(bounds[:-1] + lookback, bounds[1:] - 1)],
                ngrams[-1][bounds[1:] - 1],
            ]
        word_hashes = _hash_spellings(spellings)
        lexicon_entries = np.append(self.labels_seen, np.uint64(1))[
            self.known.get_indexer(word_hashes)
        ]
        word_features = mix(np.column_stack([*affixes, word_hashes, lexicon_entries]))
        return Ragged(_bucket(np.column_stack(ngrams[:3])), lengths), _bucket(
            word_features
        )

    def posteriors(
        self, features: tuple[Ragged, np.ndarray], sequences: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to compute each word's label posteriors and the expected transition counts."""
        ngrams, word_features = features
        char_scores = sum(
            self.weights.take(column, axis=0) for column in ngrams.values.T
        )
        scores = segment_sums(char_scores, ngrams.lengths) + sum(
            self.weights.take(column, axis=0) for column in word_features.T
        )
        emissions = np.exp(
            (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
        )
        packed = PackedSequences(sequences.lengths)
        start = np.ones(len(self.transitions))
        packed_emissions = emissions.take(packed.arrange(sequences.values), axis=0)
        posterior, transition_counts, _ = packed.forward_backward(
            start, np.exp(self.transitions), packed_emissions
        )
        return posterior.take(packed.slots, axis=0), transition_counts


def train_crf(
    phrases: pa.Array,
    labels: np.ndarray,
    epochs: int = 2,
    batch_size: int = 256,
    seed: int = 0,
) -> WordCrf:
    """Train a CRF by maximising the conditional likelihood with AdaGrad. Words take their phrase's zero-based label.

    Phrases are concatenated in random groups of four, so the model sees label changes and learns their cost.
    """
    spellings, words = encode_words(phrases)
    num_labels = labels.max() + 1
    lexicon = _build_lexicon(
        _hash_spellings(spellings)[words.values], np.repeat(labels, words.lengths)
    )
    model = WordCrf(
        np.zeros((1 << _FEATURE_BITS, num_labels), np.float32),
        np.zeros((num_labels, num_labels)),
        *lexicon
    )
    params = model.weights, model.transitions
    accumulators = [np.ones_like(param) for param in params]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for indices in np.array_split(
            rng.permutation(len(labels)), max(len(labels) // batch_size, 8)
        ):
            batch = words.take(indices)
            seq_lengths = np.bincount(
                np.arange(len(indices)) // 4, batch.lengths
            ).astype(np.int64)
            grads = _gradients(
                model,
                spellings.take(batch.values),
                np.repeat(labels[indices], batch.lengths),
                seq_lengths,
            )
            for param, accumulator, learning_rate, (rows, grad) in zip(
                params, accumulators, _LEARNING_RATES, grads
            ):
                accumulator[rows] += grad**2
                param[rows] += learning_rate * grad / np.sqrt(accumulator[rows])
    return model


def _gradients(
    model: WordCrf, spellings: Ragged, labels: np.ndarray, lengths: np.ndarray
) -> list[tuple]:
    """Return `(rows, gradient)` for the weights, then the transitions. Gradients are observed minus expected counts."""
    ngrams, word_features = features = model.features(spellings)
    posterior, expected_counts = model.posteriors(
        features, Ragged(np.arange(len(labels)), lengths)
    )
    residuals = np.eye(len(model.transitions))[labels] - posterior

    word_indices = np.concatenate(
        [
            np.repeat(parent_indices(ngrams.lengths), 3),
            np.repeat(np.arange(len(labels)), word_features.shape[1]),
        ]
    )
    codes, rows = pd.factorize(
        np.concatenate([ngrams.values.ravel(), word_features.ravel()])
    )
    weight_grad = np.column_stack(
        [
            np.bincount(codes, residual[word_indices], len(rows))
            for residual in residuals.T
        ]
    )

    observed_counts = np.zeros_like(expected_counts)
    to_indices = np.flatnonzero(concat_ranges(0, lengths))
    np.add.at(observed_counts, (labels[to_indices - 1], labels[to_indices]), 1)
    return [(rows, weight_grad), (slice(None), observed_counts - expected_counts)]


def _build_lexicon(
    word_hashes: np.ndarray, labels: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the word hashes that are frequent under at least one label, each with a hash of those labels."""
    counts = pd.DataFrame(
        {"word": word_hashes, "label": mix(labels.astype(np.uint64) + 1)}
    ).value_counts()
    entries = (
        counts[counts >= _LEXICON_MIN_COUNT]
        .reset_index()
        .groupby("word")["label"]
        .sum()
    )
    return pd.Index(entries.index.to_numpy(np.uint64)), entries.to_numpy(np.uint64)


def _hash_spellings(spellings: Ragged) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    char_hashes = mix(
        mix(
            concat_ranges(1, spellings.lengths).astype(np.uint64) << 32
            | spellings.values
        )
    )
    return segment_sums(char_hashes.view(np.int64), spellings.lengths).view(np.uint64)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FEATURE_BITS)).astype(np.int32)
