"""Document quality scoring with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations then have a
fixed size and are aggregated from per-partition sums over all labelled rows. Isotonic regression calibrates ridge
scores into probabilities. It is fitted on leave-one-out scores, which ridge regression gives in closed form.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, isnotnull

from lakewarden.llm.corpus import sanitised_text
from lakewarden.llm.ragged import to_list_array, split_by_weight
from lakewarden.llm.tasks import (
    map_texts,
    prepare_workers,
    release_memory,
    sum_over_partitions,
)
from lakewarden.llm.text_statistics import STATISTICS, compute_text_statistics
from lakewarden.sources.scratch import stored

THRESHOLD = 0.3
# Ridge scores are binned on this grid, so calibration uses all rows but collects only the per-bin totals.
_CALIBRATION_GRID = np.linspace(-0.5, 1.5, 1001)
_SCORING_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel."""

    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int = 0
    ) -> "FourierFeatures":
        """Sample a feature map for a kernel with the given per-dimension bandwidths."""
        rng = np.random.default_rng(seed)
        directions = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, np.newaxis]
        )
        return cls(directions, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.directions + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` with `prior` as the intercept, and a monotonic calibration curve (`knots`, `probabilities`)."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        ridge_scores = (
            self.prior + self.features(compute_text_statistics(texts)) @ self.weights
        )
        return np.interp(ridge_scores, self.knots, self.probabilities)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
) -> QualityModel:
    """Train on all documents that appear in `labels` (`doc_id`, `quality` 0 or 1). Features use only the text.

    `bandwidth` is the kernel width in standard deviations. Null ids and null labels are ignored, and multiple labels
    for one id are averaged. With no labels every text scores 0.5; with a single class, it scores that class's label.
    """
    mean_labels = (
        labels.where(isnotnull("quality"))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    statistics_df = map_texts(
        documents.select("doc_id", sanitised_text()),
        _extract_features,
        "statistics array<double>",
    )
    examples = stored(
        statistics_df.join(stored(mean_labels, "verdicts"), "doc_id").drop("doc_id"),
        "examples",
    )

    def compute_moments(statistics: np.ndarray, label: np.ndarray) -> np.ndarray:
        values = np.column_stack([statistics, label])
        return np.stack([(values**power).sum(axis=0) for power in range(3)])

    counts, sums, sums_of_squares = _sum_over_examples(
        examples, compute_moments, (3, len(STATISTICS) + 1)
    )
    if not counts[0]:
        constant = np.array([0.5])
        return QualityModel(
            FourierFeatures.draw(np.ones(len(STATISTICS)), 1),
            np.zeros(1),
            0.5,
            constant,
            constant,
        )
    prior = sums[-1] / counts[-1]
    # The variance floor keeps a statistic that is nearly constant in training from dominating the kernel.
    stddev = np.sqrt(
        np.maximum(sums_of_squares / counts - (sums / counts) ** 2, 0.05**2)
    )[:-1]
    feature_map = FourierFeatures.draw(bandwidth * stddev, n_features)

    def compute_normal_equations(
        statistics: np.ndarray, label: np.ndarray
    ) -> np.ndarray:
        features = feature_map(statistics)
        return np.vstack([features.T @ features, (label - prior) @ features])

    equations = _sum_over_examples(
        examples, compute_normal_equations, (n_features + 1, n_features)
    )
    # Avoid `inv` and `solve`: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:-1])
    inverse = (eigenvectors / (eigenvalues.clip(0) + l2_penalty)) @ eigenvectors.T
    weights = inverse @ equations[-1]

    def compute_calibration_bins(
        statistics: np.ndarray, label: np.ndarray
    ) -> np.ndarray:
        features = feature_map(statistics)
        leverage = ((features @ inverse) * features).sum(axis=1)
        loo_scores = label - (label - prior - features @ weights) / (1 - leverage)
        bin_indices = np.searchsorted(_CALIBRATION_GRID, loo_scores)
        return np.stack(
            [
                np.bincount(bin_indices, value, len(_CALIBRATION_GRID) + 1)
                for value in (None, loo_scores, label)
            ]
        )

    bin_counts, score_totals, label_totals = _sum_over_examples(
        examples, compute_calibration_bins, (3, len(_CALIBRATION_GRID) + 1)
    )
    non_empty = bin_counts > 0
    probabilities = isotonic_regression(
        label_totals[non_empty] / bin_counts[non_empty], bin_counts[non_empty]
    )
    return QualityModel(
        feature_map,
        weights,
        prior,
        score_totals[non_empty] / bin_counts[non_empty],
        probabilities.clip(0, 1),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1 for each row, computed on the full text.

    Null is scored as empty text, whose statistics are all 0. Identical texts get the same score regardless of id.
    Out-of-distribution texts fall back to the prior, so only the kinds of low-quality text seen in training are caught.
    """
    return documents.select(
        "doc_id", _quality_score_column(documents, model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`. Preserves all columns and duplicates, and does not shuffle."""
    return documents.where(_quality_score_column(documents, model) >= threshold)


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to `values`, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values.tolist(), weights.tolist()):
        size = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((mean, weight, size))
    return np.repeat([mean for mean, _, _ in pools], [size for _, _, size in pools])


def _extract_features(texts: pa.Array) -> list[pa.Array]:
    return [
        to_list_array(
            compute_text_statistics(texts).reshape(-1),
            np.full(len(texts), len(STATISTICS)),
        )
    ]


def _sum_over_examples(
    examples: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    """Apply `batch_fn` to the statistics and labels of each batch of examples and sum the results."""

    def compute_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield batch_fn(
                batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS)),
                batch["label"].to_numpy(),
            )

    return sum_over_partitions(examples, compute_partial_sums, shape)


def _quality_score_column(documents: DataFrame, model: QualityModel) -> Column:
    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        slices = split_by_weight(
            pc.binary_length(texts).to_numpy(), _SCORING_SLICE_BYTES
        )
        scores = np.concatenate(
            [[], *(model.score(texts[row_slice]) for row_slice in slices)]
        )
        release_memory()
        return pa.array(scores)

    prepare_workers(documents.sparkSession)
    return predict_quality(sanitised_text())
