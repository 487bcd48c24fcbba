"""Tests for the quality model's components, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from lakewarden.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality,
    isotonic_regression,
    score_quality,
)
from lakewarden.llm.queries import quality_scores
from lakewarden.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ids,
    generate_words,
    stored_table,
)
from tests.samples import index_by_key, make_df_from_tuples


def labels(spark, rows):
    return make_df_from_tuples(spark, rows, "doc_id long, quality int")


def test_held_out_predictions_match_labels(spark, large_dir):
    scored = index_by_key(quality_scores(spark, large_dir), "doc_id")
    assert len(scored) == stored_table(large_dir, "documents").num_rows
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)

    labeled_rows = [
        scored[row["doc_id"]] | row
        for row in stored_table(large_dir, "labels").to_pylist()
    ]
    assert (
        np.mean(
            [
                row["predicted"] == row["quality"]
                for row in labeled_rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_scores_are_calibrated_under_noisy_labels(spark):
    texts = [
        (
            " ".join(generate_words(doc_id, 40))
            if doc_id % 2
            else "buy! " * (20 + doc_id % 40)
        )
        for doc_id in range(1000)
    ]
    noisy_labels = [
        (doc_id, int(doc_id // 2 % 10 < (8 if doc_id % 2 else 1)))
        for doc_id in range(1000)
    ]
    docs_df = make_documents_df(spark, texts)
    scores = dict(
        score_quality(
            docs_df, fit_quality(docs_df, labels(spark, noisy_labels))
        ).collect()
    )
    assert [
        np.mean([scores[n] for n in range(parity, 1000, 2)]) for parity in (0, 1)
    ] == pytest.approx([0.1, 0.8], abs=0.05)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000)(points)
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_by_weight():
    assert isotonic_regression(
        np.array([1.0, 5, 4, 0, 7]), np.array([1.0, 1, 1, 2, 1])
    ).tolist() == [1, 2.25, 2.25, 2.25, 7]


def test_text_statistics_are_independent_of_batching():
    texts = ["Go go go go go. |", "", "| | |"]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert batch_stats.tolist() == [
        compute_text_statistics(pa.array([text]))[0].tolist() for text in texts
    ]
    first_stats = dict(zip(STATISTICS, 6 * batch_stats[0]))
    assert [first_stats[name] for name in STATISTICS[-4:]] == pytest.approx(
        [4, 2, 2, 0]
    ) and not batch_stats[1].any()


def test_handles_edge_case_rows_and_labels(spark):
    clean = " ".join(generate_words(0, 200_000))
    spam = "SPAM!! " * 50
    train_rows = [
        (100 + n, " ".join(generate_words(n, 50)) if n % 2 else spam * (n + 1))
        for n in range(20)
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *train_rows, (50, clean), (50, clean), (None, spam)]
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id, _ in train_rows] * 2 + [
        (50, 1),
        (None, 1),
        (100, None),
        (999, 0),
    ]
    model = fit_quality(docs_df, labels(spark, label_rows))

    scores = dict(score_quality(docs_df, model).collect())
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert ids(filtered_df.where("doc_id IS NULL OR doc_id >= 50")) == [
        50,
        50,
        *range(101, 120, 2),
    ]


@pytest.mark.parametrize(("verdicts", "score"), [([], 0.5), ([(0, 1)], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, verdicts, score):
    docs_df = make_documents_df(spark, ["a", "b c"])
    model = fit_quality(docs_df, labels(spark, verdicts))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        score,
        score,
    ]
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
