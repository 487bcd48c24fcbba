"""Check the hidden Markov model against brute-force path enumeration, and the unigram baseline against SQL."""

import math
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from lakewarden.llm.hidden_markov import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch
from lakewarden.llm.language_model import fit_language_model, score_texts
from lakewarden.llm.queries import language_model_scores
from lakewarden.llm.ragged import Ragged
from lakewarden.llm.statements import UNIGRAM_SCORES_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    run_query,
    stored_table,
)
from tests.samples import make_df_from_tuples

SEQUENCES = [[0, 2, 1, 1], [3], [2, 2, 0, 3, 1], [1, 0]]
RAGGED = Ragged(np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES))))


@pytest.fixture
def model() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def test_likelihoods_and_counts_match_path_enumeration(model):
    likelihoods, counts = [], np.zeros((8, 3))
    parameters = np.vstack([model.start, model.transition, model.emission])
    for symbols in SEQUENCES:
        indices_by_path = [
            [
                (0, path[0]),
                *((1 + a, b) for a, b in pairwise(path)),
                *((4 + s, a) for s, a in zip(symbols, path)),
            ]
            for path in product(range(3), repeat=len(symbols))
        ]
        weights = [
            math.prod(parameters[index] for index in indices)
            for indices in indices_by_path
        ]
        likelihoods.append(math.log10(sum(weights)))
        for indices, weight in zip(indices_by_path, weights):
            np.add.at(counts, tuple(zip(*indices)), weight / sum(weights))
    assert model.log10_likelihoods(RAGGED) == pytest.approx(likelihoods)
    assert model.expected_counts(RAGGED) == pytest.approx(counts)


def test_distributed_training_matches_local_training(spark, model):
    sequences_df = make_df_from_tuples(
        spark,
        [(np.array(symbols, SYMBOL_DTYPE).tobytes(),) for symbols in SEQUENCES * 500],
        "symbols binary",
    )
    trained = baum_welch(sequences_df.repartition(5), model, np.ones(4), iterations=1)
    expected = HiddenMarkovModel.from_counts(
        500 * model.expected_counts(RAGGED), np.ones(4)
    )
    assert trained.emission == pytest.approx(expected.emission)
    assert trained.transition == pytest.approx(expected.transition)
    assert (
        trained.log10_likelihoods(RAGGED).sum() > model.log10_likelihoods(RAGGED).sum()
    )


def test_baseline_matches_sql_and_model_outperforms_it_on_held_out_text(
    spark, small_dir
):
    documents = stored_table(small_dir, "documents")
    train_ids = [
        doc_id
        for doc_id in documents["doc_id"].to_pylist()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scored = language_model_scores(spark, small_dir).toArrow()
    expected = run_query(
        UNIGRAM_SCORES_SQL,
        documents=documents,
        training=pa.table({"doc_id": train_ids}),
    )
    assert_same_rows(scored.select(expected.column_names), expected)

    held_out = [row for row in scored.to_pylist() if row["held_out"]]
    assert len(held_out) == documents.num_rows - len(train_ids)
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.1 * sum(
        row["n_tokens"] for row in held_out
    )


def test_edge_case_scores_match_for_broadcast_and_joined_vocabulary(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            " ".join(generate_words(1, 20_000)),
            "the " * 500,
            *EDGE_CASE_TEXTS[3:],
            "the new word",
        ],
    )
    train_df = docs_df.where("doc_id < 13")
    join_scores, broadcast_scores = (
        score_texts(
            docs_df,
            fit_language_model(
                train_df, iterations=1, symbol_words=1, broadcast_words=limit
            ),
        ).toArrow()
        for limit in (1, 10_000)
    )
    expected = run_query(
        UNIGRAM_SCORES_SQL, documents=docs_df.toArrow(), training=train_df.toArrow()
    )
    assert_same_rows(
        join_scores.drop_columns("score"), expected.drop_columns("train_tokens")
    )
    assert_same_rows(join_scores, broadcast_scores)
    assert all(-math.inf < score < 0 for score in join_scores["score"].to_pylist())


def test_handles_empty_training_set(spark):
    untrained = fit_language_model(make_documents_df(spark, []), iterations=1)
    scored = score_texts(
        make_documents_df(spark, [(None, "a b")] * 2), untrained
    ).collect()
    assert [tuple(row)[:4] for row in scored] == [(None, 3, 0, 0.0)] * 2 and scored[
        0
    ].score < 0
    assert score_texts(make_documents_df(spark, []), untrained).isEmpty()
