"""The Jaccard similarity join must find every pair that a brute-force comparison finds."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.llm import signature_tree
from lakewarden.llm.jaccard_join import drop_near_duplicates, jaccard_join
from lakewarden.llm.queries import near_duplicate_components
from lakewarden.llm.ragged import Ragged
from lakewarden.llm.shingles import Likeness
from lakewarden.llm.signature_tree import SetSimilarityJoin
from lakewarden.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL
from lakewarden.llm.tree_pairs import Traversal
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ids,
    generate_words,
    run_query,
    stored_table,
)


def generate_near_duplicate_texts() -> list[str]:
    """Generate clusters of edited, truncated and padded texts near the similarity threshold.

    Includes one large cluster, a chain of overlapping texts, and shared boilerplate.
    """
    rng, texts = Random(5), []
    boilerplate = generate_words(0, 25)
    for cluster_id in range(1, 80):
        original = generate_words(cluster_id, rng.choice([5, 7, 8, 12, 30, 80, 300]))
        for _ in range(120 if cluster_id == 1 else rng.randint(1, 5)):
            words = [
                rng.choice(original) if rng.random() < 0.015 else word
                for word in original
            ]
            words = words[rng.randint(0, len(words) // 5) :] + boilerplate * (
                cluster_id % 3 == 1
            )
            texts.append(rng.choice([" ", "\n"]).join(words))
    chain = generate_words(100, 400)
    return texts + [" ".join(chain[start : start + 74]) for start in range(0, 320, 10)]


def make_ragged_array(sets: list[set[int]]) -> Ragged:
    return Ragged(
        np.array([token for tokens in sets for token in tokens]),
        np.array(list(map(len, sets))),
    )


def get_verified_pairs(join: SetSimilarityJoin) -> list[tuple[int, int]]:
    return sorted(
        tuple(sorted(pair))
        for batch in join.candidates()
        for pair in zip(*join.verified(*batch))
    )


def test_components_match_brute_force_on_sample_data(spark, small_dir):
    expected = run_query(
        NEAR_DUPLICATE_COMPONENTS_SQL, documents=stored_table(small_dir, "documents")
    )
    assert_same_rows(near_duplicate_components(spark, small_dir), expected)


@pytest.mark.parametrize(
    "division",
    [
        {"tree_load": 9000},
        {"tree_load": 9000, "count_links": False},
        {"most_common": 0},
    ],
)
def test_results_are_independent_of_partitioning(spark, no_broadcasts, division):
    long_doc_words = generate_words(7, 60_000)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS * 2,
            *generate_near_duplicate_texts(),
            "X",
            " ".join(long_doc_words),
            " ".join(long_doc_words[9000:]),
        ],
    )
    expected = run_query(NEAR_DUPLICATE_COMPONENTS_SQL, documents=docs_df.toArrow())
    joined_df = jaccard_join(docs_df, **division).drop("text_hash", "group")
    assert_same_rows(
        joined_df,
        (
            expected
            if division.get("count_links", True)
            else expected.drop_columns("n_links")
        ),
    )


def test_large_near_duplicate_cluster_is_connected_at_linear_cost(spark, monkeypatch):
    row_counts, original_over = [], Traversal.over
    monkeypatch.setattr(
        Traversal,
        "over",
        lambda *args: row_counts.append(args[1].count()) or original_over(*args),
    )
    docs_df = make_documents_df(
        spark, [" ".join([*generate_words(1, 100), str(i)]) for i in range(2000)]
    )
    assert (
        jaccard_join(docs_df, count_links=False, tree_load=25_000)
        .where("component_id = 0")
        .count()
        == 2000
    )
    assert sum(row_counts) <= 2 * 2000


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=40),
    st.booleans(),
    st.integers(1, 100),
)
def test_traversal_finds_each_similar_pair_once(sets, two_trees, percent):
    is_right = (np.arange(len(sets)) % 3 == 1) & two_trees
    expected = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
        and (is_right[i] != is_right[j] or not is_right.any())
    ]
    assert (
        get_verified_pairs(
            SetSimilarityJoin(
                make_ragged_array(sets), is_right, Likeness(percent=percent)
            )
        )
        == expected
    )


def test_bitmap_collisions_do_not_cause_false_negatives(monkeypatch):
    monkeypatch.setattr(signature_tree, "_MOST_BITMAP_WORDS", 1)
    sets = [set(range(start, start + 700)) for start in (0, 100, 201)]
    assert get_verified_pairs(
        SetSimilarityJoin(make_ragged_array(sets), np.zeros(3, bool), Likeness())
    ) == [(0, 1)]


def test_signature_trees_prune_low_overlap_candidates():
    sets = [
        {*range(20), *range(100 * (i // 2 + 1), 100 * (i // 2 + 1) + 40)}
        for i in range(600)
    ]
    assert (
        sum(
            len(left)
            for left, _ in SetSimilarityJoin(
                make_ragged_array(sets), np.zeros(600, bool), Likeness()
            ).candidates()
        )
        < 900
    )


def test_threshold_is_inclusive_and_dedup_keeps_one_row_per_component(spark):
    three_shingles = "a b c d e f g"
    four_shingles = "a b c d e f g h"
    docs_df = make_documents_df(
        spark,
        [
            (4, three_shingles),
            (2, four_shingles),
            (2, four_shingles),
            (None, three_shingles),
            (4, "other"),
            (8, None),
            (9, " "),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and ids(deduped_df) == [2, 4, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()
