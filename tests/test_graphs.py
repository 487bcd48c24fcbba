"""Tests for the graph algorithms and similarity search on edge cases and skewed inputs."""

import math
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from lakewarden.operators import scanners
from lakewarden.operators.graphs import (
    connected_components,
    temporal_reachability,
    page_rank,
)
from lakewarden.queries import hunting
from lakewarden.queries.sql import statement
from tests.comparison import run_sql
from tests.samples import make_df, index_by_key, probe, make_df_from_tuples


def test_connected_components_handles_long_chain_and_star(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    labels_df = connected_components(
        make_df_from_tuples(
            spark, chain + star + [(7, 7), (8, 7), (-2, -1)], "src long, dst long"
        )
    )

    component_nodes = {}
    for row in labels_df.collect():
        component_nodes.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, component_nodes.values())) == [
        [-2, -1],
        list(range(201)),
        list(range(1000, 1200)),
    ]


def test_temporal_reachability_tracks_earliest_and_shortest_paths_independently(spark):
    early_edges = [("o", "x", 9), ("c", "d", 5)]
    edges = [
        ("o", "a", 10),
        ("a", "b", 10),
        ("o", "b", 50),
        ("b", "c", 20),
        ("c", "o", 30),
        *early_edges,
    ]
    origins_df = make_df_from_tuples(spark, [("o", 10)], "node string, reached_at long")
    result_df = temporal_reachability(
        origins_df,
        make_df_from_tuples(spark, edges, "src string, dst string, time long"),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("a", 10, 1),
        ("b", 10, 1),
        ("c", 20, 3),
        ("o", 10, 0),
    ]


def test_temporal_reachability_traverses_long_chain_with_cycles(spark):
    edges = [
        (node, node + step, 10 + node // 3)
        for node in range(21)
        for step in (1, 0, -1)
        if node + step >= 0
    ]
    origins_df = make_df_from_tuples(spark, [(0, 10)], "node long, reached_at long")
    result_df = temporal_reachability(
        origins_df, make_df_from_tuples(spark, edges, "src long, dst long, time long")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (node, 10 + max(node - 1, 0) // 3, node) for node in range(22)
    ]


def test_page_rank_matches_reference_power_iteration(spark):
    rng = Random(3)
    edges = sorted({(rng.randrange(12), rng.randrange(4, 16)) for _ in range(35)})
    nodes = {node for edge in edges for node in edge}
    targets = {
        node: [dst for src, dst in edges if src == node] or nodes for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contribs = {node: scores[node] / len(targets[node]) for node in nodes}
        scores = {
            dst: 0.15 / len(nodes)
            + 0.85 * sum(contribs[n] for n in nodes if dst in targets[n])
            for dst in nodes
        }

    ranks_df = page_rank(
        make_df_from_tuples(spark, edges * 2, "src long, dst long"), iterations=7
    )
    assert {row.node: row.score for row in ranks_df.collect()} == pytest.approx(
        scores, rel=1e-10
    )


@pytest.mark.parametrize("extracts", ["large_dir", "awkward_dir"])
def test_similar_scanners_has_exact_scores_and_high_recall(spark, request, extracts):
    input_dir = request.getfixturevalue(extracts)
    expected = index_by_key(
        run_sql(statement("similar_port_sets"), input_dir), "ip_a", "ip_b"
    )
    actual = index_by_key(hunting.similar_scanners(spark, input_dir), "ip_a", "ip_b")

    missed = [row for pair, row in expected.items() if pair not in actual]
    assert actual and all(expected.get(pair) == row for pair, row in actual.items())
    assert len(missed) <= math.ceil(0.05 * len(expected)) and all(
        row["jaccard"] < 1 for row in missed
    )


def test_similar_scanners_finds_all_pairs_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(scanners, "_TILE_ROWS", 2)
    similar = {f"10.0.1.{i}": [*range(40), 100 + i % 4] for i in range(10, 30)}
    port_sets = similar | {"unlike": range(25, 65), "too few": range(19)}
    events_df = make_df(
        spark,
        [
            probe(port, src_ip=address)
            for address, ports in port_sets.items()
            for port in ports
        ],
    )
    assert set(
        index_by_key(scanners.find_similar_scanners(events_df), "ip_a", "ip_b")
    ) == set(combinations(similar, 2))


def test_similar_scanners_avoids_partition_skew_for_identical_port_sets(spark):
    events_df = make_df(
        spark, [probe(port, src_ip=f"s{i}") for i in range(3000) for port in range(20)]
    )
    partition_sizes = dict(
        scanners.find_similar_scanners(events_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ).values()
    assert (
        sum(partition_sizes) == math.comb(3000, 2)
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
