"""Iterative graph algorithms on edge lists with the columns `src` and `dst`.

Intermediate results are written to the shared checkpoint directory. This truncates lineage, tolerates
executor loss, and gives Spark size statistics for choosing between broadcast and shuffle joins.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    struct,
    xxhash64,
    zeroifnull,
)

from lakewarden.functions.rows import union_all
from lakewarden.sources.scratch import stored

# Reuse each seed for a few iterations so that minimum-hash labels keep propagating.
_STEPS_PER_SEED = 3
# Number of PageRank iterations batched into one query plan and checkpoint.
_STEPS_PER_CHECKPOINT = 5
# Number of reachability hops batched into one query plan and checkpoint.
_HOPS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative member of its `component`, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the
    minimum-hash node among itself and its neighbours. The graph shrinks by a constant factor per iteration
    regardless of diameter, and a high-degree node costs only a `min`, partially aggregated before the shuffle.
    """
    label_mappings = []
    edges = stored(_simplify_edges(edges), "edges")
    while True:
        mapping = stored(
            _min_hash_neighbours(edges, seed=len(label_mappings) // _STEPS_PER_SEED),
            "names",
        )
        label_mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("src", "new_src"), "src").join(
            mapping.toDF("dst", "new_dst"), "dst"
        )
        edges = stored(
            _simplify_edges(
                relabelled.select(
                    col("new_src").alias("src"), col("new_dst").alias("dst")
                )
            ),
            "edges",
        )
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """For each `node`, set `component` to the minimum-hash node among itself and its neighbours."""

    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("name")
        )

    symmetric_edges = edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("node", "neighbour")
    )
    min_hash_node = F.min(least(build_sort_key("node"), build_sort_key("neighbour")))
    return symmetric_edges.groupBy("node").agg(min_hash_node["name"].alias("component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.where(col("src") != col("dst")).select(*endpoints).distinct()


def temporal_reachability(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Find all nodes reachable from `origins` (`node`, `reached_at`) by traversing edges in `time` order.

    Returns each node's earliest `reached_at` and minimum `hops`. Several hops share one checkpoint. After each,
    edges whose destination was reached by the edge's time are pruned, since they cannot improve the result. This
    includes all edges just traversed, so no hop revisits earlier ones, the edge set only shrinks, and the search
    terminates without an iteration limit.
    """
    frontier = stored(origins.select("node", "reached_at"), "origins")
    edges = edges.select("src", "dst", "time")
    hops = 0
    checkpoints = [frontier.withColumn("hops", lit(0))]
    while not frontier.isEmpty():
        reached = (
            checkpoints[-1]
            .groupBy(col("node").alias("end"))
            .agg(F.min("reached_at").alias("by"))
        )
        is_redundant = (col("dst") == col("end")) & (col("time") >= col("by"))
        edges = stored(
            edges.join(stored(reached, "reached"), is_redundant, "left_anti"),
            "timed-edges",
        )
        pending = []
        for hops in range(hops + 1, hops + 1 + _HOPS_PER_CHECKPOINT):
            is_traversable = (col("src") == col("node")) & (
                col("time") >= col("reached_at")
            )
            traversed_edges = edges.join(frontier, is_traversable, "left_semi").where(
                isnotnull("dst")
            )
            frontier = traversed_edges.groupBy(col("dst").alias("node")).agg(
                F.min("time").alias("reached_at")
            )
            pending.append(frontier.withColumn("hops", lit(hops)))
        checkpoints.append(stored(union_all(pending), "reach"))
        frontier = checkpoints[-1].where(col("hops") == hops).drop("hops")
    return (
        union_all(checkpoints)
        .groupBy("node")
        .agg(F.min("reached_at").alias("reached_at"), F.min("hops").alias("hops"))
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score`, `in_degree` and `out_degree` of each `node`.

    In every iteration all nodes receive the same base score from teleportation and dangling nodes, and
    each earlier base score propagates one edge further. The graph is therefore only used to compute how
    much of a base score reaches a node in 1, 2, ... steps. The base scores are derived afterwards from the
    constraint that scores sum to 1, so no iteration has to wait for a global aggregation.
    """
    edges = stored(edges.distinct(), "edges")
    endpoints = stack(lit(2), "src", lit(0), lit(1), "dst", lit(1), lit(0)).alias(
        "node", "ins", "outs"
    )
    degrees = F.sum("ins").alias("in_degree"), F.sum("outs").alias("out_degree")
    nodes = stored(edges.select(endpoints).groupBy("node").agg(*degrees), "nodes")
    weighted_edges = edges.join(
        nodes.withColumnRenamed("node", "src"), "src"
    ).withColumn("share", damping / col("out_degree"))
    walks = _walk_weights(weighted_edges, iterations)

    node_count = max(nodes.count(), 1)
    weight_by_steps = Counter(dict(walks.groupBy("steps").sum("weight").collect()))
    base_scores = (
        []
    )  # Newest first, so each index is the number of steps that score has propagated.
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * weight_by_steps[steps]
            for steps, base in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - propagated_mass) / node_count)

    contributions = walks.groupBy("node").agg(
        F.sum(col("weight") * lit(base_scores)[col("steps")]).alias("received")
    )
    score = (zeroifnull("received") + base_scores[0]).alias("score")
    return nodes.join(contributions, "node", "left").select(
        "node", score, "in_degree", "out_degree"
    )


def _walk_weights(weighted_edges: DataFrame, max_steps: int) -> DataFrame:
    """Sum the `weight` of the walks ending at each `node`, by number of `steps`."""
    # Most IPs only have outgoing edges, which can start a walk but never extend one.
    continuation_edges = stored(
        weighted_edges.where(col("in_degree") > 0).select("src", "dst", "share"),
        "onward-links",
    )
    contributions = weighted_edges.withColumn("weight", lit(1.0))
    propagated_weight = F.sum(col("share") * col("weight")).alias("weight")
    checkpoints, pending = [], []
    for steps in range(1, max_steps + 1):
        node_weights = contributions.groupBy(col("dst").alias("node")).agg(
            propagated_weight
        )
        pending.append(node_weights.withColumn("steps", lit(steps)))
        if len(pending) == _STEPS_PER_CHECKPOINT or steps == max_steps:
            checkpoints.append(
                stored(union_all(pending).where(isnotnull("node")), "walks")
            )
            node_weights = checkpoints[-1].where(col("steps") == steps)
            pending = []
        contributions = continuation_edges.join(
            node_weights.withColumnRenamed("node", "src"), "src"
        )
    return union_all(checkpoints)
