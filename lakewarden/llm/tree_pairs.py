"""Distributed dual-tree traversal of signature trees.

The sets in a block form one tree, or several trees of bounded size if the block is too large for one task. Spark pairs
the roots whose size ranges allow a match, and a task traverses each pair. Tasks return a spanning forest and match
counts instead of the full edge list. Joins that may be skewed on the block key have both inputs materialised and their
result written immediately, which lets adaptive query execution split the skewed partitions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    shiftleft,
    when,
    xxhash64,
    zeroifnull,
)

from lakewarden.functions.rows import union_all
from lakewarden.llm.corpus import broadcast_if_small
from lakewarden.llm.ragged import Ragged
from lakewarden.llm.shingles import Likeness, shingle_sets
from lakewarden.llm.signature_tree import SetSimilarityJoin, intersection_sizes
from lakewarden.llm.tasks import release_memory
from lakewarden.operators.graphs import connected_components
from lakewarden.sources.scratch import stored

# Fixed overhead added to each set's shingle count when estimating load. Also bounds the number of small sets per tree.
_LOAD_PER_SET = 400
# A tree id packs its size band (high bits) and its partition of that band (low bits). An unsplit block is tree 0.
_PART_BITS = 32
# Band offset for sets already known to be connected, so that they are assigned to separate trees.
_CONNECTED_MARKER = 1 << 20
# Tree pairs with less text than this free too little memory to justify releasing it to the OS.
_RELEASE_BYTES = 256 << 10


@dataclass(frozen=True)
class Traversal:
    """Runs the similarity join on tree pairs. Skips already connected pairs of sets unless `count_links` is set."""

    likeness: Likeness
    count_links: bool

    def over(self, assignments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Return each matched `set` per tree pair, with its local component `root` and matching row count (`links`)."""

        def traverse_pair(pair_table: pa.Table) -> pa.Table:
            forest = self._forest(
                {
                    name: pair_table[name].combine_chunks()
                    for name in pair_table.column_names
                }
            )
            if pair_table.nbytes >= _RELEASE_BYTES:
                release_memory()
            return forest

        grouped = texts_df.join(
            broadcast_if_small(stored(assignments_df, "seats")), "set"
        ).groupBy("block", "left", "right")
        return stored(
            grouped.applyInArrow(traverse_pair, "set long, root long, links long"),
            "forests",
        )

    def _forest(self, columns: dict[str, pa.Array]) -> pa.Table:
        is_right = columns["is_right"].to_numpy(zero_copy_only=False)
        join = SetSimilarityJoin(
            shingle_sets(columns["text"], self.likeness.words), is_right, self.likeness
        )
        blocks = Ragged.from_arrow(columns["blocks"])
        current_block = columns["block"][0].as_py()
        earlier_blocks = Ragged(pd.factorize(blocks.values)[0], blocks.lengths).where(
            blocks.values < current_block
        )

        set_ids = columns["set"].to_numpy()
        copy_counts = columns["copies"].to_numpy()
        roots = np.arange(len(set_ids))
        match_counts = np.zeros(len(set_ids), np.int64)
        for left, right in join.candidates():
            if not self.count_links:
                is_disconnected = roots[left] != roots[right]
                left = left[is_disconnected]
                right = right[is_disconnected]
            # Two sets may share several blocks. Deduplicate by processing the pair only in the first one.
            is_first_block = intersection_sizes(earlier_blocks, left, right) == 0
            left, right = join.verified(left[is_first_block], right[is_first_block])
            np.add.at(match_counts, left, copy_counts[right])
            np.add.at(match_counts, right, copy_counts[left])
            roots = _union_edges(roots, left, right)
        return pa.table(
            {"set": set_ids, "root": set_ids[roots], "links": match_counts}
        ).filter(match_counts > 0)


def build_spanning_forests(
    members_df: DataFrame, texts_df: DataFrame, traversal: Traversal, max_load: int
) -> DataFrame:
    """Run `Traversal.over` on all blocks and return the combined spanning forests.

    `members_df` has `n_shingles` and `blocks` for each `set`; `texts_df` has its `text`, `copies` and `blocks`. When
    matches are not counted, each tree of a split block is first self-joined, under two different hash partitionings.
    This connects a large near-duplicate cluster in linear time, so its trees no longer need pairing with each other.
    """
    band = (
        floor(log("n_shingles") / math.log(max(100 / traversal.likeness.percent, 1.1)))
        + 1
    )
    block_sets_df = members_df.select(
        "set", "n_shingles", band.alias("band"), explode("blocks").alias("block")
    )
    trees_df = _assign_trees(block_sets_df, max_load)
    forest_dfs = []
    split_df = trees_df.where(col("tree") != 0)
    if not traversal.count_links and not split_df.isEmpty():
        texts_df = stored(texts_df, "member-texts")
        partitionings = split_df, _assign_trees(split_df.drop("tree"), max_load, seed=1)
        self_join_dfs = (
            df.selectExpr(
                "set", "block", "tree AS left", f"{i} AS right", "false AS is_right"
            )
            for i, df in enumerate(partitionings)
        )
        forest_dfs.append(traversal.over(union_all(self_join_dfs), texts_df))
        flagged_df = block_sets_df.join(
            _largest_components(split_df, forest_dfs[0]), ["block", "set"], "left"
        )
        band = when(col("is_connected"), col("band") + _CONNECTED_MARKER).otherwise(
            col("band")
        )
        trees_df = _assign_trees(
            flagged_df.withColumn("band", band).select(*block_sets_df.columns), max_load
        )
    return union_all(
        [
            *forest_dfs,
            traversal.over(_assign_tree_pairs(trees_df, traversal.likeness), texts_df),
        ]
    )


def _assign_trees(block_sets_df: DataFrame, max_load: int, seed: int = 0) -> DataFrame:
    """Assign each set a `tree` in its block. Oversized blocks are split by size band, and oversized bands by hash."""
    load = F.sum(col("n_shingles") + _LOAD_PER_SET).alias("load")
    block_window = Window.partitionBy("block")
    bands_df = (
        block_sets_df.groupBy("block", "band")
        .agg(load, count("*").alias("sets"))
        .select(
            "block",
            "band",
            when(
                F.sum("load").over(block_window) > max_load,
                ceil(col("load") / max_load),
            ).alias("parts"),
            F.sum("sets").over(block_window).alias("sets"),
        )
    )
    bands_df = stored(bands_df.where(col("sets") > 1), "bands")
    tree_id = zeroifnull(
        shiftleft("band", _PART_BITS) + pmod(xxhash64("set", lit(seed)), "parts")
    ).alias("tree")
    return stored(
        block_sets_df.join(bands_df, ["block", "band"]).select(
            *block_sets_df.columns, tree_id
        ),
        "trees",
    )


def _largest_components(block_sets_df: DataFrame, forests_df: DataFrame) -> DataFrame:
    """For each `block`, return its sets in the connected component that contains the largest number of them."""
    components_df = connected_components(
        forests_df.select("set", "root").toDF("src", "dst")
    ).toDF("set", "component")
    labelled_df = stored(
        block_sets_df.select("block", "set").join(components_df, "set"), "labelled-sets"
    )
    sizes_df = labelled_df.groupBy("block", "component").count()
    largest_df = stored(
        sizes_df.groupBy("block").agg(max_by("component", "count").alias("component")),
        "largest",
    )
    connected_df = labelled_df.join(largest_df, ["block", "component"])
    return stored(
        connected_df.select("block", "set", lit(True).alias("is_connected")),
        "connected-sets",
    )


def _assign_tree_pairs(trees_df: DataFrame, similarity: Likeness) -> DataFrame:
    """Assign each `set` to its candidate tree pairs (`block`, `left`, `right`), with `is_right` marking its join side."""
    roots_df = stored(
        trees_df.groupBy("block", "tree").agg(F.min("n_shingles"), F.max("n_shingles")),
        "roots",
    )
    unconnected_df = roots_df.where(col("tree") < _CONNECTED_MARKER << _PART_BITS).toDF(
        "block", "left", "left_least", "left_most"
    )
    pairs_df = unconnected_df.join(
        roots_df.toDF("block", "right", "right_least", "right_most"), "block"
    )
    size_filter = 100 * least(
        "left_most", "right_most"
    ) >= similarity.percent * greatest("left_least", "right_least")
    pairs_df = pairs_df.where((col("left") <= col("right")) & size_filter).select(
        "block", "left", "right"
    )
    pair_trees_df = pairs_df.withColumn(
        "tree", explode(array_distinct(array("left", "right")))
    )
    is_right = (col("tree") != col("left")).alias("is_right")
    return trees_df.join(pair_trees_df, ["block", "tree"]).select(
        "set", "block", "left", "right", is_right
    )


def _union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a fully path-compressed union-find forest and return each vertex's root."""
    while (is_disconnected := roots[left] != roots[right]).any():
        left = roots[left[is_disconnected]]
        right = roots[right[is_disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
