"""Prefix-filter blocking: split a corpus into overlapping blocks so that every matching pair shares at least one.

A single signature tree over the whole corpus would have all bits set in its upper nodes and prune nothing, so trees
are built per block. Blocks are assigned by two rounds of prefix filtering, without generating candidate pairs:

1. Under a global shingle order, matching sets share at least one shingle in their prefixes. Extending the prefixes
   by k extra shingles guarantees k more shared shingles. Common shingles sort last.
2. Each text can therefore drop k shingles from its prefix, and drops those that occur in the most other prefixes.
   Texts that only share incidental phrases or boilerplate have no shared shingles left and get no block.

For each remaining shingle, the block key is the minimum hash of the texts that contain it, so the many shingles
shared by near-duplicates map to a single block.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from lakewarden.llm.corpus import collect_most_frequent
from lakewarden.llm.ragged import Ragged, to_list_array, parent_indices, concat_ranges
from lakewarden.llm.shingles import Likeness, shingle_sets
from lakewarden.llm.tasks import map_slices
from lakewarden.sources.scratch import stored

SHINGLE_COUNTS_SCHEMA = "sightings array<struct<shingle: long, count: long>>"
_MIN_SHINGLE_COUNT = 3
_OVERLAP_PER_EXTRA_SHINGLE = 12


@dataclass(frozen=True)
class CommonShingles:
    """Shingles with high document frequency, in ascending order of frequency, and the block key of each.

    The list only determines the shingle order. Its contents do not affect which matches are found.
    """

    shingles: pd.Index
    blocks: np.ndarray


def count_common_shingles(sets: Ragged, text_hashes: np.ndarray) -> pa.Array:
    """Count shingles shared by several distinct texts in a slice, as a `SHINGLE_COUNTS_SCHEMA` column.

    Each shingle is reported once, on the row with the lowest text hash that contains it.
    """
    _, distinct_indices = np.unique(text_hashes, return_index=True)
    distinct_sets = sets.take(distinct_indices)
    shingles, counts = np.unique(distinct_sets.values, return_counts=True)
    shingles = shingles[counts >= _MIN_SHINGLE_COUNT]
    counts = counts[counts >= _MIN_SHINGLE_COUNT]
    shingle_indices = pd.Index(shingles).get_indexer(distinct_sets.values)
    _, first_occurrences = np.unique(
        shingle_indices[shingle_indices >= 0], return_index=True
    )
    row_indices = np.repeat(distinct_indices, distinct_sets.lengths)[
        shingle_indices >= 0
    ][first_occurrences]
    order = np.argsort(row_indices, kind="stable")
    shingle_counts = pa.StructArray.from_arrays(
        [shingles[order], counts[order]], ["shingle", "count"]
    )
    return to_list_array(
        shingle_counts, np.bincount(row_indices, minlength=len(text_hashes))
    )


def collect_common_shingles(partial_counts: DataFrame, limit: int) -> CommonShingles:
    """Collect up to `limit` of the most frequent shingles from rows with `text_hash` and `SHINGLE_COUNTS_SCHEMA`."""
    agg_exprs = F.sum("count").alias("count"), F.min("text_hash").alias("block")
    counts = stored(
        partial_counts.select("text_hash", inline("sightings"))
        .groupBy("shingle")
        .agg(*agg_exprs),
        "common",
    )
    top_shingles = collect_most_frequent(counts, limit).sort_by(
        [("count", "ascending"), ("shingle", "ascending")]
    )
    return CommonShingles(
        pd.Index(top_shingles["shingle"].to_numpy()), top_shingles["block"].to_numpy()
    )


def assign_prefix_blocks(
    texts: DataFrame, common: CommonShingles, config: Likeness
) -> DataFrame:
    """Given rows with `text_hash` and `text`, return the `blocks` of each `text_hash` that may match another."""
    common_bc = texts.sparkSession.sparkContext.broadcast(common)
    schema = "shingle long, text_hash long, spare int, block long"
    postings = map_slices(
        texts, lambda batch: _build_postings(batch, common_bc.value, config), schema
    )

    shingle_window = Window.partitionBy("shingle")
    is_shared = F.min("text_hash").over(shingle_window) < F.max("text_hash").over(
        shingle_window
    )
    block = coalesce("block", when(is_shared, F.min("text_hash").over(shingle_window)))
    shared_postings = postings.withColumns(
        {"block": block, "holders": count("*").over(shingle_window)}
    ).where(isnotnull("block"))

    # A text has at most one entry per prefix shingle, regardless of how many duplicates it has.
    blocks_by_frequency = sort_array(
        collect_set(struct("holders", "shingle", "block")), asc=False
    )["block"]
    prefixes = shared_postings.groupBy("text_hash").agg(
        blocks_by_frequency.alias("blocks"), F.min("spare").alias("spare")
    )
    remaining_blocks = array_distinct(
        F.slice("blocks", col("spare") + 1, size("blocks"))
    ).alias("blocks")
    return prefixes.where(size("blocks") > col("spare")).select(
        "text_hash", remaining_blocks
    )


def _build_postings(
    batch: pa.RecordBatch, common: CommonShingles, config: Likeness
) -> list:
    """Build prefix postings for the distinct texts in a batch.

    Postings for common shingles get their block directly and are keyed by text hash to avoid hot keys.
    """
    text_hashes, distinct_indices = np.unique(
        batch["text_hash"].to_numpy(), return_index=True
    )
    sets = shingle_sets(batch["text"].take(distinct_indices), config.words)
    min_overlap = config.least_overlap(sets.lengths)
    prefix_lengths = np.minimum(
        sets.lengths - min_overlap + 1 + _prefix_extension(min_overlap), sets.lengths
    )
    # Only the prefix extension of the smallest possible matching set is guaranteed.
    num_droppable = _prefix_extension(config.least_overlap(min_overlap))

    ranks = common.shingles.get_indexer(sets.values)
    rare = sets.where(ranks < 0)
    rare = rare.where(
        concat_ranges(0, rare.lengths) < np.repeat(prefix_lengths, rare.lengths)
    )
    num_dropped = np.minimum(prefix_lengths - rare.lengths, num_droppable)
    common_ranks = Ragged(ranks, sets.lengths).where(ranks >= 0)
    sorted_keys = np.sort(
        parent_indices(common_ranks.lengths) << 32 | common_ranks.values
    )
    prefix_keys = sorted_keys[
        concat_ranges(0, common_ranks.lengths)
        < np.repeat(prefix_lengths - rare.lengths - num_dropped, common_ranks.lengths)
    ]
    member_hashes, blocks = np.unique(
        [text_hashes[prefix_keys >> 32], common.blocks[prefix_keys & 0xFFFFFFFF]],
        axis=1,
    )

    return [
        np.concatenate([rare.values, member_hashes]),
        np.concatenate([np.repeat(text_hashes, rare.lengths), member_hashes]),
        np.concatenate(
            [
                np.repeat(num_droppable - num_dropped, rare.lengths),
                np.zeros_like(member_hashes),
            ]
        ),
        pa.concat_arrays([pa.nulls(len(rare.values), pa.int64()), pa.array(blocks)]),
    ]


def _prefix_extension(overlap: np.ndarray) -> np.ndarray:
    """Return the number of extra prefix shingles, which is less than the overlap and non-decreasing in it."""
    return np.maximum(overlap - 1, 0) // _OVERLAP_PER_EXTRA_SHINGLE
