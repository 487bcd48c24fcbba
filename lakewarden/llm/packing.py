"""Hierarchical residual bin packing of document pieces into training sequences.

Each partition packs its items with best-fit decreasing and closes the bins that are nearly full. The
underfull bins of several partitions become the items of one partition at the next level. This repeats up a tree
until a single partition packs the remainder. Only lengths are shuffled between levels, never tokens.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from lakewarden.llm.tasks import prepare_workers
from lakewarden.sources.scratch import stored


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    items_per_task: int = 100_000,
    fan_in: int = 8,
    fill_threshold: float = 0.998,
) -> DataFrame:
    """Pack pieces by `length`, adding a `sequence_id` and an `offset`. Each sequence is contiguous from offset 0.

    No sequence exceeds `capacity`. Each task packs about `items_per_task` items, `fan_in` tasks feed one task
    at the next level, and a bin is closed once its fill ratio reaches `fill_threshold`. A task forwards only as many
    of its emptiest bins as the next level can take, and closes the rest underfull.

    Every row, including duplicates, is placed exactly once and keeps its other columns. Existing `sequence_id` and
    `offset` columns are overwritten. Ties in length are broken by storage order, and a null length is treated as 0.
    A piece longer than `capacity` raises an error.
    """
    item_id = monotonically_increasing_id().alias("item")
    length = zeroifnull("length").cast("long").alias("length")
    indexed_pieces = stored(
        pieces.drop("sequence_id", "offset").select(
            item_id, length, struct("*").alias("row")
        ),
        "pieces",
    )

    levels = []
    items = indexed_pieces.select("item", "length")
    num_tasks = max(-(-indexed_pieces.count() // items_per_task), 1)
    while True:
        levels.append(
            _pack_level(
                items.repartition(num_tasks),
                capacity,
                fill_threshold,
                max(items_per_task // fan_in, 1),
            )
        )
        if num_tasks == 1:
            break
        items = (
            levels[-1]
            .where(isnotnull("passed_on"))
            .select("item", col("passed_on").alias("length"))
        )
        num_tasks = -(-num_tasks // fan_in)

    packed = indexed_pieces.join(_resolve_placements(levels), "item")
    return packed.select("row.*", col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated token `ids`, total `length` and piece offsets (`starts`) for each `sequence_id`."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id", ids.alias("ids"), "length", col("parts.offset").alias("starts")
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in input order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    sorted_free_space: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        best_idx = bisect_left(sorted_free_space, length)
        free_space, bin_id = capacity, item_idx
        if best_idx < len(sorted_free_space):
            free_space = sorted_free_space[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del sorted_free_space[best_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(sorted_free_space, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _pack_level(
    items: DataFrame, capacity: int, fill_threshold: float, max_open_bins: int
) -> DataFrame:
    """Assign each `item` a `bin` and `offset`. For the first item of an open bin, `passed_on` is the bin's length."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).sort_by(
            [("length", "descending"), ("item", "ascending")]
        )
        item_ids = table["item"].to_numpy()
        lengths = table["length"].to_numpy()
        bins, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
        bin_lengths = np.bincount(bins, lengths, minlength=len(item_ids)).astype(
            np.int64
        )
        underfull = np.flatnonzero(
            (bins == np.arange(len(item_ids)))
            & (bin_lengths < fill_threshold * capacity)
        )
        is_closed = np.ones(len(item_ids), bool)
        is_closed[
            underfull[np.argsort(bin_lengths[underfull], kind="stable")[:max_open_bins]]
        ] = False
        yield pa.record_batch(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "passed_on": pa.array(bin_lengths, mask=is_closed),
            }
        )

    prepare_workers(items.sparkSession)
    return stored(
        items.mapInArrow(
            pack_partition, "item long, bin long, offset long, passed_on long"
        ),
        "bins",
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each first-level item's final bin and offset by propagating bin merges down from the top level."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        merges = placements.where(col("item") != col("bin")).toDF(
            "bin", "target", "shift"
        )
        joined = level.join(merges, "bin", "left")
        placement_cols = coalesce("target", "bin").alias("bin"), (
            col("offset") + zeroifnull("shift")
        ).alias("offset")
        placements = stored(joined.select("item", *placement_cols), "places")
    return placements
