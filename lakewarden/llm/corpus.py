"""Shared DataFrame helpers for text sanitisation, size-limited broadcasts, and document filtering."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    make_valid_utf8,
    xxhash64,
)

from lakewarden.functions.rows import MOST_FILTER_KEYS, bloom_semi_join, bloom_anti_join
from lakewarden.sources.scratch import stored

BROADCAST_BYTES = 32 << 20
_NARROW_ROW_BYTES = 64


def sanitised_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text. With `doc_id`, this forms a join key that works even when ids are null or duplicated."""
    return xxhash64(text).alias("text_hash")


def fits_broadcast(rows: int, payload_bytes: float = 0) -> bool:
    """Check whether a row count fits the broadcast limit, assuming a few numeric fields plus `payload_bytes` per row."""
    return rows * (_NARROW_ROW_BYTES + payload_bytes) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, payload_bytes: float = 0) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its row count fits the limit; otherwise joins shuffle it."""
    return broadcast(rows) if fits_broadcast(rows.count(), payload_bytes) else rows


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` materialised rows with the highest `count`. Ties are included or excluded together."""
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("rows"))
        .orderBy(desc("count"))
        .limit(limit)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["rows"].to_numpy()) <= limit
    ]
    return counts.where(
        col("count") >= int(top_counts[-1]) if len(top_counts) else lit(False)
    ).toArrow()


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` and `text_hash` match a row in `excluded_keys`."""
    return join_on_document_key(
        documents,
        stored(excluded_keys.select("doc_id", "text_hash").distinct(), "leaving"),
        "left_anti",
    )


def deduplicate_by_group(documents: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep one document per duplicate group, plus all ungrouped documents.

    `assignments` must have `doc_id`, `text_hash`, `group` (null if ungrouped) and `kept` for each row. If several
    rows in a group are flagged `kept` because they share an id, only one is retained.
    """
    grouped = stored(
        assignments.where(isnotnull("group")).select(
            "doc_id", "text_hash", "group", "kept"
        ),
        "grouped",
    )
    survivor_aggs = (
        F.min("doc_id").alias("doc_id"),
        F.min("text_hash").alias("text_hash"),
        count("*").alias("rows"),
    )
    tied_groups = stored(
        grouped.where("kept")
        .groupBy("group")
        .agg(*survivor_aggs)
        .where(col("rows") > 1),
        "tied",
    )
    duplicates = grouped.where(~col("kept"))
    if tied_groups.isEmpty():
        return exclude_documents(documents, duplicates)
    untied_documents = exclude_documents(
        documents,
        duplicates.unionByName(grouped.join(tied_groups, "group", "left_semi")),
    )
    return untied_documents.union(
        join_on_document_key(documents, tied_groups, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def join_on_document_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join documents to materialised `keys` on `doc_id` and `text_hash` (`inner`, `left_semi` or `left_anti`).

    Small key sets are broadcast, so no text is shuffled. For larger ones, a Bloom filter is broadcast instead and
    only possible matches are shuffled. All texts are shuffled only when there are too many keys for the filter.
    """

    def join_on_key(rows: DataFrame, key_rows: DataFrame) -> DataFrame:
        condition = rows["doc_id"].eqNullSafe(key_rows["doc_id"]) & (
            text_hash(rows["text"]) == key_rows["text_hash"]
        )
        return rows.join(key_rows, condition, how)

    n_keys = keys.count()
    if fits_broadcast(n_keys):
        return join_on_key(documents, broadcast(keys))
    if n_keys > MOST_FILTER_KEYS:
        return join_on_key(documents, keys)
    joined = join_on_key(bloom_semi_join(documents, keys, ["doc_id"]), keys)
    return (
        joined.union(bloom_anti_join(documents, keys, ["doc_id"]))
        if how == "left_anti"
        else joined
    )
