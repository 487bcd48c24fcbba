"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

Each text is keyed by its length followed by its bytes. Every pass splits the unresolved groups on the next digit
(a chunk of bytes), and a document is resolved once it is unique or has no bytes left. Equality is therefore
based on the actual bytes rather than a hash, and most documents are resolved after their first few bytes.

Groups are never collected into one task. Sizes come from an aggregation with a map-side combine, and are joined
back to the rows with either a broadcast join or a shuffle join that adaptive query execution can split. Before
such a shuffle, the bytes of documents that a Bloom filter proves unique are set to null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
)

from lakewarden.functions.rows import nullify_bloom_misses, union_all
from lakewarden.llm.corpus import (
    fits_broadcast,
    deduplicate_by_group,
    text_hash,
    sanitised_text,
)
from lakewarden.sources.scratch import stored

# The prefix grows with each pass, because texts that still match are likely to be duplicates.
_INITIAL_PREFIX_BYTES = 128
_PREFIX_GROWTH_FACTOR = 16
_MAX_PREFIX_BYTES = 1 << 20


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space, treating null as empty."""
    return regexp_replace(sanitised_text(), r"\s{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    documents: DataFrame,
    carry: Sequence[Column] = (),
    first_digit_bytes: int = _INITIAL_PREFIX_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `group` (null if unique) and the `carry` columns per input row.

    Rows share a group when their normalised texts are equal, regardless of length. Null and empty texts form one
    group. `keep_id` is the smallest id in the group (nulls last), and `kept` flags the rows with that id. Duplicate
    rows are counted individually and get the same result. Empty input produces empty output.
    """
    byte_length = octet_length("rest").cast("long").alias("group")
    row = struct("doc_id", *carry).alias("row")
    unresolved = documents.select(
        row, normalised_text().cast("binary").alias("rest")
    ).select("row", "rest", byte_length)
    resolved, prefix_bytes = [], first_digit_bytes
    while True:
        pass_result = stored(_split_groups(unresolved, prefix_bytes), "radix-pass")
        # Group ids are only unique within a pass, so include the pass depth in the label.
        group_label = when(
            isnotnull("group"), struct(lit(len(resolved)).alias("depth"), col("group"))
        )
        resolved.append(
            pass_result.where(~col("open"))
            .drop("rest")
            .withColumn("group", group_label)
        )
        unresolved = pass_result.where("open").select("row", "rest", "group")
        if unresolved.isEmpty():
            break
        prefix_bytes = min(prefix_bytes * _PREFIX_GROWTH_FACTOR, _MAX_PREFIX_BYTES)

    is_kept = col("row.doc_id").eqNullSafe(col("keep_id")).alias("kept")
    passthrough_columns = [
        col("row")[name].alias(name) for name in documents.select(*carry).columns
    ]
    return union_all(resolved).select(
        "row.doc_id", "keep_id", "group_size", is_kept, "group", *passthrough_columns
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by normalised text, keeping a single row with the smallest id and preserving all columns."""
    return deduplicate_by_group(
        documents, find_exact_duplicates(documents, carry=[text_hash()])
    )


def _split_groups(rows: DataFrame, prefix_bytes: int) -> DataFrame:
    """Split each `group` on the first `prefix_bytes` bytes of `rest`, and flag unresolved rows as `open`."""
    prefixed_rows = rows.withColumn("digit", substring("rest", 1, prefix_bytes))
    group_aggs = count("*").alias("members"), F.min("row.doc_id").alias("least_id")
    shared_prefixes = (
        prefixed_rows.groupBy("group", "digit")
        .agg(*group_aggs)
        .where(col("members") > 1)
    )
    subgroups = stored(
        shared_prefixes.withColumn("subgroup", monotonically_increasing_id()),
        "radix-groups",
    )
    is_unresolved = isnotnull("subgroup") & (octet_length("rest") > prefix_bytes)
    # Keeping text out of the shuffle is worthwhile while prefixes are short and most rows turn out to be unique.
    if prefix_bytes <= _INITIAL_PREFIX_BYTES:
        if fits_broadcast(subgroups.count(), 2 * prefix_bytes):
            subgroups = broadcast(subgroups)
        else:
            prefixed_rows = nullify_bloom_misses(
                prefixed_rows, subgroups, ["group", "digit"], ["digit", "rest"]
            )
    return prefixed_rows.join(subgroups, ["group", "digit"], "left").select(
        "row",
        col("subgroup").alias("group"),
        coalesce("least_id", "row.doc_id").alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
        is_unresolved.alias("open"),
        when(is_unresolved, substr("rest", lit(prefix_bytes + 1))).alias("rest"),
    )
