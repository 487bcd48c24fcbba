"""Exact Jaccard similarity self-join on documents' word shingles, using signature trees.

Documents with identical shingle sets are first collapsed into one vertex. Sets that could have a match are assigned to
blocks (see `assign_prefix_blocks`). Each block is indexed by one or more trees, and each pair of trees that could contain
a match is traversed in its own task (see `tree_pairs` and `signature_tree`). Matches are then clustered into connected
components.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from lakewarden.llm.corpus import (
    join_on_document_key,
    deduplicate_by_group,
    text_hash,
    sanitised_text,
)
from lakewarden.llm.prefix_blocks import (
    SHINGLE_COUNTS_SCHEMA,
    collect_common_shingles,
    assign_prefix_blocks,
    count_common_shingles,
)
from lakewarden.llm.shingles import Likeness, shingle_sets
from lakewarden.llm.tasks import map_slices
from lakewarden.llm.tree_pairs import Traversal, build_spanning_forests
from lakewarden.operators.graphs import connected_components
from lakewarden.sources.scratch import stored


def jaccard_join(
    documents: DataFrame,
    config: Likeness = Likeness(),
    count_links: bool = True,
    tree_load: int = 500_000,
    most_common: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links`, `text_hash` and `group` (null if unmatched) per input row.

    `component_id` is the smallest id in the row's connected component, and `n_links` is the number of other rows it
    matches. Counting requires evaluating every pair in a near-duplicate cluster. With `count_links=False`, `n_links` is
    omitted and pairs in an already connected cluster are skipped. `tree_load` (shingles per tree) and `most_common`
    (size of the common shingle list) only control how work is partitioned and do not affect recall. Shingles are
    compared by 64-bit hashes and whole sets by 128-bit hashes.

    Texts are compared in full, and the threshold is inclusive. Texts that are null or have no words never match.
    Duplicate rows match each other. Null ids sort last. Empty input produces empty output.
    """
    texts = documents.select("doc_id", text_hash(), sanitised_text())
    profiles = stored(_profile_shingle_sets(texts, config), "shingle-profiles")
    sets = stored(_deduplicate_sets(profiles), "sets")
    blocks = assign_prefix_blocks(
        texts.drop("doc_id"), collect_common_shingles(profiles, most_common), config
    )
    block_members = stored(sets.join(blocks, "text_hash"), "block-members")
    forests = build_spanning_forests(
        block_members,
        _get_block_member_texts(documents, block_members),
        Traversal(config, count_links),
        tree_load,
    )

    components = stored(_assign_components(sets, forests), "classes")
    joined = profiles.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        "text_hash",
        "group",
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, config: Likeness = Likeness()
) -> DataFrame:
    """Deduplicate by `jaccard_join` component, keeping a single row with the smallest id and preserving all columns."""
    joined = jaccard_join(documents, config, count_links=False)
    return deduplicate_by_group(
        documents,
        joined.withColumn("kept", col("doc_id").eqNullSafe(col("component_id"))),
    )


def _profile_shingle_sets(texts: DataFrame, config: Likeness) -> DataFrame:
    """Compute the size, `digest` and common shingle counts for each row's shingle set."""

    def profile_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], config.words)
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets.each()
        ]
        shingle_counts = count_common_shingles(sets, batch["text_hash"].to_numpy())
        return [
            batch["doc_id"],
            batch["text_hash"],
            sets.lengths,
            digests,
            shingle_counts,
        ]

    key_schema = texts.select("doc_id", "text_hash").schema.toDDL()
    return map_slices(
        texts,
        profile_batch,
        f"{key_schema}, n_shingles long, digest binary, {SHINGLE_COUNTS_SCHEMA}",
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a `set` id and its number of `copies`.

    `doc_id` and `text_hash` come from the document with the smallest id.
    """
    representative = F.min(
        struct(isnull("doc_id").alias("last"), "doc_id", "text_hash")
    ).alias("first")
    non_empty = profiles.where(col("n_shingles") > 0)
    sets = non_empty.groupBy("digest", "n_shingles").agg(
        representative, count("*").alias("copies")
    )
    set_id = monotonically_increasing_id().alias("set")
    return sets.select(
        set_id, "digest", "n_shingles", "copies", "first.doc_id", "first.text_hash"
    )


def _get_block_member_texts(
    documents: DataFrame, block_members: DataFrame
) -> DataFrame:
    """Return one text for each set assigned to a block, along with the set's `copies` and `blocks`."""
    member_documents = join_on_document_key(
        documents.select("doc_id", "text"),
        block_members.select("doc_id", "text_hash", "set"),
        "inner",
    )
    texts = member_documents.select("set", sanitised_text()).dropDuplicates(["set"])
    return texts.join(block_members.select("set", "copies", "blocks"), "set")


def _assign_components(sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return `group`, `component_id` and `n_links`, keyed by `digest`, for each set with duplicates or matches."""
    components = connected_components(
        forests.select("set", "root").toDF("src", "dst")
    ).toDF("set", "group")
    linked_sets = (
        forests.groupBy("set")
        .agg(F.sum("links").alias("links"))
        .join(components, "set")
    )
    link_counts = sets.join(linked_sets, "set", "left").withColumn(
        "n_links", col("copies") - 1 + zeroifnull("links")
    )
    group = coalesce("group", "set").alias("group")
    grouped = stored(
        link_counts.where(col("n_links") > 0).select(
            "digest", "doc_id", "n_links", group
        ),
        "grouped-sets",
    )
    component_ids = stored(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")), "least-ids"
    )
    return grouped.drop("doc_id").join(component_ids, "group")
