"""Tests for exact deduplication: radix partitioning must group texts if and only if they are duplicates."""

from pyspark.sql.functions import col, input_file_name, when

from lakewarden.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from lakewarden.llm.queries import exact_duplicate_groups
from lakewarden.llm.statements import EXACT_DUPLICATE_GROUPS_SQL
from lakewarden.session import configured
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ids,
    run_query,
    stored_table,
)


def test_duplicate_groups_match_reference_sql_on_sample_data(spark, small_dir):
    expected = run_query(
        EXACT_DUPLICATE_GROUPS_SQL, documents=stored_table(small_dir, "documents")
    )
    assert_same_rows(exact_duplicate_groups(spark, small_dir), expected)


def test_distinguishes_texts_that_differ_by_one_byte(spark, no_broadcasts):
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)]
    long_texts = ["é" * 600_000 + suffix for suffix in "aab"]
    whitespace_texts = [
        "a b",
        "a \t\r\n b",
        " a b",
        "a b ",
        "a\xa0b",
        "A b",
        " ",
        "\n\n",
    ]
    id_edge_cases = [
        (None, "a b"),
        (None, "alone"),
        (900, "twice"),
        (900, "twice"),
        (900, "other"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *variants,
            *variants[::3],
            *long_texts,
            *whitespace_texts,
            *["hot"] * 300,
            *id_edge_cases,
        ],
    )
    expected = run_query(
        EXACT_DUPLICATE_GROUPS_SQL, documents=docs_df.toArrow()
    ).drop_columns("text_sha256")
    assert_same_rows(
        find_exact_duplicates(docs_df, first_digit_bytes=2).drop("group"), expected
    )


def test_skewed_text_is_distributed_across_tasks(spark, no_broadcasts):
    text = when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string"))
    docs_df = spark.range(40_000, numPartitions=16).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    skew_join_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, skew_join_config):
        duplicates_df = find_exact_duplicates(docs_df).where("group_size > 1")
    rows_per_task = dict(
        duplicates_df.groupBy(input_file_name()).count().collect()
    ).values()
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 5000


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (6, "a"),
        (None, "a"),
        (6, "b"),
        (None, "c"),
        (None, "c"),
        (7, None),
        (7, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.text or "", row.doc_id) for row in deduped_df.collect()) == [
        ("", 7),
        ("a", 5),
        ("b", 6),
        ("c", None),
    ]


def test_groups_resolved_in_different_passes_each_keep_one_row(spark):
    texts = [letter * length for letter in "abcdefgh" for length in (10, 1000, 10_000)]
    assert ids(drop_exact_duplicates(make_documents_df(spark, texts * 2))) == list(
        range(len(texts))
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
