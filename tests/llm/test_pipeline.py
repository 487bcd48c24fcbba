"""Check that each pipeline stage removes exactly the documents it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakewarden.llm.queries import read_table
from lakewarden.llm.statements import (
    EXACT_DUPLICATE_GROUPS_SQL,
    NEAR_DUPLICATE_COMPONENTS_SQL,
)
from lakewarden.sources.scratch import stored
from tests.llm.corpus import make_documents_df, ids, generate_words, run_query

LEAKED_WORDS = generate_words(99, 30)


@pytest.fixture
def tables(tmp_path) -> str:
    """Write labels (only documents 20 to 29 are low quality) and one benchmark item, and return their directory."""
    labels = {
        "doc_id": list(range(60)),
        "quality": [int(not 20 <= doc_id < 30) for doc_id in range(60)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(LEAKED_WORDS)]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_only_targeted_documents(spark, tables):
    clean = [" ".join(generate_words(seed, 100)) for seed in range(20)]
    spam = [f"WIN!! {i} " * 60 for i in range(10)]
    exact_duplicates = [
        (30, clean[0].replace(" ", "\t")),
        (1, clean[1]),
        (None, clean[2]),
        (31, None),
        (32, ""),
    ]
    near_duplicate_cases = [
        (40, clean[3] + " more"),
        (41, " ".join(generate_words(50, 30_000))),
    ]
    contaminated = [(50, " ".join(generate_words(51, 70) + LEAKED_WORDS))]
    docs_df = input_df = make_documents_df(
        spark, [*clean, *spam, *exact_duplicates, *near_duplicate_cases, *contaminated]
    )

    expected_ids = ids(input_df)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(20, 30), [30, 1, None, 32], [40], [50]]
    ):
        docs_df = stored(stage(spark, docs_df, tables), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (
            docs_df.columns == input_df.columns and ids(docs_df) == expected_ids
        ), name

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables)
    assert (
        ids(packed_df.where("piece = 0")) == expected_ids
        and packed_df.where("length(ids) <> 4 * length").isEmpty()
    )


def test_dedup_stages_match_reference_sql_on_stored_documents(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    for stage, reference_sql in [
        (
            corpus_pipeline.remove_exact_copies,
            f"FROM ({EXACT_DUPLICATE_GROUPS_SQL}) WHERE kept",
        ),
        (
            corpus_pipeline.remove_near_copies,
            f"FROM ({NEAR_DUPLICATE_COMPONENTS_SQL}) WHERE doc_id = component_id",
        ),
    ]:
        expected_ids = sorted(
            run_query(reference_sql, documents=docs_df.toArrow())["doc_id"].to_pylist()
        )
        docs_df = stored(stage(spark, docs_df, small_dir), "stage")
        assert ids(docs_df) == expected_ids


def test_empty_input_returns_no_sequences(spark, tables):
    make_documents_df(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).isEmpty()
