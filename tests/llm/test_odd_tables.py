"""Run every query and the pipeline on empty, minimal and malformed tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakewarden.llm import queries

QUERIES = [
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.exact_duplicate_groups,
    queries.near_duplicate_components,
    queries.packed_pieces,
    queries.quality_scores,
    queries.language_model_scores,
    queries.token_counts,
    queries.document_languages,
]


@pytest.mark.parametrize(
    ("doc_ids", "texts", "distinct"),
    [
        pytest.param([], [], 0, id="no rows"),
        pytest.param([None, None, 1, 1], [None, b"", None, None], 1, id="no text"),
        pytest.param([1], [b"a"], 1, id="one word"),
        # Deliberately corrupted for the test.
        pytest.param([1, 2], [b"caf\xc3 \xff\xfe ok", b"1 2"], 2, id="broken UTF-8"),
    ],
)
def test_queries_preserve_row_count_and_pipeline_deduplicates(
    spark, tmp_path, doc_ids, texts, distinct
):
    ids = pa.array(doc_ids, pa.int64())
    text = pa.array(texts, pa.binary()).view(pa.string())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": text,
            "lang": pa.array(["en"] * len(ids), pa.string()),
            "held_out": ids,
        },
        "labels": {
            "doc_id": ids,
            "quality": pa.array([1] * len(ids), pa.int32()),
            "text": text,
        },
        "benchmark": {
            "item_id": ids,
            "text": pa.nulls(len(ids), pa.string()),
            "doc_id": ids,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    with ThreadPoolExecutor(5) as pool:
        pipeline_result, *query_results = pool.map(
            lambda query: query(spark, str(tmp_path)).toArrow(),
            [corpus_pipeline.run, *QUERIES],
        )
    assert [result.num_rows for result in query_results] == [len(ids)] * len(
        QUERIES
    ) and pipeline_result.num_rows == distinct
