"""End-to-end tests for the corpus CLI commands. All texts, chats and credentials are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakewarden.llm import cli
from lakewarden.llm.tasks import resolve_vocabulary_path
from lakewarden.sources.scratch import get_scratch_root
from tests.llm.corpus import generate_words

ESSAY = " ".join(generate_words(1, 100))
LEAK = " ".join(generate_words(2, 30))
TEXTS = [
    ESSAY,
    ESSAY,
    f"{ESSAY} more",
    f"see {LEAK} here",
    "password = made-up-for-a-test",
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a command on a table with the given columns and returns the output rows."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(name: str, *options: str, **columns: list) -> list[dict]:
        columns = columns or {
            "doc_id": range(5),
            "text": TEXTS,
            "lang": ["aa"] * 4 + ["bb"],
        }
        cli.main(
            [
                name,
                table(tmp_path / "input.parquet", **columns),
                str(tmp_path / name),
                *options,
            ]
        )
        return pq.read_table(tmp_path / name).to_pylist()

    return run_command


def table(path: Path, **columns: list) -> str:
    pq.write_table(pa.table(columns), path)
    return str(path)


def get_values_by_doc_id(rows: list[dict], column: str = "doc_id") -> list:
    return [row[column] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_filter_commands_drop_expected_documents(run, tmp_path):
    benchmark_path = table(tmp_path / "benchmark.parquet", item_id=[1], text=[LEAK])
    low_quality_labels_path = table(
        tmp_path / "labels.parquet", doc_id=[0, 4], quality=[0, 0]
    )
    assert get_values_by_doc_id(run("exact-dedup")) == [0, 2, 3, 4]
    assert get_values_by_doc_id(run("near-dedup")) == [0, 3, 4]
    assert get_values_by_doc_id(
        run("decontaminate", "--benchmark", benchmark_path)
    ) == [0, 1, 2, 4]
    assert run("quality", "--labels", low_quality_labels_path) == []


def test_annotation_commands_write_one_row_per_document(run, counts_of):
    redacted = run(
        "redact", "--ranks", resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    assert get_values_by_doc_id(redacted, "redacted") == [
        *TEXTS[:4],
        "password = [SECRET]",
    ]
    assert get_values_by_doc_id(run("score"), "n_tokens") == [101, 101, 102, 33, 4]
    assert get_values_by_doc_id(run("languages"), "lang_pred")[:4] == ["aa"] * 4
    token_counts = run(
        "count-tokens",
        "--model",
        resolve_vocabulary_path("piece_bpe_32k.model"),
        "--compare-encoder",
    )
    assert list(
        zip(
            get_values_by_doc_id(token_counts, "n_tokens"),
            get_values_by_doc_id(token_counts, "n_encoder_tokens"),
        )
    ) == list(map(counts_of, TEXTS))


def test_writes_packed_sequences_and_formatted_chats(run):
    packed = run(
        "pack",
        "--tokenizer",
        resolve_vocabulary_path("byte_bpe_50k.json"),
        "--length",
        "64",
        "--end-id",
        "50256",
    )
    assert all(len(row["ids"]) == 4 * row["length"] <= 4 * 64 for row in packed)
    assert sum(
        list(memoryview(row["ids"]).cast("I")).count(50256) for row in packed
    ) == len(TEXTS)
    (chat,) = run("chats", conv_id=[1], prompt=["Hi"], response=["Yo"])
    assert chat["text"] == "### user: Hi</turn>\n### assistant: Yo</turn>\n"


def test_command_cleans_up_intermediate_tables_and_refuses_to_overwrite_output(
    spark, run
):
    scratch_dir = Path(urlparse(get_scratch_root(spark)).path)
    paths_before = set(scratch_dir.iterdir())
    run("exact-dedup")
    assert set(scratch_dir.iterdir()) <= paths_before
    with pytest.raises(SystemExit, match="2"):
        run("exact-dedup")
