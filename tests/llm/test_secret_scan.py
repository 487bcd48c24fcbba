"""Tests for secret scanning. All keys, tokens and passwords in this module are synthetic."""

import hashlib
import re
import string
import uuid
from random import Random

import pytest

from lakewarden.llm.queries import secret_spans
from lakewarden.llm.secret_scan import scan_secrets
from lakewarden.llm.tasks import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, stored_table
from tests.samples import index_by_key

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *m.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def scan(spark):
    def run_scan(texts, **options) -> list:
        result_df = scan_secrets(
            make_documents_df(spark, texts),
            resolve_vocabulary_path("byte_bpe_50k.tiktoken"),
            **options,
        )
        return result_df.orderBy("doc_id").collect()

    return run_scan


def test_stored_document_spans_match_reference_rules(spark, small_dir):
    results_by_id = index_by_key(secret_spans(spark, small_dir), "doc_id")
    for document in stored_table(small_dir, "documents").to_pylist():
        spans, row = find_reference_spans(document["text"]), results_by_id.pop(
            document["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind, *_ in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
    assert not results_by_id


def test_rules_handle_boundary_cases_and_use_code_point_offsets(scan):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 PassWord' : 'abcdefgh' token=abcdefg",
        "token=abc secret=token=abcdefgh ſecret=abcdefgh toKen=abcdefgh apikey\t=abcdefgh",
        f"AKIA{'A' * 11} AKIA{'A' * 12} AKIAKIA{'7' * 20}",
        f"{'a' * 31} {'b' * 32} api_key={'c' * 40} {'A' * 32}",
        "word " * 400_000 + "passwd=hunter2hunter2",
    ]
    assert [list(map(tuple, row.spans)) for row in scan(texts)] == [
        find_reference_spans(text or "") for text in texts
    ]


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    # Synthetic test credentials.
    texts = [
        "😀 Password: 'hunter22' token=short",
        f'token = "{"a" * 32}"',
        f"api_key=AKIA{'A' * 12}.",
        None,
    ]
    expected = ["assign:2:21", "assign:0:41,hex:9:41", "assign:0:25,access:8:24", ""]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == expected
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]


def test_masks_assignment_name_only_when_part_of_another_secret(scan):
    # Synthetic test key and password.
    (row,) = scan(["q7Zk1Xw9Lp3Rt5Vb8Nc2_token: hunter22 passwd=hunter22"], mask="***")
    assert row.redacted == "***: *** passwd=***"


def test_detects_random_strings(scan):
    rng = Random(2)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "_-")
    ]
    alphabets.append(string.ascii_uppercase + string.digits)
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 64)))
        for _ in range(500)
    ]
    detected = [
        ("random", 4, 4 + len(key)) in row.spans
        for key, row in zip(keys, scan(f"use {key}." for key in keys))
    ]
    assert sum(detected) >= 490


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
def test_detects_single_case_alphabetic_keys_with_or_without_prefix(scan, alphabet):
    # Synthetic test keys.
    rng = Random(3)
    keys = [
        prefix + "".join(rng.choices(alphabet, k=32))
        for prefix in ("", "prefix-123456-")
        for _ in range(500)
    ]
    detected = [
        ("random", 4, 4 + len(key)) in row.spans
        for key, row in zip(keys, scan(f"use {key}." for key in keys))
    ]
    assert sum(detected[:500]) >= 475 and sum(detected[500:]) >= 475


def test_digests_and_identifiers_are_not_flagged_as_random(scan):
    benign_texts = [
        hashlib.sha1(b"a").hexdigest().upper(),
        f"commit/{hashlib.sha256(b'a').hexdigest()}",
        f"request-{uuid.uuid5(uuid.NAMESPACE_DNS, 'example')}",
        "sha512-q7Zk1Xw9Lp3Rt5Vb8Nc2Md4Hf6Jg0Ks==",
        "getHTTPResponseCodeFromUrl utf8ToBase64StringEncoderV2 MAX_RETRY_COUNT_PER_HOST_2",
        "usr/lib/x86_64-linux-gnu/libssl3 backup_2025-03-16_120000 12345678901234567890123",
        "Donaudampfschifffahrtsgesellschaft",
        "antidisestablishmentarianism docs/internationalization/index ENABLE_INTERNATIONALIZATION",
    ]
    assert [
        text
        for text, row in zip(benign_texts, scan(benign_texts))
        if any(s.kind == "random" for s in row.spans)
    ] == []


def test_overlapping_secrets_share_one_mask_in_each_duplicate_row(scan):
    rows = scan([*[(None, f"a token = '{'0f' * 20}' b")] * 2, (1, None)], mask="***")
    assert [row.redacted for row in rows] == [
        "a token = '***' b",
        "a token = '***' b",
        "",
    ]


def test_empty_input_returns_no_rows(scan):
    assert scan([]) == []
