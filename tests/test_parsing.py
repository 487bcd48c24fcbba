"""Tests for message publishing, parsing and validation. The malformed messages are synthetic."""

import json
from collections import Counter
from random import Random

import pytest

from lakewarden import schemas
from lakewarden.functions.times import utc
from lakewarden.operators import parsing
from lakewarden.operators.detections import sqli_in_messages
from lakewarden.operators.drift import detect_schema_drift
from lakewarden.queries.ingestion import publish_messages
from tests.comparison import run_sql
from tests.samples import START, event, make_df, message, make_payload, records

VALID_PAYLOAD = make_payload(event(event_id="id", http_path="/a--"))


def make_payload_json(**overrides) -> str:
    return json.dumps(VALID_PAYLOAD | overrides)


@pytest.fixture
def raw(spark):
    return lambda *payloads: make_df(spark, map(message, payloads), schemas.RAW_MESSAGE)


def test_published_messages_round_trip_to_source_records(spark, data_dir):
    published = records(publish_messages(spark, data_dir))
    payloads = [json.loads(row["msg_value"]) for row in published]
    expected = records(run_sql("FROM sensor_records", data_dir))

    assert Counter(tuple(payload.values()) for payload in payloads) == Counter(
        tuple(row.values()) for row in expected
    )
    for row, payload in zip(published, payloads):
        assert list(payload) == schemas.PAYLOAD.names
        assert row["msg_key"] == (payload["src_ip"] or "unknown")
        assert (row["topic"], row["event_id"], row["ts"]) == (
            "security-logs",
            payload["event_id"],
            payload["ts"],
        )


def test_payload_other_than_single_json_object_parses_to_nulls(raw):
    text = make_payload_json()
    truncated = [text[:length] for length in range(len(text))]
    invalid = [
        None,
        "null",
        "7",
        '"text"',
        "[]",
        f"[{text}]",
        f"{text} x",
        text * 2,
        text.replace('"', "'"),
    ]
    with_trailing_data = [
        f"{text},{text}",
        f"{text}]",
        f"{text},{{}}]",
        f"{text},{text}] and more",
    ]
    for row in records(
        parsing.parse_messages(raw(*truncated, *invalid, *with_trailing_data))
    ):
        assert row["rejection_reason"] == "missing_event_id", row["raw_json"]
        assert {row[name] for name in schemas.RECORD.names} == {None}


def test_rejection_reason_is_first_failed_validation_rule(raw):
    expected = {
        make_payload_json(
            event_id=None, ts="soon", src_ip=None, source="fax"
        ): "missing_event_id",
        make_payload_json(
            ts="soon", src_ip=None, source="fax"
        ): "unparseable_timestamp",
        make_payload_json(ts=1741608000): "unparseable_timestamp",
        make_payload_json(src_ip=None, source="fax"): "missing_src_ip",
        make_payload_json(source=None): "unknown_source",
        make_payload_json(source="AUTH"): "unknown_source",
        make_payload_json(event_id="", src_ip=""): None,
        f"\n {make_payload_json(unheard_of=[1])} \n": None,
    }
    parsed = records(parsing.parse_messages(raw(*expected)))
    assert {row["raw_json"]: row["rejection_reason"] for row in parsed} == expected


def test_numeric_type_mismatch_nulls_only_that_field(raw):
    ports = ["22", "", 22.0, 2**31, True, [22], {"bytes": 1}]
    for row in records(
        parsing.parse_messages(
            raw(*(make_payload_json(dst_port=port, bytes=5) for port in ports))
        )
    ):
        assert (row["dst_port"], row["bytes"], row["rejection_reason"]) == (
            None,
            5,
            None,
        ), row["raw_json"]


def test_non_string_values_in_string_fields_are_kept_as_json_text(raw):
    (row,) = records(
        parsing.parse_messages(
            raw(make_payload_json(event_id=7, user=True, host=["a"], outcome=1.5))
        )
    )
    assert (row["event_id"], row["user_name"], row["host"], row["outcome"]) == (
        "7",
        "true",
        '["a"]',
        "1.5",
    )


def test_numbers_in_string_fields_are_preserved_verbatim(raw):
    numbers = [
        "1.10",
        "1e3",
        "-0",
        "-0.0E+07",
        "12345678901234567890.5",
        "12345678901234567891.5",
        "9" * 30,
    ]
    other_fields = (
        r'"user": "a\", 1.50]", "bytes": -0, "dst_port": 2.0, "http_status": 200'
    )
    payloads = [
        f'{{"event_id" : {number} , "host": [{number},{{"a":{number}}}], {other_fields}}}'
        for number in numbers
    ]
    for number, row in zip(numbers, records(parsing.parse_messages(raw(*payloads)))):
        assert (row["event_id"], row["host"]) == (
            number,
            f'[{number},{{"a":{number}}}]',
        )
        assert (
            row["user_name"],
            row["bytes"],
            row["dst_port"],
            row["http_status"],
        ) == ('a", 1.50]', 0, None, 200)


def test_parser_internal_keys_are_treated_as_unknown_keys(raw):
    values = {
        "string": "1",
        "integer": 1,
        "decimal": 1.5,
        "boolean": True,
        "null": None,
        "object": {},
        "array": [1],
    }
    payloads = [
        make_payload_json(**{key: value}, extra={}) + "\n"
        for key in ("_seal", "_fault")
        for value in values.values()
    ]
    assert {
        row["rejection_reason"]
        for row in records(parsing.parse_messages(raw(*payloads)))
    } == {None}
    actual = {
        (row.json_key, row.json_type)
        for row in detect_schema_drift(raw(*payloads)).where("messages = 1").collect()
    }
    assert actual == {
        (key, json_type) for key in ("_seal", "_fault") for json_type in values
    }


def test_invalid_utf8_payload_is_quarantined(spark):
    messages = make_df(
        spark, [message(None) | {"msg_value": b"\xff\xfe\x00{"}], schemas.MESSAGE
    )
    parsed = parsing.parse_messages(parsing.decode_messages(messages, as_of=START))
    assert records(parsed.select("rejection_reason", "ingested_at")) == [
        {"rejection_reason": "missing_event_id", "ingested_at": START}
    ]


def test_unicode_escapes_do_not_bypass_sqli_detection(raw):
    escaped = "".join(f"\\u{ord(char):04x}" for char in "web")
    assert (
        sqli_in_messages(raw(make_payload_json().replace("web", escaped))).count() == 1
    )


def test_repair_fixes_only_known_source_and_timestamp_errors(raw):
    payloads = [
        make_payload_json(source=" WEB ", ts="1741608000"),
        make_payload_json(source="\tweb"),
        make_payload_json(ts="1741608000000"),
    ]
    repaired, tab_prefixed, epoch_millis = records(
        parsing.repair_messages(parsing.parse_messages(raw(*payloads)))
    )
    assert (repaired["source"], repaired["event_ts"], repaired["rejection_reason"]) == (
        "web",
        utc("2025-03-10 12:00"),
        None,
    )
    assert (tab_prefixed["rejection_reason"], epoch_millis["rejection_reason"]) == (
        "unknown_source",
        "unparseable_timestamp",
    )


def test_schema_drift_distinguishes_types_and_counts_duplicate_key_once(raw):
    text = r'{"bytes": 1, "bytes": "1", "host": "a\"b\\", "user": 1e3, "dst_port": 99999999999999999999, "": {"x": []}}'
    actual = {
        (row.json_key, row.json_type, row.status, row.messages)
        for row in detect_schema_drift(raw(text)).collect()
    }
    assert actual == {
        ("bytes", "string", "wrong_type", 1),
        ("host", "string", "expected", 1),
        ("user", "decimal", "wrong_type", 1),
        ("dst_port", "integer", "expected", 1),
        ("", "object", "unknown_key", 1),
    }


def generate_fuzzed_json() -> list[str]:
    """Generate small JSON objects with a few characters inserted, replaced or removed. Some remain valid JSON."""
    rng = Random(11)
    seed_payloads = [
        r'{"host": "a\":", "bytes": 120, "user": ":", "x": [":", "b"], "dst_port": -10}',
        r'{"bytes":10.5,"host":"hé\\","x":{"host":"c"},"user":null,"outcome":true}',
        r'{"host":"a","user":[1,{"b":2}],"dst_port":[3]}',
    ]

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'"\\,:{}[]0e-. \t'])
                + text[index + rng.randrange(2) :]
            )
        return text

    return sorted({mutate(rng.choice(seed_payloads)) for _ in range(12_000)})


def parse_strict_json_object(text: str) -> dict:
    try:
        value = json.loads(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def test_parsing_matches_strict_parser_on_fuzzed_json(raw):
    for row in records(parsing.parse_messages(raw(*generate_fuzzed_json()))):
        fields = parse_strict_json_object(row["raw_json"])
        host = fields.get("host")
        size = fields.get("bytes")
        assert (row["host"], row["bytes"]) == (
            host,
            size if type(size) is int else None,
        ), row["raw_json"]


def test_schema_drift_matches_strict_parser_on_fuzzed_json(raw):
    json_types = {
        str: "string",
        int: "integer",
        float: "decimal",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    payloads = generate_fuzzed_json()
    fields = (
        field
        for payload in payloads
        for field in parse_strict_json_object(payload).items()
    )
    expected = Counter(
        (key, json_types.get(type(value), "null")) for key, value in fields
    )
    assert {
        (row.json_key, row.json_type): row.messages
        for row in detect_schema_drift(raw(*payloads)).collect()
    } == expected
