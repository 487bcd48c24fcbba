"""Tests for column expressions against known values and Python's standard library. Attack paths are synthetic."""

import ipaddress
from itertools import product
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import col, lit

from lakewarden.functions import grading, http, network, times
from lakewarden.functions.times import MINUTE, utc
from lakewarden.settings import INJECTION_SIGNATURES
from tests.samples import records, make_df_from_tuples


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of `expected` to its value."""

    def assert_results(expression, expected: dict, input_type: str = "string") -> None:
        input_df = make_df_from_tuples(spark, zip(expected), f"given {input_type}")
        results = records(
            input_df.select("given", expression(col("given")).alias("result"))
        )
        assert {row["given"]: row["result"] for row in results} == expected

    return assert_results


def test_parse_iso_time_returns_utc_timestamp_or_null(check):
    valid_cases = {
        "2025-03-01T08:00:05.123456+02:00": utc("2025-03-01 06:00:05.123456"),
        "2025-03-01T08:00:05.123456789Z": utc("2025-03-01 08:00:05.123456"),
        "2025-03-01T08:00:05-0330": utc("2025-03-01 11:30:05"),
        "2025-03-09 02:30:00": utc("2025-03-09 02:30"),
        "2025-03-01T08:00+01": utc("2025-03-01 07:00"),
        "2025-03-01": utc("2025-03-01 00:00"),
    }
    invalid = [
        None,
        "",
        "now",
        "2025",
        "12:30:00",
        "1741608000",
        "01/03/2025",
        "2025-02-30",
        "2025-03-01T25:00:00Z",
    ]
    check(times.parse_iso_time, valid_cases | dict.fromkeys(invalid))


def test_parse_epoch_seconds_requires_exactly_ten_ascii_digits(check):
    invalid = [None, "174160800", "17416080000", "1741608000\n", "-741608000", "١" * 10]
    check(
        times.parse_epoch_seconds,
        {"1741608000": utc("2025-03-10 12:00")} | dict.fromkeys(invalid),
    )


def test_timestamps_are_formatted_in_utc_without_trailing_zeros(check):
    expected_strings = [
        "2025-03-09 02:30:00+00",
        "2025-03-01 08:00:05.25+00",
        "1969-12-31 23:59:59.000001+00",
    ]
    check(times.utc_text, {utc(text): text for text in expected_strings}, "timestamp")


def test_period_start_rounds_down_before_and_after_epoch(check):
    cases = {
        "2025-03-01 08:00:59.999999": "2025-03-01 08:00",
        "1969-12-31 23:59:59": "1969-12-31 23:59",
    }
    expected = {utc(ts): utc(minute) for ts, minute in cases.items()}
    check(lambda ts: times.period_start(ts, MINUTE), expected, "timestamp")


def test_ipv4_number_matches_standard_library(check):
    valid = ["0.0.0.0", "10.1.2.3", "199.249.250.255", "255.255.255.255"]
    invalid = [
        None,
        "",
        "1.2.3",
        "1.2.3.4.5",
        "256.1.1.1",
        "01.2.3.4",
        " 1.2.3.4",
        "1.2.3.4\n",
        "::1",
    ]
    check(
        network.ipv4_number,
        {ip: int(ipaddress.ip_address(ip)) for ip in valid} | dict.fromkeys(invalid),
    )


def test_cidr_block_id_matches_addresses_in_block(check):
    address = "198.51.100.77"

    def contains_address(cidr):
        address_block_id = network.block_id(
            network.ipv4_number(lit(address)), network.cidr_prefix_length(cidr)
        )
        return network.cidr_block_id(cidr) == address_block_id

    blocks = [
        address,
        "198.51.100.76",
        *(f"198.51.100.64/{prefix_length}" for prefix_length in range(33)),
    ]
    expected = {
        cidr: ipaddress.ip_address(address) in ipaddress.ip_network(cidr, strict=False)
        for cidr in blocks
    }
    check(
        contains_address,
        expected
        | dict.fromkeys(
            [None, "", "::/0", "198.51.100.0/33", "198.51.100.0/", "host/8"]
        ),
    )


def test_signatures_match_only_sql_injection_paths(check):
    attacks = [
        "/?u=' OR '1'='1",
        "/?u='or 1=1",
        "/?u=x'--",
        "/?i=1 UnIoN\n SELECT 2",
        "/" * 9000 + "; DROP TABLE t",
    ]
    benign = [
        "",
        "/shop?item=42",
        "/find?q=union+square",
        "/find?q=union%20select",
        "/a-b",
        "/q=union ſelect",
    ]
    expected = (
        dict.fromkeys(attacks, True) | dict.fromkeys(benign, False) | {None: None}
    )
    check(
        lambda path: http.matches_signature(path, INJECTION_SIGNATURES.values()),
        expected,
    )


def test_url_decode_matches_standard_library(check):
    tokens = [
        "",
        "%",
        "%2",
        "%27",
        "%2d",
        "%25",
        "%zz",
        "%-1",
        "+",
        "7",
        "é",
        "%C3%A9",
        "%ff",
    ]
    check(
        http.url_decode,
        {text: unquote_plus(text) for text in map("".join, product(tokens, repeat=3))},
    )


def test_severity_escalates_at_thresholds(check):
    check(grading.bruteforce_severity, {10: "high", 29: "high", 30: "critical"}, "long")
    check(grading.portscan_severity, {20: "medium", 39: "medium", 40: "high"}, "long")
    check(
        grading.sqli_severity,
        {200: "high", 201: "medium", 403: "medium", None: "medium"},
        "int",
    )


def test_unknown_severity_has_lowest_rank(check):
    check(
        grading.severity_rank,
        {"critical": 4, "high": 3, "medium": 2, "low": 1, "HIGH": 1, None: 1},
    )
