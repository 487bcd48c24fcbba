"""Boundary tests for the hunting, triage, backtest and audit queries, with hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest

from lakewarden.functions.times import DAY, HOUR, utc
from lakewarden.queries import detection, health, hunting, investigation
from lakewarden.sources.extracts import EXTRACT_SCHEMAS
from tests.comparison import to_sorted_rows
from tests.samples import (
    ATTACKER,
    START,
    at,
    bruteforce_alert,
    event,
    failure,
    message,
    portscan_alert,
    probe,
    sqli_alert,
    success,
    write_extracts,
)

TICK = timedelta(microseconds=1)
TODAY = START.date()


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that queries the given events and tables and returns sorted rows. Omitted tables are empty."""

    def run_query(query, *events, **tables) -> list[tuple]:
        extracts = (
            dict.fromkeys(EXTRACT_SCHEMAS, []) | {"security_events": events} | tables
        )
        return to_sorted_rows(query(spark, write_extracts(tmp_path, **extracts)))

    return run_query


def test_bruteforce_success_falls_between_first_failure_and_ten_minutes_after_burst(
    result,
):
    burst = [failure(at(seconds=20), user_name=name) for name in "abcdeabcde"]
    times = {
        "a": at(seconds=20) - TICK,
        "c": at(seconds=20),
        "b": at(seconds=20),
        "d": at(11),
        "e": at(11) + TICK,
    }
    logins = [success(time, user_name=name) for name, time in times.items()] + [
        success(at(1), user_name="untried")
    ]
    below_threshold = [*[failure(src_ip="x")] * 9, success(at(1), src_ip="x")]
    assert result(
        hunting.bruteforce_then_success, *burst, *logins, *below_threshold
    ) == [(START, ATTACKER, 10, at(seconds=20), "b", 3)]


def test_sliding_window_excludes_start_and_can_cross_midnight(result):
    window_start = at(719, 30)
    window_end = at(720, 30)
    inside = [failure(window_start + TICK), failure(window_end)] * 5
    outside = [failure(window_start, src_ip="x"), failure(window_end, src_ip="x")] * 5
    assert result(hunting.sliding_bruteforce, *inside, *outside) == [
        (ATTACKER, TODAY + DAY, 10, window_end, 5, True)
    ]


def test_password_spray_requires_ten_non_null_accounts_in_one_clock_hour(result):
    failures = [failure(user_name=name) for name in ["", *"aabcdefghi"]]
    logins = [
        success(at(59), user_name="a"),
        success(at(60), user_name="b"),
        success(user_name="z"),
    ]
    below_threshold = [
        failure(user_name=name, src_ip="x") for name in [None, *"abcdefghi"]
    ] + [failure(at(60), src_ip="x")]
    assert result(hunting.password_spray, *failures, *logins, *below_threshold) == [
        (START, ATTACKER, 10, 11, 2, 1)
    ]


def test_distributed_bruteforce_requires_ten_failures_and_five_ips(result):
    ips_by_user = {
        "enough": "aaaBBBcdee",
        "few tries": "abcdeabcd",
        "few places": "abcdabcdab",
    }
    failures = [
        failure(user_name=name, src_ip=ip)
        for name, ips in ips_by_user.items()
        for ip in ips
    ]
    assert result(hunting.distributed_bruteforce, *failures) == [
        (START, "enough", 10, 5, "B", 3)
    ]


def test_new_login_source_baseline_uses_strictly_earlier_logins(result):
    cutoff = utc("2025-03-10")
    logins = [
        success(time, src_ip=ip)
        for time, ips in [(cutoff - TICK, "ba"), (cutoff, "acd")]
        for ip in ips
    ]
    assert result(
        hunting.new_login_sources, *logins, success(cutoff, user_name="newcomer")
    ) == [("ada", ip, cutoff, 2, cutoff - TICK, "a") for ip in "cd"]


def test_slow_portscan_requires_twenty_ports_in_a_day_but_not_in_any_minute(result):
    slow_scan = [
        *map(probe, range(19)),
        probe(19, at(1), dst_ip=None),
        probe(None, at(5)),
    ]
    fast_scan = [probe(port, src_ip="fast") for port in range(20)]
    two_day_scan = [
        probe(port, at(719 + port % 2), src_ip="split") for port in range(20)
    ]
    assert result(hunting.slow_portscan, *slow_scan, *fast_scan, *two_day_scan) == [
        (TODAY, ATTACKER, 20, 19, 2, 1, START, at(1))
    ]


def test_host_sweep_requires_twenty_targets_on_one_port(result):
    sweep_probes = [
        probe(port, dst_ip=f"h{host}")
        for port, host_count in [(22, 20), (23, 19)]
        for host in range(host_count)
    ]
    other_probes = [
        probe(22, dst_ip="h2", outcome="allow"),
        probe(22, dst_ip="h10", outcome="allow"),
        probe(23, dst_ip=None),
    ]
    assert result(hunting.host_sweep, *sweep_probes, *other_probes) == [
        (START, ATTACKER, 22, 20, 22, ["h10", "h2"])
    ]


def test_exposed_ports_include_only_ports_allowed_during_scan_minute(result):
    scan = [
        *map(probe, range(19)),
        probe(80, at(1) - TICK, outcome="allow"),
        probe(81, at(1), outcome="allow"),
    ]
    assert result(hunting.exposed_ports, *scan, *scan) == [
        ("10.0.0.1", 80, 1, 1, at(1) - TICK, at(1) - TICK)
    ]


def test_beacon_detection_allows_exactly_ten_percent_jitter(result):
    def make_connections(port: int, count: int, jitter: int) -> list[dict]:
        return [
            probe(port, at(seconds=100 * i + jitter * (i % 2))) for i in range(count)
        ]

    assert result(
        hunting.beacon_connections,
        *make_connections(1, 11, 10),
        *make_connections(2, 11, 11),
        *make_connections(3, 9, 0) * 2,
    ) == [
        (
            ATTACKER,
            "10.0.0.1",
            1,
            11,
            START,
            at(seconds=1000),
            pytest.approx(100),
            pytest.approx(10),
        )
    ]


def test_encoded_sqli_is_url_decoded_at_most_twice(result):
    paths = {
        "a": "/%zz%ffUNION+select",
        "b": "/%252d%252D",
        "c": "/%25252d%25252d",
        "d": "/--%2d",
        "e": None,
    }
    rows = result(
        hunting.encoded_sqli,
        *(event(event_id=event_id, http_path=path) for event_id, path in paths.items()),
    )
    assert [(row[0], *row[-2:]) for row in rows] == [
        ("a", 1, "medium"),
        ("b", 2, "medium"),
    ]


def test_incident_ends_only_when_alert_gap_exceeds_thirty_minutes(result):
    alerts = {
        "portscan_history": [portscan_alert(), portscan_alert(None)],
        "bruteforce_history": [bruteforce_alert(at(30))],
        "sqli_history": [sqli_alert(at(60) + TICK, severity="HIGH")],
    }
    assert result(investigation.alert_incidents, **alerts) == [
        (ATTACKER, START, at(30), 2, ["brute_force", "port_scan"], 4),
        (ATTACKER, at(60) + TICK, at(60) + TICK, 1, ["sql_injection"], 1),
    ]


def test_attack_chain_includes_alerts_strictly_after_scan_and_within_one_day(result):
    alerts = {
        "portscan_history": [portscan_alert()] * 2,
        "bruteforce_history": [bruteforce_alert()],
        "sqli_history": [
            sqli_alert(START + DAY),
            sqli_alert(START + DAY),
            sqli_alert(START + DAY + TICK),
        ],
    }
    assert result(investigation.attack_chains, **alerts) == [
        (ATTACKER, START, 0, 2, None, START + DAY)
    ]


def test_alert_context_spans_thirty_minutes_each_way_with_unbounded_login_lookback(
    result,
):
    boundary_events = [
        event(at(-30)),
        event(at(-30) - TICK),
        probe(1, at(30)),
        probe(1, at(30) + TICK),
    ]
    logins = [success(START - 9 * DAY), success(START + TICK)]
    alerts = [sqli_alert(), sqli_alert(), sqli_alert(src_ip="x")]
    assert result(
        investigation.alert_context, *boundary_events, *logins, sqli_history=alerts
    ) == [
        (ATTACKER, START, 2, 1, 1, 1, START - 9 * DAY),
        ("x", START, 1, 0, 0, 0, None),
    ]


def test_reputation_uses_longest_prefix_match_as_of_alert_time(result):
    columns = (
        "indicator_id",
        "revision",
        "received_at",
        "cidr",
        "confidence",
        "withdrawn",
    )
    revisions = [
        (1, 1, at(-9), "0.0.0.0/0", 99, False),
        (2, 1, at(-9), "203.0.113.200/24", None, False),
        (3, 1, START, "203.0.113.0/24", 10, False),
        (3, 2, START + TICK, "203.0.113.0/24", 10, True),
        (4, 2, at(-9), ATTACKER, 99, True),
        (4, 1, at(-1), ATTACKER, 99, False),
        (5, 1, at(-9), "203.0.113.09", 99, False),
    ]
    feed = [dict(zip(columns, revision)) for revision in revisions]
    assert result(
        investigation.alert_reputation, threat_feed=feed, sqli_history=[sqli_alert()]
    ) == [(ATTACKER, START, 3, 3, "203.0.113.0/24", None, 10)]


def test_subnet_rollup_assigns_only_valid_ips_to_networks(result):
    alerts = [
        sqli_alert(src_ip=ip) for ip in ("1.2.3.255", "1.2.3.256", "01.2.3.4", None)
    ]
    assert [
        row[:4] for row in result(investigation.subnet_rollup, sqli_history=alerts)
    ] == [
        *((network, 1, 1, 2) for network in ("1.0.0.0/8", "1.2.0.0/16", "1.2.3.0/24")),
        ("all", 4, 3, 8),
        ("other", 3, 2, 6),
    ]


def test_rolling_risk_looks_back_six_calendar_days(result):
    alerts = {
        "bruteforce_history": [bruteforce_alert()],
        "sqli_history": [sqli_alert(START + n * DAY) for n in (6, 7)],
    }
    assert result(investigation.rolling_risk, **alerts) == [
        (TODAY, ATTACKER, 1, 1, 4, 1, True),
        (date(2025, 3, 22), ATTACKER, 2, 2, 12, 1, False),
        (date(2025, 3, 23), ATTACKER, 2, 1, 4, 1, False),
    ]


def test_top_targets_deduplicates_per_alert_and_breaks_ties_by_name(result):
    alerts = [
        bruteforce_alert(targeted_users=names)
        for names in ([*"abcdefghijklmnopqrstz"], ["z", "z", None], [])
    ]
    rows = result(investigation.most_targeted, bruteforce_history=alerts)
    tied_targets = [
        (rank, name, 1) for rank, name in enumerate("abcdefghijklmnopqrs", start=2)
    ]
    assert [row[1:4] for row in rows] == [(1, "z", 2), *tied_targets]


def test_ip_profile_deduplicates_by_first_arrival_and_scopes_metrics_by_source(result):
    web_events = [
        event(http_status=400, user_agent="b", user_name="x", dst_port=9),
        event(http_status=399, user_agent="a"),
    ]
    other_events = [
        failure(event_id="twice"),
        probe(1, at(1), event_id="twice"),
        probe(None, at(720), bytes=7),
    ]
    assert result(investigation.ip_activity_profile, *web_events, *other_events) == [
        (ATTACKER, 4, START, at(720), 2, 1, 1, 1, 0, 1, 1, "a", 7)
    ]


def test_attribution_expires_after_eight_hours_and_is_ambiguous_when_accounts_overlap(
    result,
):
    logins = [
        success(user_name="b"),
        success(user_name="a"),
        success(at(60), user_name="a"),
    ]
    times = [START - TICK, START, at(480), at(480) + TICK, at(540), at(540) + TICK]
    requests = [event(time, event_id=str(i)) for i, time in enumerate(times)]
    assert [
        row[4:] for row in result(investigation.account_attribution, *logins, *requests)
    ] == [
        (None, None, False),
        ("a", START, True),
        ("a", at(60), True),
        *[("a", at(60), False)] * 2,
        (None, None, False),
    ]


def test_alert_and_escalation_thresholds_are_inclusive(result):
    rows = result(
        detection.threshold_sweep, *[failure()] * 15, *map(probe, [None, *range(19)])
    )
    expected_bruteforce = [
        ("brute_force", 5, 1, 1, 1),
        ("brute_force", 10, 1, 1, 0),
        ("brute_force", 15, 1, 1, 0),
    ]
    assert len(rows) == 12 and [row for row in rows if row[2]] == [
        *expected_bruteforce,
        ("port_scan", 10, 1, 1, 0),
    ]


def test_alert_is_inflated_only_if_deduplication_changes_severity(result):
    counts_by_ip = {"fired": (10, 9), "raised": (30, 29), "same": (29, 10)}
    events = [
        failure(src_ip=ip, event_id=str(n % distinct))
        for ip, (total, distinct) in counts_by_ip.items()
        for n in range(total)
    ]
    assert result(detection.redelivery_inflated_alerts, *events) == [
        (START, "fired", 10, 9, "high", "none"),
        (START, "raised", 30, 29, "critical", "high"),
    ]


def test_request_counts_once_per_sqli_signature(result):
    requests = [
        event(http_path="/--a--", http_status=200),
        event(http_path="'OR 1=1--"),
        failure(http_path="--"),
    ]
    assert result(detection.sqli_signature_hits, *requests) == [
        ("comment", 2, 1, 1, 1),
        ("drop_table", 0, 0, 0, 0),
        ("tautology", 1, 0, 0, 1),
        ("union_select", 0, 0, 0, 0),
    ]


def test_scorecard_counts_only_verdicts_for_ips_with_events(result):
    events = [event(src_ip=ip, http_path="--") for ip in "aabc"] + [event(src_ip="d")]
    verdicts = [{"src_ip": ip, "malicious": int(ip != "b")} for ip in "abde"]
    scorecard = {
        row[0]: row[1:]
        for row in result(detection.detection_scorecard, *events, ip_verdicts=verdicts)
    }
    assert (
        scorecard["any"] == scorecard["sql_injection"] == (4, 3, 1, 1, 1, 1, 0.5, 0.5)
    )
    assert (
        scorecard["brute_force"]
        == scorecard["port_scan"]
        == (0, 0, 0, 0, 0, 2, None, 0.0)
    )


def test_quarantine_rates_count_messages_by_first_error_and_arrival_hour(result):
    contents = [
        None,
        event(src_ip=None, source="fax"),
        event(source="fax"),
        event(at(-90), kafka_ts=at(60) - TICK),
    ]
    assert result(
        health.quarantine_rates, log_messages=map(message, [*contents, event(at(60))])
    ) == [
        (START, 4, 1, 1, 0, 1, 1, 0.75),
        (at(60), 1, 1, 0, 0, 0, 0, 0.0),
    ]


def test_offset_audit_merges_consecutive_missing_or_duplicate_offsets(result):
    messages = [
        message(None) | {"msg_offset": offset} for offset in (5, 6, 6, 7, 7, 7, 10, 10)
    ]
    assert [row[2:] for row in result(health.offset_audit, raw_archive=messages)] == [
        (6, 7, "repeated", 3),
        (8, 9, "missing", 2),
        (10, 10, "repeated", 1),
    ]


def test_lateness_is_measured_against_strictly_earlier_arrivals(result):
    tied_arrivals = [failure(at(10), kafka_ts=at(10)), event(at(-90), kafka_ts=at(10))]
    later_arrivals = [
        event(at(8), kafka_ts=at(11)),
        event(at(5) - TICK, kafka_ts=at(11)),
    ]
    web_rows = [
        row
        for row in result(health.late_event_audit, *tied_arrivals, *later_arrivals)
        if row[0] == "web"
    ]
    assert [(row[1], row[3]) for row in web_rows] == [
        (1, 2),
        (2, 1),
        (5, 1),
        (10, 0),
        (30, 0),
        (60, 0),
    ]
    assert {(row[2], row[5]) for row in web_rows} == {(3, 300_000_001)}


def test_duplicates_exceed_dedup_window_only_when_over_ten_minutes_apart(result):
    at_boundary = [event(event_id=""), event(event_id="", kafka_ts=at(10))]
    past_boundary = [
        event(event_id="b"),
        event(event_id="b", host="", kafka_ts=at(10) + TICK),
    ]
    assert result(health.duplicate_audit, *at_boundary, *past_boundary, event()) == [
        ("", 2, 1, START, at(10), False),
        ("b", 2, 2, START, at(10) + TICK, True),
    ]


def test_host_log_gaps_exceed_fifteen_minutes_and_ignore_future_events(result):
    times = [START, at(15), at(30, 0.9), at(721)]
    assert result(
        health.host_silences, *(event(time, host="h") for time in times), event()
    ) == [
        ("h", at(15), at(30, 0.9), 900, False),
        ("h", at(30, 0.9), at(720), 690 * 60 - 1, True),
    ]


def test_volume_spike_exceeds_three_stddevs_with_empty_hours_in_baseline(result):
    baseline = Counter({START - hours * HOUR: 2 for hours in range(2, 25, 2)})
    counts = {
        event: baseline + Counter({START: 4}),
        failure: baseline + Counter({START: 5}),
    }
    events = [
        make_event(time)
        for make_event, hourly_counts in counts.items()
        for time in hourly_counts.elements()
    ]
    assert result(health.volume_spikes, *events) == [
        ("auth", START, 5, 1, 1, True),
        ("web", START, 4, 1, 1, False),
    ]
