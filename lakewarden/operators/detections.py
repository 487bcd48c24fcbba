"""Batch and streaming brute-force, port-scan and SQL injection detections, run on valid events before deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, lit, window

from lakewarden import schemas
from lakewarden.functions import grading, kinds
from lakewarden.functions.http import matches_signature
from lakewarden.functions.rows import exact_count_distinct, collect_sorted_set
from lakewarden.functions.times import to_interval_string, is_future_dated
from lakewarden.operators.alerts import Alerts
from lakewarden.operators.parsing import accepted, prefilter_by_keyword, parse_messages
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.scratch import stored


def aggregate_by_ip_window(
    events: DataFrame, rules: Rules, **measures: Column
) -> DataFrame:
    """Aggregate by source IP and tumbling event-time window.

    In streaming, a window closes once the watermark (the maximum time of these events minus the detection
    delay) passes its end. Events beyond the allowed clock lead are dropped so they cannot advance it.
    Partial aggregation runs before the shuffle, so a hot IP produces one row per task and window.
    """
    if events.isStreaming:
        events = events.where(~is_future_dated(rules.max_clock_lead))
        events = events.withWatermark(
            "event_ts", to_interval_string(rules.detection_delay)
        )
    windows = events.groupBy(
        window("event_ts", to_interval_string(rules.window)), "src_ip"
    )
    return windows.agg(
        *(measure.alias(name) for name, measure in measures.items())
    ).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "src_ip",
        *measures
    )


def failed_login_windows(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate failed logins and targeted accounts by source IP and window."""
    return aggregate_by_ip_window(
        events.where(kinds.is_failed_login()),
        rules,
        failed_attempts=count("*"),
        distinct_users=_distinct_count("user_name", rules),
        targeted_users=collect_sorted_set("user_name"),
    )


def port_probe_windows(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate firewall connections (allowed or not), ports and target hosts by source IP and window."""
    return aggregate_by_ip_window(
        events.where(kinds.is_connection()),
        rules,
        distinct_ports=_distinct_count("dst_port", rules),
        connection_attempts=count("*"),
        target_hosts=collect_sorted_set("dst_ip"),
    )


def detect_bruteforce(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one alert per source IP and window whose failed logins reach the brute-force threshold."""
    attempts = col("failed_attempts")
    bursts = failed_login_windows(events, rules).where(
        attempts >= rules.brute_force_threshold
    )
    return _with_type_and_severity(
        bursts, grading.BRUTE_FORCE, grading.bruteforce_severity(attempts, rules)
    )


def detect_portscan(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one alert per source IP and window whose distinct ports, across all targets, reach the scan threshold."""
    port_count = col("distinct_ports")
    scans = port_probe_windows(events, rules).where(
        port_count >= rules.port_scan_threshold
    )
    return _with_type_and_severity(
        scans, grading.PORT_SCAN, grading.portscan_severity(port_count, rules)
    )


def detect_sqli(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one alert per web request whose undecoded path matches a SQL injection signature."""
    sqli_requests = events.where(_is_sqli_request(rules))
    alerts = _with_type_and_severity(
        sqli_requests, grading.SQL_INJECTION, grading.sqli_severity(col("http_status"))
    )
    return alerts.select(*schemas.SQLI_ALERT.names)


def detect_all(events: DataFrame, rules: Rules = DEFAULT_RULES) -> Alerts:
    """Run all detections on valid events."""
    return Alerts(
        detect_bruteforce(events, rules),
        detect_portscan(events, rules),
        detect_sqli(events, rules),
    )


def bruteforce_in_messages(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run `detect_bruteforce` on raw messages, parsing only those that could be failed logins."""
    return detect_bruteforce(_parse_events_with_keyword(raw, "failure"), rules)


def portscan_in_messages(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run `detect_portscan` on raw messages, parsing only those that could be from the firewall."""
    return detect_portscan(_parse_events_with_keyword(raw, "firewall"), rules)


def sqli_in_messages(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run `detect_sqli` on raw messages, parsing only those that could be web requests."""
    return detect_sqli(_parse_events_with_keyword(raw, "web"), rules)


def detect_in_messages(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> Alerts:
    """Run all detections on a batch of raw messages, reading and parsing it once.

    Only events relevant to a detection are materialised, which is a small fraction of the raw data.
    """
    relevant_events = accepted(parse_messages(raw)).where(
        kinds.is_failed_login() | kinds.is_connection() | _is_sqli_request(rules)
    )
    return detect_all(
        stored(
            relevant_events.select("event_ts", *schemas.DETAIL_COLUMNS),
            "watched-events",
        ),
        rules,
    )


def _is_sqli_request(rules: Rules) -> Column:
    return kinds.is_web_request() & matches_signature(
        col("http_path"), rules.signatures.values()
    )


def _parse_events_with_keyword(raw: DataFrame, keyword: str) -> DataFrame:
    return accepted(parse_messages(prefilter_by_keyword(raw, keyword)))


def _distinct_count(column: str, rules: Rules) -> Column:
    return (
        approx_count_distinct(column, rsd=0.05)
        if rules.estimate_distinct
        else exact_count_distinct(column)
    )


def _with_type_and_severity(
    df: DataFrame, alert_type: str, severity: Column
) -> DataFrame:
    return df.withColumns({"alert_type": lit(alert_type), "severity": severity})
