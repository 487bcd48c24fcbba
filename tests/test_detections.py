"""Tests for brute-force, port scan and SQL injection detection at threshold boundaries and with custom rules."""

import math

from lakewarden import Rules
from lakewarden.operators.detections import (
    detect_all,
    detect_bruteforce,
    detect_portscan,
    detect_sqli,
)
from lakewarden.queries.detection import (
    approx_bruteforce_alerts,
    approx_portscan_alerts,
)
from lakewarden.queries.sql import statement
from tests.comparison import run_sql
from tests.samples import (
    at,
    event,
    failure,
    make_df,
    index_by_key,
    probe,
    records,
    success,
)

WINDOW_KEY = ("window_start", "src_ip")


def get_severity_by_ip(alerts_df) -> dict[str, str]:
    return {row.src_ip: row.severity for row in alerts_df.collect()}


def test_bruteforce_alerts_at_ten_failures_and_escalates_at_thirty(spark):
    events_df = make_df(
        spark,
        [failure(src_ip=str(count)) for count in (9, 10, 29, 30) for _ in range(count)],
    )
    assert get_severity_by_ip(detect_bruteforce(events_df)) == {
        "10": "high",
        "29": "high",
        "30": "critical",
    }


def test_bruteforce_counts_failures_per_tumbling_window(spark):
    events_df = make_df(spark, [failure(at(seconds=59.999999)), failure(at(1))] * 9)
    assert detect_bruteforce(events_df).isEmpty()


def test_bruteforce_counts_duplicate_and_null_user_failures_and_ignores_successes(
    spark,
):
    (alert,) = records(
        detect_bruteforce(make_df(spark, [failure(user_name=None)] * 10 + [success()]))
    )
    assert (alert["window_start"], alert["window_end"]) == (at(0), at(1))
    assert (
        alert["failed_attempts"],
        alert["distinct_users"],
        alert["targeted_users"],
    ) == (10, 0, [])


def test_portscan_alerts_at_twenty_distinct_ports_and_escalates_at_forty(spark):
    probes = [
        probe(port, src_ip=str(count))
        for count in (19, 20, 39, 40)
        for port in [None, *range(count)]
    ]
    events_df = make_df(spark, probes + [probe(22) for _ in range(100)])
    assert get_severity_by_ip(detect_portscan(events_df)) == {
        "20": "medium",
        "39": "medium",
        "40": "high",
    }


def test_sqli_alerts_only_on_web_requests(spark):
    events_df = make_df(
        spark,
        [
            event(http_path="/a--b", source=source, src_ip=source)
            for source in ("web", "auth")
        ],
    )
    assert get_severity_by_ip(detect_sqli(events_df)) == {"web": "medium"}


def test_thresholds_and_signatures_are_configurable(spark):
    rules = Rules(
        brute_force_threshold=1, port_scan_threshold=2, signatures={"delay": r"sleep\("}
    )
    requests = [
        event(http_path="/?q=SLEEP(5)", http_status=200),
        event(http_path="/a--b"),
    ]
    alert_dfs = detect_all(
        make_df(spark, [*[failure()] * 3, probe(1), probe(2), *requests]), rules
    )
    assert [[row.severity for row in df.collect()] for df in alert_dfs] == [
        ["critical"],
        ["medium"],
        ["high"],
    ]


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.15 * exact, 3)


def test_approx_port_counts_are_within_tolerance(spark, data_dir):
    windows = index_by_key(
        run_sql(statement("port_probe_windows"), data_dir), *WINDOW_KEY
    )
    alerts = index_by_key(approx_portscan_alerts(spark, data_dir), *WINDOW_KEY)

    assert {
        key for key, window in windows.items() if window["distinct_ports"] >= 30
    } <= set(alerts)
    outliers = [
        key
        for key in alerts
        if not is_close(alerts[key]["distinct_ports"], windows[key]["distinct_ports"])
    ]
    assert len(outliers) <= math.ceil(len(alerts) / 100)
    for key, alert in alerts.items():
        assert windows[key]["distinct_ports"] > 13 and alert["distinct_ports"] >= 20
        assert alert["severity"] == (
            "high" if alert["distinct_ports"] >= 40 else "medium"
        )
        assert all(
            alert[column] == windows[key][column]
            for column in ("connection_attempts", "target_hosts")
        )


def test_approx_user_counts_do_not_affect_other_alert_columns(spark, data_dir):
    exact = index_by_key(run_sql(statement("detect_bruteforce"), data_dir), *WINDOW_KEY)
    estimated = index_by_key(approx_bruteforce_alerts(spark, data_dir), *WINDOW_KEY)
    assert all(
        is_close(estimated[key].pop("distinct_users"), exact[key].pop("distinct_users"))
        for key in exact
    )
    assert estimated == exact
