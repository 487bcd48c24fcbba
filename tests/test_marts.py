"""Tests for the marts, their data quality checks, the hourly refresh job and the dashboard."""

import hashlib

import pytest

from lakewarden import schemas
from lakewarden.operators.alerts import Alerts, alert_fact, threat_ranking
from lakewarden.operators.checks import Check, freshness, run_checks
from lakewarden.operators.reports import critical_report, volume_per_minute
from lakewarden.plans import dashboard
from lakewarden.plans.event_table import insert_new_events
from lakewarden.plans.marts import build_and_test
from lakewarden.plans.refresh import CHECK_RESULTS, CRITICAL_ALERTS, refresh
from lakewarden.sources import tables
from tests.samples import (
    ATTACKER,
    at,
    bruteforce_alert,
    data_files,
    write_parquet_file,
    event,
    failure,
    make_df,
    index_by_key,
    portscan_alert,
    records,
    sqli_alert,
    make_df_from_tuples,
)


def make_alerts(spark, bruteforce=(), portscan=(), sqli=()) -> Alerts:
    rows_per_table = (bruteforce, portscan, sqli)
    return Alerts(
        *(
            make_df(spark, rows, table.schema)
            for rows, table in zip(rows_per_table, tables.ALERT_TABLES)
        )
    )


@pytest.fixture
def filled_lake(spark, lake):
    """Return a lake seeded with two events and one valid alert of each type."""
    insert_new_events(lake, make_df(spark, [event(), failure(at(-1))]))
    for table, alert in zip(
        tables.ALERT_TABLES,
        (bruteforce_alert(), portscan_alert(at(-1)), sqli_alert(at(-2))),
    ):
        write_parquet_file(lake.path(table), [alert], table.schema)
    return lake


def add_sqli_alert(lake, alert: dict) -> None:
    write_parquet_file(lake.path(tables.SQLI_ALERTS), [alert], schemas.SQLI_ALERT)


def test_alert_id_is_hash_of_type_ip_timestamp_and_evidence(spark):
    fact = alert_fact(
        make_alerts(
            spark, sqli=[sqli_alert(at(seconds=0.25)), sqli_alert(http_status=None)]
        )
    )
    hash_input = f"sql_injection{ATTACKER}2025-03-16 12:00:00.25+00GET /a-- -> 403"
    assert [row.alert_id for row in fact.collect()] == [
        hashlib.md5(hash_input.encode()).hexdigest(),
        None,
    ]


def test_multiple_attack_types_outrank_higher_alert_volume(spark):
    port_scans = [portscan_alert(src_ip="10.0.0.1")] * 7
    ranking = threat_ranking(
        alert_fact(
            make_alerts(spark, [bruteforce_alert()], port_scans, [sqli_alert()] * 2)
        )
    )
    scores = {
        row.src_ip: (row.risk_position, row.risk_score) for row in ranking.collect()
    }
    assert scores == {ATTACKER: (1, (4 + 2 + 2) * 2), "10.0.0.1": (2, 7 * 2)}


def test_nulls_fail_only_the_not_null_check(spark):
    model = make_df_from_tuples(
        spark, zip([None, None, "a", "a", "a", "b", "c"]), "letter string"
    )
    checks = [
        Check("letters", "letter", name, ("a",))
        for name in ("not_null", "unique", "accepted_values")
    ]
    results = run_checks({"letters": model}, checks).collect()
    counts = {row.check_name: (row.failing_rows, row.bad_values) for row in results}
    assert counts == {"not_null": (2, 0), "unique": (3, 1), "accepted_values": (2, 2)}


def test_freshness_counts_minute_boundaries(spark):
    results = freshness(
        make_df(spark, [event(at(seconds=59))]), [at(-1), at(15, 59), at(16)]
    ).collect()
    assert [(row.lag_minutes, row.is_stale) for row in results] == [
        (-1, False),
        (15, False),
        (16, True),
    ]


def test_critical_report_has_one_hour_lookback_and_sorts_newest_first(spark):
    alerts = [
        bruteforce_alert(timestamp) for timestamp in (at(-60), at(5), at(-60, -1), None)
    ]
    report = critical_report(
        alert_fact(make_alerts(spark, alerts, sqli=[sqli_alert()])), as_of=at(0)
    )
    assert [row["detected_at"] for row in records(report)] == [at(5), at(-60)]


def test_volume_is_sorted_by_minute(spark):
    volume = volume_per_minute(
        make_df(spark, [event(at(minute)) for minute in (7, 0, 3, 0)])
    )
    counts = [(row["minute_start"], row["event_count"]) for row in records(volume)]
    assert counts == [(at(0), 2), (at(3), 1), (at(7), 1)]


def test_gated_build_skips_marts_downstream_of_failure(spark, filled_lake):
    assert {result.status for result in build_and_test(filled_lake, gated=True)} == {
        "passed"
    }
    assert (
        spark.sql("SELECT evidence FROM stg_alerts_portscan").first().evidence
        == "distinct ports probed: 20"
    )
    files_before = data_files(filled_lake.path(tables.THREAT_ACTORS))

    add_sqli_alert(filled_lake, sqli_alert(http_method=None))
    assert build_and_test(filled_lake, gated=True)[3:] == [
        ("fct_security_alerts", "failed", 4, 1),
        ("agg_alerts_daily", "skipped", None, None),
        ("dim_threat_actors", "skipped", None, None),
    ]
    assert data_files(filled_lake.path(tables.THREAT_ACTORS)) == files_before


def test_refresh_is_idempotent_and_writes_nothing_when_data_is_stale(filled_lake):
    expected = [
        ("freshness", "passed", 15),
        ("build", "passed", 3),
        ("checks", "passed", 0),
        ("report", "passed", 1),
    ]
    assert refresh(filled_lake, at(15)) == refresh(filled_lake, at(15)) == expected

    files_before = data_files(filled_lake.root)
    stale_run = refresh(filled_lake, at(3000))
    assert [(step.status, step.measure) for step in stale_run] == [("failed", 3000)] + [
        ("skipped", None)
    ] * 3
    assert data_files(filled_lake.root) == files_before


def test_failed_check_skips_report_but_keeps_built_marts(filled_lake):
    add_sqli_alert(filled_lake, sqli_alert(severity="notice"))
    assert [step.status for step in refresh(filled_lake, at(1))] == [
        "passed",
        "passed",
        "failed",
        "skipped",
    ]
    assert filled_lake.read(tables.ALERT_FACT).count() == 4
    assert (
        filled_lake.read(CHECK_RESULTS).where("NOT passed").first().model
        == "stg_alerts_sqli"
    )
    assert not filled_lake.exists(CRITICAL_ALERTS)


def test_empty_lake_fails_freshness_check(lake):
    assert refresh(lake)[0] == ("freshness", "failed", None)


def test_dashboard_publishes_totals_latest_alerts_and_volume(filled_lake):
    panels = dashboard.publish_dashboard(
        filled_lake, *dashboard.read_dashboard_inputs(filled_lake)
    )
    counters = {
        row.label: row.total
        for row in panels["totals"].where("panel = 'counter'").collect()
    }
    assert counters == {"events": 2, "source_ips": 1, "alerts": 3, "quarantined": 0}
    latest_alerts = {
        row.row_no: row.alert_type for row in panels["latest_alerts"].collect()
    }
    assert latest_alerts == {1: "brute_force", 2: "port_scan", 3: "sql_injection"}
    assert index_by_key(panels["volume"], "minute_start")[at(0)] == dict(
        minute_start=at(0), auth=None, firewall=None, web=1
    )
