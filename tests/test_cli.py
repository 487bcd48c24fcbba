"""Tests for the CLI commands and settings, from publishing records to querying the marts."""

from dataclasses import replace

import pytest

from lakewarden import Rules, Settings, cli, schemas
from lakewarden.functions.times import MINUTE
from lakewarden.operators.parsing import with_event_date
from lakewarden.sources import tables
from lakewarden.streaming.clean_events import SKIPPED_EVENTS
from lakewarden.streaming.ingest import run_ingest
from lakewarden.streaming.live_tables import (
    FAILED_LOGINS,
    LIVE_THREAT_ACTORS,
    LIVE_VOLUME,
    SESSIONS,
)
from lakewarden.streaming.monitors import MONITORS
from lakewarden.streaming.sequence_rules import FailureStreaks, Paging, ProbeThenLogin
from tests.samples import (
    ATTACKER,
    START,
    at,
    bruteforce_alert,
    write_parquet_file,
    event,
    failure,
    make_df,
    message,
    probe,
    success,
)

PATHS = {"LAKE_PATH": "lake", "CHECKPOINT_PATH": "state"}


@pytest.fixture
def run(spark, lake, tmp_path, monkeypatch, capsys):
    """Run a CLI command in the test Spark session, assert its exit status and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda _name, **_options: spark)
    monkeypatch.setenv("LAKE_PATH", lake.root)
    monkeypatch.setenv("CHECKPOINT_PATH", f"{tmp_path}/state")
    monkeypatch.setenv("MESSAGE_PATH", f"{tmp_path}/topic")

    def run_command(*args: str, status: int = 0) -> str:
        assert cli.main(args) == status
        return capsys.readouterr().out

    return run_command


def test_pipeline_detects_and_reports_attack_end_to_end(run, lake, tmp_path):
    sqli_event = event(http_method="GET", http_path="/a--", http_status=403)
    attack_events = [
        *map(probe, range(20)),
        *(failure() for _ in range(30)),
        success(at(1)),
        sqli_event,
    ]
    later_events = [
        failure(at(25), src_ip="10.0.0.2"),
        probe(22, at(25), src_ip="10.0.0.2"),
    ]
    rows = [
        row | {"ts": row["event_ts"].isoformat()}
        for row in [*attack_events, *later_events, event(source="WEB")]
    ]

    run("publish", write_parquet_file(tmp_path / "records", rows, schemas.RECORD))
    assert "unknown_source" in run("ingest", "--once")
    assert "failed logins: 30, users targeted: 1" in run(
        "refresh", "--as-of", at(30).isoformat()
    )
    assert "sql_injection" in run("dashboard")
    assert f"{ATTACKER} 24" in run(
        "sql", "SELECT src_ip || ' ' || risk_score FROM dim_threat_actors"
    )

    run("monitor", *MONITORS, "--once")
    rule_tables = [rule.table for rule in (FailureStreaks, ProbeThenLogin, Paging)]
    for table in (FAILED_LOGINS, SESSIONS, LIVE_THREAT_ACTORS, *rule_tables):
        assert [row.src_ip for row in lake.read(table).collect()] == [
            ATTACKER
        ], table.name
    assert (
        lake.read(LIVE_VOLUME).groupBy().sum("event_count").first()[0] == len(rows) - 1
    )


def test_reconcile_detects_missing_events_and_backfill_restores_them(
    run, lake, tmp_path
):
    write_parquet_file(
        lake.path(tables.RAW_EVENTS), [message(event())], schemas.RAW_MESSAGE
    )
    write_parquet_file(
        lake.path(tables.QUARANTINE),
        [message(event(source="WEB"))],
        schemas.QUARANTINED,
    )

    assert str(START.date()) in run("reconcile", status=1)
    run("backfill", str(START.date()))
    run("reconcile")
    run("recover")
    assert "slices compacted: 1" in run("compact")
    assert lake.read(tables.EVENTS).count() == 2
    assert "events" in run("replay", f"{tmp_path}/rebuilt")


def test_skipped_late_events_can_be_merged_directly(spark, run, lake, tmp_path):
    for event_ts in (at(60), START):
        write_parquet_file(
            tmp_path / "topic", [message(event(event_ts))], schemas.MESSAGE
        )
        run_ingest(
            spark, replace(Settings.from_env(), trigger_interval=None), [tables.EVENTS]
        )
    assert "late 1" in run(
        "sql", "SELECT skipped_as || ' ' || copies FROM skipped_events"
    )
    assert "inserted=1 skipped=0 dates_touched=1 table_rows=2" in run(
        "merge", lake.path(SKIPPED_EVENTS)
    )


def test_merge_and_feed_apply_events_and_reputation_changes(run, tmp_path):
    assert "inserted=1 skipped=1" in run(
        "merge", write_parquet_file(tmp_path / "events", [event()] * 2, schemas.EVENT)
    )
    change = {
        "indicator_id": 1,
        "revision": 1,
        "received_at": START,
        "withdrawn": False,
    }
    assert "listed: 1" in run(
        "feed", write_parquet_file(tmp_path / "changes", [change], schemas.FEED_CHANGE)
    )


def test_failed_check_returns_nonzero_exit_status(run, lake):
    assert "step=freshness status=failed" in run("refresh", status=1)
    write_parquet_file(
        lake.path(tables.SQLI_ALERTS),
        [{"alert_type": "sql_injection"}],
        schemas.SQLI_ALERT,
    )
    assert "model=fct_security_alerts status=skipped" in run(
        "transform", "--gated", status=1
    )


def test_report_lists_all_critical_alerts(run, lake):
    lake.append(tables.EVENTS, with_event_date(make_df(lake.spark, [event()])))
    alerts = [bruteforce_alert(src_ip=f"10.0.0.{i}") for i in range(120)]
    write_parquet_file(
        lake.path(tables.BRUTEFORCE_ALERTS), alerts, schemas.BRUTEFORCE_ALERT
    )
    assert (
        run("refresh", "--as-of", at(1).isoformat()).count("failed logins: 30") == 120
    )
    assert "events expired: 1" in run(
        "expire", "--days", "1", "--as-of", at(3 * 24 * 60).isoformat()
    )


def test_lists_and_runs_query_and_saves_result(run, spark, tiny_dir, tmp_path):
    assert "latest_alerts" in run("queries")
    run("query", "latest_alerts", tiny_dir, "--output", f"{tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 50
    with pytest.raises(SystemExit, match="2"):
        run("query", "no_such_query", tiny_dir)


def test_settings_load_from_environment():
    overrides = {
        "BRUTE_FORCE_THRESHOLD": "5",
        "ESTIMATE_DISTINCT": "true",
        "TRIGGER_INTERVAL": "1 minute",
    }
    rules = Rules(brute_force_threshold=5, estimate_distinct=True)
    lateness_rules = Settings.from_env(
        PATHS | {"LATENESS": "unlimited", "MAX_CLOCK_LEAD": "2 minutes"}
    ).rules
    assert lateness_rules == Rules(lateness=None, max_clock_lead=2 * MINUTE)
    assert Settings.from_env(PATHS) == Settings("lake", "state")
    assert Settings.from_env(PATHS | overrides) == Settings(
        "lake", "state", trigger_interval="1 minute", rules=rules
    )


@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        ({"LAKE_PATH": ""}, "LAKE_PATH"),
        ({"PORT_SCAN_THRESHOLD": "many"}, "PORT_SCAN_THRESHOLD"),
        ({"PORT_SCAN_THRESHOLD": "0"}, "at least 1"),
        ({"LATENESS": "soon"}, "a span such as"),
        ({"ESTIMATE_DISTINCT": "maybe"}, "true or false"),
    ],
)
def test_invalid_setting_raises_descriptive_error(faulty, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_env(PATHS | faulty)
