"""Tests for the streaming ingest job: late data, open windows, restarts and failures."""

import json
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lakewarden import Lake, Rules, Settings, schemas
from lakewarden.functions.times import DAY, MINUTE
from lakewarden.operators.drift import detect_schema_drift
from lakewarden.operators.parsing import with_event_date
from lakewarden.queries import ingestion
from lakewarden.queries.sql import statement
from lakewarden.sources.messages import open_topic
from lakewarden.sources.tables import (
    BRUTEFORCE_ALERTS,
    EVENTS,
    QUARANTINE,
    RAW_EVENTS,
    SQLI_ALERTS,
)
from lakewarden.streaming.clean_events import SKIPPED_EVENTS, EventTableWriter
from lakewarden.streaming.ingest import run_ingest, run_publisher
from lakewarden.streaming.recent import RecentRowStore
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    at,
    crash,
    data_files,
    write_parquet_file,
    event,
    failure,
    make_df,
    message,
    make_payload,
    records,
    write_extracts,
)


@pytest.fixture
def ingest(spark, tmp_path: Path):
    """Publish events, ingest the backlog into `table` and any `extra_tables`, and return the rows of `table`."""

    def publish_and_ingest(table, *events, extra_tables=(), **options) -> list[dict]:
        topic = write_parquet_file(
            tmp_path / "topic", map(message, events), schemas.MESSAGE
        )
        settings = Settings(
            f"{tmp_path}/lake",
            f"{tmp_path}/state",
            topic,
            **{"trigger_interval": None, **options},
        )
        run_ingest(spark, settings, [table, *extra_tables])
        return records(Lake.of(spark, settings).read(table))

    return publish_and_ingest


def ids(rows: list[dict]) -> str:
    return "".join(sorted(row["event_id"] for row in rows))


@pytest.mark.parametrize(
    ("query", "stated_by"),
    [
        (ingestion.stream_raw_landing, "landed_messages"),
        (ingestion.stream_quarantine, "quarantined_messages"),
    ],
)
def test_messages_are_stored_unchanged_with_ingestion_timestamp(
    spark, data_dir, query, stated_by
):
    result_df = query(spark, data_dir)
    assert result_df.where("ingested_at IS NULL").isEmpty()
    assert_same_rows(
        result_df.drop("ingested_at"), run_sql(statement(stated_by), data_dir)
    )


def test_window_keeps_state_across_restarts_and_emits_once_on_close(ingest):
    def ingest_and_get_counts(*events) -> list[int]:
        rules = Rules(brute_force_threshold=4)
        return [
            row["failed_attempts"]
            for row in ingest(BRUTEFORCE_ALERTS, *events, rules=rules)
        ]

    assert ingest_and_get_counts(failure(), failure(), event(at(30))) == []
    assert ingest_and_get_counts(failure(), failure(), failure(at(2, 59))) == []
    assert ingest_and_get_counts(failure(), failure(at(3))) == [5]
    assert ingest_and_get_counts(*[failure()] * 4) == [5]


def test_rows_dropped_by_watermark_are_logged(ingest, caplog):
    def get_watermark_warnings() -> list[str]:
        return [text for text in caplog.messages if "watermark" in text]

    ingest(BRUTEFORCE_ALERTS, failure(at(30)))
    ingest(BRUTEFORCE_ALERTS, failure(at(31)))
    assert get_watermark_warnings() == []
    ingest(
        BRUTEFORCE_ALERTS,
        failure(at(0)),
        failure(at(0)),
        failure(at(5)),
        failure(at(31)),
    )
    (warning,) = get_watermark_warnings()
    assert BRUTEFORCE_ALERTS.name in warning and ": 2 rows" in warning


def test_adversarial_messages_do_not_fail_job(spark, tmp_path):
    # Synthetic payloads with extreme timestamps, oversized values, deep nesting and invalid UTF-8.
    base_payload = make_payload(failure())
    timestamps = ["0000-01-01", "1582-10-10", "9999-12-31T23:59:59-18:00"]
    valid_payloads = [
        json.dumps(base_payload | {"event_id": ts, "ts": ts}) for ts in timestamps
    ]
    valid_payloads.append(
        json.dumps(
            base_payload | {"source": "web", "http_path": '\\"\ud800' * 200_000 + "--"}
        )
    )
    invalid_payloads = ['{"host":' + "[" * 50_000, '{"bytes":' + "9" * 50_000 + "}"]
    invalid_payloads.append(json.dumps(base_payload | {"ts": "2025-01-01T00:00+99"}))
    messages = [
        *map(message, valid_payloads + invalid_payloads),
        message(None) | {"msg_value": b'{"\xff":"\xc3'},
    ]
    topic = write_parquet_file(tmp_path / "topic", messages, schemas.MESSAGE)
    settings = Settings(
        f"{tmp_path}/lake", f"{tmp_path}/state", topic, trigger_interval=None
    )

    run_ingest(spark, settings)
    lake = Lake.of(spark, settings)
    assert [
        lake.read(table).count()
        for table in (RAW_EVENTS, EVENTS, QUARANTINE, SQLI_ALERTS)
    ] == [8, 4, 4, 1]
    assert (
        detect_schema_drift(lake.read(RAW_EVENTS))
        .where("json_key = 'ts'")
        .first()
        .messages
        == 5
    )


def test_extreme_dates_do_not_fail_restarted_job(spark, tmp_path):
    settings = Settings(
        f"{tmp_path}/lake",
        f"{tmp_path}/state",
        f"{tmp_path}/topic",
        trigger_interval=None,
    )
    for timestamps in (
        ["2025-03-16"],
        ["0000-01-01", "9999-12-31T23:59:59-18:00"],
        ["0000-01-01"],
    ):
        payloads = [json.dumps(make_payload(event()) | {"ts": ts}) for ts in timestamps]
        write_parquet_file(
            settings.message_path, map(message, payloads), schemas.MESSAGE
        )
        run_ingest(spark, settings, [EVENTS])
    assert [
        Lake.of(spark, settings).read(table).count()
        for table in (EVENTS, SKIPPED_EVENTS)
    ] == [2, 2]


def test_sqli_alerts_are_emitted_regardless_of_lateness(ingest):
    assert len(ingest(SQLI_ALERTS, event(http_path="/a--"))) == 1
    assert len(ingest(SQLI_ALERTS, event(at(-10_000), http_path="/a--"))) == 2


def test_event_ids_are_deduplicated_only_within_watermark(ingest):
    def make_event(event_id: str, minute: int) -> dict:
        return event(at(minute), event_id=event_id)

    assert ids(ingest(EVENTS, make_event("a", 0), make_event("a", 0))) == "a"
    assert ids(ingest(EVENTS, make_event("a", 5), make_event("b", 40))) == "ab"
    assert (
        ids(
            ingest(
                EVENTS,
                make_event("a", 42),
                make_event("b", 40),
                make_event("c", 31),
                make_event("x", 30),
            )
        )
        == "aabc"
    )


def test_dedup_state_expiry_uses_latest_duplicate_timestamp(ingest):
    ingest(EVENTS, event(at(0), event_id="a"), event(at(40), event_id="a"))
    assert [row["event_ts"] for row in ingest(EVENTS, event(at(40), event_id="a"))] == [
        at(0)
    ]


def test_watermark_truncates_max_event_time_to_milliseconds(ingest):
    ingest(EVENTS, event(at(10, 0.000900), event_id="a"))
    assert (
        ids(
            ingest(
                EVENTS, event(at(0, 0.000001), event_id="b"), event(at(0), event_id="x")
            )
        )
        == "ab"
    )


@pytest.mark.parametrize(
    "dies_in", [(RecentRowStore, "add"), (EventTableWriter, "_append")]
)
def test_batch_retry_is_idempotent_after_crash_between_event_and_id_writes(
    ingest, monkeypatch, dies_in
):
    ingest(EVENTS, event(event_id="a"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(*dies_in, crash)
        ingest(EVENTS, event(event_id="b"), event(event_id="a"))
    assert ids(ingest(EVENTS, event(event_id="c"), event(event_id="b"))) == "abc"


def test_batch_is_anti_joined_only_with_seen_ids_after_clean_shutdown(
    ingest, append_plans
):
    ingest(EVENTS, event(event_id="a"))
    assert ids(ingest(EVENTS, event(event_id="a"), event(event_id="b"))) == "ab"
    assert re.findall(r"(\w+) LeftAnti", append_plans[EVENTS.name][-1]) == [
        "BroadcastHashJoin"
    ]


def test_deduplicates_by_id_and_timestamp_against_events_appended_while_stopped(
    spark, lake, ingest
):
    ingest(EVENTS, event(event_id="a"))
    stored = [
        *[event(event_id="b")] * 2,
        event(event_id="c"),
        event(event_id="d", event_ts=None),
        event(event_id=None),
    ]
    lake.append(EVENTS, with_event_date(make_df(spark, stored)))
    incoming = [
        event(at(1), event_id="a"),
        event(event_id="b"),
        event(at(1), event_id="c"),
        event(event_id="d"),
    ]
    rows = ingest(EVENTS, *incoming, *incoming, event(event_id=None))
    assert "".join(sorted(row["event_id"] or "-" for row in rows)) == "-abbccdd"


def test_unchanged_tables_are_not_rescanned(spark, tmp_path, monkeypatch):
    original_collect = type(spark.range(0)).collect
    tables_counted = []

    def collect_spy(df) -> list:
        rows = original_collect(df)
        if df.columns == ["table_name", "row_count"]:
            tables_counted.append(len(rows))
        return rows

    monkeypatch.setattr(type(spark.range(0)), "collect", collect_spy)
    events = [event(at() - 2 * DAY), *[event()] * 2, None]
    input_dir = write_extracts(tmp_path, log_messages=map(message, events))
    assert_same_rows(
        ingestion.stream_lake_restart(spark, input_dir),
        run_sql(statement("stream_lake_restart"), input_dir),
    )
    assert tables_counted == [6, 6]


def test_sink_failure_stops_all_streaming_queries(spark, ingest, monkeypatch):
    monkeypatch.setattr(Lake, "append", crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest(RAW_EVENTS, event(), extra_tables=[EVENTS], trigger_interval="1 second")
    assert spark.streams.active == []


def read_skipped_events(spark, base_dir: Path) -> list[tuple]:
    df = (
        Lake(spark, f"{base_dir}/lake")
        .read(SKIPPED_EVENTS)
        .select("batch_id", "event_id", "skipped_as", "copies")
    )
    return sorted(map(tuple, df.collect()))


def test_late_events_caused_by_clock_skew_are_stored_and_logged(
    spark, tmp_path, ingest, caplog
):
    ingest(EVENTS, event(at() + 365 * DAY, event_id="f", kafka_ts=at()))
    assert (
        ids(
            ingest(
                EVENTS, event(event_id="a"), event(event_id="a"), event(event_id="b")
            )
        )
        == "f"
    )
    assert read_skipped_events(spark, tmp_path) == [
        (1, "a", "late", 2),
        (1, "b", "late", 1),
    ]
    assert "batch 1 skipped {'late': 3}" in caplog.text


def test_max_clock_lead_prevents_clock_skew_from_making_events_late(
    spark, tmp_path, ingest
):
    rules = Rules(max_clock_lead=MINUTE)
    boundary_event = event(at(1), event_id="a", kafka_ts=at())
    ingest(
        EVENTS,
        event(at() + 365 * DAY, event_id="f", kafka_ts=at()),
        boundary_event,
        rules=rules,
    )
    assert ids(ingest(EVENTS, event(event_id="b"), rules=rules)) == "ab"
    assert read_skipped_events(spark, tmp_path) == [(0, "f", "ahead", 1)]


def test_max_clock_lead_prevents_clock_skew_from_closing_windows(ingest):
    rules = Rules(brute_force_threshold=2, max_clock_lead=MINUTE)
    ingest(
        BRUTEFORCE_ALERTS,
        failure(at() + 365 * DAY, kafka_ts=at()),
        failure(),
        rules=rules,
    )
    assert len(ingest(BRUTEFORCE_ALERTS, failure(), failure(at(3)), rules=rules)) == 1


def test_small_batch_does_not_rewrite_dedup_state(spark, tmp_path, ingest):
    ingest(EVENTS, *(event(event_id=f"id{i}") for i in range(100_000)))
    before = data_files(tmp_path / "state")
    assert len(ingest(EVENTS, event(at(1), event_id="id7"), event(at(1)))) == 100_001
    after = data_files(tmp_path / "state")
    assert (
        before.items() < after.items()
        and spark.read.parquet(*map(str, after.keys() - before)).count() == 2
    )


def test_state_partition_count_is_configurable(tmp_path, ingest):
    ingest(BRUTEFORCE_ALERTS, failure(), state_partitions=3)
    assert sorted(
        path.name for path in tmp_path.glob("state/gold/*/state/0/[0-9]*")
    ) == ["0", "1", "2"]


def test_publisher_resumes_without_duplicates_after_lost_commit(spark, tmp_path):
    settings = Settings(
        f"{tmp_path}/lake",
        f"{tmp_path}/state",
        f"{tmp_path}/topic",
        trigger_interval=None,
    )
    for event_ids in ("ab", "c", ""):
        events = [
            event(event_id=event_id, ts=at().isoformat()) for event_id in event_ids
        ]
        run_publisher(
            spark,
            settings,
            write_parquet_file(tmp_path / "records", events, schemas.RECORD),
        )
        (tmp_path / "state/publish/commits/1").unlink(missing_ok=True)

    run_ingest(spark, settings, [RAW_EVENTS, EVENTS])
    lake = Lake.of(spark, settings)
    assert (
        lake.read(RAW_EVENTS).count() == 3 and ids(records(lake.read(EVENTS))) == "abc"
    )
    with pytest.raises(ValueError, match="a stream publishes"):
        open_topic(settings).publish(make_df(spark, [], schemas.MESSAGE))
