"""Tests for the additional streaming jobs: late data handling, deduplication and idempotent batch replay."""

import time
from collections import defaultdict
from datetime import timedelta
from functools import cache, partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from lakewarden import Lake, Rules, Settings, schemas
from lakewarden.functions.times import HOUR, MINUTE, to_micros
from lakewarden.operators.alerts import Alerts
from lakewarden.operators.parsing import with_event_date
from lakewarden.queries import live
from lakewarden.queries.sql import statement
from lakewarden.sources.tables import ALERT_TABLES
from lakewarden.streaming import live_tables
from lakewarden.streaming.clean_events import EventTableWriter
from lakewarden.streaming.in_order import InOrderJob
from lakewarden.streaming.latency import _idle_seconds, measure_alert_latency
from lakewarden.streaming.monitors import run_monitors
from lakewarden.streaming.outputs import Outputs, await_all
from lakewarden.streaming.recent import BEGINNING_OF_TIME, RecentRowStore
from lakewarden.streaming.sequence_rules import FailureStreaks
from lakewarden.streaming.timeliness import (
    TIMELY_EVENTS,
    UNTIMELY_EVENTS,
    events_with_status,
    start_timely_events,
)
from tests.comparison import run_sql
from tests.samples import (
    at,
    crash,
    data_files,
    write_parquet_file,
    event,
    failure,
    make_df,
    index_by_key,
    message,
    get_query_plan,
    records,
    sqli_alert,
    success,
    make_df_from_tuples,
)


def load_events_with_lateness(data_dir: str, delay: timedelta) -> list[dict]:
    """Load all events, flagging each as `punctual` unless an event at least `delay` newer arrived with or before it."""
    rows = records(
        run_sql(
            "SELECT *, max(event_ts) OVER (ORDER BY kafka_ts) AS newest FROM security_events",
            data_dir,
        )
    )
    return [row | {"punctual": row["newest"] - row["event_ts"] < delay} for row in rows]


@pytest.fixture
def outputs(spark) -> Outputs:
    return Outputs.scratch(spark)


@pytest.fixture
def stream_with(spark, tmp_path):
    """Return a function that appends events to a directory and reads it as a streaming DataFrame."""
    return lambda *rows: spark.readStream.schema(schemas.EVENT).parquet(
        write_parquet_file(tmp_path, rows, schemas.EVENT)
    )


def test_on_time_failures_are_always_counted(spark, data_dir):
    events = load_events_with_lateness(data_dir, 2 * MINUTE)
    on_time_flags = defaultdict(list)
    failures = [
        row for row in events if (row["source"], row["outcome"]) == ("auth", "failure")
    ]
    for row in failures:
        on_time_flags[
            row["event_ts"].replace(second=0, microsecond=0), row["src_ip"]
        ].append(row["punctual"])
    last_closed = max(row["event_ts"] for row in failures) - 3 * MINUTE

    windows = index_by_key(
        live.stream_late_data(spark, data_dir), "window_start", "src_ip"
    )
    assert {
        key
        for key, flags in on_time_flags.items()
        if any(flags) and key[0] <= last_closed
    } <= set(windows)
    for key, window in windows.items():
        assert (
            max(1, sum(on_time_flags[key]))
            <= window["failed_attempts"]
            <= len(on_time_flags[key])
        )
        assert window["window_start"] <= last_closed


def test_dedup_keeps_on_time_events_and_drops_duplicates_within_watermark(
    spark, data_dir
):
    input_by_id = defaultdict(list)
    output_by_id = defaultdict(list)
    for row in load_events_with_lateness(data_dir, 10 * MINUTE):
        input_by_id[row["event_id"]].append(row)
    for row in index_by_key(
        live.stream_dedup_horizon(spark, data_dir), "event_id", "event_ts"
    ).values():
        assert any(
            row.items() <= input_row.items()
            for input_row in input_by_id[row["event_id"]]
        )
        output_by_id[row["event_id"]].append(row)

    for event_id, rows in input_by_id.items():
        event_times = [row["event_ts"] for row in rows]
        assert output_by_id[event_id] or not any(row["punctual"] for row in rows)
        assert (
            len(output_by_id[event_id]) <= 1
            or max(event_times) - min(event_times) >= 10 * MINUTE
        )


def test_watermark_evicts_window_state_and_drops_late_rows(outputs, stream_with):
    def run_and_get_state_metrics(*events):
        query = live_tables.start_failed_logins(stream_with(*events), outputs)
        await_all(query)
        return query.lastProgress.stateOperators[0]

    assert (
        run_and_get_state_metrics(
            *(failure(at(minute)) for minute in range(50))
        ).numRowsTotal
        == 3
    )
    assert run_and_get_state_metrics(failure()).numRowsDroppedByWatermark == 1


def test_late_row_merges_two_sessions(outputs, stream_with):
    for batch in (
        [event(at(0)), event(at(20))],
        [failure(at(10)), event(at(30, 0.001)), event(at(200))],
    ):
        job = live_tables.SessionJob(stream_with(*batch), outputs, Rules(lateness=HOUR))
        await_all(job.start())
    sessions = sorted(tuple(row.values())[1:] for row in records(job.results()))
    assert sessions == [
        (at(0), at(20), 3, 2, 1),
        (at(30, 0.001), at(30, 0.001), 1, 1, 0),
    ]


def test_upsert_is_idempotent_on_batch_replay(outputs, stream_with):
    for batch in ([event(), event(at(1))], [event()]):
        await_all(live_tables.start_live_volume(stream_with(*batch), outputs))
    # Delete the last batch's commit file to simulate a crash between the write and the commit.
    (
        Path(outputs.checkpoint(live_tables.LIVE_VOLUME).removeprefix("file:"))
        / "commits"
        / "1"
    ).unlink()
    await_all(live_tables.start_live_volume(stream_with(), outputs))

    volume = index_by_key(outputs.lake.read(live_tables.LIVE_VOLUME), "minute_start")
    assert {minute: row["event_count"] for minute, row in volume.items()} == {
        at(0): 2,
        at(1): 1,
    }


@pytest.mark.parametrize(
    ("dies_in", "same_process"),
    [("_publish", False), ("_remember", False), ("_publish", True)],
)
def test_streak_spans_batches_despite_crashes_and_reordering(
    outputs, stream_with, monkeypatch, dies_in, same_process
):
    create_job = partial(
        InOrderJob,
        FailureStreaks(min_failures=3),
        stream_with(),
        outputs,
        Rules(lateness=2 * MINUTE),
    )
    get_job = cache(create_job) if same_process else create_job

    def run_and_get_streaks(*events) -> list[tuple]:
        stream_with(*events)
        await_all((job := get_job()).start())
        return [
            (row["first_failure_at"], row["failed_attempts"])
            for row in records(job.results())
        ]

    assert (
        run_and_get_streaks(failure(at(-9000)), failure(at(-5000)), success(at(1)))
        == []
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(InOrderJob, dies_in, crash)
        run_and_get_streaks(failure(at(0)), success(at(10), user_name="bo"))
    assert run_and_get_streaks(failure(at(-1))) == [(at(-9000), 3)]


def test_latency_is_measured_for_every_alert_type(spark, small_dir):
    metrics = index_by_key(
        live.stream_alert_latency(spark, small_dir, trigger_interval="1 second"),
        "alert_type",
    )
    assert (
        metrics["sql_injection"]["alerts"]
        == run_sql(statement("stream_sqli_alerts"), small_dir).num_rows
    )
    assert metrics["sql_injection"]["window_wait_p50_s"] == 0
    assert (
        min(
            metrics[alert_type]["window_wait_p50_s"]
            for alert_type in ("brute_force", "port_scan")
        )
        >= 120
    )
    for row in metrics.values():
        assert (
            0
            < row["processing_p50_s"]
            <= row["latency_p50_s"]
            <= row["latency_p95_s"]
            <= row["latency_max_s"]
        )
        assert row["messages_per_second"] > 0


def test_window_wait_is_measured_from_first_arrival_to_window_close(spark):
    burst = [failure(at(seconds=5), kafka_ts=at(seconds=7 + i)) for i in range(10)]
    non_closing = [failure(at(2, 59)), event(at(4)), "not a message", None]
    messages = make_df(
        spark,
        map(message, [*burst, *non_closing, failure(at(3), kafka_ts=at(5))]),
        schemas.MESSAGE,
    )
    (row,) = records(
        measure_alert_latency(messages, trigger_interval="0 seconds", portions=2)
    )
    assert (row["alert_type"], row["alerts"], row["window_wait_p50_s"]) == (
        "brute_force",
        1,
        5 * 60 - 7,
    )


def test_latency_increases_with_trigger_interval(spark):
    requests = make_df(
        spark,
        [message(event(at(minute), http_path="/a--")) for minute in range(12)],
        schemas.MESSAGE,
    )
    fast, slow = (
        measure_alert_latency(
            requests, messages_per_second=2, trigger_interval=trigger, portions=12
        ).first()
        for trigger in ("0 seconds", "8 seconds")
    )
    assert fast.alerts == slow.alerts == 12 and fast.latency_p95_s < slow.latency_p95_s


def test_idle_time_is_skipped_only_after_slowest_sink_catches_up(spark, monkeypatch):
    original_write = EventTableWriter.__call__
    batch_sizes = []

    def write_slowly(writer, batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        time.sleep(3)
        original_write(writer, batch_df, batch_id)

    monkeypatch.setattr(EventTableWriter, "__call__", write_slowly)
    requests = make_df(
        spark,
        [message(event(at(minute), http_path="/a--")) for minute in range(12)],
        schemas.MESSAGE,
    )
    start = time.monotonic()
    row = measure_alert_latency(
        requests, messages_per_second=0.05, trigger_interval="1 second", portions=3
    ).first()
    last_release_seconds = 160
    assert time.monotonic() - start < last_release_seconds
    assert len(batch_sizes) == 3 and row.alerts == sum(batch_sizes) == 12
    assert (
        row.processing_p50_s > 0 and row.messages_per_second < 12 / last_release_seconds
    )


@pytest.mark.parametrize(
    ("now", "due", "interval", "idle"),
    [
        (15, 127, 10, 110),
        (15, 122, 10, 110),
        (19.99, 127, 10, 100),
        (15, 17, 10, 0),
        (25, 17, 10, 0),
        (15, 17, 0, 2),
    ],
)
def test_skipping_idle_time_preserves_trigger_wait(now, due, interval, idle):
    assert _idle_seconds(now, due, interval) == idle


@pytest.mark.parametrize(
    ("lateness", "alerts", "kept_aside"),
    [(10 * MINUTE, 1, 0), (2 * MINUTE, 0, 13), (None, 1, 0)],
)
def test_late_attack_raises_alert_or_is_written_to_skipped_table(
    spark, tmp_path, lateness, alerts, kept_aside
):
    paths = f"{tmp_path}/lake", f"{tmp_path}/state", f"{tmp_path}/topic"
    settings = Settings(*paths, trigger_interval=None, rules=Rules(lateness=lateness))
    attack = [
        *(failure(at(seconds=second)) for second in range(12)),
        success(at(seconds=12)),
    ]
    for batch in (
        [success(at(4), user_name="bo")],
        attack,
        [success(at(30), user_name="bo")],
    ):
        write_parquet_file(settings.message_path, map(message, batch), schemas.MESSAGE)
        run_monitors(spark, settings, ["failure-streaks"])

    assert Lake.of(spark, settings).read(FailureStreaks.table).count() == alerts
    assert (
        sum(
            spark.read.parquet(str(path)).count()
            for path in data_files(tmp_path / "lake/skipped")
        )
        == kept_aside
    )


def test_session_job_writes_late_row_to_skipped_table(outputs, stream_with):
    for batch in ([event(at(100))], [event(at(0))]):
        job = live_tables.SessionJob(stream_with(*batch), outputs)
        await_all(job.start())
    assert [row.skipped_as for row in outputs.lake.read(job.skipped).collect()] == [
        "late"
    ]


@pytest.fixture
def statuses_after(outputs, stream_with):
    """Return a function that runs the timeliness job on new events and counts all stored rows by batch and status."""

    def run(*events) -> dict:
        await_all(
            start_timely_events(
                stream_with(*events), outputs, Rules(max_clock_lead=MINUTE)
            )
        )
        counts = (
            events_with_status(outputs.lake)
            .groupBy("batch_id", "status")
            .count()
            .collect()
        )
        return {(batch_id, status): count for batch_id, status, count in counts}

    return run


def test_new_batch_is_appended_without_comparing_to_stored_rows(
    statuses_after, append_plans
):
    statuses_after(event(at(30)), event(at(90), kafka_ts=at(30)))
    counts = statuses_after(event(at(31)), event(at(0)))
    assert counts == {
        (0, "accepted"): 1,
        (0, "ahead"): 1,
        (1, "accepted"): 1,
        (1, "late"): 1,
    }
    plans = append_plans[TIMELY_EVENTS.name] + append_plans[UNTIMELY_EVENTS.name]
    assert [plan.count("hashpartitioning") for plan in plans] == [0] * 4


def test_batch_replay_is_idempotent_with_duplicates_and_nulls(outputs, statuses_after):
    batch = [
        event(at(30)),
        event(at(0)),
        event(event_id=None, event_ts=None, kafka_ts=None),
    ] * 2
    statuses_after(*batch)
    expected = {(0, "accepted"): 6, (1, "accepted"): 4, (1, "late"): 2}
    assert statuses_after(*batch) == expected
    (
        Path(outputs.checkpoint(TIMELY_EVENTS).removeprefix("file:")) / "commits" / "1"
    ).unlink()
    assert statuses_after() == expected


@pytest.mark.parametrize("event_ts", [at(), None])
def test_append_missing_completes_partially_written_batch(spark, lake, event_ts):
    def make_batch(*events):
        return with_event_date(make_df(spark, events)).withColumn(
            "batch_id", lit(7).cast("long")
        )

    duplicate = event(event_id="a", event_ts=event_ts)
    lake.append(TIMELY_EVENTS, make_batch(duplicate))
    lake.append_missing(
        TIMELY_EVENTS,
        make_batch(duplicate, duplicate, event(event_id="b")),
        col("batch_id") == 7,
    )
    assert sorted(row.event_id for row in lake.read(TIMELY_EVENTS).collect()) == [
        "a",
        "a",
        "b",
    ]


def test_small_batch_does_not_rewrite_existing_streak_state(
    spark, outputs, stream_with
):
    def run_and_list_state_files(*events) -> dict:
        await_all(
            InOrderJob(
                FailureStreaks(2),
                stream_with(*events),
                outputs,
                Rules(lateness=timedelta(0)),
            ).start()
        )
        return data_files(outputs.checkpoint_root.removeprefix("file:"))

    files_before = run_and_list_state_files(
        *(failure(user_name=f"user{i}") for i in range(100_000))
    )
    files_after = run_and_list_state_files(failure(at(1), user_name="user7"))
    added_row_counts = [
        spark.read.parquet(str(path)).count()
        for path in files_after.keys() - files_before
    ]
    assert files_before.items() < files_after.items() and sum(added_row_counts) == 2

    run_and_list_state_files(
        success(at(2), user_name="user7"), success(at(2), user_name="user8")
    )
    assert [
        row.user_name for row in outputs.lake.read(FailureStreaks.table).collect()
    ] == ["user7"]


def test_streak_detection_and_state_update_use_no_join(spark):
    rule = FailureStreaks()
    assert "Join" not in get_query_plan(
        rule.memory(rule.evaluate(rule.relevant(make_df(spark, [failure()]))), 0)
    )


def test_recent_row_store_expires_only_whole_batches_from_current_run(spark, lake):
    def add_batch(store: RecentRowStore, batch_id: int) -> None:
        timestamp_us = batch_id * to_micros(HOUR)
        store.add(
            batch_id,
            make_df_from_tuples(spark, [(timestamp_us,), (timestamp_us,)], "at long"),
            timestamp_us,
            timestamp_us - 5,
        )

    add_batch(RecentRowStore(lake, "rows", schemas.struct(at=schemas.LONG)), 0)
    restarted_store = RecentRowStore(lake, "rows", schemas.struct(at=schemas.LONG))
    assert [restarted_store.frontier_before(batch_id) for batch_id in (0, 1)] == [
        BEGINNING_OF_TIME,
        -5,
    ]
    for batch_id in (0, 1, 2):
        add_batch(restarted_store, batch_id)
    restarted_store.expire(2 * to_micros(HOUR))
    assert sorted(row.at for row in restarted_store.after(-1, 3).collect()) == [
        0,
        0,
        *[2 * to_micros(HOUR)] * 2,
    ]


def test_replayed_alerts_are_counted_once_per_threat_actor(spark, outputs, tmp_path):
    def run_and_get_actors(*sqli_alerts) -> list[tuple]:
        table_rows = zip(ALERT_TABLES, ([], [], sqli_alerts))
        paths = [
            write_parquet_file(tmp_path / table.name, rows, table.schema)
            for table, rows in table_rows
        ]
        streams = (
            spark.readStream.schema(table.schema).parquet(path)
            for table, path in zip(ALERT_TABLES, paths)
        )
        await_all(live_tables.start_live_threat_actors(Alerts(*streams), outputs))
        actors = outputs.lake.read(live_tables.LIVE_THREAT_ACTORS)
        return [(row.total_alerts, row.risk_score) for row in actors.collect()]

    assert run_and_get_actors(sqli_alert()) == [(1, 2)]
    assert run_and_get_actors(sqli_alert(), sqli_alert()) == [(3, 6)]
    (
        Path(outputs.checkpoint(live_tables.LIVE_THREAT_ACTORS).removeprefix("file:"))
        / "commits"
        / "1"
    ).unlink()
    assert run_and_get_actors() == [(3, 6)]
