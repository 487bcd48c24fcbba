"""Additional streaming jobs, run by replaying stored rows in micro-batches."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions import kinds
from lakewarden.functions.times import utc
from lakewarden.operators.alerts import Alerts
from lakewarden.queries import inputs
from lakewarden.settings import DEFAULT_TRIGGER, Rules
from lakewarden.sources.extracts import read_extract
from lakewarden.sources.playback import IMMEDIATE_TRIGGER, Playback, split_index
from lakewarden.sources.tables import Table
from lakewarden.streaming import live_tables
from lakewarden.streaming.clean_events import deduplicate_stream
from lakewarden.streaming.in_order import InOrderJob
from lakewarden.streaming.latency import DEFAULT_RATE, measure_alert_latency
from lakewarden.streaming.outputs import Outputs, await_all
from lakewarden.streaming.sequence_rules import FailureStreaks, Paging, ProbeThenLogin
from lakewarden.streaming.timeliness import events_with_status, start_timely_events

VOLUME_RESTART_AT = utc("2025-03-10 12:00:30")
ACTORS_RESTART_AT = utc("2025-03-01")
TIMELINESS_RESTARTS_AT = (utc("2025-03-10"), utc("2025-03-14 12:00"))
STRICT_CLOCK_SKEW_RULES = Rules(max_clock_lead=timedelta(seconds=30))
# Stored input is bounded, so a job can wait for all of it and no row is late. In a deployment, set LATENESS=unlimited.
UNBOUNDED_LATENESS_RULES = Rules(lateness=None)


def run_playback(
    playback: Playback,
    start: Callable[[DataFrame, Outputs], StreamingQuery],
    table: Table,
) -> DataFrame:
    """Run a streaming job with one micro-batch per playback split and return its output table."""
    outputs = Outputs.scratch(playback.spark, IMMEDIATE_TRIGGER)
    playback.feed(start(playback.stream(), outputs))
    return outputs.lake.read(table)


def run_playback_and_flush(
    playback: Playback,
    job_factory: Callable[
        [DataFrame, Outputs, Rules], InOrderJob | live_tables.SessionJob
    ],
    rules: Rules,
) -> DataFrame:
    """Run a job as `run_playback` does, then flush its buffered rows and return the results."""
    job = job_factory(
        playback.stream(), Outputs.scratch(playback.spark, IMMEDIATE_TRIGGER), rules
    )
    playback.feed(job.start())
    job.finish()
    return job.results()


def stream_late_data(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Count failed logins per minute on an out-of-order stream, accepting events less than two minutes late."""
    events = inputs.events(spark, data_dir).select(
        "event_ts", "source", "outcome", "src_ip", "kafka_ts"
    )
    playback = Playback.evenly(events, "kafka_ts", batches)
    return run_playback(
        playback, live_tables.start_failed_logins, live_tables.FAILED_LOGINS
    )


def stream_dedup_horizon(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Deduplicate an out-of-order stream, keeping event IDs in state for ten minutes of event time."""
    events = inputs.events(spark, data_dir).select(
        "event_id", "event_ts", "source", "src_ip", "kafka_ts"
    )
    table = Table("silver", "event_index", events.schema)

    def start(stream: DataFrame, outputs: Outputs) -> StreamingQuery:
        return outputs.append(table, deduplicate_stream(stream))

    return run_playback(Playback.evenly(events, "kafka_ts", batches), start, table)


def stream_volume_upsert(
    spark: SparkSession, data_dir: str, restart_at: datetime = VOLUME_RESTART_AT
) -> DataFrame:
    """Upsert event volume per minute and source across a restart, updating earlier minutes as late events arrive."""
    events = inputs.events(spark, data_dir).select(
        "event_ts", "source", "bytes", "kafka_ts"
    )
    playback = Playback.cut_at(events, "kafka_ts", [restart_at])
    outputs = Outputs.scratch(spark)
    for _run in ("before the stop", "after it"):
        playback.release()
        await_all(live_tables.start_live_volume(playback.stream(), outputs))
    return outputs.lake.read(live_tables.LIVE_VOLUME)


def stream_threat_actors(
    spark: SparkSession, data_dir: str, restart_at: datetime = ACTORS_RESTART_AT
) -> DataFrame:
    """Maintain the threat actor table from the three alert streams, across a restart."""
    alerts_with_time_cols = zip(
        inputs.alerts(spark, data_dir), ("window_start", "window_start", "event_ts")
    )
    playbacks = [
        Playback.cut_at(alerts, time_col, [restart_at])
        for alerts, time_col in alerts_with_time_cols
    ]
    streams = Alerts(*(playback.stream() for playback in playbacks))
    outputs = Outputs.scratch(spark)
    for _run in ("before the stop", "after it"):
        for playback in playbacks:
            playback.release()
        await_all(live_tables.start_live_threat_actors(streams, outputs))
    return outputs.lake.read(live_tables.LIVE_THREAT_ACTORS)


def stream_failure_streaks(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    rules: Rules = UNBOUNDED_LATENESS_RULES,
) -> DataFrame:
    """Alert when a login succeeds after many consecutive failures, regardless of the time between them."""
    logins = inputs.events(spark, data_dir).where(kinds.is_login())
    logins = logins.select(
        "event_ts", "source", "outcome", "src_ip", "user_name", "kafka_ts"
    )
    return run_playback_and_flush(
        Playback.evenly(logins, "kafka_ts", batches),
        partial(InOrderJob, FailureStreaks()),
        rules,
    )


def stream_probe_then_login(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    rules: Rules = UNBOUNDED_LATENESS_RULES,
) -> DataFrame:
    """Flag successful logins from an IP that the firewall recently denied."""
    logs = inputs.events(spark, data_dir).where(
        kinds.is_login() | kinds.is_connection()
    )
    logs = logs.select(
        "event_id", "event_ts", "source", "outcome", "src_ip", "dst_port", "kafka_ts"
    )
    return run_playback_and_flush(
        Playback.evenly(logs, "kafka_ts", batches),
        partial(InOrderJob, ProbeThenLogin()),
        rules,
    )


def stream_alert_paging(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    rules: Rules = UNBOUNDED_LATENESS_RULES,
) -> DataFrame:
    """Emit notifications for critical alerts, rate-limited to one per IP per hour."""
    alerts = inputs.alerts(spark, data_dir).bruteforce.select(
        "window_start", "src_ip", "severity", "failed_attempts"
    )
    return run_playback_and_flush(
        Playback.evenly(alerts, "window_start", batches),
        partial(InOrderJob, Paging()),
        rules,
    )


def stream_ip_sessions(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    rules: Rules = UNBOUNDED_LATENESS_RULES,
) -> DataFrame:
    """Sessionize each IP's activity across the three log sources and across micro-batches."""
    events = inputs.events(spark, data_dir).select(
        "event_ts", "source", "outcome", "src_ip", "kafka_ts"
    )
    return run_playback_and_flush(
        Playback.evenly(events, "kafka_ts", batches), live_tables.SessionJob, rules
    )


def stream_untimely_events(
    spark: SparkSession,
    data_dir: str,
    restarts_at: Sequence[datetime] = TIMELINESS_RESTARTS_AT,
    rules: Rules = STRICT_CLOCK_SKEW_RULES,
) -> DataFrame:
    """Stream events over several runs and count accepted, late and future-dated events by run and host."""
    playback = Playback.cut_at(inputs.events(spark, data_dir), "kafka_ts", restarts_at)
    outputs = Outputs.scratch(spark)
    for _ in range(len(restarts_at) + 1):
        playback.release()
        await_all(start_timely_events(playback.stream(), outputs, rules))
    run_no = (split_index("kafka_ts", restarts_at) + 1).alias("run_no")
    aggregates = (
        count("*").alias("row_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return (
        events_with_status(outputs.lake)
        .groupBy(run_no, "host", "status")
        .agg(*aggregates)
    )


def stream_alert_latency(
    spark: SparkSession,
    data_dir: str,
    messages_per_second: float = DEFAULT_RATE,
    trigger_interval: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Measure the latency from event arrival to a readable alert for each alert type, under steady load."""
    return measure_alert_latency(
        read_extract(spark, data_dir, "log_messages"),
        messages_per_second,
        trigger_interval,
    )
