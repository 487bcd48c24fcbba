"""Load test for the main streaming job, measuring latency from event arrival to alert commit.

Messages are replayed at a fixed rate, whether or not the job keeps up, and all six sinks run on their real
trigger. Latency has two components. Window wait is the time until later traffic closes an alert's window,
derived from the messages' own arrival times. Processing time is the wall-clock time from the release of the
deciding message to the commit of the alert, including the trigger wait, queueing and execution.

Once every sink has committed all released input, whole trigger intervals before the next release are skipped.
That release keeps its offset within its interval, so it has the same trigger wait and forms the same micro-batch.
Nothing is skipped while any sink is lagging. The runtime of a long replay therefore depends on its processing
time, in whole trigger intervals, rather than on the length of its schedule.
"""

import time
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from threading import Condition, Event

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    timestamp_diff,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from lakewarden.functions import grading, kinds
from lakewarden.functions.rows import bloom_semi_join
from lakewarden.functions.times import (
    SECOND,
    to_micros,
    micros_between,
    period_start,
    shift_timestamp,
    utc,
)
from lakewarden.operators.ordered import running_totals
from lakewarden.operators.parsing import accepted, parse_messages, decode_messages
from lakewarden.session import run_concurrently
from lakewarden.settings import DEFAULT_RULES, DEFAULT_TRIGGER, Rules
from lakewarden.sources.playback import (
    IMMEDIATE_TRIGGER,
    Playback,
    quantile_boundaries,
    split_index,
)
from lakewarden.sources.scratch import stored
from lakewarden.sources.tables import (
    BRUTEFORCE_ALERTS,
    INGEST_TABLES,
    PORTSCAN_ALERTS,
    SQLI_ALERTS,
    Table,
)
from lakewarden.streaming.ingest import start_ingest
from lakewarden.streaming.outputs import Outputs

DEFAULT_RATE = 1500

# The time allowed for a released chunk to become visible before a trigger.
_RELEASE_INTERVAL_SECONDS = 0.1
_WINDOW_KEY = ["alert_type", "src_ip", "window_start"]
_REQUEST_KEY = ["src_ip", "event_ts", "http_path"]


def measure_alert_latency(
    messages: DataFrame,
    messages_per_second: float = DEFAULT_RATE,
    trigger_interval: str = DEFAULT_TRIGGER,
    portions: int = 24,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay all messages through the job in a scratch lake and summarise latency per alert type, in seconds.

    The `messages_per_second` column is the sustained throughput over the schedule, including skipped idle time.
    """
    spark = messages.sparkSession
    boundaries = quantile_boundaries(messages, "kafka_ts", portions)
    message_count = messages.count()
    playback = Playback.cut_at(messages, "kafka_ts", boundaries)
    outputs = Outputs.scratch(spark, trigger_interval)
    duration = message_count / messages_per_second
    interval = _interval_to_seconds(spark, trigger_interval)
    with _track_commits(spark) as listener:
        queries = dict(
            zip(INGEST_TABLES, start_ingest(playback.stream(), outputs, rules))
        )
        release_times, skipped_seconds = _replay_at_fixed_rate(
            playback, portions, duration, interval, queries.values(), listener
        )
        commit_times = {table: listener.of(query) for table, query in queries.items()}

    def read_alerts(table: Table, *columns: str) -> DataFrame:
        return outputs.lake.read(table).select(
            *columns, _commit_time(commit_times[table]).alias("readable_at")
        )

    events = accepted(parse_messages(decode_messages(messages))).select(
        "source", "outcome", *_REQUEST_KEY, "kafka_ts"
    )
    events = stored(events, "played-events")
    windowed_alerts = read_alerts(BRUTEFORCE_ALERTS, *_WINDOW_KEY).union(
        read_alerts(PORTSCAN_ALERTS, *_WINDOW_KEY)
    )
    alert_timings = _with_window_decision_times(
        windowed_alerts, events, rules
    ).unionByName(
        _with_request_decision_times(
            read_alerts(SQLI_ALERTS, "alert_type", *_REQUEST_KEY), events
        ),
        allowMissingColumns=True,
    )
    processing_time = (
        col("readable_at") - lit(release_times)[split_index("decided", boundaries)]
    )
    latency = col("window_wait") + processing_time
    elapsed = (
        max(
            [
                release_times[-1],
                *(ts for timestamps in commit_times.values() for ts in timestamps),
            ]
        )
        - release_times[0]
    )
    return alert_timings.groupBy("alert_type").agg(
        count("*").alias("alerts"),
        percentile_approx("window_wait", 0.5).alias("window_wait_p50_s"),
        percentile_approx(processing_time, 0.5).alias("processing_p50_s"),
        percentile_approx(processing_time, 0.95).alias("processing_p95_s"),
        percentile_approx(latency, 0.5).alias("latency_p50_s"),
        percentile_approx(latency, 0.95).alias("latency_p95_s"),
        F.max(latency).alias("latency_max_s"),
        try_divide(lit(message_count), lit(elapsed + skipped_seconds)).alias(
            "messages_per_second"
        ),
    )


class _CommitListener(StreamingQueryListener):
    """Tracks each query's progress and the commit time of every batch, with no limit on history."""

    def __init__(self) -> None:
        self._times: dict[str, list[float]] = defaultdict(list)
        self._ended: dict[str, Event] = {}
        self._done_up_to: dict[str, float] = defaultdict(float)
        self._advanced = Condition()

    def onQueryStarted(self, event) -> None:
        self._ended[str(event.id)] = Event()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self._times[str(progress.id)].append(
            utc(progress.timestamp).timestamp() + progress.batchDuration / 1000
        )
        self._advance(str(progress.id), progress.timestamp)

    def onQueryIdle(self, event) -> None:
        self._advance(str(event.id), event.timestamp)

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.id), Event()).set()

    def of(self, query: StreamingQuery) -> list[float]:
        """Return a stopped query's commit times in epoch seconds."""
        self._ended[query.id].wait(timeout=60)
        return self._times[query.id]

    def caught_up(
        self, queries: Collection[StreamingQuery], as_of: float, timeout: float
    ) -> bool:
        """Return whether all queries commit the input visible at `as_of` within `timeout` seconds."""
        query_ids = [query.id for query in queries]
        with self._advanced:
            return self._advanced.wait_for(
                lambda: all(self._done_up_to[qid] > as_of for qid in query_ids), timeout
            )

    def _advance(self, query_id: str, trigger_start: str) -> None:
        with self._advanced:
            self._done_up_to[query_id] = utc(trigger_start).timestamp()
            self._advanced.notify_all()


@contextmanager
def _track_commits(spark: SparkSession) -> Iterator[_CommitListener]:
    spark.streams.addListener(listener := _CommitListener())
    try:
        yield listener
    finally:
        spark.streams.removeListener(listener)


def _interval_to_seconds(spark: SparkSession, interval: str | None) -> float:
    """Convert a trigger interval to seconds, returning 0 if it is not set."""
    start = lit("1970-01-01").cast("timestamp_ntz")
    millis = timestamp_diff(
        "MILLISECOND",
        start,
        start + lit(interval or IMMEDIATE_TRIGGER).cast("interval"),
    )
    return spark.range(1, numPartitions=1).select(millis).first()[0] / 1000


def _replay_at_fixed_rate(
    playback: Playback,
    portions: int,
    duration: float,
    interval: float,
    queries: Collection[StreamingQuery],
    listener: _CommitListener,
) -> tuple[list[float], float]:
    """Release the chunks evenly over `duration` seconds, wait for the queries to catch up, then stop them.

    Returns the scheduled release times and the total idle seconds skipped.
    """
    start = time.time()
    release_times = []
    skipped_seconds = 0.0
    try:
        for chunk_index in range(portions):
            now, release_at = (
                time.time(),
                start + duration * chunk_index / portions - skipped_seconds,
            )
            if listener.caught_up(queries, now, timeout=release_at - now):
                idle_seconds = _idle_seconds(time.time(), release_at, interval)
                release_at, skipped_seconds = (
                    release_at - idle_seconds,
                    skipped_seconds + idle_seconds,
                )
            time.sleep(max(release_at - time.time(), 0))
            release_times.append(release_at)
            playback.release()
        run_concurrently(
            playback.spark, *(query.processAllAvailable for query in queries)
        )
    finally:
        for query in queries:
            query.stop()
    return release_times, skipped_seconds


def _idle_seconds(now: float, release_at: float, interval: float) -> float:
    """Return how many seconds earlier a release can run without changing its wait for the next trigger.

    Triggers fire at multiples of the interval, and queries do not poll for input between them. The release can
    therefore move into the current interval even if its offset within that interval has already passed.
    """
    return max(
        (
            (release_at // interval - (now + _RELEASE_INTERVAL_SECONDS) // interval)
            * interval
            if interval
            else release_at - now
        ),
        0,
    )


def _commit_time(commit_times: Sequence[float]) -> Column:
    """Return the first commit time at or after a row's file was written, falling back to the write time."""
    written_at = col("_metadata.file_modification_time").cast("double")
    later_commits = F.filter(
        lit(list(commit_times)).cast("array<double>"), lambda ts: ts >= written_at
    )
    return coalesce(array_min(later_commits), written_at)


def _with_request_decision_times(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Add each injection alert's request arrival time as `decided`, matching the n-th alert to the n-th delivery."""

    def add_delivery_number(df: DataFrame, order_by: str) -> DataFrame:
        return df.withColumn(
            "delivery",
            row_number().over(Window.partitionBy(*_REQUEST_KEY).orderBy(order_by)),
        )

    requests = events.where(kinds.is_web_request()).select(
        *_REQUEST_KEY, col("kafka_ts").alias("decided")
    )
    requests = bloom_semi_join(requests, alerts, _REQUEST_KEY)
    matched = add_delivery_number(alerts, "readable_at").join(
        add_delivery_number(requests, "decided"), [*_REQUEST_KEY, "delivery"]
    )
    return matched.withColumn("window_wait", lit(0.0))


def _with_window_decision_times(
    alerts: DataFrame, events: DataFrame, rules: Rules
) -> DataFrame:
    """Add `decided`, the earliest arrival that can close each alert's window, and the `window_wait` until then."""
    alert_type = when(kinds.is_failed_login(), grading.BRUTE_FORCE).when(
        kinds.is_connection(), grading.PORT_SCAN
    )
    relevant_events = events.withColumn("alert_type", alert_type).where(
        isnotnull("alert_type")
    )
    windows = (
        relevant_events.groupBy(
            "alert_type",
            "src_ip",
            period_start("event_ts", rules.window).alias("window_start"),
        )
        .agg(F.min("kafka_ts").alias("opened"))
        .withColumn(
            "at",
            -unix_micros(
                shift_timestamp("window_start", rules.window + rules.detection_delay)
            ),
        )
    )
    arrivals = relevant_events.select(
        "alert_type",
        (-unix_micros("event_ts")).alias("at"),
        col("kafka_ts").alias("decided"),
    )
    timings = running_totals(
        arrivals, windows.join(alerts, _WINDOW_KEY), ["alert_type"], {"decided": F.min}
    )
    return timings.withColumn(
        "window_wait",
        greatest(micros_between("opened", "decided") / to_micros(SECOND), lit(0.0)),
    )
