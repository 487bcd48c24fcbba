"""Tables that streaming queries keep up to date between batch rebuilds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    session_window,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions import kinds
from lakewarden.functions.times import (
    MINUTE,
    to_interval_string,
    is_future_dated,
    period_start,
    utc_date,
)
from lakewarden.operators.alerts import Alerts, alert_fact, threat_actors
from lakewarden.operators.detections import aggregate_by_ip_window
from lakewarden.schemas import DATE, LONG, STRING, THREAT_ACTOR, TIMESTAMP, struct
from lakewarden.session import configured
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.files import SharedPath
from lakewarden.sources.scratch import cached
from lakewarden.sources.tables import Table
from lakewarden.streaming.outputs import Outputs
from lakewarden.streaming.recent import WatermarkFilter

SESSION_GAP = timedelta(minutes=10)
# Exceeds the full timestamp range, so a watermark with this delay never advances.
_UNBOUNDED_DELAY = timedelta(days=4_000_000)
# Merge sessions before the shuffle so that a hot IP sends a few partial sessions instead of all its rows.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

FAILED_LOGINS = Table(
    "gold",
    "failed_logins",
    struct(window_start=TIMESTAMP, src_ip=STRING, failed_attempts=LONG),
)
LIVE_VOLUME = Table(
    "gold",
    "volume_live",
    struct(
        minute_start=TIMESTAMP,
        source=STRING,
        event_count=LONG,
        total_bytes=LONG,
        last_arrival=TIMESTAMP,
    ),
    key=("minute_start", "source"),
    newest_by=("event_count",),
)
LIVE_THREAT_ACTORS = Table(
    "gold",
    "threat_actors_live",
    THREAT_ACTOR,
    key=("src_ip",),
    newest_by=("total_alerts",),
)
SESSIONS = Table(
    "gold",
    "ip_sessions",
    struct(
        src_ip=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        event_count=LONG,
        source_count=LONG,
        failed_logins=LONG,
        ended_on=DATE,
    ),
    partition_by=("ended_on",),
)


def start_failed_logins(
    events: DataFrame, outputs: Outputs, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append failed login counts per IP as each window closes. Late rows for closed windows are dropped."""
    counts = aggregate_by_ip_window(
        events.where(kinds.is_failed_login()), rules, failed_attempts=count("*")
    )
    return outputs.append(FAILED_LOGINS, counts)


def start_live_volume(events: DataFrame, outputs: Outputs) -> StreamingQuery:
    """Upsert event volume per minute and source, including arbitrarily late events.

    There is no watermark, so state grows by one row per minute and source, regardless of traffic volume.
    """
    totals = events.groupBy(
        period_start("event_ts", MINUTE).alias("minute_start"), "source"
    ).agg(
        count("*").alias("event_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("kafka_ts").alias("last_arrival"),
    )
    return outputs.upsert(LIVE_VOLUME, totals)


def start_live_threat_actors(alerts: Alerts, outputs: Outputs) -> StreamingQuery:
    """Upsert one scored row per IP with alerts, using the same definition as the hourly mart."""
    actors = threat_actors(alert_fact(alerts).where(isnotnull("src_ip")))
    return outputs.upsert(LIVE_THREAT_ACTORS, actors)


class SessionJob:
    """Appends each IP's sessions once `rules.lateness` has passed. Inactivity longer than `gap` ends a session.

    State is held in Spark's session windows, which silently drop late rows. The query therefore also passes its
    input through, so late rows can be counted and written to the `skipped` table. Some of those may still have
    been included in a session. With unbounded lateness no row is late, and all sessions stay open until `finish`.
    """

    def __init__(
        self,
        events: DataFrame,
        outputs: Outputs,
        rules: Rules = DEFAULT_RULES,
        gap: timedelta = SESSION_GAP,
    ):
        self._outputs = outputs
        events = events.withColumn("is_ahead", is_future_dated(rules.max_clock_lead))
        input_df = events.select(
            "src_ip",
            "source",
            "outcome",
            unix_micros("event_ts").alias("at"),
            "is_ahead",
        )
        self._admission = WatermarkFilter(
            SESSIONS, input_df.drop("is_ahead").schema, outputs, rules.lateness
        )
        self.skipped = self._admission.skipped
        sessions = (
            events.where(~col("is_ahead"))
            .withWatermark(
                "event_ts",
                to_interval_string(
                    _UNBOUNDED_DELAY if rules.lateness is None else rules.lateness
                ),
            )
            .groupBy("src_ip", session_window("event_ts", to_interval_string(gap)))
            .agg(
                F.min("event_ts").alias("started_at"),
                F.max("event_ts").alias("ended_at"),
                # State can only be read back if it has no repeated aggregate function and no set.
                # The sketch is exact up to thousands of distinct values.
                F.sum(lit(1)).alias("event_count"),
                theta_sketch_agg(xxhash64("source")).alias("sources"),
                count_if(kinds.is_failed_login()).alias("failed_logins"),
            )
            .drop("session_window")
        )
        self._columns = sessions.columns
        self._stream = sessions.unionByName(input_df, allowMissingColumns=True)

    def start(self) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        with configured(self._outputs.lake.spark, _LOCAL_SESSION_MERGE_CONF):
            return self._outputs.each_batch(SESSIONS, self._stream, self._process)

    def finish(self) -> None:
        """Flush open sessions from Spark's state store once the stream has stopped permanently."""
        checkpoint = self._outputs.checkpoint(SESSIONS)
        spark = self._outputs.lake.spark
        if SharedPath(spark, f"{checkpoint}/commits").data_files():
            state = spark.read.format("statestore").load(checkpoint).select("value.*")
            self._append(
                state.drop("session_window").toDF(*self._columns), may_be_retry=True
            )

    def results(self) -> DataFrame:
        """Read all closed sessions from the output table."""
        return self._outputs.lake.read(SESSIONS).drop("ended_on")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), self._admission.sorting(
            batch_df.where(isnotnull("at")), batch_id, keep_rows=False
        ):
            self._append(
                batch_df.where(isnull("at")), self._admission.recent.may_be_retry
            )

    def _append(self, sessions: DataFrame, may_be_retry: bool) -> None:
        derived_columns = {
            "source_count": theta_sketch_estimate("sources"),
            "ended_on": utc_date("ended_at"),
        }
        append = (
            self._outputs.lake.append_missing
            if may_be_retry
            else self._outputs.lake.append
        )
        append(SESSIONS, sessions.withColumns(derived_columns))
