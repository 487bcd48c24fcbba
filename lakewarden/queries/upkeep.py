"""Table maintenance queries: partitioning, incremental loads, retention and quarantine recovery."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull

from lakewarden import schemas
from lakewarden.functions.rows import create_literal_df
from lakewarden.functions.times import utc
from lakewarden.operators.alerts import alert_feed
from lakewarden.operators.dedup import deduplicate_events
from lakewarden.operators.parsing import (
    parse_messages,
    filter_rejected,
    with_event_date,
)
from lakewarden.operators.reports import daily_logins
from lakewarden.plans.daily_alerts import LIVE_DAILY_ALERTS, upsert_daily_alerts
from lakewarden.plans.event_table import merge_events
from lakewarden.plans.replay import recover_quarantine
from lakewarden.plans.reputation_list import apply_feed_changes, read_active_indicators
from lakewarden.plans.retention import expire_events, expired_totals
from lakewarden.queries import inputs
from lakewarden.sources.extracts import read_extract
from lakewarden.sources.lake import Lake
from lakewarden.sources.playback import split_at
from lakewarden.sources.scratch import stored
from lakewarden.sources.tables import EVENTS

LOGIN_DAYS = (date(2025, 3, 8), date(2025, 3, 10))
EVENT_BATCH_CUTS = (utc("2025-03-10"), utc("2025-03-16"))
ALERT_BATCH_CUTS = (utc("2025-02-01 12:00"), utc("2025-03-16 12:00"))
FEED_BATCH_CUTS = (utc("2025-02-17"), utc("2025-03-10"))


def event_partition_scan(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = LOGIN_DAYS
) -> DataFrame:
    """Write events partitioned by date and source, then count logins in a date range using partition pruning."""
    events = Lake.scratch(spark).replace(
        EVENTS, with_event_date(deduplicate_events(inputs.events(spark, data_dir)))
    )
    return daily_logins(events.where(col("event_date").between(*days)))


def incremental_event_merge(
    spark: SparkSession,
    data_dir: str,
    cuts: tuple[datetime, datetime] = EVENT_BATCH_CUTS,
) -> DataFrame:
    """Merge events into a new table in three batches split by arrival time, then retry the second batch."""
    lake = Lake.scratch(spark)
    first, second, third = split_at(inputs.events(spark, data_dir), "kafka_ts", cuts)
    results = [
        (batch_no, *merge_events(lake, batch))
        for batch_no, batch in enumerate([first, second, third, second], start=1)
    ]
    schema = "batch_no int, input_rows long, inserted long, skipped long, dates_touched long, table_rows long"
    return create_literal_df(spark, results, schema)


def event_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = inputs.AS_OF
) -> DataFrame:
    """Write events, apply seven-day retention twice, and count expired and retained rows by date and source."""
    lake = Lake.scratch(spark)
    partition_cols = list(EVENTS.partition_by)
    events = lake.replace(
        EVENTS, with_event_date(deduplicate_events(inputs.events(spark, data_dir)))
    )
    counts_before = stored(
        events.groupBy(partition_cols).agg(count("*").alias("rows_before")),
        "rows-before",
    )
    for _run in ("first", "retry"):
        expire_events(lake, inputs.alerts(spark, data_dir).bruteforce, as_of)
    counts_after = (
        lake.read(EVENTS).groupBy(partition_cols).agg(count("*").alias("rows_after"))
    )
    return (
        counts_before.join(counts_after, partition_cols, "left")
        .join(expired_totals(lake), partition_cols, "left")
        .fillna(0)
    )


def incremental_alerts_daily(
    spark: SparkSession,
    data_dir: str,
    cuts: tuple[datetime, datetime] = ALERT_BATCH_CUTS,
) -> DataFrame:
    """Upsert the daily mart in three batches: alerts between the cutoffs, newer ones, then older and undated ones."""
    lake = Lake.scratch(spark)
    feed = alert_feed(inputs.alerts(spark, data_dir))
    older, middle, newer = split_at(
        feed.where(isnotnull("detected_at")), "detected_at", cuts
    )
    for batch_no, batch in enumerate(
        [middle, newer, older.unionByName(feed.where(isnull("detected_at")))], start=1
    ):
        upsert_daily_alerts(lake, batch, batch_no)
    return lake.read(LIVE_DAILY_ALERTS)


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the archive's rejected messages with repairs enabled, recovering those that now pass validation."""
    archive = inputs.read_archive(spark, data_dir)
    quarantined = filter_rejected(parse_messages(archive)).select(
        *archive.columns, "rejection_reason"
    )
    outcomes = recover_quarantine(quarantined, Lake.scratch(spark))
    return outcomes.select(
        *schemas.POSITION_COLUMNS,
        "old_reason",
        "new_reason",
        "event_id",
        "event_ts",
        "source"
    )


def threat_feed_upsert(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = FEED_BATCH_CUTS
) -> DataFrame:
    """Apply the reputation change log in batches and return the active indicators."""
    lake = Lake.scratch(spark)
    for changes in split_at(
        read_extract(spark, data_dir, "threat_feed"), "received_at", cuts
    ):
        apply_feed_changes(lake, changes)
    return read_active_indicators(lake)
