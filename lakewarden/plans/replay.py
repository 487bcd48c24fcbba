"""Reprocess stored raw messages without the broker: full replay, date backfill and quarantine recovery."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from lakewarden import schemas
from lakewarden.functions.rows import bloom_semi_join, union_all
from lakewarden.operators.dedup import deduplicate_messages, with_tie_breaker
from lakewarden.operators.detections import detect_all
from lakewarden.operators.parsing import (
    accepted,
    parse_messages,
    filter_rejected,
    repair_messages,
    with_event_date,
)
from lakewarden.plans.event_table import insert_new_events, filter_new_events
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources import tables
from lakewarden.sources.lake import Lake
from lakewarden.sources.scratch import stored

# Maps each table to its grouping column (if any) and its timestamp column.
_INVENTORY_COLUMNS = {
    tables.RAW_EVENTS: (None, "kafka_ts"),
    tables.QUARANTINE: ("rejection_reason", "kafka_ts"),
    tables.EVENTS: ("source", "event_ts"),
    tables.BRUTEFORCE_ALERTS: ("severity", "window_start"),
    tables.PORTSCAN_ALERTS: ("severity", "window_start"),
    tables.SQLI_ALERTS: ("severity", "event_ts"),
}


def replay_archive(
    archive: DataFrame, lake: Lake, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the lake's quarantine, event and alert tables by reprocessing the archive.

    A replay drops no late data and emits every window. Use a lake that no stream writes to. The
    archive is parsed once into an intermediate table, from which each output reads only the columns it needs.
    """
    for table in tables.DERIVED_TABLES:
        lake.check_writable(table)
    parsed = parse_messages(with_tie_breaker(archive)).drop("kafka_key", "ts")
    parsed = stored(
        parsed.withColumn(
            "raw_json", when(isnotnull("rejection_reason"), col("raw_json"))
        ),
        "parsed",
    )
    valid = accepted(parsed).drop("raw_json")
    events = with_event_date(deduplicate_messages(valid))
    alerts = dict(zip(tables.ALERT_TABLES, detect_all(valid, rules)))
    lake.replace_all(
        {tables.QUARANTINE: filter_rejected(parsed), tables.EVENTS: events, **alerts}
    )


def get_events_for_dates(archive: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the earliest arrival of each archived event, if its event date is in `dates`.

    Detail columns are nulled for messages from other dates, which are only needed for deduplication.
    A Bloom filter limits the shuffle to messages that may share an ID with the target dates.
    """
    is_target_date = col("event_date").isin(*dates)
    valid = with_event_date(accepted(parse_messages(with_tie_breaker(archive)))).drop(
        "kafka_key", "raw_json"
    )
    detail_columns = {
        name: when(is_target_date, col(name)) for name in schemas.DETAIL_COLUMNS
    }
    valid = stored(valid.withColumns(detail_columns), "arrivals")
    candidates = bloom_semi_join(valid, valid.where(is_target_date), ["event_id"])
    return with_event_date(deduplicate_messages(candidates)).where(is_target_date)


def backfill_events(archive: DataFrame, lake: Lake, dates: Collection[date]) -> None:
    """Rebuild the given date partitions of the event table, restoring late events dropped by the stream.

    The whole archive is scanned, because an event for those dates may have arrived at any time. Other
    partitions are left untouched, and IDs that already exist in them are skipped. Events that
    `recover_quarantine` added to these dates fail validation in the archive, so rerun it afterwards.
    """
    events = stored(get_events_for_dates(archive, dates), "backfill")
    lake.finish_rewrites(tables.EVENTS)
    other_partitions = lake.read(tables.EVENTS).where(~col("event_date").isin(*dates))
    backfilled = stored(filter_new_events(events, events, other_partitions), "backfill")
    for day in dates:
        lake.replace_partition(tables.EVENTS, day, backfilled)


def recover_quarantine(quarantined: DataFrame, lake: Lake) -> DataFrame:
    """Reparse and repair quarantined messages, and return them with their old and new rejection reasons.

    Recovered events are inserted only if their ID is new, so the job is idempotent. Messages that still fail
    are written to a separate table with their new reason, because the stream owns the main quarantine table.
    """
    retried = repair_messages(
        parse_messages(quarantined.withColumnRenamed("rejection_reason", "old_reason"))
    )
    retried = stored(retried, "quarantine-retry")
    insert_new_events(lake, deduplicate_messages(accepted(retried)))
    lake.replace(tables.REMAINING_QUARANTINE, filter_rejected(retried))
    return retried.withColumnRenamed("rejection_reason", "new_reason")


def summarize_tables(
    lake: Lake, target_tables: Iterable[tables.Table] = tables.INGEST_TABLES
) -> DataFrame:
    """Return each table's row count and time range, grouped by rejection reason, source or severity."""

    def read_with_label(table: tables.Table) -> DataFrame:
        label_col, ts_col = _INVENTORY_COLUMNS[table]
        return (
            lake.read(table)
            .select(lit(table.name), label_col or lit("all"), ts_col)
            .toDF("table_name", "label", "ts")
        )

    return (
        union_all(map(read_with_label, target_tables))
        .groupBy("table_name", "label")
        .agg(
            count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
