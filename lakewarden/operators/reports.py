"""Queries for the dashboard and the hourly report."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    row_number,
    when,
)

from lakewarden.functions import kinds
from lakewarden.functions.times import MINUTE, clock, period_start, shift_timestamp
from lakewarden.operators.alerts import FEED_COLUMNS
from lakewarden.settings import DEFAULT_RULES, LOG_SOURCES, Rules


def event_totals(events: DataFrame) -> DataFrame:
    """Return a single row with the counts of events and distinct source IPs."""
    return events.agg(
        count("*").alias("event_count"), count_distinct("src_ip").alias("source_ips")
    )


def count_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Return a single row with the row count in `output_col`."""
    return df.agg(count("*").alias(output_col))


def headline_counters(
    events: DataFrame, feed: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return a single row with the counts of events, source IPs, alerts and quarantined messages."""
    counter_inputs = {"alert_count": feed, "quarantined": quarantine}
    return event_totals(events).withColumns(
        {name: count_rows(df, name).scalar() for name, df in counter_inputs.items()}
    )


def count_alerts_by(feed: DataFrame, column: str) -> DataFrame:
    """Count alerts per non-null value of `column`, most frequent first."""
    counts = (
        feed.where(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("alert_count"))
    )
    return counts.orderBy(desc("alert_count"), column)


def latest_alerts(feed: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest alerts, numbered from 1. Only the top `limit` rows reach the unpartitioned window."""
    order_by = [
        desc_nulls_last("detected_at"),
        *map(asc_nulls_last, ("src_ip", "alert_type", "severity")),
    ]
    latest = feed.orderBy(*order_by).limit(limit)
    return latest.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), *FEED_COLUMNS
    )


def critical_report(
    alert_facts: DataFrame, as_of: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return critical alerts since `as_of` minus the report lookback, newest first, with their evidence."""
    is_recent = col("detected_at") >= shift_timestamp(
        clock(as_of), -rules.report_lookback
    )
    critical_alerts = alert_facts.where((col("severity") == "critical") & is_recent)
    return critical_alerts.select(
        "alert_type", "src_ip", "evidence", "detected_at"
    ).orderBy(desc("detected_at"))


def volume_per_minute(events: DataFrame) -> DataFrame:
    """Count events per minute and log source, in time order. Minutes without events are omitted."""
    grouped = events.groupBy(
        period_start("event_ts", MINUTE).alias("minute_start"), "source"
    )
    return grouped.agg(count("*").alias("event_count")).orderBy(
        "minute_start", "source"
    )


def volume_pivot(events: DataFrame) -> DataFrame:
    """Count events per minute, pivoted by log source. Empty cells are null and show as gaps in the chart."""
    source_counts = (
        F.sum(when(col("source") == source, 1)).alias(source) for source in LOG_SOURCES
    )
    return events.groupBy(period_start("event_ts", MINUTE).alias("minute_start")).agg(
        *source_counts
    )


def daily_logins(events: DataFrame) -> DataFrame:
    """Count logins, failures and distinct accounts per `event_date` and host."""
    return (
        events.where(kinds.is_login())
        .groupBy("event_date", "host")
        .agg(
            count("*").alias("logins"),
            count_if(kinds.is_failed_login()).alias("failures"),
            count_distinct("user_name").alias("accounts"),
        )
    )
