"""Queries for the dashboard and its panels."""

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.rows import create_literal_df
from lakewarden.operators import alerts, reports
from lakewarden.operators.dedup import deduplicate_events
from lakewarden.operators.parsing import (
    parse_messages,
    filter_rejected,
    with_event_date,
)
from lakewarden.plans.dashboard import TOTALS, read_dashboard_inputs, publish_dashboard
from lakewarden.queries import inputs
from lakewarden.sources import tables
from lakewarden.sources.lake import Lake
from lakewarden.sources.scratch import stored


def _quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_rejected(parse_messages(inputs.read_archive(spark, data_dir)))


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's totals, latest alerts and event volume, and return the totals."""
    events = stored(
        deduplicate_events(
            inputs.events(spark, data_dir), ["event_ts", "source", "src_ip"]
        ),
        "unique-events",
    )
    quarantine = _quarantine(spark, data_dir)
    return publish_dashboard(
        Lake.scratch(spark), events, alert_feed(spark, data_dir), quarantine
    )[TOTALS.name]


def dashboard_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new lake's headline counters when empty, after loading events, and after loading alerts."""
    lake = Lake.scratch(spark)

    def read_counters() -> tuple:
        return tuple(reports.headline_counters(*read_dashboard_inputs(lake)).first())

    snapshots = [(1, *read_counters())]
    lake.replace(
        tables.EVENTS,
        with_event_date(deduplicate_events(inputs.events(spark, data_dir))),
    )
    snapshots.append((2, *read_counters()))
    lake.replace_all(dict(zip(tables.ALERT_TABLES, inputs.alerts(spark, data_dir))))
    snapshots.append((3, *read_counters()))
    schema = "stage int, event_count long, source_ips long, alert_count long, quarantined long"
    return create_literal_df(spark, snapshots, schema)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three alert tables into one feed that does not depend on the marts."""
    return alerts.alert_feed(inputs.alerts(spark, data_dir))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent alerts of any type."""
    return reports.latest_alerts(alert_feed(spark, data_dir))


def alerts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by type, most frequent first."""
    return reports.count_alerts_by(alert_feed(spark, data_dir), "alert_type")


def alerts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by severity, most frequent first."""
    return reports.count_alerts_by(alert_feed(spark, data_dir), "severity")


def alert_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all alerts."""
    return reports.count_rows(alert_feed(spark, data_dir), "alert_count")


def quarantine_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived messages that fail validation."""
    return reports.count_rows(_quarantine(spark, data_dir), "quarantined")


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events and distinct source IPs."""
    return reports.event_totals(
        deduplicate_events(inputs.events(spark, data_dir), ["src_ip"])
    )


def volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events per minute and log source."""
    return reports.volume_per_minute(
        deduplicate_events(inputs.events(spark, data_dir), ["event_ts", "source"])
    )


def volume_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events per minute, pivoted to one column per log source."""
    return reports.volume_pivot(
        deduplicate_events(inputs.events(spark, data_dir), ["event_ts", "source"])
    )
