"""Publish the dashboard data as small tables that any front end can read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakewarden.functions.rows import union_all
from lakewarden.operators.alerts import alert_feed
from lakewarden.operators.reports import (
    count_alerts_by,
    headline_counters,
    latest_alerts,
    volume_pivot,
)
from lakewarden.plans.marts import read_alerts
from lakewarden.schemas import INT, LONG, STRING, TIMESTAMP, struct
from lakewarden.settings import LOG_SOURCES
from lakewarden.sources.lake import Lake
from lakewarden.sources.tables import EVENTS, QUARANTINE, Table

TOTALS = Table("dashboard", "totals", struct(panel=STRING, label=STRING, total=LONG))
LATEST_ALERTS = Table(
    "dashboard",
    "latest_alerts",
    struct(
        row_no=INT,
        detected_at=TIMESTAMP,
        src_ip=STRING,
        alert_type=STRING,
        severity=STRING,
    ),
)
VOLUME = Table(
    "dashboard",
    "volume",
    struct(minute_start=TIMESTAMP, **dict.fromkeys(LOG_SOURCES, LONG)),
)


def read_dashboard_inputs(lake: Lake) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the current events, alert feed and quarantine. The feed does not depend on a mart refresh."""
    return lake.read(EVENTS), alert_feed(read_alerts(lake)), lake.read(QUARANTINE)


def panel_totals(
    events: DataFrame, feed: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return the headline counters and the data for both bar charts as (panel, label, total) rows."""
    counters = headline_counters(events, feed, quarantine).toDF(
        "events", "source_ips", "alerts", "quarantined"
    )
    panels = {
        "counter": counters.unpivot([], counters.columns, "label", "total"),
        "by_type": count_alerts_by(feed, "alert_type"),
        "by_severity": count_alerts_by(feed, "severity"),
    }
    return union_all(
        df.select(lit(panel), "*").toDF(*TOTALS.schema.names)
        for panel, df in panels.items()
    )


def publish_dashboard(
    lake: Lake, events: DataFrame, feed: DataFrame, quarantine: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite the three dashboard tables and return their stored contents, keyed by table name."""
    panels = {
        TOTALS: panel_totals(events, feed, quarantine),
        LATEST_ALERTS: latest_alerts(feed),
        VOLUME: volume_pivot(events),
    }
    return lake.replace_all(panels)
