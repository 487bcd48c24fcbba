"""Event retention: expire old events, keeping their daily totals and all events from critical attackers."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    isnull,
    lit,
    when,
    zeroifnull,
)

from lakewarden.schemas import DATE, LONG, STRING, TIMESTAMP, struct
from lakewarden.sources.compaction import upsert
from lakewarden.sources.lake import DELTA, Lake, relative_file_path
from lakewarden.sources.scratch import stored
from lakewarden.sources.tables import EVENTS, Table

DEFAULT_RETENTION = timedelta(days=7)

# Totals are keyed by data file, so a rerun on the same files overwrites them instead of double counting.
EXPIRED_BY_FILE = Table(
    "silver",
    "expired_events",
    struct(
        event_date=DATE,
        source=STRING,
        file=STRING,
        rows_expired=LONG,
        bytes_expired=LONG,
        noted_at=TIMESTAMP,
    ),
    key=("event_date", "source", "file"),
    newest_by=("noted_at",),
)


def expire_events(
    lake: Lake,
    bruteforce_alerts: DataFrame,
    as_of: datetime | None = None,
    retention: timedelta = DEFAULT_RETENTION,
) -> int:
    """Remove events dated before the retention cutoff and return the number removed.

    Events from IPs with a critical brute-force alert are retained. Only files with expired rows are replaced; like
    all replaced files, they are moved to the lake's `retired` folder. Totals are persisted before any file is moved.
    """
    if lake.table_format == DELTA:
        raise ValueError("retention works on files, which a Delta table manages itself")
    cutoff = (
        ((as_of or datetime.now(timezone.utc)) - retention)
        .astimezone(timezone.utc)
        .date()
    )
    lake.finish_rewrites(EVENTS)
    old_partitions = [
        path
        for path in lake.folder(EVENTS).children()
        if "event_date=" < path.name < f"event_date={cutoff}"
    ]
    old_files = [
        f"{partition.name}/{name}"
        for partition in old_partitions
        for name in partition.data_files()
    ]
    if not old_files:
        return 0
    critical_ips = bruteforce_alerts.where(col("severity") == "critical").select(
        "src_ip", lit(True).alias("is_held")
    )
    exempt_ips = stored(critical_ips.distinct(), "held-addresses")

    old_events = lake.read_files(EVENTS, old_files).withColumn(
        "file", relative_file_path(EVENTS)
    )
    old_events = old_events.where(col("event_date") < cutoff)
    is_expired = isnull("is_held")
    totals = (
        old_events.join(exempt_ips, "src_ip", "left")
        .groupBy(*EXPIRED_BY_FILE.key)
        .agg(
            count_if(is_expired).alias("rows_expired"),
            zeroifnull(F.sum(when(is_expired, col("bytes")))).alias("bytes_expired"),
            current_timestamp().alias("noted_at"),
        )
    )
    totals = stored(totals, "expiring")
    upsert(lake, EXPIRED_BY_FILE, totals)

    expired_counts = dict(
        totals.where(col("rows_expired") > 0).select("file", "rows_expired").collect()
    )
    if expired_counts:
        retained = lake.read_files(EVENTS, expired_counts).join(
            exempt_ips, "src_ip", "left_semi"
        )
        lake.replace_files(
            EVENTS,
            expired_counts,
            retained.hint("rebalance", *map(col, EVENTS.partition_by)),
        )
    return sum(expired_counts.values())


def expired_totals(lake: Lake) -> DataFrame:
    """Return the count and total bytes of expired events by date and source."""
    aggregations = F.sum("rows_expired").alias("rows_expired"), F.sum(
        "bytes_expired"
    ).alias("bytes_expired")
    return lake.read(EXPIRED_BY_FILE).groupBy(*EVENTS.partition_by).agg(*aggregations)
