"""Update the daily alert mart incrementally for each batch, without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from lakewarden.functions.times import utc_date
from lakewarden.schemas import DAILY_ALERTS_BY_BATCH, DATE, INT, LONG, STRING, struct
from lakewarden.sources.lake import Lake, null_safe_isin
from lakewarden.sources.tables import Table

_MART_KEY = ("alert_date", "alert_type", "severity")

# Distinct attacker counts are not additive across batches, so each batch's counts are stored per IP.
CONTRIBUTIONS = Table(
    "marts",
    "alerts_daily_contributions",
    struct(
        alert_date=DATE,
        alert_type=STRING,
        severity=STRING,
        src_ip=STRING,
        alerts=LONG,
        batch_no=INT,
    ),
    partition_by=("alert_date", "batch_no"),
)
LIVE_DAILY_ALERTS = Table(
    "marts", "alerts_daily_live", DAILY_ALERTS_BY_BATCH, partition_by=("alert_date",)
)


def upsert_daily_alerts(lake: Lake, feed: DataFrame, batch_no: int) -> None:
    """Upsert a batch of alerts, overwriting only the affected date partitions. Replaying a batch is idempotent."""
    batch_df = feed.withColumns(
        {"alert_date": utc_date("detected_at"), "batch_no": lit(batch_no)}
    )
    affected_dates = [
        row.alert_date for row in batch_df.select("alert_date").distinct().collect()
    ]
    if not affected_dates:
        return
    counts_by_ip = batch_df.groupBy(*_MART_KEY, "src_ip", "batch_no").agg(
        count("*").alias("alerts")
    )
    lake.replace_partitions(CONTRIBUTIONS, counts_by_ip)
    totals = (
        lake.read(CONTRIBUTIONS)
        .where(null_safe_isin("alert_date", affected_dates))
        .groupBy(*_MART_KEY)
        .agg(
            F.sum("alerts").alias("alert_count"),
            count_distinct("src_ip").alias("distinct_attackers"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
    )
    lake.replace_partitions(LIVE_DAILY_ALERTS, totals)
