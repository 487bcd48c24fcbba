"""Stage the three alert tables into a common schema and build the alert marts."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    desc,
    lit,
    md5,
)

from lakewarden import schemas
from lakewarden.functions.grading import severity_rank
from lakewarden.functions.rows import (
    exact_count_distinct,
    collect_sorted_set,
    union_all,
)
from lakewarden.functions.times import utc_date, utc_text
from lakewarden.operators.ordered import with_global_row_number

FEED_COLUMNS = ("detected_at", "src_ip", "alert_type", "severity")


class Alerts(NamedTuple):
    """The output of each detection."""

    bruteforce: DataFrame
    portscan: DataFrame
    sqli: DataFrame


def stage_alerts(alerts: Alerts) -> dict[str, DataFrame]:
    """Return each alert table in the common schema, keyed by view name. `evidence` is null if any part is null."""

    def stage(
        df: DataFrame,
        time_column: str,
        event_count: Column,
        evidence: list[Column | str],
    ) -> DataFrame:
        columns = {
            "detected_at": col(time_column),
            "event_count": event_count.cast("long"),
            "evidence": concat(*evidence),
        }
        return df.withColumns(columns).select(*FEED_COLUMNS, "event_count", "evidence")

    return {
        "stg_alerts_bruteforce": stage(
            alerts.bruteforce,
            time_column="window_start",
            event_count=col("failed_attempts"),
            evidence=[
                lit("failed logins: "),
                "failed_attempts",
                lit(", users targeted: "),
                "distinct_users",
            ],
        ),
        "stg_alerts_portscan": stage(
            alerts.portscan,
            time_column="window_start",
            event_count=col("connection_attempts"),
            evidence=[lit("distinct ports probed: "), "distinct_ports"],
        ),
        "stg_alerts_sqli": stage(
            alerts.sqli,
            time_column="event_ts",
            event_count=lit(1),
            evidence=["http_method", lit(" "), "http_path", lit(" -> "), "http_status"],
        ),
    }


def alert_id() -> Column:
    """Compute a staged alert's id as a content hash, so it is stable across rebuilds and shared by duplicates."""
    return md5(concat("alert_type", "src_ip", utc_text("detected_at"), "evidence"))


def build_fact_from_staged(staged: Iterable[DataFrame]) -> DataFrame:
    """Union the staged alerts into one fact table, adding ids and severity ranks."""
    derived_columns = {
        "alert_id": alert_id(),
        "severity_rank": severity_rank(col("severity")),
    }
    return (
        union_all(staged).withColumns(derived_columns).select(*schemas.ALERT_FACT.names)
    )


def alert_fact(alerts: Alerts) -> DataFrame:
    """Build the fact table with one row per alert of any type. Columns the caller does not use are pruned."""
    return build_fact_from_staged(stage_alerts(alerts).values())


def alert_feed(alerts: Alerts) -> DataFrame:
    """Return the detection time, source IP, type and severity of every alert."""
    return union_all(stage_alerts(alerts).values()).select(*FEED_COLUMNS)


def daily_alerts(fact: DataFrame) -> DataFrame:
    """Count alerts and distinct attackers per UTC date, type and severity."""
    return fact.groupBy(
        utc_date("detected_at").alias("alert_date"), "alert_type", "severity"
    ).agg(
        count("*").alias("alert_count"),
        count_distinct("src_ip").alias("distinct_attackers"),
    )


def threat_actors(fact: DataFrame) -> DataFrame:
    """Aggregate alerts per source IP. Supports batch and streaming DataFrames.

    The risk score multiplies the summed severity ranks by the number of techniques, so an IP
    that uses several techniques outranks one that is merely noisy.
    """
    technique_count = exact_count_distinct("alert_type")
    return fact.groupBy("src_ip").agg(
        count("*").alias("total_alerts"),
        technique_count.alias("attack_techniques"),
        collect_sorted_set("alert_type").alias("alert_types"),
        F.min("detected_at").alias("first_seen"),
        F.max("detected_at").alias("last_seen"),
        (F.sum("severity_rank") * technique_count).alias("risk_score"),
    )


def threat_ranking(fact: DataFrame) -> DataFrame:
    """Rank threat actors by descending risk score."""
    return with_global_row_number(
        threat_actors(fact),
        "risk_position",
        [desc("risk_score"), asc_nulls_last("src_ip")],
    )
