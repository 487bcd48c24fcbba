"""Graph analyses of log events: attack campaigns, lateral movement and network exposure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from lakewarden.functions import kinds
from lakewarden.functions.times import HOUR, period_index
from lakewarden.operators.graphs import (
    connected_components,
    temporal_reachability,
    page_rank,
)
from lakewarden.sources.scratch import stored

# SSH, SMB and RDP.
REMOTE_ACCESS_PORTS = (22, 445, 3389)


def attack_campaigns(events: DataFrame) -> DataFrame:
    """Group source IPs linked, directly or transitively, by failed logins to the same account in the same hour.

    Each IP gets an edge only to the minimum `src_ip` for that account and hour, which gives the same
    connected components as linking every pair. A campaign is identified by its minimum `src_ip`.
    """
    target_keys = ["user_name", "hour"]
    failures = events.where(kinds.is_failed_login() & isnotnull("user_name"))
    attempts = failures.select(
        "src_ip", "user_name", period_index("event_ts", HOUR).alias("hour")
    )
    targets = attempts.groupBy(*target_keys).agg(
        F.min("src_ip").alias("dst"), F.max("src_ip").alias("last")
    )
    targets = stored(targets.where(col("dst") != col("last")), "shared-targets")
    components = connected_components(
        attempts.join(targets, target_keys).select(col("src_ip").alias("src"), "dst")
    )

    addresses = (
        attempts.select("src_ip")
        .distinct()
        .join(components.toDF("src_ip", "component"), "src_ip", "left")
    )
    members = stored(
        addresses.withColumn("component", coalesce("component", "src_ip")),
        "campaign-members",
    )
    campaigns = members.groupBy("component").agg(
        F.min("src_ip").alias("campaign"), count("*").alias("campaign_size")
    )
    return members.join(stored(campaigns, "campaigns"), "component").drop("component")


def lateral_reach(
    bruteforce: DataFrame, events: DataFrame, ports: Sequence[int] = REMOTE_ACCESS_PORTS
) -> DataFrame:
    """Find hosts reachable by critical brute-force attackers through successive allowed remote-access connections."""
    critical_alerts = bruteforce.where(col("severity") == "critical").dropna(
        subset=["src_ip", "window_start"]
    )
    origins = critical_alerts.groupBy(col("src_ip").alias("node")).agg(
        F.min("window_start").alias("reached_at")
    )
    edges = _allowed_edges(events.where(col("dst_port").isin(*ports)))
    return temporal_reachability(origins, edges).withColumnRenamed("node", "address")


def exposure_ranks(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank over allowed connections to measure each host's exposure to direct and indirect traffic."""
    return page_rank(_allowed_edges(events).drop("time"), iterations).withColumnRenamed(
        "node", "address"
    )


def _allowed_edges(events: DataFrame) -> DataFrame:
    allowed = events.where(
        kinds.is_allowed_connection() & (col("src_ip") != col("dst_ip"))
    )
    return allowed.select("src_ip", "dst_ip", "event_ts").toDF("src", "dst", "time")
