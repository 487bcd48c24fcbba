"""Activity profiles per source IP, across all three log sources."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from lakewarden.functions import kinds
from lakewarden.functions.times import DAY, period_index


def build_ip_profiles(
    events: DataFrame,
    period: timedelta,
    facets: dict[str, Column],
    sums: dict[str, Column],
) -> DataFrame:
    """Aggregate events into one row per source IP, in a single pass.

    Besides `event_count`, `first_seen`, `last_seen` and the given `sums`, each facet `x` adds `x`
    (its distinct count), `x_top` (its most frequent value) and `x_peak` (that value's event count).
    The built-in facet `periods` is the event time bucketed by `period`.

    Events are pre-aggregated per IP, facet and value. This distributes a hot IP over many tasks
    and avoids holding any set or histogram in memory.
    """
    facets = {"periods": period_index("event_ts", period), **facets}
    facet_values = posexplode(
        array(*(expr.cast("string") for expr in facets.values()))
    ).alias("facet", "value")
    value_counts = (
        events.select(
            "src_ip",
            "event_ts",
            *(expr.cast("long").alias(name) for name, expr in sums.items()),
            facet_values,
        )
        .where(isnotnull("value"))
        .groupBy("src_ip", "facet", "value")
        .agg(
            count("*").alias("event_count"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )
    # Every event has exactly one period, so summing over that facet alone avoids double counting.
    agg_exprs = [
        F.sum(when(col("facet") == 0, zeroifnull(name))).alias(name)
        for name in ("event_count", *sums)
    ]
    for facet_index, name in enumerate(facets):
        in_facet = col("facet") == facet_index
        agg_exprs += [
            count_if(in_facet).alias(name),
            F.max(when(in_facet, col("event_count")).otherwise(0)).alias(
                f"{name}_peak"
            ),
            F.min(when(in_facet, struct(-col("event_count"), "value"))).value.alias(
                f"{name}_top"
            ),
        ]
    time_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    return value_counts.groupBy("src_ip").agg(*time_bounds, *agg_exprs)


def target_facets() -> dict[str, Column]:
    """Return the facets for what an IP targets: accounts, destination ports and destination IPs."""
    return {
        "accounts": when(kinds.is_login(), col("user_name")),
        "ports": when(kinds.is_connection(), col("dst_port")),
        "targets": when(kinds.is_connection(), col("dst_ip")),
    }


def activity_profiles(events: DataFrame) -> DataFrame:
    """Build the per-IP activity summary that analysts look up during triage."""
    profiles = build_ip_profiles(
        events,
        period=DAY,
        facets={
            **target_facets(),
            "agents": when(kinds.is_web_request(), col("user_agent")),
        },
        sums={
            "failed_logins": kinds.is_failed_login(),
            "denied": kinds.is_denied_connection(),
            "web_errors": kinds.is_web_error(),
            "total_bytes": col("bytes"),
        },
    )
    return profiles.withColumnsRenamed(
        {"periods": "active_days", "agents_top": "top_agent"}
    ).select(
        *("src_ip", "event_count", "first_seen", "last_seen", "active_days"),
        *(
            "failed_logins",
            "accounts",
            "denied",
            "ports",
            "targets",
            "web_errors",
            "top_agent",
            "total_bytes",
        ),
    )
