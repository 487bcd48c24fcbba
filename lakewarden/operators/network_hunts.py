"""Threat hunts for firewall and web activity missed by the per-minute scan rule and plain signature matching."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    isnotnull,
    lag,
    lit,
    sort_array,
    sqrt,
    try_multiply,
    unix_micros,
    when,
)

from lakewarden.functions import grading, kinds
from lakewarden.functions.http import matches_signature, may_be_encoded, url_decode
from lakewarden.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    period_start,
    utc_date,
)
from lakewarden.operators.ordered import TIME_BLOCK
from lakewarden.settings import DEFAULT_RULES, Rules


def _ports_per_window(connections: DataFrame, rules: Rules) -> DataFrame:
    windows = connections.groupBy(
        "src_ip", period_start("event_ts", rules.window).alias("window_start")
    )
    return windows.agg(count_distinct("dst_port").alias("ports"))


def _connections_with_destination(events: DataFrame) -> DataFrame:
    return events.where(
        kinds.is_connection() & isnotnull("dst_ip") & isnotnull("dst_port")
    )


def detect_slow_scans(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find source IPs that reach the port-scan threshold over a day but not in any single window."""
    daily_keys = ["event_date", "src_ip"]
    probes = events.where(kinds.is_connection() & isnotnull("dst_port"))
    daily_stats = probes.groupBy(
        utc_date("event_ts").alias("event_date"), "src_ip"
    ).agg(
        count_distinct("dst_port").alias("distinct_ports"),
        count_distinct("dst_ip").alias("targets"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )
    peak_rates = (
        _ports_per_window(probes, rules)
        .groupBy(utc_date("window_start").alias("event_date"), "src_ip")
        .agg(F.max("ports").alias("minute_peak"), count("*").alias("active_minutes"))
    )
    return (
        daily_stats.where(col("distinct_ports") >= rules.port_scan_threshold)
        .join(
            peak_rates.where(col("minute_peak") < rules.port_scan_threshold), daily_keys
        )
        .select(
            *daily_keys,
            "distinct_ports",
            "minute_peak",
            "active_minutes",
            "targets",
            "first_seen",
            "last_seen",
        )
    )


def detect_host_sweeps(events: DataFrame, min_targets: int = 20) -> DataFrame:
    """Find source IPs that probe one port on many hosts within a clock hour, and list the hosts they reached."""
    sweep_keys = ["hour_start", "src_ip", "dst_port"]
    return (
        _connections_with_destination(events)
        .withColumn("hour_start", period_start("event_ts", HOUR))
        .groupBy(*sweep_keys, "dst_ip")
        .agg(
            count("*").alias("attempts"),
            bool_or(kinds.is_allowed_connection()).alias("reached"),
        )
        .groupBy(*sweep_keys)
        .agg(
            count("*").alias("targets"),
            F.sum("attempts").alias("connection_attempts"),
            sort_array(collect_list(when(col("reached"), col("dst_ip")))).alias(
                "reached_hosts"
            ),
        )
        .where(col("targets") >= min_targets)
    )


def find_exposed_services(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find the hosts and ports to which the firewall allowed connections during a port scan."""
    windows = _ports_per_window(events.where(kinds.is_connection()), rules)
    scans = windows.where(col("ports") >= rules.port_scan_threshold)
    allowed_connections = (
        _connections_with_destination(events.where(kinds.is_allowed_connection()))
        .groupBy(
            "src_ip",
            period_start("event_ts", rules.window).alias("window_start"),
            "dst_ip",
            "dst_port",
        )
        .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    )
    return (
        allowed_connections.join(scans, ["src_ip", "window_start"])
        .groupBy("dst_ip", "dst_port")
        .agg(
            count_distinct("src_ip").alias("scanners"),
            count("*").alias("scans"),
            F.min("first").alias("first_found"),
            F.max("last").alias("last_found"),
        )
    )


def detect_beaconing(
    events: DataFrame, min_connections: int = 10, min_regularity: int = 10
) -> DataFrame:
    """Find periodic connections whose mean gap is at least `min_regularity` times the gaps' standard deviation."""
    flow_keys = ["src_ip", "dst_ip", "dst_port"]
    flow_stats = _aggregate_gaps(
        _connections_with_destination(events).select(*flow_keys, "event_ts").distinct(),
        flow_keys,
    )
    # Scale the variance and squared mean by the squared gap count to keep both as exact integers.
    gap_count = col("connections") - 1
    squared_mean = _squared_gap("first_seen", "last_seen")
    variance = try_multiply("squares", gap_count) - squared_mean
    is_periodic = try_multiply(variance, lit(min_regularity**2)) <= squared_mean
    return flow_stats.where(
        (col("connections") >= min_connections) & is_periodic
    ).select(
        *flow_keys,
        "connections",
        "first_seen",
        "last_seen",
        (
            micros_between("first_seen", "last_seen") / gap_count / to_micros(SECOND)
        ).alias("mean_gap_s"),
        (sqrt(variance) / gap_count / to_micros(SECOND)).alias("sd_gap_s"),
    )


def _aggregate_gaps(connections: DataFrame, flow_keys: Sequence[str]) -> DataFrame:
    """Compute each flow's connection count, first and last timestamps, and sum of squared gaps (`squares`).

    Gaps are computed within short time blocks and then between blocks to avoid a full sort of a high-volume flow.
    """
    within_block = Window.partitionBy(*flow_keys, "block").orderBy("event_ts")
    across_blocks = Window.partitionBy(*flow_keys).orderBy("block")
    return (
        connections.withColumn("block", floor_div(unix_micros("event_ts"), TIME_BLOCK))
        .withColumn(
            "square", _squared_gap(lag("event_ts").over(within_block), "event_ts")
        )
        .groupBy(*flow_keys, "block")
        .agg(
            count("*").alias("times"),
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
            F.sum("square").alias("inner_squares"),
        )
        .withColumn("square", _squared_gap(lag("last").over(across_blocks), "first"))
        .groupBy(*flow_keys)
        .agg(
            F.sum("times").alias("connections"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.sum(col("inner_squares") + col("square")).alias("squares"),
        )
    )


def _squared_gap(start: Column | str, end: str) -> Column:
    gap = coalesce(micros_between(start, end), lit(0)).cast("decimal(18,0)")
    return gap * gap


def detect_encoded_sqli(
    events: DataFrame, max_decode_depth: int = 2, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find requests whose path matches a signature only after URL decoding, and report the decoding rounds needed."""
    path = col("http_path")
    path_variants = accumulate(
        range(max_decode_depth), lambda text, _: url_decode(text), initial=path
    )
    match_depth = coalesce(
        *(
            when(matches_signature(text, rules.signatures.values()), depth)
            for depth, text in enumerate(path_variants)
        )
    )
    return events.where(
        kinds.is_web_request() & may_be_encoded(path) & (match_depth > 0)
    ).select(
        "event_id",
        "event_ts",
        "src_ip",
        "http_path",
        "http_status",
        match_depth.alias("rounds"),
        grading.sqli_severity(col("http_status")).alias("severity"),
    )
