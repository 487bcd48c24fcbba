"""Backtests that evaluate the detection rules and their settings against stored events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    size,
    try_divide,
    when,
)

from lakewarden.functions import grading, kinds
from lakewarden.functions.http import matches_signature
from lakewarden.functions.rows import (
    create_literal_df,
    explode_constant_rows,
    bloom_semi_join,
)
from lakewarden.operators.alerts import alert_feed
from lakewarden.operators.detections import detect_all, aggregate_by_ip_window
from lakewarden.settings import DEFAULT_RULES, Rules

BRUTE_FORCE_CANDIDATES = (5, 10, 15, 20, 30, 50)
PORT_SCAN_CANDIDATES = (10, 20, 30, 40, 60, 100)


def threshold_sweep(
    events: DataFrame,
    brute_force_thresholds: Sequence[int] = BRUTE_FORCE_CANDIDATES,
    port_scan_thresholds: Sequence[int] = PORT_SCAN_CANDIDATES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count alerts, attackers and escalations per candidate threshold. Windows are aggregated only once."""
    failure_counts = aggregate_by_ip_window(
        events.where(kinds.is_failed_login()), rules, measure=count("*")
    )
    port_counts = aggregate_by_ip_window(
        events.where(kinds.is_connection()), rules, measure=count_distinct("dst_port")
    )
    return _sweep_thresholds(
        failure_counts,
        grading.BRUTE_FORCE,
        brute_force_thresholds,
        rules.brute_force_escalation,
    ).unionByName(
        _sweep_thresholds(
            port_counts,
            grading.PORT_SCAN,
            port_scan_thresholds,
            rules.port_scan_escalation,
        )
    )


def _sweep_thresholds(
    windows: DataFrame,
    alert_type: str,
    thresholds: Sequence[int],
    escalation_factor: int,
) -> DataFrame:
    measure = col("measure")
    threshold = col("threshold")
    # This null row affects no counts, but ensures an output row for thresholds that no window reaches.
    placeholder = create_literal_df(
        windows.sparkSession, [(None, None)], "src_ip string, measure long"
    )
    return (
        windows.where(measure >= min(thresholds))
        .select(*placeholder.columns)
        .unionByName(placeholder)
        .select(
            "*",
            explode_constant_rows(
                [(alert_type, value) for value in thresholds],
                "alert_type string, threshold int",
            ),
        )
        .groupBy("alert_type", "threshold")
        .agg(
            count_if(measure >= threshold).alias("alerts"),
            count_distinct(when(measure >= threshold, col("src_ip"))).alias(
                "attackers"
            ),
            count_if(measure >= threshold * escalation_factor).alias("escalated"),
        )
    )


def find_alerts_inflated_by_duplicates(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find brute-force windows whose severity would change, possibly to `none`, if events were deduplicated."""

    def compute_severity(attempts_col: str) -> Column:
        meets_threshold = col(attempts_col) >= rules.brute_force_threshold
        return when(
            meets_threshold, grading.bruteforce_severity(col(attempts_col), rules)
        ).otherwise("none")

    failures = events.where(kinds.is_failed_login())
    return (
        aggregate_by_ip_window(
            failures,
            rules,
            failed_attempts=count("*"),
            unique_attempts=count_distinct("event_id"),
        )
        .withColumns(
            {
                "severity": compute_severity("failed_attempts"),
                "unique_severity": compute_severity("unique_attempts"),
            }
        )
        .where(col("severity") != col("unique_severity"))
        .drop("window_end")
    )


def evaluate_detections(
    events: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision and recall per rule, and for `any` rule, against the verdicts on IPs that have events."""
    observed_ips = (
        bloom_semi_join(events, verdicts, ["src_ip"]).select("src_ip").distinct()
    )
    labels = verdicts.join(observed_ips, "src_ip").select(
        "src_ip", (col("malicious") == 1).alias("positive")
    )
    # This null row affects no counts, but ensures an output row for every rule.
    placeholder = create_literal_df(events.sparkSession, [(None,)], "src_ip string")
    alerts = alert_feed(detect_all(events, rules)).select("src_ip", "alert_type")
    alerts_and_labels = alerts.unionByName(
        labels, allowMissingColumns=True
    ).unionByName(placeholder, allowMissingColumns=True)

    counts = [
        count_if(col("alert_type") == name).alias(name) for name in grading.ALERT_TYPES
    ]
    ip_stats = alerts_and_labels.groupBy("src_ip").agg(
        F.max("positive").alias("positive"), *counts
    )
    ip_stats = ip_stats.withColumn("any", sum(map(col, grading.ALERT_TYPES)))
    is_flagged = col("alerts") > 0
    is_positive = col("positive")
    true_positives = col("true_positives")
    return (
        ip_stats.unpivot("positive", [*grading.ALERT_TYPES, "any"], "rule", "alerts")
        .groupBy("rule")
        .agg(
            F.sum("alerts").alias("alerts"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & is_positive).alias("true_positives"),
            count_if(is_flagged & ~is_positive).alias("false_positives"),
            count_if(is_flagged & is_positive.isNull()).alias("unreviewed"),
            count_if(~is_flagged & is_positive).alias("missed"),
        )
        .withColumn(
            "rule_precision",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "rule_recall", try_divide(true_positives, true_positives + col("missed"))
        )
    )


def signature_hits(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the requests each injection signature matches, and those that no other signature matches."""
    path = col("http_path")
    match_exprs = (
        when(matches_signature(path, [pattern]), name)
        for name, pattern in rules.signatures.items()
    )
    hits = (
        events.where(
            kinds.is_web_request() & matches_signature(path, rules.signatures.values())
        )
        .withColumn("matched", array_compact(array(*match_exprs)))
        .select(
            "src_ip",
            "http_status",
            size("matched").alias("matches"),
            explode("matched").alias("signature"),
        )
    )
    placeholders = create_literal_df(
        events.sparkSession, [(name,) for name in rules.signatures], "signature string"
    )
    return (
        hits.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("signature")
        .agg(
            count("matches").alias("hits"),
            count_if(col("matches") == 1).alias("sole_hits"),
            count_if(col("http_status") == 200).alias("answered_200"),
            count_distinct("src_ip").alias("attackers"),
        )
    )
