"""Batch detections on stored events, and backtests of the detection rules."""

from pyspark.sql import DataFrame, SparkSession

from lakewarden.operators import detections, tuning
from lakewarden.operators.alerts import alert_fact, threat_ranking
from lakewarden.queries import inputs
from lakewarden.settings import Rules
from lakewarden.sources.extracts import read_extract


def messages_to_threat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the streaming job's rules to raw messages in a single batch and rank attackers by risk."""
    return threat_ranking(
        alert_fact(
            detections.detect_in_messages(inputs.landed_messages(spark, data_dir))
        )
    )


def detect_bruteforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logins per source IP and minute."""
    return detections.detect_bruteforce(inputs.events(spark, data_dir))


def detect_portscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source IPs that probe many distinct ports within a minute."""
    return detections.detect_portscan(inputs.events(spark, data_dir))


def detect_sqli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect web requests whose path matches a SQL injection signature."""
    return detections.detect_sqli(inputs.events(spark, data_dir))


def approx_bruteforce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logins with approximate distinct account counts enabled."""
    return detections.detect_bruteforce(
        inputs.events(spark, data_dir), Rules(estimate_distinct=True)
    )


def approx_portscan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect port scans with approximate distinct port counts, which use constant memory regardless of scan size."""
    return detections.detect_portscan(
        inputs.events(spark, data_dir), Rules(estimate_distinct=True)
    )


def failed_login_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed logins and targeted accounts per source IP and minute, including windows below the threshold."""
    return detections.failed_login_windows(inputs.events(spark, data_dir))


def port_probe_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ports, connections and targets per source IP and minute, including windows below the threshold."""
    return detections.port_probe_windows(inputs.events(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and attackers at each candidate threshold."""
    return tuning.threshold_sweep(inputs.events(spark, data_dir))


def redelivery_inflated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brute-force alerts that fire or escalate only because duplicate deliveries were counted."""
    return tuning.find_alerts_inflated_by_duplicates(inputs.events(spark, data_dir))


def detection_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detection's precision and recall against the analysts' IP verdicts."""
    return tuning.evaluate_detections(
        inputs.events(spark, data_dir), read_extract(spark, data_dir, "ip_verdicts")
    )


def sqli_signature_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matches per SQL injection signature to identify noisy or redundant ones."""
    return tuning.signature_hits(inputs.events(spark, data_dir))
