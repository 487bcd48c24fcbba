"""Machine learning queries for IP addresses, request paths and accounts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.times import utc
from lakewarden.models import addresses
from lakewarden.models.injection import classify_paths
from lakewarden.models.login_habits import login_anomalies
from lakewarden.models.routes import route_templates
from lakewarden.queries import inputs
from lakewarden.sources.extracts import read_extract

# Verdicts at or after this cutoff are held out for testing.
TRAIN_BEFORE = utc("2025-03-23")


def malicious_ip_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train a malicious-IP classifier on analyst verdicts and score every IP."""
    verdicts = read_extract(spark, data_dir, "ip_verdicts")
    return addresses.classify_addresses(
        inputs.events(spark, data_dir), verdicts, train_before
    )


def injection_path_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train an injection classifier on analyst verdicts and score every request path."""
    return classify_paths(
        inputs.events(spark, data_dir),
        read_extract(spark, data_dir, "path_verdicts"),
        train_before,
    )


def ip_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IPs by behaviour, without labels, into groups such as scanners and ordinary visitors."""
    return addresses.behaviour_clusters(inputs.events(spark, data_dir))


def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank IPs by anomaly score. Verdicts are joined after scoring, for evaluation only."""
    labels = read_extract(spark, data_dir, "ip_verdicts").select("src_ip", "malicious")
    return addresses.anomaly_scores(inputs.events(spark, data_dir)).join(
        labels, "src_ip", "left"
    )


def request_path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group web traffic by learned route template and flag templates that match no known route."""
    return route_templates(inputs.events(spark, data_dir))


def account_login_anomalies(
    spark: SparkSession, data_dir: str, baseline_end: datetime = inputs.BASELINE_END
) -> DataFrame:
    """Score logins by their deviation from the account's baseline hours, hosts and IPs."""
    return login_anomalies(inputs.events(spark, data_dir), baseline_end)
