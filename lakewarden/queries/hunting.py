"""Threat hunting queries over stored events, for attacks that the three detections do not cover."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakewarden.operators import attack_graphs, login_hunts, network_hunts, scanners
from lakewarden.queries import inputs


def bruteforce_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brute-force bursts after which the attacker logged in to a targeted account."""
    return login_hunts.detect_successful_bruteforce(inputs.events(spark, data_dir))


def sliding_bruteforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect login bursts in a 60-second sliding window, including those missed at tumbling window boundaries."""
    return login_hunts.detect_sliding_window_bursts(inputs.events(spark, data_dir))


def password_spray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source IPs that attempt logins to many accounts within an hour."""
    return login_hunts.detect_password_sprays(inputs.events(spark, data_dir))


def distributed_bruteforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts attacked from many source IPs at once."""
    return login_hunts.detect_distributed_bruteforce(inputs.events(spark, data_dir))


def new_login_sources(
    spark: SparkSession, data_dir: str, baseline_end: datetime = inputs.BASELINE_END
) -> DataFrame:
    """Detect established accounts that log in from a previously unseen IP."""
    return login_hunts.detect_new_login_sources(
        inputs.events(spark, data_dir), baseline_end
    )


def slow_portscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect port scans spread over a day that stay below the per-minute alert threshold."""
    return network_hunts.detect_slow_scans(inputs.events(spark, data_dir))


def host_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source IPs that probe the same port on many hosts."""
    return network_hunts.detect_host_sweeps(inputs.events(spark, data_dir))


def exposed_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that port scanners reached through the firewall."""
    return network_hunts.find_exposed_services(inputs.events(spark, data_dir))


def beacon_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect connections at near-constant intervals, typical of command-and-control beaconing."""
    return network_hunts.detect_beaconing(inputs.events(spark, data_dir))


def encoded_sqli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect SQL injection attempts obfuscated with single or double URL encoding."""
    return network_hunts.detect_encoded_sqli(inputs.events(spark, data_dir))


def similar_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of source IPs that probe nearly the same ports, suggesting a shared tool or operator."""
    return scanners.find_similar_scanners(inputs.events(spark, data_dir))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source IPs into campaigns, linked by failed logins to the same account in the same hour."""
    return attack_graphs.attack_campaigns(inputs.events(spark, data_dir))


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that critical attackers could have reached via remote access, with the earliest time for each."""
    return attack_graphs.lateral_reach(
        inputs.alerts(spark, data_dir).bruteforce, inputs.events(spark, data_dir)
    )


def host_exposure_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts by how much allowed traffic leads to them, to prioritize hardening."""
    return attack_graphs.exposure_ranks(inputs.events(spark, data_dir))
