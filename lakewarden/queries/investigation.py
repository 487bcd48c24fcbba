"""Investigation queries over stored alerts and their source IPs."""

from pyspark.sql import DataFrame, SparkSession

from lakewarden.operators import attribution, profiles, reputation, triage
from lakewarden.operators.alerts import alert_fact, alert_feed
from lakewarden.operators.dedup import deduplicate_events
from lakewarden.queries import inputs
from lakewarden.sources.extracts import read_extract


def ip_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source IP's activity across all three log sources."""
    return profiles.activity_profiles(
        deduplicate_events(inputs.events(spark, data_dir))
    )


def account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each firewall and web event to an account, using the latest successful login from its IP."""
    return attribution.attribute_accounts(
        deduplicate_events(inputs.events(spark, data_dir), attribution.REQUIRED_COLUMNS)
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each IP's alerts into incidents so that related alerts can be triaged together."""
    return triage.group_into_incidents(alert_fact(inputs.alerts(spark, data_dir)))


def attack_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find port scans followed within a day by brute force or SQL injection from the same IP."""
    return triage.find_attack_chains(inputs.alerts(spark, data_dir))


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its source IP's log activity around the detection time."""
    return triage.alert_context(
        alert_feed(inputs.alerts(spark, data_dir)), inputs.events(spark, data_dir)
    )


def alert_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the most specific reputation entry matching each alert's IP as of its detection time."""
    changes = read_extract(spark, data_dir, "threat_feed")
    return reputation.lookup_alert_reputation(
        alert_feed(inputs.alerts(spark, data_dir)), changes
    )


def subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by subnet to identify IP ranges worth blocking."""
    return triage.subnet_rollup(alert_fact(inputs.alerts(spark, data_dir)))


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attackers daily over a rolling seven-day window so that old alerts do not dominate."""
    return triage.rolling_risk(alert_fact(inputs.alerts(spark, data_dir)))


def most_targeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts, machines and web hosts that appear most often as alert targets."""
    return triage.top_targets(inputs.alerts(spark, data_dir))
