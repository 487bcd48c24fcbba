"""Alert types, severities and the risk score."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when

from lakewarden.settings import DEFAULT_RULES, Rules

BRUTE_FORCE, PORT_SCAN, SQL_INJECTION = ALERT_TYPES = (
    "brute_force",
    "port_scan",
    "sql_injection",
)

# Known severities and their weight in risk scores.
SEVERITY_RANKS = {"critical": 4, "high": 3, "medium": 2, "low": 1}


def bruteforce_severity(
    failed_attempts: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return `critical` if the failed attempt count reaches the escalation threshold, otherwise `high`."""
    critical_threshold = rules.brute_force_threshold * rules.brute_force_escalation
    return when(failed_attempts >= critical_threshold, "critical").otherwise("high")


def portscan_severity(distinct_ports: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return `high` if the distinct port count reaches the escalation threshold, otherwise `medium`."""
    high_threshold = rules.port_scan_threshold * rules.port_scan_escalation
    return when(distinct_ports >= high_threshold, "high").otherwise("medium")


def sqli_severity(http_status: Column) -> Column:
    """Return `high` if the request succeeded (HTTP 200), or `medium` for any other or null status."""
    return when(http_status == 200, "high").otherwise("medium")


def severity_rank(severity: Column) -> Column:
    """Map a severity to its weight. Unknown and null severities default to the weight of `low`."""
    ranks = map_from_arrays(
        lit(list(SEVERITY_RANKS)), lit(list(SEVERITY_RANKS.values()))
    )
    return coalesce(try_element_at(ranks, severity), lit(SEVERITY_RANKS["low"]))
