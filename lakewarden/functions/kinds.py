"""Event type predicates for detection rules. Logged values are compared exactly, without normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_login() -> Column:
    """Match login attempts, regardless of outcome."""
    return col("source") == "auth"


def is_failed_login() -> Column:
    """Match failed logins."""
    return is_login() & (col("outcome") == "failure")


def is_successful_login() -> Column:
    """Match successful logins."""
    return is_login() & (col("outcome") == "success")


def is_connection() -> Column:
    """Match firewall connection events, regardless of outcome."""
    return col("source") == "firewall"


def is_allowed_connection() -> Column:
    """Match connections allowed by the firewall."""
    return is_connection() & (col("outcome") == "allow")


def is_denied_connection() -> Column:
    """Match connections denied by the firewall."""
    return is_connection() & (col("outcome") == "deny")


def is_web_request() -> Column:
    """Match web server requests."""
    return col("source") == "web"


def is_web_error() -> Column:
    """Match web requests with a client or server error status."""
    return is_web_request() & (col("http_status") >= 400)
