"""Attribute firewall and web events to accounts using logins from the same source IP."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lakewarden.functions import kinds
from lakewarden.functions.times import to_micros
from lakewarden.operators.ordered import running_totals
from lakewarden.sources.scratch import stored

REQUIRED_COLUMNS = ("event_id", "event_ts", "source", "src_ip", "user_name", "outcome")


def attribute_accounts(
    events: DataFrame, lookback: timedelta = timedelta(hours=8)
) -> DataFrame:
    """As-of join firewall and web events to their IP's latest login within `lookback`, adding `account` and `login_at`.

    Timestamp ties go to the minimum user name. An event is `ambiguous` if another account also logged in within
    `lookback`. The match and the flag use running maxima, which avoids a many-to-many join on shared IPs.
    """
    events = stored(events.select(*REQUIRED_COLUMNS), "attributed-events")
    activity = events.where(kinds.is_connection() | kinds.is_web_request()).select(
        "event_id", "event_ts", "source", "src_ip"
    )
    probes = activity.withColumn("at", unix_micros("event_ts"))
    joined = running_totals(
        _build_login_timeline(events),
        probes,
        ["src_ip"],
        {"login": F.max, "other_at": F.max},
    )

    window_start = col("at") - to_micros(lookback)
    login = when(col("login.at") >= window_start, col("login"))
    return joined.select(
        *activity.columns,
        login["account"].alias("account"),
        timestamp_micros(login["at"]).alias("login_at"),
        (col("other_at") >= window_start).eqNullSafe(True).alias("ambiguous"),
    )


def _build_login_timeline(events: DataFrame) -> DataFrame:
    """Return one `login` per IP and timestamp. On a tie or account change, `other_at` is the other login's time."""
    logins = events.where(kinds.is_successful_login() & isnotnull("user_name"))
    name_aggs = F.min("user_name").alias("account"), F.max("user_name").alias(
        "last_name"
    )
    timeline = logins.groupBy("src_ip", unix_micros("event_ts").alias("at")).agg(
        *name_aggs
    )
    timeline = stored(
        timeline.withColumn("login", struct("at", "account")), "login-moments"
    )

    previous_logins = timeline.select(
        "src_ip", (col("at") + 1).alias("at"), col("login").alias("previous")
    )
    other_at = when(col("account") != col("last_name"), col("at"))
    other_at = other_at.when(
        col("account") != col("previous.account"), col("previous.at")
    )
    with_previous = running_totals(
        previous_logins, timeline, ["src_ip"], {"previous": F.max}
    )
    return stored(
        with_previous.select("src_ip", "at", "login", other_at.alias("other_at")),
        "account-changes",
    )
