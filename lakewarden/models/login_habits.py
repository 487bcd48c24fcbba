"""Login anomaly detection against per-account baselines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log2,
    pmod,
    posexplode,
    sqrt,
    substring_index,
    when,
    zeroifnull,
)

from lakewarden.functions import kinds
from lakewarden.functions.network import network_cidr
from lakewarden.functions.times import DAY, period_index
from lakewarden.sources.scratch import stored

_TIME_OF_DAY_BUCKET = timedelta(hours=3)
_LOGIN_COLUMNS = ("event_id", "event_ts", "user_name", "src_ip", "host")


def login_anomalies(
    events: DataFrame, baseline_end: datetime, threshold_bits: float = 12.0
) -> DataFrame:
    """Score each successful login at or after `baseline_end` against the account's logins before that time.

    The features are time of day, host, source IP and /16 network. The score sums their surprisal in bits,
    relative to the account's most frequent value. The probability of an unseen value depends on how often
    the account has produced new values (Witten-Bell smoothing), so a new IP scores lower for an account
    that changes IP often than for one that never does. Accounts without history score 0.
    """
    features = {
        "hour": pmod(
            period_index("event_ts", _TIME_OF_DAY_BUCKET),
            lit(DAY // _TIME_OF_DAY_BUCKET),
        ).cast("string"),
        "host": col("host"),
        "address": col("src_ip"),
        "network": coalesce(
            network_cidr(col("src_ip"), 2), substring_index("src_ip", ":", 3)
        ),
    }
    logins = (
        events.where(kinds.is_successful_login() & isnotnull("user_name"))
        .select(*_LOGIN_COLUMNS)
        .distinct()
    )
    exploded_features = posexplode(array(*features.values())).alias("trait", "value")
    login_features = logins.select("*", exploded_features).where(isnotnull("value"))

    keys = ["user_name", "trait"]
    value_counts = (
        login_features.where(col("event_ts") < baseline_end)
        .groupBy(*keys, "value")
        .agg(count("*").alias("uses"))
    )
    value_counts = stored(value_counts, "login-habits")
    baseline_stats = value_counts.groupBy(*keys).agg(
        F.sum("uses").alias("history"),
        count("*").alias("variety"),
        F.max("uses").alias("favourite"),
    )
    # The weight of an unseen value stays below that of a value seen once.
    weight = coalesce("uses", col("variety") / (col("variety") + sqrt("history")))
    surprisal = zeroifnull(log2(col("favourite") / weight))
    surprisal_columns = {
        f"{name}_surprise": when(col("trait") == i, surprisal)
        for i, name in enumerate(features)
    }
    return (
        login_features.where(col("event_ts") >= baseline_end)
        .join(value_counts, [*keys, "value"], "left")
        .join(stored(baseline_stats, "login-spread"), keys, "left")
        .groupBy(*_LOGIN_COLUMNS)
        .agg(
            zeroifnull(F.max("history")).alias("baseline_logins"),
            *(
                zeroifnull(F.max(value)).alias(name)
                for name, value in surprisal_columns.items()
            ),
        )
        .withColumn("score", sum(map(col, surprisal_columns)))
        .withColumn("is_anomalous", col("score") >= threshold_bits)
    )
