"""Threat hunts for login attacks that the per-minute brute-force rule misses or whose outcome it does not track."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
)

from lakewarden.functions import kinds
from lakewarden.functions.times import (
    HOUR,
    floor_div,
    to_micros,
    period_index,
    period_start,
    shift_timestamp,
    utc_date,
)
from lakewarden.operators.ordered import running_totals
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.scratch import checkpoint_dataframe


def detect_successful_bruteforce(
    events: DataFrame,
    follow_up: timedelta = timedelta(minutes=10),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find brute-force bursts where the source IP logged in to a targeted account during or soon after the burst."""
    burst_keys = ["window_start", "src_ip"]
    failures = events.where(kinds.is_failed_login()).withColumn(
        "window_start", period_start("event_ts", rules.window)
    )
    bursts = (
        failures.groupBy(*burst_keys)
        .agg(count("*").alias("failed_attempts"), F.min("event_ts").alias("began"))
        .where(col("failed_attempts") >= rules.brute_force_threshold)
        .withColumn(
            "deadline", shift_timestamp("window_start", rules.window + follow_up)
        )
    )
    # Include the window index in the join key so that each successful login matches only a few candidate bursts.
    candidate_windows = sequence(
        period_index("began", rules.window), period_index("deadline", rules.window)
    )
    targeted_accounts = failures.select(*burst_keys, "user_name").distinct()
    burst_targets = targeted_accounts.join(bursts, burst_keys).withColumn(
        "slot", explode(candidate_windows)
    )
    successes = events.where(kinds.is_successful_login()).select(
        "src_ip", "user_name", "event_ts"
    )
    return (
        successes.withColumn("slot", period_index("event_ts", rules.window))
        .join(burst_targets, ["src_ip", "user_name", "slot"])
        .where(col("event_ts").between(col("began"), col("deadline")))
        .groupBy(*burst_keys, "failed_attempts", "user_name")
        .agg(F.min("event_ts").alias("success_at"))
        .groupBy(*burst_keys, "failed_attempts")
        .agg(
            F.min(struct("success_at", "user_name")).alias("first"),
            count("*").alias("accounts_entered"),
        )
        .select(*burst_keys, "failed_attempts", "first.*", "accounts_entered")
    )


def detect_sliding_window_bursts(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find source IPs and dates whose peak failed logins in a sliding window reach the brute-force threshold.

    Each failure increments the running count at its event time and decrements it one window later. Each tumbling
    window starts from the count of failures that expire within it, so it can be summed independently.
    """
    window_micros = to_micros(rules.window)
    ts = col("instant")
    failures = col("count")
    zero = lit(0).cast("long")
    failures_by_ts = (
        events.where(kinds.is_failed_login())
        .groupBy("src_ip", unix_micros("event_ts").alias("instant"))
        .count()
    )
    deltas = failures_by_ts.select(
        "src_ip",
        stack(lit(2), ts, failures, zero, ts + window_micros, zero, failures).alias(
            "at", "arrived", "expired"
        ),
    ).withColumn("slot", floor_div(col("at"), window_micros))
    running_window = Window.partitionBy("src_ip", "slot").orderBy("at")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sliding_counts = deltas.withColumns(
        {
            "load": F.sum("expired").over(full_window)
            + F.sum(col("arrived") - col("expired")).over(running_window),
            "in_window": F.sum("arrived").over(full_window),
            "time": timestamp_micros("at"),
        }
    )
    # The sliding count at a window's last failure is at least that window's total, so the filter preserves the peak.
    return (
        sliding_counts.where(col("arrived") > 0)
        .groupBy("src_ip", utc_date("time").alias("event_date"))
        .agg(
            F.max("load").alias("peak_failures"),
            min_by("time", struct(-col("load"), "time")).alias("peak_at"),
            F.max("in_window").alias("minute_peak"),
        )
        .where(col("peak_failures") >= rules.brute_force_threshold)
        .withColumn("missed", col("minute_peak") < rules.brute_force_threshold)
    )


def _hourly_attempts(events: DataFrame) -> DataFrame:
    """Count failures and flag any success for each hour, source IP and account with a failed login."""
    return (
        events.where(
            (kinds.is_failed_login() | kinds.is_successful_login())
            & isnotnull("user_name")
        )
        .groupBy(
            period_start("event_ts", HOUR).alias("hour_start"), "src_ip", "user_name"
        )
        .agg(
            count_if(kinds.is_failed_login()).alias("failures"),
            bool_or(kinds.is_successful_login()).alias("entered"),
        )
        .where(col("failures") > 0)
    )


def detect_password_sprays(events: DataFrame, min_accounts: int = 10) -> DataFrame:
    """Find source IPs with failed logins on many accounts within a clock hour, regardless of attempt rate."""
    return (
        _hourly_attempts(events)
        .groupBy("hour_start", "src_ip")
        .agg(
            count("*").alias("accounts"),
            F.sum("failures").alias("failed_attempts"),
            F.max("failures").alias("most_per_account"),
            count_if("entered").alias("accounts_entered"),
        )
        .where(col("accounts") >= min_accounts)
    )


def detect_distributed_bruteforce(
    events: DataFrame, min_failures: int = 10, min_source_ips: int = 5
) -> DataFrame:
    """Find accounts with failed logins from several source IPs within a clock hour, and report the top IP."""
    return (
        _hourly_attempts(events.where(kinds.is_failed_login()))
        .groupBy("hour_start", "user_name")
        .agg(
            F.sum("failures").alias("failed_attempts"),
            count("*").alias("source_ips"),
            min_by("src_ip", struct(-col("failures"), "src_ip")).alias("top_ip"),
            F.max("failures").alias("top_ip_failures"),
        )
        .where(
            (col("failed_attempts") >= min_failures)
            & (col("source_ips") >= min_source_ips)
        )
    )


def detect_new_login_sources(events: DataFrame, baseline_end: datetime) -> DataFrame:
    """For accounts active in the baseline period, find the first login from each IP they did not use during it."""
    logins = events.where(kinds.is_successful_login() & isnotnull("user_name"))
    first_logins = checkpoint_dataframe(
        logins.groupBy("user_name", "src_ip").agg(
            F.min("event_ts").alias("first_login")
        )
    )
    first_login_facts = first_logins.select(
        "user_name",
        unix_micros("first_login").alias("at"),
        lit(1).alias("known_ips"),
        col("first_login").alias("account_since"),
    )
    # Negate the timestamp so that `min` selects the latest login, breaking ties by source IP.
    recency_key = struct((-unix_micros("event_ts")).alias("age"), "src_ip", "event_ts")
    history = logins.select(
        "user_name", unix_micros("event_ts").alias("at"), recency_key.alias("previous")
    )
    new_sources = first_logins.where(col("first_login") >= baseline_end).withColumn(
        "at", unix_micros("first_login") - 1
    )
    aggregations = {"known_ips": F.sum, "account_since": F.min, "previous": F.min}
    return (
        running_totals(
            first_login_facts.unionByName(history, allowMissingColumns=True),
            new_sources,
            ["user_name"],
            aggregations,
        )
        .where(col("account_since") < baseline_end)
        .withColumns(
            {
                "previous_login": col("previous.event_ts"),
                "previous_ip": col("previous.src_ip"),
            }
        )
        .select(
            "user_name",
            "src_ip",
            "first_login",
            "known_ips",
            "previous_login",
            "previous_ip",
        )
    )
