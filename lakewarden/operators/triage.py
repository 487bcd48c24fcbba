"""Alert correlation and enrichment: incidents, attack chains, surrounding activity, subnets and targets."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    isnotnull,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from lakewarden.functions import kinds
from lakewarden.functions.network import is_ipv4, network_cidr
from lakewarden.functions.rows import explode_constant_rows, union_all
from lakewarden.functions.times import (
    DAY,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
    utc_date,
)
from lakewarden.operators.alerts import Alerts
from lakewarden.operators.ordered import with_global_row_number, running_totals
from lakewarden.settings import LOG_SOURCES
from lakewarden.sources.scratch import stored


def filter_attributable_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts that have both a source IP and a detection time."""
    return alerts.where(isnotnull("src_ip") & isnotnull("detected_at"))


def group_into_incidents(
    alert_facts: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionise each IP's alerts into incidents; inactivity longer than `gap` starts a new one.

    Alerts in the same `gap`-sized time bucket always share an incident, so they are pre-aggregated and
    only the buckets are sorted: at most two rows per hour by default, however many alerts an IP has.
    """
    time_buckets = (
        filter_attributable_alerts(alert_facts)
        .groupBy("src_ip", period_index("detected_at", gap))
        .agg(
            F.min("detected_at").alias("first"),
            F.max("detected_at").alias("last"),
            F.count("*").alias("alerts"),
            collect_set("alert_type").alias("types"),
            F.max("severity_rank").alias("rank"),
        )
    )
    ip_window = Window.partitionBy("src_ip").orderBy("first")
    return (
        time_buckets.withColumn(
            "after_pause",
            micros_between(lag("last").over(ip_window), "first") > to_micros(gap),
        )
        .withColumn("incident", count_if("after_pause").over(ip_window))
        .groupBy("src_ip", "incident")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("alerts").alias("alert_count"),
            sort_array(array_distinct(flatten(collect_set("types")))).alias(
                "alert_types"
            ),
            F.max("rank").alias("top_rank"),
        )
        .drop("incident")
    )


def find_attack_chains(alerts: Alerts, within: timedelta = DAY) -> DataFrame:
    """Find port scans followed by brute force or SQL injection from the same IP within the given time.

    Follow-ups are counted as all later alerts minus those past the time limit, which avoids a range join.
    """
    follow_ups = {
        "bruteforce": (alerts.bruteforce, "window_start"),
        "sqli": (alerts.sqli, "event_ts"),
    }
    bruteforce, sqli = (
        df.dropna(subset=["src_ip", time_col]).select(
            "src_ip",
            (-unix_micros(time_col)).alias("at"),
            lit(1).alias(kind),
            col(time_col).alias(f"next_{kind}"),
        )
        for kind, (df, time_col) in follow_ups.items()
    )
    scans = (
        alerts.portscan.select("src_ip", col("window_start").alias("scan_at"))
        .dropna()
        .distinct()
    )
    bounds = scans.select(
        "*",
        explode_constant_rows(
            [(1, 1), (-1, to_micros(within) + 1)], "sign int, delay long"
        ),
    )
    lookahead_totals = running_totals(
        facts=bruteforce.unionByName(sqli, allowMissingColumns=True),
        probes=bounds.withColumn("at", -(unix_micros("scan_at") + col("delay"))),
        keys=["src_ip"],
        totals={
            "bruteforce": F.sum,
            "sqli": F.sum,
            "next_bruteforce": F.min,
            "next_sqli": F.min,
        },
    )
    counts = {kind: zeroifnull(F.sum(col("sign") * col(kind))) for kind in follow_ups}
    return (
        lookahead_totals.groupBy("src_ip", "scan_at")
        .agg(
            *(count.alias(f"{kind}_alerts") for kind, count in counts.items()),
            *(
                when(count > 0, F.min(f"next_{kind}")).alias(f"first_{kind}_at")
                for kind, count in counts.items()
            ),
        )
        .where(col("bruteforce_alerts") + col("sqli_alerts") > 0)
    )


def alert_context(
    feed: DataFrame, events: DataFrame, radius: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """For each alert IP and time, count its events within `radius` by source and find its last successful login.

    The counts are differences of running totals, which avoids a range join of alerts and events. Only
    events in a period that overlaps the range of an alert for the same IP are counted.
    """
    alert_counts = (
        filter_attributable_alerts(feed)
        .groupBy("src_ip", "detected_at")
        .agg(F.count("*").alias("alert_count"))
    )
    alert_counts = stored(alert_counts, "alert-moments")
    period = 2 * radius
    overlapping_periods = array(
        *(
            period_index(shift_timestamp("detected_at", offset), period)
            for offset in (-radius, radius)
        )
    )
    alert_periods = alert_counts.select(
        "src_ip", explode(overlapping_periods).alias("period")
    ).distinct()

    events = events.withColumns(
        {"at": unix_micros("event_ts"), "period": period_index("event_ts", period)}
    )
    nearby_events = events.join(
        alert_periods, ["src_ip", "period"], "left_semi"
    ).select(
        "src_ip",
        "at",
        *(
            (col("source") == source).cast("long").alias(source)
            for source in LOG_SOURCES
        ),
    )
    logins = events.where(kinds.is_successful_login()).select(
        "src_ip", "at", col("event_ts").alias("login_at")
    )

    # Probe the running totals just before the range, at the alert time, and at the end of the range.
    probe_offsets = explode_constant_rows(
        [(-1, -to_micros(radius) - 1), (0, 0), (1, to_micros(radius))],
        "sign int, delay long",
    )
    totals = running_totals(
        facts=nearby_events.unionByName(logins, allowMissingColumns=True),
        probes=alert_counts.select("*", probe_offsets).withColumn(
            "at", unix_micros("detected_at") + col("delay")
        ),
        keys=["src_ip"],
        totals={**dict.fromkeys(LOG_SOURCES, F.sum), "login_at": F.max},
    )
    return totals.groupBy(*alert_counts.columns).agg(
        *(
            zeroifnull(F.sum(col("sign") * col(source))).alias(f"{source}_events")
            for source in LOG_SOURCES
        ),
        F.max(when(col("sign") == 0, col("login_at"))).alias("last_login_at"),
    )


def subnet_rollup(alert_facts: DataFrame) -> DataFrame:
    """Roll up alerts by /24, /16 and /8 network, with `other` for anything not IPv4 and `all` for the total."""
    src_ip = col("src_ip")
    networks = when(
        is_ipv4(src_ip), array(*(network_cidr(src_ip, octets) for octets in (3, 2, 1)))
    )
    return (
        alert_facts.groupBy("src_ip")
        .agg(
            F.count("*").alias("alerts"),
            F.sum("severity_rank").alias("ranks"),
            F.max("detected_at").alias("last"),
        )
        .withColumn(
            "network", explode(array_append(networks.otherwise(lit(["other"])), "all"))
        )
        .groupBy("network")
        .agg(
            F.sum("alerts").alias("alert_count"),
            F.count("src_ip").alias("attackers"),
            F.sum("ranks").alias("rank_sum"),
            F.max("last").alias("last_seen"),
        )
    )


def rolling_risk(alert_facts: DataFrame) -> DataFrame:
    """Score and rank each day's alerting IPs over a trailing 7-day window."""
    daily_stats = (
        filter_attributable_alerts(alert_facts)
        .groupBy(utc_date("detected_at").alias("alert_date"), "src_ip")
        .agg(
            F.count("*").alias("alerts"),
            F.sum("severity_rank").alias("ranks"),
            collect_set("alert_type").alias("types"),
        )
        .withColumn("day", unix_date("alert_date"))
    )
    ip_window = Window.partitionBy("src_ip").orderBy("day")
    window_7d = ip_window.rangeBetween(-6, 0)
    technique_count = size(
        array_distinct(flatten(collect_list("types").over(window_7d)))
    ).cast("long")
    scored = daily_stats.select(
        "alert_date",
        "src_ip",
        F.sum("alerts").over(window_7d).alias("alerts_7d"),
        technique_count.alias("techniques_7d"),
        (F.sum("ranks").over(window_7d) * technique_count).alias("risk_7d"),
        (row_number().over(ip_window) == 1).alias("is_new"),
    )
    ranked = with_global_row_number(
        scored, "day_position", [desc("risk_7d"), asc("src_ip")], per="alert_date"
    )
    return ranked.select(
        "alert_date",
        "src_ip",
        "alerts_7d",
        "techniques_7d",
        "risk_7d",
        "day_position",
        "is_new",
    )


def top_targets(alerts: Alerts, top_n: int = 20) -> DataFrame:
    """Return the `top_n` most targeted accounts, destination IPs and web hosts by alert count."""

    def extract_targets(
        kind: str, df: DataFrame, target_names: Column, time_col: str
    ) -> DataFrame:
        target = explode(array_distinct(target_names)).alias("target_name")
        return df.select(
            lit(kind).alias("target_kind"),
            target,
            "src_ip",
            col(time_col).alias("detected_at"),
        )

    target_dfs = [
        extract_targets(
            "account", alerts.bruteforce, col("targeted_users"), "window_start"
        ),
        extract_targets(
            "address", alerts.portscan, col("target_hosts"), "window_start"
        ),
        extract_targets("web_host", alerts.sqli, array("host"), "event_ts"),
    ]
    rank_window = Window.partitionBy("target_kind").orderBy(
        desc("alert_count"), "target_name"
    )
    # Spark also applies the limit before the window's shuffle, so each task shuffles only its local top rows.
    return (
        union_all(target_dfs)
        .where(isnotnull("target_name"))
        .groupBy("target_kind", "target_name")
        .agg(
            F.count("*").alias("alert_count"),
            count_distinct("src_ip").alias("attackers"),
            F.max("detected_at").alias("last_seen"),
        )
        .withColumn("row_no", row_number().over(rank_window))
        .where(col("row_no") <= top_n)
        .select(
            "target_kind",
            "row_no",
            "target_name",
            "alert_count",
            "attackers",
            "last_seen",
        )
    )
