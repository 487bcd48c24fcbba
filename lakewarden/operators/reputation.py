"""Point-in-time IP reputation lookups for alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    stack,
    struct,
    unix_micros,
    zeroifnull,
)

from lakewarden.functions.network import (
    block_id,
    cidr_block_id,
    cidr_prefix_length,
    ipv4_number,
)
from lakewarden.functions.times import HOUR, to_micros
from lakewarden.operators.ordered import range_join_totals, running_totals
from lakewarden.operators.triage import filter_attributable_alerts
from lakewarden.sources.scratch import stored

# Range join positions must be non-negative. The maximum position marks an open-ended interval.
_EPOCH_OFFSET = 2**60
_MAX_POSITION = 2**62


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return each revision that took effect, excluding withdrawals, with `replaced_at` (null if current).

    A revision takes effect when it is received, unless a higher revision has been received by then.
    """
    entry = struct(
        "revision", "received_at", "withdrawn", "cidr", "category", "confidence"
    )
    received_micros = unix_micros("received_at").alias("at")
    updates = changes.groupBy("indicator_id", received_micros).agg(
        F.max(entry).alias("new")
    )
    prior_updates = updates.select(
        "indicator_id", (col("at") + 1).alias("at"), col("new").alias("old")
    )
    old, new = col("old"), col("new")
    transitions = running_totals(
        prior_updates, updates, ["indicator_id"], {"old": F.max}, block=to_micros(HOUR)
    )
    interval_ends = stack(
        lit(2), old, new.received_at, new, lit(None).cast("timestamp")
    ).alias("entry", "replaced_at")
    return (
        transitions.where(old.isNull() | (new > old))
        .select("indicator_id", interval_ends)
        .where(~col("entry.withdrawn"))
        .groupBy("indicator_id", "entry")
        .agg(F.max("replaced_at").alias("replaced_at"))
        .select("indicator_id", "entry.*", "replaced_at")
    )


def lookup_alert_reputation(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """For each alert IP and time, return the count of matching active indicators and the most specific one.

    Each IP is looked up once per prefix length in use, which turns CIDR containment into an equi-join.
    """
    match_priority = struct(
        cidr_prefix_length(col("cidr")).alias("prefix_length"),
        "confidence",
        bitwise_not("indicator_id").alias("least_id_first"),
        "indicator_id",
        "cidr",
        "category",
    )
    intervals = build_validity_intervals(changes).select(
        cidr_block_id(col("cidr")).alias("block"),
        _time_to_position("received_at").alias("first"),
        coalesce(_time_to_position("replaced_at") - 1, lit(_MAX_POSITION)).alias(
            "last"
        ),
        lit(1).alias("matches"),
        match_priority.alias("best"),
    )
    intervals = stored(intervals.where(isnotnull("block")), "listing-spans")
    # Safe to collect: there are at most 33 prefix lengths.
    prefix_lengths = lit(
        intervals.agg(collect_set("best.prefix_length")).first()[0]
    ).cast("array<int>")

    alert_keys = (
        filter_attributable_alerts(feed).select("src_ip", "detected_at").distinct()
    )
    listed_blocks = (
        feed.select("src_ip")
        .distinct()
        .withColumn("number", ipv4_number(col("src_ip")))
        .withColumn("prefix_length", explode(prefix_lengths))
        .select("src_ip", block_id(col("number"), col("prefix_length")).alias("block"))
        .join(intervals.select("block").distinct(), "block")
    )
    probes = alert_keys.join(
        stored(listed_blocks, "listed-blocks"), "src_ip"
    ).withColumn("at", _time_to_position("detected_at"))
    return (
        range_join_totals(intervals, probes, "block", {"matches": F.sum, "best": F.max})
        .unionByName(alert_keys, allowMissingColumns=True)
        .groupBy(*alert_keys.columns)
        .agg(zeroifnull(F.sum("matches")).alias("matches"), F.max("best").alias("best"))
        .select(
            *alert_keys.columns,
            "matches",
            "best.indicator_id",
            "best.cidr",
            "best.category",
            "best.confidence"
        )
    )


def _time_to_position(time_col: str) -> Column:
    return unix_micros(time_col) + _EPOCH_OFFSET
