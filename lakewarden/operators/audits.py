"""Ingestion audits for rejected, missing, late and duplicate log messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sqrt,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lakewarden import schemas
from lakewarden.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    clock,
    floor_div,
    to_micros,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from lakewarden.operators.ordered import running_totals
from lakewarden.operators.parsing import validation_rules
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.scratch import checkpoint_dataframe

WATERMARK_CANDIDATES = (1, 2, 5, 10, 30, 60)

_OFFSETS_PER_BLOCK = 1_000_000


def quarantine_rates(parsed: DataFrame) -> DataFrame:
    """Count accepted messages and rejections by reason for each arrival hour."""
    reason = col("rejection_reason")
    return parsed.groupBy(period_start("kafka_ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("messages"),
        count_if(reason.isNull()).alias("accepted"),
        *(count_if(reason == name).alias(name) for name in validation_rules()),
        (F.count(reason) / F.count("*")).alias("rejected_share"),
    )


def find_offset_anomalies(raw: DataFrame) -> DataFrame:
    """Find ranges of `missing` or `repeated` Kafka offsets per topic and partition.

    Only offsets adjacent to an anomaly are sorted. Each repeated offset, and the last offset
    of each gap, is then matched to the start of its range.
    """
    partition_keys = ["topic", "msg_partition"]
    offset = col("at")
    current_count = col("here")
    previous_count = col("before")
    copies = col("copies")
    anomalies = checkpoint_dataframe(
        _adjacent_offset_counts(raw, partition_keys).where(
            (current_count != 1) | (previous_count != 1)
        )
    )
    range_starts = anomalies.where(
        (current_count == 0) | ((current_count > 1) & (previous_count <= 1))
    ).withColumn("first_offset", offset)
    range_offsets = anomalies.where(previous_count != 1).select(
        *partition_keys, (offset - 1).alias("at"), previous_count.alias("copies")
    )
    affected_count = when(copies == 0, offset - col("first_offset") + 1).otherwise(
        copies - 1
    )
    return (
        running_totals(
            range_starts,
            range_offsets,
            partition_keys,
            {"first_offset": F.max},
            block=_OFFSETS_PER_BLOCK,
        )
        .where(isnotnull("first_offset"))
        .groupBy(*partition_keys, "first_offset")
        .agg(
            F.max(offset).alias("last_offset"),
            when(bool_or(copies == 0), "missing")
            .otherwise("repeated")
            .alias("finding"),
            F.sum(affected_count).alias("affected"),
        )
    )


def _adjacent_offset_counts(raw: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """For each offset `at`, count its rows (`here`) and the previous offset's rows (`before`) without sorting."""
    offset = col("msg_offset")
    one = lit(1)
    zero = lit(0)
    increments = stack(lit(2), offset, one, zero, offset + 1, zero, one).alias(
        "at", "here", "before"
    )
    return (
        raw.where(offset.isNotNull())
        .select(*partition_keys, increments)
        .groupBy(*partition_keys, "at")
        .agg(F.sum("here").alias("here"), F.sum("before").alias("before"))
    )


def late_event_rates(
    events: DataFrame, delays: Sequence[int] = WATERMARK_CANDIDATES
) -> DataFrame:
    """Count the rows per source that each candidate watermark delay, in minutes, could drop.

    A row's lateness is measured against the maximum event time of the rows that arrived strictly before it.
    """
    arrivals = events.select(
        "source", "event_ts", unix_micros("kafka_ts").alias("arrival")
    )
    max_ts_by_arrival = checkpoint_dataframe(
        arrivals.groupBy("arrival").agg(F.max("event_ts").alias("newest_before"))
    )
    high_watermarks = running_totals(
        facts=max_ts_by_arrival.withColumn("at", col("arrival") + 1),
        probes=max_ts_by_arrival.select("arrival", col("arrival").alias("at")),
        keys=[],
        totals={"newest_before": F.max},
    )
    lateness = greatest(micros_between("event_ts", "newest_before"), lit(0))
    late_counts = (
        struct(
            lit(delay).alias("delay_minutes"),
            count_if(lateness > to_micros(delay * MINUTE)).alias("late_rows"),
        )
        for delay in delays
    )
    return (
        arrivals.join(high_watermarks, "arrival")
        .groupBy("source")
        .agg(
            F.count("*").alias("total_rows"),
            F.max(lateness).alias("max_lateness_us"),
            array(*late_counts).alias("late"),
        )
        .select("*", inline("late"))
        .withColumn("late_share", col("late_rows") / col("total_rows"))
        .select(
            "source",
            "delay_minutes",
            "total_rows",
            "late_rows",
            "late_share",
            "max_lateness_us",
        )
    )


def find_duplicate_ids(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find duplicate event IDs, count their distinct versions, and flag those beyond the streaming dedup horizon."""
    versions = events.groupBy("event_id", "event_ts", *schemas.DETAIL_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("kafka_ts").alias("first"),
        F.max("kafka_ts").alias("last"),
    )
    arrival_span = micros_between(F.min("first"), F.max("last"))
    event_span = micros_between(F.min("event_ts"), F.max("event_ts"))
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
            (greatest(arrival_span, event_span) > to_micros(rules.dedup_horizon)).alias(
                "beyond_horizon"
            ),
        )
        .where(col("copies") > 1)
    )


def count_missing_events(valid_messages: DataFrame, events: DataFrame) -> DataFrame:
    """Count received event IDs and those missing from the event table, per date and source.

    Each ID is attributed to its earliest event and is considered stored if the table has it under any date.
    """
    earliest = F.min(struct("event_ts", "source")).alias("earliest")
    received_ids = (
        valid_messages.groupBy("event_id")
        .agg(earliest)
        .select("event_id", "earliest.*")
    )
    stored_ids = events.select("event_id").distinct().withColumn("is_stored", lit(True))
    return (
        received_ids.join(stored_ids, "event_id", "left")
        .groupBy(utc_date("event_ts").alias("event_date"), "source")
        .agg(
            F.count("*").alias("arrived_ids"),
            count_if(isnull("is_stored")).alias("missing_ids"),
        )
    )


def find_host_log_gaps(
    events: DataFrame, as_of: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps in each host's logs, up to `as_of`, that exceed the freshness limit.

    Such a gap cannot fit inside a time bucket as long as the limit, so only each bucket's first and last
    event times are sorted: a few rows per host and hour, regardless of log volume.
    """
    buckets = (
        events.where(isnotnull("host") & (col("event_ts") <= clock(as_of)))
        .groupBy("host", period_index("event_ts", rules.freshness_limit))
        .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("silent_from"))
        .withColumn(
            "resumed", lead("first").over(Window.partitionBy("host").orderBy("first"))
        )
        .withColumn("silent_until", coalesce("resumed", clock(as_of)))
    )
    gap_micros = micros_between("silent_from", "silent_until")
    return buckets.where(gap_micros > to_micros(rules.freshness_limit)).select(
        "host",
        "silent_from",
        "silent_until",
        floor_div(gap_micros, to_micros(SECOND)).alias("silent_seconds"),
        isnull("resumed").alias("ongoing"),
    )


def volume_spikes(
    events: DataFrame, baseline_hours: int = 24, z_threshold: int = 3
) -> DataFrame:
    """Compare each source's hourly volume with its trailing mean and standard deviation, counting empty hours as zero."""
    by_source_hour = events.groupBy(
        "source", period_index("event_ts", HOUR).alias("hour")
    )
    hourly_counts = checkpoint_dataframe(
        by_source_hour.agg(F.count("*").alias("event_count"))
    )
    baseline_window = (
        Window.partitionBy("source").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    count = col("event_count").cast("decimal(18,0)")
    total, sum_squares = (
        coalesce(F.sum(term).over(baseline_window), lit(0))
        for term in (count, count * count)
    )
    # Scale the deviation by the number of hours, and the variance by its square, to compare exact integers.
    deviation = count * baseline_hours - total
    variance = sum_squares * baseline_hours - total * total
    return (
        hourly_counts.withColumns(
            {
                "hour_start": timestamp_micros(col("hour") * to_micros(HOUR)),
                "baseline_mean": total.cast("double") / baseline_hours,
                "baseline_sd": sqrt(variance) / baseline_hours,
                "is_spike": (deviation > 0)
                & (deviation * deviation > variance * z_threshold**2),
            }
        )
        .where(
            col("hour") >= hourly_counts.agg(F.min("hour")).scalar() + baseline_hours
        )
        .select(
            "source",
            "hour_start",
            "event_count",
            "baseline_mean",
            "baseline_sd",
            "is_spike",
        )
    )
