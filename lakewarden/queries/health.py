"""Log pipeline health: audits, traffic statistics and volume forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.times import DAY
from lakewarden.models.forecast import forecast_volume
from lakewarden.operators import audits, drift, sketches
from lakewarden.operators.dedup import deduplicate_events
from lakewarden.operators.parsing import parse_messages
from lakewarden.queries import inputs
from lakewarden.sources.extracts import read_extract
from lakewarden.sources.lake import Lake
from lakewarden.sources.tables import ADDRESS_SKETCHES


def quarantine_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly message rejection rates, with the rejection reasons."""
    return audits.quarantine_rates(
        parse_messages(inputs.landed_messages(spark, data_dir))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's JSON keys and value types, flagging those the event schema ignores or parses as null."""
    return drift.detect_schema_drift(inputs.read_archive(spark, data_dir))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate broker offsets."""
    return audits.find_offset_anomalies(read_extract(spark, data_dir, "raw_archive"))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that could be dropped as late under each candidate watermark delay."""
    return audits.late_event_rates(inputs.events(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs, flagging conflicting payloads and duplicates outside the deduplication window."""
    return audits.find_duplicate_ids(inputs.events(spark, data_dir))


def host_silences(
    spark: SparkSession, data_dir: str, as_of: datetime = inputs.AS_OF
) -> DataFrame:
    """Find gaps in each host's logs that exceed the freshness threshold."""
    return audits.find_host_log_gaps(inputs.events(spark, data_dir), as_of)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume per source and flag spikes relative to the previous 24 hours."""
    return audits.volume_spikes(
        deduplicate_events(inputs.events(spark, data_dir), ["event_ts", "source"])
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = inputs.AS_OF
) -> DataFrame:
    """Forecast hourly volume for the last two days from the preceding twelve, and return it alongside actuals."""
    return forecast_volume(
        inputs.events(spark, data_dir), as_of - 14 * DAY, as_of - 2 * DAY, as_of
    )


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct IP counts using only the persisted daily sketches."""
    daily_sketches = sketches.build_daily_ip_sketches(inputs.events(spark, data_dir))
    return sketches.estimate_distinct_ips(
        Lake.scratch(spark).replace(ADDRESS_SKETCHES, daily_sketches)
    )


def heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter IPs for each log source using bounded memory."""
    return sketches.heavy_hitters(inputs.events(spark, data_dir))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag percentiles per host to identify slow log shippers and clock skew."""
    return sketches.lag_percentiles(inputs.events(spark, data_dir))
