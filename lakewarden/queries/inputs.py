"""Readers that load the extracts in the formats the operators expect."""

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.times import utc
from lakewarden.operators.alerts import Alerts
from lakewarden.operators.parsing import decode_messages
from lakewarden.sources.extracts import ALERT_EXTRACTS, read_extract, read_for_json

# End of the extracts' time range, which the queries use as the current time.
AS_OF = utc("2025-03-17 00:00")
# Activity before this timestamp forms each account's baseline.
BASELINE_END = utc("2025-03-10 00:00")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid events, including duplicate deliveries."""
    return read_extract(spark, data_dir, "security_events")


def landed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's messages as raw text, ready for parsing."""
    return decode_messages(read_for_json(spark, data_dir, "log_messages"), AS_OF)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw messages, ready for parsing."""
    return read_for_json(spark, data_dir, "raw_archive")


def alerts(spark: SparkSession, data_dir: str) -> Alerts:
    """Read the three alert table extracts."""
    return Alerts(*(read_extract(spark, data_dir, name) for name in ALERT_EXTRACTS))
