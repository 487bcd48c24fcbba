"""Encode log records as messages and parse messages into validated events, in batch or streaming."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    to_json,
    translate,
    trim,
    when,
)

from lakewarden import schemas
from lakewarden.functions.json_text import parse_json_object
from lakewarden.functions.rows import with_column_no_pushdown
from lakewarden.functions.times import (
    clock,
    parse_epoch_seconds,
    parse_iso_time,
    utc_date,
)
from lakewarden.settings import LOG_SOURCES


def encode_messages(records: DataFrame) -> DataFrame:
    """Serialise records as JSON, including null fields, keyed by source IP to preserve per-IP ordering."""
    payload = struct(*(col(name).alias(key) for name, key in schemas.JSON_KEYS.items()))
    return records.select(
        when(col("src_ip") != "", col("src_ip"))
        .otherwise("unknown")
        .cast("binary")
        .alias("msg_key"),
        to_json(payload, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def decode_messages(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Cast message keys and values to strings, keep the broker metadata and add the ingestion time."""
    decoded = {
        "kafka_key": col("msg_key").cast("string"),
        "raw_json": col("msg_value").cast("string"),
    }
    return messages.withColumns({**decoded, "ingested_at": clock(as_of)}).select(
        *schemas.RAW_MESSAGE.names
    )


def validation_rules() -> dict[str, Column]:
    """Map each rejection reason to its condition on a parsed message, in order of precedence."""
    return {
        "missing_event_id": isnull("event_id"),
        "unparseable_timestamp": isnull("event_ts"),
        "missing_src_ip": isnull("src_ip"),
        "unknown_source": isnull("source") | ~col("source").isin(*LOG_SOURCES),
    }


def validate(parsed: DataFrame) -> DataFrame:
    """Set `rejection_reason` to the first rule that a row fails; null means valid."""
    violations = (
        when(condition, reason) for reason, condition in validation_rules().items()
    )
    return parsed.withColumn("rejection_reason", coalesce(*violations))


def parse_messages(raw: DataFrame) -> DataFrame:
    """Add the typed record fields, `event_ts` and `rejection_reason` to rows with `raw_json`.

    Bad input never raises: malformed JSON gives null fields, and a wrongly typed number nulls only that field.
    """
    fields = (f"payload.{key}" for key in schemas.PAYLOAD.names)
    parsed = raw.withColumn(
        "payload", parse_json_object(col("raw_json"), schemas.PAYLOAD)
    )
    parsed = parsed.select(*raw.columns, *fields).toDF(
        *raw.columns, *schemas.RECORD.names
    )
    return validate(
        with_column_no_pushdown(parsed, "event_ts", parse_iso_time(col("ts")))
    )


def repair_messages(parsed: DataFrame) -> DataFrame:
    """Fix two known sensor faults (case or padding in `source`, and epoch timestamps), then revalidate."""
    source = trim("source")
    ascii_lower = translate(
        source, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    event_ts = coalesce("event_ts", parse_epoch_seconds(col("ts")))
    return validate(parsed.withColumns({"source": ascii_lower, "event_ts": event_ts}))


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return parsed.where(isnull("rejection_reason")).drop("rejection_reason", "ts")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return parsed.where(isnotnull("rejection_reason"))


def with_event_date(events: DataFrame) -> DataFrame:
    """Add `event_date`, the UTC date by which the event table is partitioned."""
    return events.withColumn("event_date", utc_date("event_ts"))


def prefilter_by_keyword(raw: DataFrame, keyword: str) -> DataFrame:
    """Drop messages in which no JSON string can equal `keyword`, a much cheaper check than parsing.

    JSON encodes letters either literally or as Unicode escapes, so there are no false negatives.
    """
    return raw.where(
        col("raw_json").contains(f'"{keyword}"') | col("raw_json").contains("\\u")
    )
