"""Deduplication of redelivered events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when, xxhash64

from lakewarden import schemas
from lakewarden.functions.rows import first_per_key
from lakewarden.sources.scratch import stored


def deduplicate_events(
    events: DataFrame, columns: Sequence[str] = tuple(schemas.EVENT.names)
) -> DataFrame:
    """Return the requested `columns` of the earliest-arriving row for each event ID.

    Ties on `kafka_ts` go to the smallest row, compared in schema order. Columns after the last requested
    one cannot affect the result, so they are neither read nor shuffled.
    """
    event_columns = schemas.EVENT.names
    tie_breakers = event_columns[1 : 1 + max(map(event_columns.index, columns))]
    return first_per_key(events, ["event_id"], ["kafka_ts", *tie_breakers]).select(
        *columns
    )


def with_tie_breaker(archive: DataFrame) -> DataFrame:
    """Add `tied_json`: the raw JSON where different payloads share an arrival time and broker position, else null.

    Such ties are rare, so finding them first avoids shuffling every payload in `deduplicate_messages`.
    """
    position_hash = xxhash64("kafka_ts", *schemas.POSITION_COLUMNS)
    payload_hash = xxhash64("raw_json")
    positions = archive.groupBy(position_hash.alias("tied_place")).agg(
        (F.min(payload_hash) != F.max(payload_hash)).alias("is_tied")
    )
    tied_positions = stored(positions.where("is_tied"), "tied-positions")
    flagged_messages = archive.join(
        tied_positions, position_hash == col("tied_place"), "left"
    )
    return flagged_messages.select(
        *archive.columns, when(col("is_tied"), col("raw_json")).alias("tied_json")
    )


def deduplicate_messages(valid_messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each event ID's first message as an event, with the row count and latest event time of its copies.

    Messages are ordered by arrival time, then broker position. An archive can repeat a position, so ties are broken
    by `tied_json` and `raw_json`, if present, then by event content. `extra_keys` extends the deduplication key.
    """
    tie_breakers = [
        "tied_json",
        "raw_json",
        "event_ts",
        *schemas.DETAIL_COLUMNS,
        "ingested_at",
    ]
    message = struct(
        *(
            name
            for name in ["kafka_ts", *schemas.POSITION_COLUMNS, *tie_breakers]
            if name in valid_messages.columns
        )
    )
    return (
        valid_messages.groupBy("event_id", *extra_keys)
        .agg(
            F.min(message).alias("first"),
            count("*").alias("copies"),
            F.max("event_ts").alias("newest_copy_ts"),
        )
        .select("*", "first.*")
        .select(*schemas.EVENT.names, *extra_keys, "copies", "newest_copy_ts")
    )


def exclude_known_ids(events: DataFrame, known_events: DataFrame) -> DataFrame:
    """Filter newly deduplicated events to those whose ID is not in `known_events`.

    The optimiser would push an anti-join below the deduplication, where it would process every duplicate of a
    hot ID. This outer join stays above the deduplication and reuses its shuffle.
    """
    known_ids = (
        known_events.select("event_id").distinct().withColumn("is_known", lit(True))
    )
    return (
        events.join(known_ids, "event_id", "left")
        .where(isnull("is_known"))
        .drop("is_known")
    )
