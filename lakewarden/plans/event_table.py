"""Event table maintenance: batch merges and small-file compaction."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from lakewarden.functions.rows import bloom_semi_join
from lakewarden.operators.dedup import deduplicate_events, exclude_known_ids
from lakewarden.operators.parsing import with_event_date
from lakewarden.sources.compaction import TARGET_FILE_BYTES, compact
from lakewarden.sources.lake import DELTA, Lake
from lakewarden.sources.scratch import cached
from lakewarden.sources.tables import EVENTS


class MergeResult(NamedTuple):
    """Metrics for a single merge. Table row counts are read back from storage."""

    input_rows: int
    inserted: int
    skipped: int
    dates_touched: int
    table_rows: int


def filter_new_events(
    events: DataFrame, batch: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the events whose ID is not in `existing`, with `event_date` added.

    `events` must have one row per ID in `batch`. Existing IDs are pruned with a Bloom filter built from
    the batch, so only possible matches are shuffled.
    """
    return with_event_date(
        exclude_known_ids(
            events, bloom_semi_join(existing.select("event_id"), batch, ["event_id"])
        )
    )


def insert_new_events(lake: Lake, events: DataFrame) -> None:
    """Append the events whose ID is not yet in any partition. `events` must already be deduplicated by ID."""
    lake.append(EVENTS, filter_new_events(events, events, lake.read(EVENTS)))


def merge_events(lake: Lake, batch: DataFrame) -> MergeResult:
    """Insert the earliest arrival of each new event ID. Existing rows are never updated, so retries are idempotent."""
    lake.finish_rewrites(EVENTS)
    existing = lake.read(EVENTS)
    existing_files = _file_names(existing)
    with cached(batch.select("event_id")) as batch_ids:
        if input_rows := batch_ids.count():
            lake.append(
                EVENTS,
                filter_new_events(deduplicate_events(batch), batch_ids, existing),
            )

    merged = lake.read(EVENTS)
    if not (new_files := _file_names(merged) - existing_files):
        return MergeResult(input_rows, 0, input_rows, 0, merged.count())
    is_new = col("_metadata.file_name").isin(new_files)
    # A DataFrame keeps its original file listing, so `existing` only needs filtering on Delta, where it sees new writes.
    if lake.table_format == DELTA:
        existing = merged.where(~is_new)
    inserted, dates_touched, table_rows = _count_stored_rows(
        existing, merged.where(is_new)
    )
    return MergeResult(
        input_rows, inserted, input_rows - inserted, dates_touched, table_rows
    )


def _file_names(df: DataFrame) -> set[str]:
    """Return the input file names. Each name contains its write ID, so names are unique across writes."""
    return {path.rpartition("/")[2] for path in df.inputFiles()}


def _count_stored_rows(
    existing: DataFrame, inserted: DataFrame
) -> tuple[int, int, int]:
    """Count inserted rows, their distinct dates and total rows in a single pass."""
    tagged = inserted.select(lit(True), unix_date("event_date")).union(
        existing.select(lit(False), lit(0))
    )
    counts = tagged.toDF("is_new", "day").groupBy("is_new", "day").count().collect()
    inserted_by_day = {day: count for is_new, day, count in counts if is_new}
    return (
        sum(inserted_by_day.values()),
        len(inserted_by_day.keys() - {None}),
        sum(count for _, _, count in counts),
    )


def get_partition_file_stats(lake: Lake) -> DataFrame:
    """Return the data file count and total size for each (date, source) partition."""
    files = (
        lake.read(EVENTS)
        .select(*EVENTS.partition_by, "_metadata.file_name", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(*EVENTS.partition_by).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("file_bytes")
    )


def compact_events(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact (date, source) partitions with too many small files and return the number of partitions compacted."""
    return compact(lake, EVENTS, target_bytes)
