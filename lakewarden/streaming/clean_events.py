"""Streaming event deduplication with time-bounded state."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, unix_micros
from pyspark.sql.types import StructType

from lakewarden.functions.rows import bloom_semi_join
from lakewarden.functions.times import to_interval_string, is_future_dated, to_micros
from lakewarden.operators.dedup import deduplicate_messages
from lakewarden.operators.parsing import with_event_date
from lakewarden.schemas import EVENT, LONG, STRING, struct
from lakewarden.session import run_concurrently
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.lake import partition_filter
from lakewarden.sources.scratch import cached
from lakewarden.sources.tables import EVENTS
from lakewarden.streaming.outputs import Outputs
from lakewarden.streaming.recent import (
    RecentRowStore,
    advance_watermark,
    get_skip_reason,
    write_skipped_rows,
    skipped_table,
)

SKIPPED_EVENTS = skipped_table(EVENTS, StructType([*EVENT, *struct(copies=LONG)]))


def deduplicate_stream(
    events: DataFrame, horizon: timedelta = DEFAULT_RULES.dedup_horizon
) -> DataFrame:
    """Deduplicate events by ID within the horizon. Within a micro-batch, an arbitrary duplicate is kept.

    Spark's operator shuffles all duplicates of an ID to one task. To stop a hot key from stalling
    that task, each Arrow batch is first reduced to the latest record per ID. This is safe: if that record
    is behind the watermark, so are its older duplicates.
    """

    def keep_latest_per_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([("event_ts", "descending")])
            ids = sorted_batch["event_id"]
            yield sorted_batch.take(pc.index_in(ids.unique(), ids))

    latest_df = events.mapInArrow(keep_latest_per_id, events.schema)
    return latest_df.withWatermark(
        "event_ts", to_interval_string(horizon)
    ).dropDuplicatesWithinWatermark(["event_id"])


class EventTableWriter:
    """Micro-batch writer that appends the first-arriving record for each event ID to the event table.

    The watermark lags the maximum event time by the deduplication horizon. An ID is evicted from state once
    the watermark is one horizon past its latest duplicate. Late events (at or behind the watermark) and
    future-dated events are counted in the log and written to `SKIPPED_EVENTS`, where a merge can recover them.

    `deduplicate_stream` is unsuitable here because it keeps whichever duplicate leaves the shuffle first,
    and the table must contain the same row that a replay would produce. Batch appends also allow merges,
    backfills and compaction, whose output a file sink's metadata log would hide from readers.
    """

    def __init__(self, outputs: Outputs, rules: Rules):
        self._lake, self._rules = outputs.lake, rules
        self._seen_ids = RecentRowStore(
            outputs.workspace(EVENTS), "ids", struct(event_id=STRING, at=LONG)
        )

    def __call__(self, valid_df: DataFrame, batch_id: int) -> None:
        horizon = to_micros(self._rules.dedup_horizon)
        prev_watermark = self._seen_ids.begin(batch_id)
        self._seen_ids.expire(prev_watermark - horizon)
        seen_ids = self._seen_ids.after(prev_watermark - horizon, batch_id)

        df = valid_df.withColumns(
            {
                "at": unix_micros("event_ts"),
                "is_ahead": is_future_dated(self._rules.max_clock_lead),
            }
        )
        deduped = deduplicate_messages(
            df.withColumn("skipped_as", get_skip_reason(prev_watermark)), "skipped_as"
        )
        with cached(
            with_event_date(deduped).withColumn("at", unix_micros("newest_copy_ts"))
        ) as deduped:
            max_ts = write_skipped_rows(
                self._lake, SKIPPED_EVENTS, deduped, batch_id, weight="copies"
            )
            watermark = advance_watermark(
                prev_watermark, max_ts, self._rules.dedup_horizon
            )

            on_time = deduped.where(isnull("skipped_as"))
            run_concurrently(
                self._lake.spark,
                lambda: self._append(on_time, seen_ids, prev_watermark),
                lambda: self._seen_ids.add(
                    batch_id,
                    on_time.where(col("at") > watermark - horizon),
                    max_ts,
                    watermark,
                ),
            )

    def _append(self, on_time: DataFrame, seen_ids: DataFrame, watermark: int) -> None:
        """Append events not in `seen_ids`. After a restart, also exclude events already in the table."""
        new = on_time.join(
            bloom_semi_join(seen_ids, on_time, ["event_id"]), "event_id", "left_anti"
        )
        if self._seen_ids.may_be_retry and self._lake.exists(EVENTS):
            after_watermark = unix_micros("event_ts") > watermark
            existing = self._lake.read(EVENTS).where(
                partition_filter(EVENTS, on_time) & after_watermark
            )
            # `seen_ids` covers earlier batches' rows past the watermark. Extras come from a failed attempt or other job.
            if not existing.join(seen_ids, "event_id", "left_anti").isEmpty():
                new = new.join(
                    bloom_semi_join(existing, on_time, ["event_id"]),
                    ["event_id", "event_ts"],
                    "left_anti",
                )
        self._lake.append(EVENTS, new)
