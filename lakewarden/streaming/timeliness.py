"""Split an event stream into on-time events and late or future-dated events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakewarden.functions.times import is_future_dated
from lakewarden.schemas import DATE, EVENT, LONG, struct
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.lake import Lake
from lakewarden.sources.tables import Table
from lakewarden.streaming.outputs import Outputs
from lakewarden.streaming.recent import WatermarkFilter, skipped_table

_TIMED_EVENT = StructType([*EVENT, *struct(at=LONG)])

TIMELY_EVENTS = Table(
    "silver",
    "timely_events",
    StructType([*EVENT, *struct(batch_id=LONG, event_date=DATE)]),
    ("event_date",),
)
UNTIMELY_EVENTS = skipped_table(TIMELY_EVENTS, _TIMED_EVENT)


def start_timely_events(
    events: DataFrame, outputs: Outputs, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Route each event to `TIMELY_EVENTS` or `UNTIMELY_EVENTS` based on `rules.lateness` and `rules.max_clock_lead`.

    Events are not deduplicated.
    """
    watermark_filter = WatermarkFilter(
        TIMELY_EVENTS, _TIMED_EVENT, outputs, rules.lateness
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_missing = partial(
            outputs.lake.append_missing, within=col("batch_id") == batch_id
        )
        append = (
            append_missing
            if watermark_filter.recent.may_be_retry
            else outputs.lake.append
        )
        with watermark_filter.sorting(
            batch_df, batch_id, keep_rows=False
        ) as on_time_df:
            append(
                TIMELY_EVENTS,
                on_time_df.withColumn("batch_id", lit(batch_id).cast("long")),
            )

    timed_events = events.select(*EVENT.names, unix_micros("event_ts").alias("at"))
    return outputs.each_batch(
        TIMELY_EVENTS,
        timed_events.withColumn("is_ahead", is_future_dated(rules.max_clock_lead)),
        write_batch,
    )


def events_with_status(lake: Lake) -> DataFrame:
    """Return the events from both tables with their `batch_id` and `status` (accepted, late or ahead)."""
    skipped_df = (
        lake.read(UNTIMELY_EVENTS).drop("at").withColumnRenamed("skipped_as", "status")
    )
    return (
        lake.read(TIMELY_EVENTS)
        .withColumn("status", lit("accepted"))
        .unionByName(skipped_df)
    )
