"""The main streaming job. Ingests one message stream into the raw, quarantine, event and three alert tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakewarden import schemas
from lakewarden.operators.detections import (
    bruteforce_in_messages,
    portscan_in_messages,
    sqli_in_messages,
)
from lakewarden.operators.parsing import (
    accepted,
    encode_messages,
    parse_messages,
    decode_messages,
    filter_rejected,
)
from lakewarden.settings import DEFAULT_RULES, Rules, Settings
from lakewarden.sources.extracts import repartition_input
from lakewarden.sources.messages import open_topic
from lakewarden.sources.tables import (
    BRUTEFORCE_ALERTS,
    EVENTS,
    INGEST_TABLES,
    PORTSCAN_ALERTS,
    QUARANTINE,
    RAW_EVENTS,
    SQLI_ALERTS,
    Table,
)
from lakewarden.streaming.clean_events import EventTableWriter
from lakewarden.streaming.late_rows import late_rows_logged
from lakewarden.streaming.outputs import Outputs, await_all, start_all

_DETECTIONS = {
    BRUTEFORCE_ALERTS: bruteforce_in_messages,
    PORTSCAN_ALERTS: portscan_in_messages,
    SQLI_ALERTS: sqli_in_messages,
}


def start_ingest(
    messages: DataFrame,
    outputs: Outputs,
    rules: Rules = DEFAULT_RULES,
    tables: Iterable[Table] = INGEST_TABLES,
) -> list[StreamingQuery]:
    """Start one query per table. Each reads the topic independently, so a slow query does not block the others."""
    raw_df = decode_messages(messages)

    def start_query(table: Table) -> StreamingQuery:
        if table == RAW_EVENTS:
            return outputs.append(table, raw_df)
        if table == QUARANTINE:
            return outputs.append(table, filter_rejected(parse_messages(raw_df)))
        if table == EVENTS:
            valid_df = accepted(parse_messages(raw_df)).select(
                *schemas.EVENT.names, *schemas.POSITION_COLUMNS
            )
            return outputs.each_batch(table, valid_df, EventTableWriter(outputs, rules))
        return outputs.append(table, _DETECTIONS[table](raw_df, rules))

    return start_all(partial(start_query, table) for table in tables)


def run_publisher(spark: SparkSession, settings: Settings, records_path: str) -> None:
    """Publish log records from a Parquet directory as new files arrive, resuming from the checkpoint."""
    messages = encode_messages(
        repartition_input(spark.readStream.schema(schemas.RECORD).parquet(records_path))
    )
    checkpoint = f"{settings.checkpoint_path}/publish"
    await_all(
        open_topic(settings).publish_stream(
            messages, checkpoint, settings.trigger_interval
        )
    )


def run_ingest(
    spark: SparkSession, settings: Settings, tables: Iterable[Table] = INGEST_TABLES
) -> None:
    """Run the job from its checkpoints indefinitely, or until the backlog is processed if no trigger interval is set.

    If any query fails, all are stopped and the error is raised. Rows too late for their alert window trigger a warning.
    """
    messages = open_topic(settings).stream(spark)
    with late_rows_logged(spark):
        await_all(
            *start_ingest(messages, Outputs.of(spark, settings), settings.rules, tables)
        )
