"""Log ingestion: publishing, the main streaming job and its batch equivalents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, from_json, json_tuple, lit

from lakewarden import schemas
from lakewarden.functions.rows import create_literal_df, union_all
from lakewarden.functions.times import utc
from lakewarden.operators import parsing
from lakewarden.operators.audits import count_missing_events
from lakewarden.operators.dedup import deduplicate_events
from lakewarden.plans.replay import summarize_tables, replay_archive
from lakewarden.plans.whole_system import run_pipeline, build_pipeline_report
from lakewarden.queries import inputs
from lakewarden.sources import tables
from lakewarden.sources.extracts import extract_path, read_extract, read_for_json
from lakewarden.sources.lake import Lake
from lakewarden.sources.messages import FolderTopic
from lakewarden.sources.playback import Playback
from lakewarden.sources.scratch import new_scratch_path, stored
from lakewarden.streaming.ingest import run_ingest, run_publisher
from lakewarden.streaming.outputs import create_scratch_settings

RESTART_AT = utc("2025-03-15 12:00:30")


def _two_batch_playback(spark: SparkSession, data_dir: str, cut: datetime) -> Playback:
    return Playback.cut_at(
        read_extract(spark, data_dir, "log_messages"), "kafka_ts", [cut]
    )


def _run_ingest(spark: SparkSession, data_dir: str, *outputs: tables.Table) -> Lake:
    settings = create_scratch_settings(spark, extract_path(data_dir, "log_messages"))
    run_ingest(spark, settings, outputs)
    return Lake.of(spark, settings)


def _ingest_and_read(
    spark: SparkSession, data_dir: str, table: tables.Table
) -> DataFrame:
    return _run_ingest(spark, data_dir, table).read(table)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sensor records as JSON messages keyed by IP, and read them back."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    topic.publish(
        parsing.encode_messages(read_for_json(spark, data_dir, "sensor_records"))
    )
    decoded = topic.read(spark).select(
        "topic", col("msg_key").cast("string"), col("msg_value").cast("string")
    )
    return decoded.select(
        "*", json_tuple("msg_value", "event_id", "ts").alias("event_id", "ts")
    )


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming publisher on web records, the rest, then no new data. Return topic totals per run and key."""
    is_non_web = ~col("source").eqNullSafe("web")
    playback = Playback(
        read_extract(spark, data_dir, "sensor_records"), is_non_web.cast("int"), 2
    )
    settings = create_scratch_settings(spark, new_scratch_path(spark, "topic"))
    parsed_value = from_json(
        col("msg_value").cast("string"), "event_id string, bytes long"
    )

    def publish_and_summarize(run_no: int) -> DataFrame:
        playback.release()
        run_publisher(spark, settings, playback.path)
        messages = (
            FolderTopic(settings.message_path)
            .read(spark)
            .withColumn("value", parsed_value)
        )
        totals = messages.groupBy(
            lit(run_no).alias("run_no"), col("msg_key").cast("string").alias("msg_key")
        ).agg(
            count("*").alias("messages"),
            count_distinct("value.event_id").alias("event_ids"),
            F.sum("value.bytes").alias("total_bytes"),
        )
        return stored(totals, "published")

    return union_all(map(publish_and_summarize, (1, 2, 3)))


def sensors_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on one lake, from sensor records to tested marts, and summarize its output."""
    settings = create_scratch_settings(spark, new_scratch_path(spark, "topic"))
    return build_pipeline_report(
        run_pipeline(read_for_json(spark, data_dir, "sensor_records"), settings)
    )


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job on all messages and summarize its six output tables."""
    return summarize_tables(_run_ingest(spark, data_dir, *tables.INGEST_TABLES))


def stream_lake_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Run the streaming job on pre-restart messages, the rest, then no new data. Return row counts per run and table."""
    playback = _two_batch_playback(spark, data_dir, restart_at)
    settings = create_scratch_settings(spark, playback.path)
    lake = Lake.of(spark, settings)

    def count_rows(table: tables.Table, df: DataFrame) -> DataFrame:
        count_expr = (
            count_distinct("event_id") if table == tables.EVENTS else count("*")
        )
        return df.agg(
            lit(table.name).alias("table_name"), count_expr.alias("row_count")
        )

    results, row_counts, previous_files = [], {}, {}
    for run_no in (1, 2, 3):
        playback.release()
        run_ingest(spark, settings)
        table_dfs = {table: lake.read(table) for table in tables.INGEST_TABLES}
        # Data files are immutable, so a table with an unchanged file listing does not need to be rescanned.
        current_files = {table: set(df.inputFiles()) for table, df in table_dfs.items()}
        if changed_tables := [
            table
            for table in table_dfs
            if current_files[table] != previous_files.get(table)
        ]:
            row_counts.update(
                union_all(
                    count_rows(table, table_dfs[table]) for table in changed_tables
                ).collect()
            )
        previous_files = current_files
        results += [(run_no, *row) for row in row_counts.items()]
    return create_literal_df(
        spark, results, "run_no int, table_name string, row_count long"
    )


def stream_loss_audit(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stream the events in two runs, then count by date the late events that were dropped and need a backfill."""
    playback = _two_batch_playback(spark, data_dir, restart_at)
    settings = create_scratch_settings(spark, playback.path)
    for _ in range(2):
        playback.release()
        run_ingest(spark, settings, [tables.EVENTS])
    return count_missing_events(
        valid_events(spark, data_dir), Lake.of(spark, settings).read(tables.EVENTS)
    )


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message unmodified into the raw table, with its Kafka partition and offset."""
    return _ingest_and_read(spark, data_dir, tables.RAW_EVENTS)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages that fail validation into the quarantine table, with their rejection reason."""
    return _ingest_and_read(spark, data_dir, tables.QUARANTINE)


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into the typed, validated, deduplicated event table."""
    events = _ingest_and_read(spark, data_dir, tables.EVENTS)
    return events.select(
        "event_id", "event_ts", "event_date", *schemas.DETAIL_COLUMNS, "kafka_ts"
    )


def stream_bruteforce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise brute-force alerts from the message stream, once per source IP and closed one-minute window."""
    return _ingest_and_read(spark, data_dir, tables.BRUTEFORCE_ALERTS)


def stream_portscan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise port-scan alerts from the message stream, once per source IP and closed one-minute window."""
    return _ingest_and_read(spark, data_dir, tables.PORTSCAN_ALERTS)


def stream_sqli_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each streamed web request that matches a SQL injection signature."""
    return _ingest_and_read(spark, data_dir, tables.SQLI_ALERTS)


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the quarantine, event and alert tables from the raw archive, and summarize them."""
    lake = Lake.scratch(spark)
    replay_archive(inputs.read_archive(spark, data_dir), lake)
    return summarize_tables(lake, tables.DERIVED_TABLES)


def landed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and value in batch mode, keeping its Kafka partition and offset."""
    return parsing.decode_messages(read_extract(spark, data_dir, "log_messages")).drop(
        "ingested_at"
    )


def parse_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed fields and report the first validation rule it fails."""
    parsed = parsing.parse_messages(inputs.landed_messages(spark, data_dir))
    return parsed.select(
        *schemas.POSITION_COLUMNS,
        "event_id",
        "event_ts",
        *schemas.DETAIL_COLUMNS,
        "rejection_reason",
    )


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that fail validation in batch mode, with their raw JSON and rejection reason."""
    rejected = parsing.filter_rejected(
        parsing.parse_messages(inputs.landed_messages(spark, data_dir))
    )
    return rejected.select("raw_json", "kafka_ts", "rejection_reason")


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid messages as typed events, including duplicate deliveries. This is the input to the detections."""
    valid = parsing.accepted(
        parsing.parse_messages(inputs.landed_messages(spark, data_dir))
    )
    return valid.select("event_id", "event_ts", *schemas.DETAIL_COLUMNS, "kafka_ts")


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored events, keeping the earliest arrival, and add `event_date`."""
    return parsing.with_event_date(deduplicate_events(inputs.events(spark, data_dir)))
