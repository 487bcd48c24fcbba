"""Tests for the Kafka topic, using a fake connector that exposes the Kafka schema and records its options."""

import json
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from lakewarden import Lake, Settings, schemas
from lakewarden.operators.parsing import encode_messages
from lakewarden.sources.messages import FolderTopic, KafkaTopic, open_topic
from lakewarden.sources.tables import RAW_EVENTS
from lakewarden.streaming.ingest import run_ingest, run_publisher
from tests.samples import START, write_parquet_file, make_df, records


def make_fake_connector(storage_dir: Path) -> type[DataSource]:
    """Create a data source that stores one batch message, all streamed values and its options in `storage_dir`."""

    class FakeBatchWriter(DataSourceWriter):
        def write(self, rows):
            for row in rows:
                (storage_dir / "key").write_bytes(row.key)
                (storage_dir / "value").write_bytes(row.value)
            return WriterCommitMessage()

    class FakeStreamWriter(DataSourceStreamWriter):
        def write(self, rows):
            with (storage_dir / "streamed").open("ab") as output_file:
                output_file.writelines(row.value + b"\n" for row in rows)
            return WriterCommitMessage()

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 7}

        def read(self, start):
            return self.readBetweenOffsets(start, {"next": 8}), {"next": 8}

        def readBetweenOffsets(self, start, end):
            key_value = (storage_dir / "key").read_bytes(), (
                storage_dir / "value"
            ).read_bytes()
            return iter(
                [
                    (*key_value, "logs", 2, offset, START, 0)
                    for offset in range(start["next"], end["next"])
                ]
            )

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            position_fields = "topic string, partition int, offset long"
            return f"key binary, value binary, {position_fields}, timestamp timestamp, timestampType int"

        def writer(self, schema, overwrite):
            (storage_dir / "write-options").write_text(json.dumps(dict(self.options)))
            return FakeBatchWriter()

        def streamWriter(self, schema, overwrite):
            (storage_dir / "write-options").write_text(json.dumps(dict(self.options)))
            return FakeStreamWriter()

        def simpleStreamReader(self, schema):
            (storage_dir / "read-options").write_text(json.dumps(dict(self.options)))
            return FakeStreamReader()

    return FakeKafkaDataSource


def test_published_record_is_ingested_with_kafka_metadata(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lakewarden.sources.messages._KAFKA_FORMAT", "stand_in")
    spark.dataSource.register(make_fake_connector(tmp_path))
    kafka_settings = {
        "kafka_bootstrap": "broker:1",
        "kafka_topic": "logs",
        "max_messages_per_batch": 5,
    }
    settings = Settings(
        f"{tmp_path}/lake", f"{tmp_path}/state", trigger_interval=None, **kafka_settings
    )

    open_topic(settings).publish(
        encode_messages(make_df(spark, [{"event_id": "a"}], schemas.RECORD))
    )
    run_ingest(spark, settings, [RAW_EVENTS])

    (row,) = records(Lake.of(spark, settings).read(RAW_EVENTS))
    assert (row["kafka_key"], json.loads(row["raw_json"])["event_id"]) == (
        "unknown",
        "a",
    )
    assert (row["topic"], row["msg_partition"], row["msg_offset"], row["kafka_ts"]) == (
        "logs",
        2,
        7,
        START,
    )

    read_opts, write_opts = (
        json.loads((tmp_path / name).read_text())
        for name in ("read-options", "write-options")
    )
    assert (
        read_opts["kafka.bootstrap.servers"]
        == write_opts["kafka.bootstrap.servers"]
        == "broker:1"
    )
    assert read_opts["subscribe"] == write_opts["topic"] == "logs"
    assert (read_opts["startingoffsets"], read_opts["failondataloss"]) == (
        "earliest",
        "false",
    )
    assert read_opts["maxoffsetspertrigger"] == "5"
    assert (write_opts["kafka.acks"], write_opts["kafka.enable.idempotence"]) == (
        "all",
        "true",
    )


def test_restarted_publisher_sends_only_new_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lakewarden.sources.messages._KAFKA_FORMAT", "stand_in")
    spark.dataSource.register(make_fake_connector(tmp_path))
    settings = Settings(
        f"{tmp_path}/lake",
        f"{tmp_path}/state",
        trigger_interval=None,
        kafka_topic="logs",
    )
    for event_id in "ab":
        run_publisher(
            spark,
            settings,
            write_parquet_file(
                tmp_path / "records", [{"event_id": event_id}], schemas.RECORD
            ),
        )

    assert [
        json.loads(line)["event_id"]
        for line in (tmp_path / "streamed").read_text().splitlines()
    ] == ["a", "b"]
    write_opts = json.loads((tmp_path / "write-options").read_text())
    assert (write_opts["topic"], write_opts["kafka.acks"]) == ("logs", "all")


def test_open_topic_uses_kafka_unless_message_path_is_set():
    assert open_topic(Settings("lake", "state")) == KafkaTopic(
        "kafka:9092", "security-logs"
    )
    assert open_topic(Settings("lake", "state", message_path="folder")) == FolderTopic(
        "folder"
    )
