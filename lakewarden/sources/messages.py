"""Message topics backed by Kafka or by a Parquet directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakewarden import schemas
from lakewarden.settings import DEFAULT_TOPIC, Settings
from lakewarden.sources.extracts import repartition_input
from lakewarden.sources.files import SharedPath

_KAFKA_FORMAT = "kafka"
_SINK_LOG = "_spark_metadata"
# Maps the Kafka connector's column names to the message schema.
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "kafka_ts",
}


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger, or `availableNow` if no interval is given."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str = DEFAULT_TOPIC
    max_messages_per_batch: int | None = None

    def read_options(self) -> dict[str, str]:
        """Return options to read from the earliest offset. Expired offsets are left for the offset audit to report."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Messages are keyed by IP address, so Kafka partitions can be heavily skewed.
            "maxRecordsPerPartition": "250000",
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        """Return options for an idempotent producer that waits for acks from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.linger.ms": "50",
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""
        kafka_df = (
            spark.readStream.format(_KAFKA_FORMAT).options(**self.read_options()).load()
        )
        return kafka_df.withColumnsRenamed(_KAFKA_COLUMNS).select(
            *schemas.MESSAGE.names
        )

    def publish(self, messages: DataFrame) -> None:
        """Write message keys and values to Kafka."""
        self._records(messages).write.format(_KAFKA_FORMAT).options(
            **self.write_options()
        ).mode("append").save()

    def publish_stream(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Stream message keys and values to Kafka with at-least-once delivery."""
        writer = (
            self._records(messages)
            .writeStream.format(_KAFKA_FORMAT)
            .options(**self.write_options())
        )
        return with_trigger(writer, interval).start(checkpointLocation=checkpoint)

    def _records(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: either a topic export or a landing directory for deployments without a broker."""

    path: str
    name: str = DEFAULT_TOPIC

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        return spark.read.schema(schemas.MESSAGE).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the oldest file."""
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        pattern = (
            f"{self.path[:-1]}[{self.path[-1]}]"
            if SharedPath(spark, self.path).is_file()
            else self.path
        )
        return repartition_input(
            spark.readStream.schema(schemas.MESSAGE).parquet(pattern)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages with an arrival timestamp. Without a broker, no partition or offset is assigned."""
        if SharedPath(messages.sparkSession, f"{self.path}/{_SINK_LOG}").exists():
            raise ValueError(
                f"a stream publishes to {self.path}, and readers see only that stream's files"
            )
        self._stamped(messages).write.mode("append").parquet(self.path)

    def publish_stream(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Stream messages to the directory with exactly-once delivery. The query must be its only writer."""
        topic_dir = SharedPath(messages.sparkSession, self.path)
        if not (topic_dir / _SINK_LOG).exists() and topic_dir.data_files():
            raise ValueError(
                f"{self.path} holds messages, which a stream that publishes there would hide"
            )
        writer = self._stamped(messages).writeStream.format("parquet")
        return with_trigger(writer, interval).start(
            self.path, checkpointLocation=checkpoint
        )

    def _stamped(self, messages: DataFrame) -> DataFrame:
        return messages.withColumns(
            {"topic": lit(self.name), "kafka_ts": current_timestamp()}
        ).to(schemas.MESSAGE)


def open_topic(settings: Settings) -> KafkaTopic | FolderTopic:
    """Return the topic configured in the deployment settings."""
    if settings.message_path:
        return FolderTopic(settings.message_path, settings.kafka_topic)
    return KafkaTopic(
        settings.kafka_bootstrap, settings.kafka_topic, settings.max_messages_per_batch
    )
