"""Helpers for starting streaming writes to the lake and awaiting their termination."""

import zlib
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakewarden.session import configured
from lakewarden.settings import Settings
from lakewarden.sources.compaction import upsert
from lakewarden.sources.lake import Lake
from lakewarden.sources.messages import with_trigger
from lakewarden.sources.scratch import new_scratch_path
from lakewarden.sources.tables import Table

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Outputs:
    """Sink, checkpoint and trigger configuration. Without a trigger interval, queries stop after the backlog."""

    lake: Lake
    checkpoint_root: str
    trigger_interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def of(cls, spark: SparkSession, settings: Settings) -> "Outputs":
        """Create outputs from deployment settings."""
        lake = Lake.of(spark, settings)
        return cls(
            lake,
            settings.checkpoint_path,
            settings.trigger_interval,
            settings.state_partitions,
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, trigger_interval: str | None = None
    ) -> "Outputs":
        """Create temporary outputs using `create_scratch_settings`."""
        return cls.of(
            spark, create_scratch_settings(spark, trigger_interval=trigger_interval)
        )

    def checkpoint(self, table: Table) -> str:
        """Return the table's checkpoint path. Each stream has its own, so it commits and recovers independently."""
        return f"{self.checkpoint_root}/{table.layer}/{table.name}"

    def workspace(self, table: Table) -> Lake:
        """Return a lake for the stream's internal tables, stored under the checkpoint whose batches they track."""
        return Lake(self.lake.spark, f"{self.checkpoint(table)}/tables")

    def append(self, table: Table, df: DataFrame) -> StreamingQuery:
        """Append a stream to a table with exactly-once semantics."""
        writer = df.select(*table.schema.names).writeStream.format(
            self.lake.table_format
        )
        return self._start(
            table,
            writer.partitionBy(*table.partition_by).option(
                "path", self.lake.path(table)
            ),
        )

    def each_batch(
        self, table: Table, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and its ID. It must be idempotent, as batches can be retried."""
        return self._start(table, df.writeStream.foreachBatch(write_batch))

    def upsert(self, table: Table, totals: DataFrame) -> StreamingQuery:
        """Keep a keyed table in sync with a streaming aggregate by upserting each batch's changed rows.

        The rows are totals rather than increments, so retrying a batch is idempotent.
        """
        writer = totals.writeStream.outputMode("update")
        return self._start(
            table,
            writer.foreachBatch(
                lambda batch_df, _batch_id: upsert(self.lake, table, batch_df)
            ),
        )

    def _start(self, table: Table, writer: DataStreamWriter) -> StreamingQuery:
        query_name = f"{table.layer}.{table.name}@{zlib.crc32(self.checkpoint_root.encode()):08x}"
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with configured(self.lake.spark, shuffle_conf):
            writer = with_trigger(writer, self.trigger_interval)
            return writer.start(
                queryName=query_name, checkpointLocation=self.checkpoint(table)
            )


def create_scratch_settings(
    spark: SparkSession,
    message_path: str | None = None,
    trigger_interval: str | None = None,
) -> Settings:
    """Create settings for an empty lake and fresh checkpoints under the shared checkpoint directory.

    Neither outlives this application, so the number of state partitions is set to its current core count.
    """
    scratch_dir = new_scratch_path(spark, "trial")
    num_cores = spark.sparkContext.defaultParallelism
    paths = f"{scratch_dir}/lake", f"{scratch_dir}/checkpoints", message_path
    return Settings(
        *paths, trigger_interval=trigger_interval, state_partitions=num_cores
    )


def start_all(
    start_fns: Iterable[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start several queries. If one fails to start, stop those already started and raise its error."""
    queries = []
    with ExitStack() as on_failure:
        for start in start_fns:
            queries.append(start())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
