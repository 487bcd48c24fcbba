"""Apply rules that depend on event-time order to an out-of-order stream.

Per-key state (`applyInPandasWithState`) would route all rows for a hot IP address through one Python
task. Instead, each micro-batch runs as a regular DataFrame job, which can aggregate before the
shuffle and spread one address across many tasks. Writes are append-only: input rows go to one table,
and state updates for the affected keys go to another.
"""

from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, size, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from lakewarden.functions.rows import bloom_semi_join
from lakewarden.functions.times import is_future_dated, to_micros, utc_date
from lakewarden.schemas import LONG, struct
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.compaction import compact_if_fragmented
from lakewarden.sources.lake import get_latest_records
from lakewarden.sources.scratch import cached
from lakewarden.sources.tables import Table
from lakewarden.streaming.outputs import Outputs
from lakewarden.streaming.recent import END_OF_TIME, WatermarkFilter


class SequenceRule(Protocol):
    """A rule evaluated per `key` in event-time order. Its output table is partitioned by the date `found_on`.

    History is available through the rows in the `lookback` window and the state returned by `memory`.
    """

    table: Table
    key: tuple[str, ...]
    found_at: str
    lookback: timedelta

    def relevant(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the rule's input rows, keeping `extra_cols` and adding event time as `at` (epoch microseconds)."""

    def evaluate(self, finalized_df: DataFrame) -> DataFrame:
        """Compute the intermediate result shared by `findings` and `memory`."""

    def findings(self, evaluated_df: DataFrame) -> DataFrame:
        """Return the output rows, timestamped by the column named in `found_at`."""

    def memory(self, evaluated_df: DataFrame, watermark: int) -> DataFrame | None:
        """Return the state to carry into later batches, or None if the rule needs none.

        The state summarizes all finalized input in a few rows per key, with the same schema as `relevant`.
        """


class InOrderJob:
    """Buffers rows until they are `rules.lateness` behind the maximum event time, then applies a rule to them.

    Rows that arrive behind the watermark are counted in the log and written to the `skipped` table.
    With unbounded lateness, no row is late and findings are only emitted by `finish`.
    """

    def __init__(
        self,
        rule: SequenceRule,
        stream: DataFrame,
        outputs: Outputs,
        rules: Rules = DEFAULT_RULES,
    ):
        self._rule = rule
        self._outputs = outputs
        self._workspace = outputs.workspace(rule.table)
        self._stream = rule.relevant(
            stream.withColumn("is_ahead", is_future_dated(rules.max_clock_lead)),
            "is_ahead",
        )
        schema = self._stream.drop("is_ahead").schema
        self._admission = WatermarkFilter(rule.table, schema, outputs, rules.lateness)
        self.skipped = self._admission.skipped
        state_schema = StructType(
            [
                *map(schema.__getitem__, rule.key),
                *struct(rows=ArrayType(schema), batch_id=LONG),
            ]
        )
        self._memory = Table(
            "recent", "memory", state_schema, key=rule.key, newest_by=("batch_id",)
        )

    def start(self) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        return self._outputs.each_batch(self._rule.table, self._stream, self._process)

    def finish(self) -> None:
        """Flush the remaining buffered rows. Call after the stream has consumed all input and stopped.

        These findings are not duplicated if the stream is later resumed.
        """
        watermark = self._admission.recent.frontier_before(END_OF_TIME)
        input_df, _ = self._rows_between(watermark, END_OF_TIME, END_OF_TIME)
        self._publish(self._rule.evaluate(input_df), watermark)

    def results(self) -> DataFrame:
        """Read all findings written so far."""
        return self._outputs.lake.read(self._rule.table).drop("found_on")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        buffer = self._admission.recent
        prev_watermark = buffer.frontier_before(batch_id)
        with self._admission.sorting(batch_df, batch_id):
            buffer.expire(prev_watermark - to_micros(self._rule.lookback))
        if (watermark := buffer.frontier_before(batch_id + 1)) == prev_watermark:
            return
        self._workspace.finish_rewrites(self._memory)
        # Skip compaction if a failed attempt at this batch wrote state: it would replace the state this retry needs.
        if (
            self._workspace.stored_rows(self._memory)
            .where(col("batch_id") == batch_id)
            .isEmpty()
        ):
            compact_if_fragmented(self._workspace, self._memory)

        input_df, prev_state = self._rows_between(prev_watermark, watermark, batch_id)
        with cached(self._rule.evaluate(input_df)) as evaluated_df:
            self._publish(evaluated_df, prev_watermark)
            if (new_state := self._rule.memory(evaluated_df, watermark)) is not None:
                self._remember(new_state, prev_state, batch_id)

    def _rows_between(
        self, prev_watermark: int, watermark: int, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the input between two watermarks, including lookback and state rows, and the state entries used."""
        key = list(self._rule.key)
        finalized_df = self._admission.recent.after(
            prev_watermark - to_micros(self._rule.lookback), batch_id + 1
        )
        finalized_df = finalized_df.where(col("at") <= watermark)
        history = self._workspace.stored_rows(self._memory).where(
            col("batch_id") < batch_id
        )
        state = get_latest_records(
            self._memory, bloom_semi_join(history, finalized_df, key)
        ).where(size("rows") > 0)
        return finalized_df.unionByName(state.select(inline("rows"))), state

    def _publish(self, evaluated_df: DataFrame, watermark: int) -> None:
        new = self._rule.findings(evaluated_df).where(
            unix_micros(self._rule.found_at) > watermark
        )
        self._outputs.lake.append_missing(
            self._rule.table, new.withColumn("found_on", utc_date(self._rule.found_at))
        )

    def _remember(
        self, new_state: DataFrame, prev_state: DataFrame, batch_id: int
    ) -> None:
        """Append each key's new state. Keys found only in `prev_state` get an empty entry as a tombstone."""
        key = self._rule.key
        row_type = self._memory.schema["rows"].dataType.elementType
        row = F.struct(*row_type.names).cast(row_type.toNullable()).alias("row")
        entries = new_state.select(*key, row).unionByName(
            prev_state.select(*key), allowMissingColumns=True
        )
        updates = entries.groupBy(*key).agg(collect_list("row").alias("rows"))
        self._workspace.append(
            self._memory, updates.withColumn("batch_id", lit(batch_id).cast("long"))
        )
