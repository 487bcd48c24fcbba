"""The recent input of a `foreachBatch` job as an ordinary table, and the rows that came too late for it."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from lakewarden.functions.times import MINUTE, to_micros, utc_date
from lakewarden.schemas import DATE, LONG, STRING, struct
from lakewarden.sources.lake import Lake
from lakewarden.sources.scratch import cached
from lakewarden.sources.tables import Table
from lakewarden.streaming.outputs import Outputs

# Times are epoch microseconds here. These two lie beyond every timestamp.
BEGINNING_OF_TIME, END_OF_TIME = -(2**62), 2**62
LATE, AHEAD = "late", "ahead"

_PARTITION_PERIOD_MICROS = to_micros(10 * MINUTE)
_log = logging.getLogger(__name__)


class RecentRowStore:
    """Rows with a time `at`, each written once, by the batch that brought it.

    A batch's rows all go into the partition for the period of its newest one, so whole partitions expire and are
    then neither listed nor read. They also note the `frontier` after their batch: the time up to which input is late.
    """

    def __init__(self, lake: Lake, name: str, schema: StructType):
        noted = struct(batch_id=LONG, frontier=LONG, period=LONG)
        self._lake, self._columns = lake, schema.names
        self._table = Table(
            "recent", name, StructType([*schema, *noted]), partition_by=("period",)
        )
        self._frontiers = {0: BEGINNING_OF_TIME}
        self._own_periods: set[int] = set()
        self._last_begun: int | None = None
        self.may_be_retry = True

    def begin(self, batch_id: int) -> int:
        """Start on a batch and return the frontier before it.

        Unless it follows on the batch that this object saw last, it `may_be_retry` and have stored part of itself.
        """
        self.may_be_retry, self._last_begun = self._last_begun != batch_id - 1, batch_id
        return self.frontier_before(batch_id)

    def frontier_before(self, batch_id: int) -> int:
        """The frontier that the earlier batches left. It is read from the table only after a restart."""
        if batch_id in self._frontiers:
            return self._frontiers[batch_id]
        frontier = BEGINNING_OF_TIME
        for period in sorted(self._periods(), reverse=True):
            if period < frontier // _PARTITION_PERIOD_MICROS:
                break
            frontier = (
                self._read([period], batch_id)
                .agg(greatest(F.max("frontier"), lit(frontier)))
                .first()[0]
            )
        self._frontiers = {batch_id: frontier}
        return frontier

    def after(self, time: int, before_batch: int) -> DataFrame:
        """The rows later than `time` that batches before the given one brought."""
        live = [
            period
            for period in self._periods()
            if period >= time // _PARTITION_PERIOD_MICROS
        ]
        return (
            self._read(live, before_batch)
            .where(col("at") > time)
            .select(*self._columns)
        )

    def add(
        self, batch_id: int, rows: DataFrame, newest: int | None, frontier: int
    ) -> None:
        """Append a batch's rows, whose greatest `at` is `newest`, or None if there are none."""
        if newest is not None:
            period = newest // _PARTITION_PERIOD_MICROS
            noted = {"batch_id": batch_id, "frontier": frontier, "period": period}
            rows = rows.select(
                *self._columns,
                *(lit(noted[name]).cast("long").alias(name) for name in noted),
            )
            if period not in self._periods():
                self._own_periods.add(period)
            elif self.may_be_retry:
                rows = rows.exceptAll(
                    self._read([period], batch_id + 1).where(
                        col("batch_id") == batch_id
                    )
                )
            self._lake.append(self._table, rows)
        self._frontiers = {batch_id + 1: frontier}

    def expire(self, time: int) -> None:
        """Remove the partitions, of those begun since this start, that hold nothing later than `time`."""
        for period in [
            period
            for period in self._own_periods
            if period < time // _PARTITION_PERIOD_MICROS
        ]:
            (self._lake.folder(self._table) / f"period={period}").remove()
            self._own_periods.remove(period)

    def _periods(self) -> list[int]:
        names = (entry.name for entry in self._lake.folder(self._table).children())
        return [
            int(name.removeprefix("period="))
            for name in names
            if name.startswith("period=")
        ]

    def _read(self, periods: list[int], before_batch: int) -> DataFrame:
        rows = self._lake.read_files(
            self._table, [f"period={period}" for period in periods]
        )
        return rows.where(col("batch_id") < before_batch)


class WatermarkFilter:
    """Sorts each micro-batch of a job into the rows that are in time and those set aside in the table `skipped`.

    A row is late if an earlier batch had one in time that is newer by the allowed lateness or more.
    """

    def __init__(
        self,
        job: Table,
        schema: StructType,
        outputs: Outputs,
        lateness: timedelta | None,
    ):
        self._lake = outputs.lake
        self._lateness = lateness
        self.recent = RecentRowStore(outputs.workspace(job), "rows", schema)
        self.skipped = skipped_table(job, schema)

    @contextmanager
    def sorting(
        self, batch: DataFrame, batch_id: int, keep_rows: bool = True
    ) -> Iterator[DataFrame]:
        """Of rows with `at` and `is_ahead`, gives those in time, with `event_date`, then adds them to `recent`.

        Without `keep_rows` only the newest is added, which is enough to remember the frontier.
        """
        before = self.recent.begin(batch_id)
        judged = {
            "skipped_as": get_skip_reason(before),
            "event_date": utc_date(timestamp_micros("at")),
        }
        with cached(batch.withColumns(judged)) as rows:
            newest = write_skipped_rows(self._lake, self.skipped, rows, batch_id)
            yield (in_time := rows.where(isnull("skipped_as")))
            if not keep_rows:
                self.recent.expire(before)
                in_time = in_time.where(col("at") == newest).limit(1)
            self.recent.add(
                batch_id,
                in_time,
                newest,
                advance_watermark(before, newest, self._lateness),
            )


def advance_watermark(
    frontier: int, newest: int | None, lateness: timedelta | None
) -> int:
    """The frontier after a batch. Like a watermark, it follows the newest time in whole milliseconds."""
    return (
        frontier
        if newest is None or lateness is None
        else max(frontier, newest // 1000 * 1000 - to_micros(lateness))
    )


def get_skip_reason(frontier: int) -> Column:
    """For a row with `at` and `is_ahead`: `LATE`, `AHEAD`, or null if the job can use it."""
    return when(col("is_ahead"), AHEAD).when(col("at") <= frontier, LATE)


def skipped_table(job: Table, schema: StructType) -> Table:
    """Where the job that writes a table keeps the input that it could not use."""
    noted = struct(skipped_as=STRING, batch_id=LONG, event_date=DATE)
    return Table(
        "skipped",
        f"skipped_{job.name}",
        StructType([*schema, *noted]),
        partition_by=("event_date",),
    )


def write_skipped_rows(
    lake: Lake, table: Table, rows: DataFrame, batch_id: int, weight: str | None = None
) -> int | None:
    """Report and store, once, the rows of a batch that are `skipped_as` something. Returns the others' greatest `at`.

    `weight` names a column that tells how many rows each stands for.
    """
    totals = (
        rows.groupBy("skipped_as").agg(F.sum(weight or lit(1)), F.max("at")).collect()
    )
    if counts := {reason: count for reason, count, _ in totals if reason}:
        _log.warning("batch %d skipped %s; see %s", batch_id, counts, lake.path(table))
        skipped = rows.where(isnotnull("skipped_as")).withColumn(
            "batch_id", lit(batch_id).cast("long")
        )
        lake.append_missing(table, skipped, within=col("batch_id") == batch_id)
    return next((newest for reason, _, newest in totals if not reason), None)
