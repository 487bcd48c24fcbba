"""Replay historical data in chunks to simulate a job's live input."""

from collections import deque
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions.times import utc
from lakewarden.sources.files import SharedPath
from lakewarden.sources.scratch import new_scratch_path

# Trigger interval that makes a query process each chunk as soon as it is released.
IMMEDIATE_TRIGGER = "0 seconds"


class Playback:
    """Stages rows in a new shared directory and releases them to a file stream by zero-based chunk index."""

    def __init__(self, rows: DataFrame, chunk_index: Column, portions: int):
        self.spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = SharedPath(self.spark, new_scratch_path(self.spark, "playback"))
        self._waiting = deque(range(portions))
        self.path = f"{self._folder}/released/*"
        (self._folder / "released").make_folder()
        rows.withColumn("portion", chunk_index).write.partitionBy("portion").parquet(
            f"{self._folder}/waiting"
        )

    @classmethod
    def cut_at(
        cls, rows: DataFrame, column: str, boundaries: Sequence[datetime]
    ) -> "Playback":
        """Create a playback split at the given time boundaries, as in `split_at`."""
        return cls(rows, split_index(column, boundaries), len(boundaries) + 1)

    @classmethod
    def evenly(cls, rows: DataFrame, column: str, num_chunks: int) -> "Playback":
        """Create a playback of roughly equal-sized chunks, ordered by a timestamp column."""
        return cls.cut_at(rows, column, quantile_boundaries(rows, column, num_chunks))

    def stream(self) -> DataFrame:
        """Read the released chunks as a stream."""
        return self.spark.readStream.schema(self._schema).parquet(self.path)

    def release(self) -> None:
        """Atomically release the next chunk. Does nothing if no chunks remain."""
        if self._waiting:
            chunk_index = self._waiting.popleft()
            if (chunk_dir := self._folder / f"waiting/portion={chunk_index}").exists():
                chunk_dir.move_to(self._folder / f"released/{chunk_index}")

    def feed(self, *queries: StreamingQuery) -> None:
        """Release the chunks one at a time, waiting for all queries to process each, then stop the queries."""
        try:
            while self._waiting:
                self.release()
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()


def split_at(
    rows: DataFrame, column: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into `[start, end)` time ranges at the given boundaries. Null timestamps go in the last chunk."""
    if not boundaries:
        return [rows]
    ts = col(column)
    ranges = [(ts >= start) & (ts < end) for start, end in pairwise(boundaries)]
    return [
        rows.where(predicate)
        for predicate in (
            ts < boundaries[0],
            *ranges,
            (ts >= boundaries[-1]) | ts.isNull(),
        )
    ]


def split_index(column: str, boundaries: Sequence[datetime]) -> Column:
    """Return the zero-based index of the `split_at` chunk that each row belongs to."""
    return coalesce(
        *(when(col(column) < end, i) for i, end in enumerate(boundaries)),
        lit(len(boundaries)),
    )


def quantile_boundaries(
    rows: DataFrame, column: str, num_chunks: int
) -> list[datetime]:
    """Return the timestamps that split the rows into roughly equal-sized chunks."""
    if num_chunks == 1:
        return []
    probs = [i / num_chunks for i in range(1, num_chunks)]
    quantiles = rows.agg(percentile_approx(unix_micros(column), probs, 1000)).first()[
        0
    ] or [0] * len(probs)
    return [utc("1970-01-01") + timedelta(microseconds=micros) for micros in quantiles]
