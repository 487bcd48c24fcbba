"""Log warnings for late rows dropped by a watermark, which Spark otherwise reports only in its metrics."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

_LAST_REPORT_SECONDS = 5
_log = logging.getLogger(__name__)


@contextmanager
def late_rows_logged(spark: SparkSession) -> Iterator[None]:
    """Log a warning for each micro-batch that drops late rows, for all queries running during the block.

    Spark counts dropped rows after aggregation, so all late events for the same window and key count as one row.
    """
    listener = _LateRowListener()
    spark.streams.addListener(listener)
    try:
        yield
        listener.await_last_reports()
    finally:
        spark.streams.removeListener(listener)


class _LateRowListener(StreamingQueryListener):
    def __init__(self) -> None:
        self._ended: dict[UUID, Event] = {}

    def await_last_reports(self) -> None:
        """Wait for each query's termination event. Listener events are asynchronous, and termination arrives last."""
        for terminated in list(self._ended.values()):
            terminated.wait(_LAST_REPORT_SECONDS)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._ended.setdefault(event.runId, Event())

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            _log.warning(
                "%s, batch %d: %d rows were behind the watermark",
                progress.name,
                progress.batchId,
                dropped,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._ended.setdefault(event.runId, Event()).set()
