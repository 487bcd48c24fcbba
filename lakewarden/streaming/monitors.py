"""Registry of the streaming jobs that can run alongside the main job.

Event monitors read the topic directly. Alert monitors stream from the alert tables, so the main job
must be started first.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakewarden.operators.alerts import Alerts
from lakewarden.operators.parsing import accepted, parse_messages, decode_messages
from lakewarden.settings import Settings
from lakewarden.sources.messages import open_topic
from lakewarden.sources.tables import ALERT_TABLES, BRUTEFORCE_ALERTS
from lakewarden.streaming import live_tables
from lakewarden.streaming.in_order import InOrderJob
from lakewarden.streaming.late_rows import late_rows_logged
from lakewarden.streaming.outputs import Outputs, await_all, start_all
from lakewarden.streaming.sequence_rules import FailureStreaks, Paging, ProbeThenLogin
from lakewarden.streaming.timeliness import start_timely_events


class Monitor(Protocol):
    """A streaming job that may buffer results until later input, or the end of input, makes them final."""

    def start(self) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""

    def finish(self) -> None:
        """Flush buffered results once the stream has stopped at the end of its input."""


@dataclass(frozen=True)
class _SimpleMonitor:
    """A monitor that needs no flush at the end of its input."""

    start: Callable[[], StreamingQuery]

    def finish(self) -> None:
        """Do nothing, as there are no results to flush."""


def _valid_events(outputs: Outputs, settings: Settings) -> DataFrame:
    return accepted(
        parse_messages(decode_messages(open_topic(settings).stream(outputs.lake.spark)))
    )


def _failed_logins(outputs: Outputs, settings: Settings) -> Monitor:
    return _SimpleMonitor(
        partial(
            live_tables.start_failed_logins,
            _valid_events(outputs, settings),
            outputs,
            settings.rules,
        )
    )


def _volume(outputs: Outputs, settings: Settings) -> Monitor:
    return _SimpleMonitor(
        partial(
            live_tables.start_live_volume, _valid_events(outputs, settings), outputs
        )
    )


def _timely_events(outputs: Outputs, settings: Settings) -> Monitor:
    return _SimpleMonitor(
        partial(
            start_timely_events,
            _valid_events(outputs, settings),
            outputs,
            settings.rules,
        )
    )


def _sessions(outputs: Outputs, settings: Settings) -> Monitor:
    return live_tables.SessionJob(
        _valid_events(outputs, settings), outputs, settings.rules
    )


def _failure_streaks(outputs: Outputs, settings: Settings) -> Monitor:
    return InOrderJob(
        FailureStreaks(), _valid_events(outputs, settings), outputs, settings.rules
    )


def _probe_then_login(outputs: Outputs, settings: Settings) -> Monitor:
    return InOrderJob(
        ProbeThenLogin(), _valid_events(outputs, settings), outputs, settings.rules
    )


def _threat_actors(outputs: Outputs, _: Settings) -> Monitor:
    alerts = Alerts(*map(outputs.lake.stream, ALERT_TABLES))
    return _SimpleMonitor(
        partial(live_tables.start_live_threat_actors, alerts, outputs)
    )


def _paging(outputs: Outputs, settings: Settings) -> Monitor:
    # Windows close in event-time order, so alerts are never late and pages need no delay.
    # Alerts have no arrival timestamp, so the clock skew check is disabled.
    rules = replace(settings.rules, lateness=timedelta(0), max_clock_lead=None)
    return InOrderJob(Paging(), outputs.lake.stream(BRUTEFORCE_ALERTS), outputs, rules)


MONITORS: dict[str, Callable[[Outputs, Settings], Monitor]] = {
    "failed-logins": _failed_logins,
    "volume": _volume,
    "timely-events": _timely_events,
    "sessions": _sessions,
    "failure-streaks": _failure_streaks,
    "probe-then-login": _probe_then_login,
    "threat-actors": _threat_actors,
    "paging": _paging,
}


def run_monitors(spark: SparkSession, settings: Settings, names: Iterable[str]) -> None:
    """Run the named jobs from their checkpoints. If one fails, all are stopped and the error is raised.

    With unbounded lateness, the backlog is treated as the complete input and all results are flushed at the end.
    """
    if settings.rules.lateness is None and settings.trigger_interval:
        raise ValueError(
            "unlimited lateness needs an input that ends: run through the backlog only"
        )
    outputs = Outputs.of(spark, settings)
    monitors = [MONITORS[name](outputs, settings) for name in names]
    with late_rows_logged(spark):
        await_all(*start_all(monitor.start for monitor in monitors))
    if settings.rules.lateness is None:
        for monitor in monitors:
            monitor.finish()
