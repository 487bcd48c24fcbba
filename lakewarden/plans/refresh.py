"""Hourly refresh job: check freshness, rebuild the marts, test them, and report critical alerts."""

from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakewarden.functions.times import DAY, utc_date
from lakewarden.operators.alerts import stage_alerts
from lakewarden.operators.checks import freshness, run_checks
from lakewarden.operators.reports import critical_report
from lakewarden.plans.marts import FAILED, PASSED, SKIPPED, build_all, read_alerts
from lakewarden.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.lake import Lake
from lakewarden.sources.tables import ALERT_FACT, EVENTS, Table

STEPS = ("freshness", "build", "checks", "report")

CHECK_RESULTS = Table(
    "reports",
    "check_results",
    struct(
        model=STRING,
        column_name=STRING,
        check_name=STRING,
        failing_rows=LONG,
        bad_values=LONG,
        passed=BOOLEAN,
    ),
)
CRITICAL_ALERTS = Table(
    "reports",
    "critical_alerts",
    struct(alert_type=STRING, src_ip=STRING, evidence=STRING, detected_at=TIMESTAMP),
)


class StepResult(NamedTuple):
    """Result of one step. `measure` is the lag in minutes or the count of fact rows, failed checks or reported alerts."""

    step: str
    status: str
    measure: int | None = None


def refresh(
    lake: Lake,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    events: DataFrame | None = None,
    staged: Mapping[str, DataFrame] | None = None,
) -> list[StepResult]:
    """Run the steps until one fails. Every table is fully overwritten, so retries do not create duplicates.

    `events` and the `staged` alerts default to the lake's tables, and `as_of` to the current time.
    """
    events = lake.read(EVENTS) if events is None else events
    staged = staged or stage_alerts(read_alerts(lake))
    results = []
    for result in _run_steps(
        lake, as_of or datetime.now(timezone.utc), rules, events, staged
    ):
        results.append(result)
        if result.status == FAILED:
            break
    return results + [StepResult(step, SKIPPED) for step in STEPS[len(results) :]]


def _run_steps(
    lake: Lake,
    as_of: datetime,
    rules: Rules,
    events: DataFrame,
    staged: Mapping[str, DataFrame],
) -> Iterator[StepResult]:
    freshness_row = freshness(
        _filter_events_since(events, as_of - DAY), [as_of], rules
    ).first()
    if freshness_row.lag_minutes is None:
        freshness_row = freshness(events, [as_of], rules).first()
    yield StepResult(
        "freshness",
        FAILED if freshness_row.is_stale else PASSED,
        freshness_row.lag_minutes,
    )

    models = build_all(lake, staged)
    fact = models[ALERT_FACT.name]
    yield StepResult("build", PASSED, fact.count())

    failed_checks = sum(
        not check.passed
        for check in lake.replace(CHECK_RESULTS, run_checks(models)).collect()
    )
    yield StepResult("checks", FAILED if failed_checks else PASSED, failed_checks)

    yield StepResult(
        "report",
        PASSED,
        lake.replace(CRITICAL_ALERTS, critical_report(fact, as_of, rules)).count(),
    )


def _filter_events_since(events: DataFrame, start: datetime) -> DataFrame:
    """Return events at or after `start`. A fresh table's latest event is in this range, which avoids a full scan."""
    if "event_date" in events.columns:
        events = events.where(col("event_date") >= utc_date(lit(start)))
    return events.where(col("event_ts") >= start)
