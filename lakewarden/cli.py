"""The jobs as commands, for a shell or a scheduler. Paths and thresholds come from the environment.

The exit status is 0 on success, 1 if a check failed or a job broke, and 2 for wrong usage.
"""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from lakewarden import schemas
from lakewarden.functions.times import utc
from lakewarden.operators.alerts import stage_alerts
from lakewarden.operators.audits import count_missing_events
from lakewarden.operators.parsing import accepted, encode_messages, parse_messages
from lakewarden.plans import (
    dashboard,
    event_table,
    marts,
    refresh,
    replay,
    reputation_list,
    retention,
    whole_system,
)
from lakewarden.queries.catalog import all_queries
from lakewarden.session import build_session
from lakewarden.settings import Settings
from lakewarden.sources import tables
from lakewarden.sources.lake import Lake
from lakewarden.sources.messages import open_topic
from lakewarden.sources.scratch import cached, releasing
from lakewarden.streaming.clean_events import SKIPPED_EVENTS
from lakewarden.streaming.ingest import run_ingest, run_publisher
from lakewarden.streaming.monitors import MONITORS, run_monitors

_MAX_DISPLAY_ROWS = 50
_OUTPUT_HELP = "a new folder for the whole result; otherwise its first rows are printed"


def _publish(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Publish a Parquet table of log records to the topic."""
    if args.follow:
        run_publisher(
            lake.spark,
            replace(settings, trigger_interval=None) if args.once else settings,
            args.records,
        )
    else:
        open_topic(settings).publish(
            encode_messages(
                lake.spark.read.schema(schemas.RECORD).parquet(args.records)
            )
        )


def _run(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Publish a Parquet table of log records, ingest them, and build and test the marts."""
    whole_system.run_pipeline(
        lake.spark.read.schema(schemas.RECORD).parquet(args.records), settings
    )
    _show_rows(
        whole_system.build_pipeline_report(lake)
        .where("section <> 'risk'")
        .orderBy("section", "label")
    )


def _ingest(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Stream the topic into the raw, quarantine, event and alert tables."""
    run_ingest(
        lake.spark, replace(settings, trigger_interval=None) if args.once else settings
    )
    _show_inventory(lake, tables.INGEST_TABLES)


def _monitor(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Run further streaming jobs beside `ingest`."""
    run_monitors(
        lake.spark,
        replace(settings, trigger_interval=None) if args.once else settings,
        args.jobs,
    )


def _transform(lake: Lake, _: Settings, args: argparse.Namespace) -> int:
    """Build and test the alert marts."""
    return _report_results(marts.build_and_test(lake, gated=args.gated))


def _refresh(lake: Lake, settings: Settings, args: argparse.Namespace) -> int:
    """Check freshness, rebuild and test the marts, and list critical alerts. Meant to run hourly."""
    steps = refresh.refresh(lake, args.as_of, settings.rules)
    status = _report_results(steps)
    outcomes = {step.step: step.status for step in steps}
    if outcomes["checks"] == marts.FAILED:
        _show_rows(lake.read(refresh.CHECK_RESULTS).where("NOT passed"))
    if outcomes["report"] == marts.PASSED:
        _print_json_lines(
            lake.read(refresh.CRITICAL_ALERTS).orderBy("detected_at", ascending=False)
        )
    return status


def _dashboard(lake: Lake, *_: object) -> None:
    """Publish and print the dashboard's tables."""
    panels = dashboard.publish_dashboard(lake, *dashboard.read_dashboard_inputs(lake))
    _show_rows(panels[dashboard.TOTALS.name].orderBy("panel", "total", ascending=False))
    _show_rows(panels[dashboard.LATEST_ALERTS.name].orderBy("row_no"))
    _show_rows(panels[dashboard.VOLUME.name].orderBy("minute_start", ascending=False))


def _sql(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the ingested tables, staging views and marts, by their names."""
    lake.expose([*tables.INGEST_TABLES, SKIPPED_EVENTS, *tables.MARTS])
    marts.register_staging_views(stage_alerts(marts.read_alerts(lake)))
    _write_or_show(lake.spark.sql(args.statement), args.output)


def _merge(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Add the new ids of a Parquet table of typed events to the event table."""
    _print_result(
        event_table.merge_events(
            lake, lake.spark.read.schema(schemas.EVENT).parquet(args.events)
        )
    )


def _feed(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Apply a Parquet table of changes to the address reputation list."""
    reputation_list.apply_feed_changes(
        lake, lake.spark.read.schema(schemas.FEED_CHANGE).parquet(args.changes)
    )
    print(f"indicators listed: {reputation_list.read_active_indicators(lake).count()}")


def _replay(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Rebuild the quarantine, event and alert tables from the raw table, in another lake."""
    target = replace(lake, root=args.target_lake)
    replay.replay_archive(lake.require(tables.RAW_EVENTS), target, settings.rules)
    _show_inventory(target, tables.DERIVED_TABLES)


def _reconcile(lake: Lake, *_: object) -> int:
    """List the dates on which the event table lacks events that the raw table has."""
    valid = accepted(parse_messages(lake.require(tables.RAW_EVENTS)))
    with cached(
        count_missing_events(valid, lake.read(tables.EVENTS)).where("missing_ids > 0")
    ) as incomplete:
        _print_json_lines(incomplete.orderBy("event_date", "source"))
        return int(not incomplete.isEmpty())


def _backfill(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Rebuild dates of the event table from the raw table, restoring late events. Follow with `recover`."""
    replay.backfill_events(lake.require(tables.RAW_EVENTS), lake, args.dates)
    _show_inventory(lake, [tables.EVENTS])


def _recover(lake: Lake, *_: object) -> None:
    """Retry the quarantine with the repairing parser, and add what passes to the event table."""
    outcomes = replay.recover_quarantine(lake.read(tables.QUARANTINE), lake)
    _show_rows(
        outcomes.groupBy("old_reason", "new_reason")
        .count()
        .orderBy("old_reason", "new_reason")
    )


def _compact(lake: Lake, *_: object) -> None:
    """Merge the event table's small files into fewer."""
    print(f"slices compacted: {event_table.compact_events(lake)}")


def _expire(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Take old events out of the event table, except those of critical attackers, and keep their daily totals."""
    alerts = lake.require(tables.BRUTEFORCE_ALERTS)
    print(
        f"events expired: {retention.expire_events(lake, alerts, args.as_of, timedelta(days=args.days))}"
    )


def _report_results(results: Sequence[NamedTuple]) -> int:
    for result in results:
        _print_result(result)
    return int(any(result.status == marts.FAILED for result in results))


def _print_result(result: NamedTuple) -> None:
    print(
        " ".join(
            f"{name}={value}"
            for name, value in result._asdict().items()
            if value is not None
        )
    )


def _show_rows(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=80)


def _print_json_lines(rows: DataFrame) -> None:
    """Print every row as a line of JSON, fetching one partition at a time."""
    for (line,) in rows.select(to_json(struct("*"))).toLocalIterator():
        print(line)


def _show_inventory(lake: Lake, listed: Iterable[tables.Table]) -> None:
    _show_rows(replay.summarize_tables(lake, listed).orderBy("table_name", "label"))


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _show_rows(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakewarden", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def job(run: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    publish = job(_publish)
    publish.add_argument("records", help="path of the records")
    publish.add_argument(
        "--follow",
        action="store_true",
        help="keep publishing new files, from a checkpoint",
    )
    publish.add_argument(
        "--once", action="store_true", help="with --follow, stop after the backlog"
    )
    job(_run).add_argument("records", help="path of the records")
    job(_ingest).add_argument(
        "--once", action="store_true", help="stop after the backlog"
    )
    monitor = job(_monitor)
    monitor.add_argument("jobs", nargs="+", choices=list(MONITORS))
    monitor.add_argument("--once", action="store_true", help="stop after the backlog")
    job(_transform).add_argument(
        "--gated", action="store_true", help="skip models that depend on a failed one"
    )
    job(_refresh).add_argument(
        "--as-of", type=utc, help="an ISO 8601 time to use instead of now"
    )
    job(_dashboard)
    sql = job(_sql)
    sql.add_argument("statement")
    sql.add_argument("--output", help=_OUTPUT_HELP)
    job(_merge).add_argument("events", help="path of the events")
    job(_feed).add_argument("changes", help="path of the changes")
    job(_replay).add_argument("target_lake", help="path of the lake to write")
    job(_reconcile)
    job(_backfill).add_argument(
        "dates", nargs="+", type=date.fromisoformat, help="UTC dates, as YYYY-MM-DD"
    )
    job(_recover)
    job(_compact)
    expire = job(_expire)
    expire.add_argument(
        "--days",
        type=int,
        default=retention.DEFAULT_RETENTION.days,
        help="how long events stay",
    )
    expire.add_argument(
        "--as-of", type=utc, help="an ISO 8601 time to use instead of now"
    )

    commands.add_parser("queries", help="List the queries.")
    query = commands.add_parser("query", help="Run one query on a folder of extracts.")
    query.add_argument("name")
    query.add_argument("data_dir")
    query.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:28} {inspect.getdoc(query)}")
        return 0
    if args.command == "query":
        query = all_queries().get(args.name) or parser.error(
            f"no query named {args.name!r}; see `lakewarden queries`"
        )
        spark = build_session(f"lakewarden {args.name}")
        with releasing(spark):
            _write_or_show(query(spark, args.data_dir), args.output)
        return 0
    try:
        settings = Settings.from_env()
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(
        f"lakewarden {args.command}", table_format=settings.table_format
    )
    with releasing(spark):
        return args.run(Lake.of(spark, settings), settings, args) or 0
