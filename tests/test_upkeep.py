"""Table maintenance jobs must be idempotent and leave unrelated data unchanged."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit, udf

from lakewarden import Lake, schemas
from lakewarden.functions.rows import (
    nullify_bloom_misses,
    bloom_semi_join,
    bloom_anti_join,
)
from lakewarden.functions.times import DAY
from lakewarden.operators.alerts import FEED_COLUMNS
from lakewarden.operators.parsing import parse_messages, with_event_date
from lakewarden.plans.daily_alerts import LIVE_DAILY_ALERTS, upsert_daily_alerts
from lakewarden.plans.event_table import (
    compact_events,
    insert_new_events,
    merge_events,
    filter_new_events,
    get_partition_file_stats,
)
from lakewarden.plans.replay import (
    backfill_events,
    summarize_tables,
    recover_quarantine,
    replay_archive,
)
from lakewarden.plans.reputation_list import (
    INDICATORS,
    apply_feed_changes,
    read_active_indicators,
)
from lakewarden.plans.retention import expire_events, expired_totals
from lakewarden.queries import inputs
from lakewarden.queries.sql import statement
from lakewarden.sources import compaction
from lakewarden.sources.files import SharedPath
from lakewarden.sources.playback import quantile_boundaries, split_at
from lakewarden.sources.tables import DERIVED_TABLES, EVENTS, REMAINING_QUARANTINE
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    START,
    at,
    bruteforce_alert,
    crash,
    data_files,
    event,
    failure,
    make_df,
    message,
    make_payload,
    get_query_plan,
)

NEXT_DAY = at(24 * 60)


def read_event_ids(lake: Lake) -> list[str]:
    return sorted(row.event_id for row in lake.read(EVENTS).collect())


def make_archive_df(spark, *payloads):
    return make_df(spark, map(message, payloads), schemas.RAW_MESSAGE)


def test_merging_batches_keeps_first_arrival_per_event(spark, lake, awkward_dir):
    events_df = inputs.events(spark, awkward_dir)
    for batch_df in split_at(
        events_df, "kafka_ts", quantile_boundaries(events_df, "kafka_ts", 2)
    ):
        merge_events(lake, batch_df)
    assert_same_rows(lake.read(EVENTS), run_sql(statement("dedup_events"), awkward_dir))


def test_merge_deduplicates_ids_across_date_partitions(spark, lake):
    merge_events(lake, make_df(spark, [event(event_id="a")]))
    files_before = data_files(lake.path(EVENTS))
    assert merge_events(lake, make_df(spark, [failure(NEXT_DAY, event_id="a")])) == (
        1,
        0,
        1,
        0,
        1,
    )
    assert data_files(lake.path(EVENTS)) == files_before


def test_merge_scans_batch_once_for_ids_and_once_for_rows(spark, lake):
    merge_events(lake, make_df(spark, [event(event_id="a")]))
    rows_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(event_id):
        rows_read.add(1)
        return event_id

    batch_df = make_df(
        spark, [event(event_id=event_id) for event_id in "abb"]
    ).withColumn("event_id", count_reads("event_id"))
    assert merge_events(lake, batch_df) == (3, 1, 2, 1, 2)
    assert rows_read.value == 2 * 3


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_merge_counts_with_null_keys_duplicates_unusual_partitions_and_empty_batches(
    spark, lake, table_format
):
    lake = replace(lake, table_format=table_format)
    assert merge_events(lake, make_df(spark, [])) == (
        0,
        0,
        0,
        0,
        0,
    ) and not lake.exists(EVENTS)
    # Synthetic edge cases: null keys, a source that needs escaping in the partition path, and a date in year 0.
    edge_cases_df = make_df(
        spark,
        [event(event_id=None), event(event_ts=None), event(NEXT_DAY, source="a/b %+")]
        * 2,
    )
    year_zero_df = make_df(spark, [event(source=None)]).withColumn(
        "event_ts", lit("0000-06-01").cast("timestamp")
    )
    assert merge_events(lake, edge_cases_df) == (6, 3, 3, 2, 3)
    assert merge_events(lake, year_zero_df) == (1, 1, 0, 1, 4)
    assert merge_events(lake, make_df(spark, [])) == (0, 0, 0, 0, 4)
    # A null ID never matches an existing ID, so that row is inserted again.
    assert merge_events(lake, edge_cases_df) == (6, 1, 5, 1, 5)


@pytest.fixture
def scattered(spark, lake):
    """Write an event table with six files in one partition and one in another, and return its rows."""
    batches = [[event(event_id="repeated"), event()] for _ in range(6)] + [[failure()]]
    for rows in batches:
        lake.append(EVENTS, with_event_date(make_df(spark, rows)))
    return with_event_date(make_df(spark, [row for rows in batches for row in rows]))


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    lake, scattered
):
    auth_partition_path = f"{lake.path(EVENTS)}/event_date=2025-03-16/source=auth"
    auth_files_before = data_files(auth_partition_path)
    assert [compact_events(lake), compact_events(lake)] == [1, 0]
    assert (
        len(data_files(lake.path(EVENTS))) == 2
        and data_files(auth_partition_path) == auth_files_before
    )
    assert_same_rows(lake.read(EVENTS), scattered)


def test_compaction_splits_large_partition_by_target_file_size(lake, scattered):
    def get_web_partition_stats():
        return get_partition_file_stats(lake).where("source = 'web'").first()

    compact_events(lake, target_bytes=get_web_partition_stats().file_bytes // 2 + 1)
    assert get_web_partition_stats().files == 2
    assert_same_rows(lake.read(EVENTS), scattered)


def inject_crash_after_moves(monkeypatch, moves: int) -> None:
    allowed_moves = iter([SharedPath.move_to] * moves)
    monkeypatch.setattr(
        SharedPath, "move_to", lambda *paths: next(allowed_moves, crash)(*paths)
    )


def test_compaction_preserves_full_size_files_and_concurrent_appends(
    spark, lake, scattered, monkeypatch
):
    lake.append(
        EVENTS, with_event_date(make_df(spark, [event() for _ in range(20_000)]))
    )
    largest_file = max(
        data_files(lake.path(EVENTS)), key=lambda path: path.stat().st_size
    )
    original_move_files_in = Lake._move_files_in

    def append_then_move(*args):
        lake.append(
            EVENTS, with_event_date(make_df(spark, [event(event_id="meanwhile")]))
        )
        original_move_files_in(*args)

    monkeypatch.setattr(Lake, "_move_files_in", append_then_move)
    assert compact_events(lake, target_bytes=largest_file.stat().st_size) == 1
    assert (
        largest_file.exists()
        and "meanwhile" in read_event_ids(lake)
        and len(read_event_ids(lake)) == scattered.count() + 20_001
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_compaction_handles_special_characters_and_nulls_in_partition_values(
    spark, lake, table_format
):
    lake = replace(lake, table_format=table_format)
    for _ in range(3):
        lake.append(
            EVENTS,
            with_event_date(
                make_df(
                    spark, [event(source=source) for source in ("a b+c", "é/%=", None)]
                )
            ),
        )
    assert compact_events(lake) == 3
    assert [row.files for row in get_partition_file_stats(lake).collect()] == [
        1,
        1,
        1,
    ] and len(read_event_ids(lake)) == 9


@pytest.mark.parametrize("moves", [0, 1, 2, 5])
def test_compaction_recovers_from_crash_without_data_loss_or_duplicates(
    lake, scattered, monkeypatch, moves
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        inject_crash_after_moves(patch, moves)
        compact_events(lake)
    compact_events(lake)
    assert_same_rows(lake.read(EVENTS), scattered)

    insert_new_events(lake, make_df(lake.spark, [event(event_id="later")]))
    compact_events(lake)
    assert "later" in read_event_ids(lake)


def test_backfill_is_idempotent_and_rebuilds_only_requested_dates(spark, lake):
    insert_new_events(
        lake,
        make_df(spark, [event(event_id="stray"), event(NEXT_DAY, event_id="moved")]),
    )
    next_day_files = data_files(f"{lake.path(EVENTS)}/event_date=2025-03-17")
    archive_df = make_archive_df(
        spark,
        failure(event_id="late"),
        event(event_id="moved"),
        event(NEXT_DAY, event_id="skipped"),
    )
    for _ in range(2):
        backfill_events(archive_df, lake, [START.date()])
        assert read_event_ids(lake) == ["late", "moved"]
    assert data_files(f"{lake.path(EVENTS)}/event_date=2025-03-17") == next_day_files


def test_replay_overwrites_previous_output(spark, lake):
    replay_archive(
        make_archive_df(spark, "not a message", event(NEXT_DAY, http_path="/a--")), lake
    )
    replay_archive(make_archive_df(spark, *[failure()] * 10), lake)
    table_counts = {
        (row.table_name, row.label, row.row_count)
        for row in summarize_tables(lake, DERIVED_TABLES).collect()
    }
    assert table_counts == {("events", "auth", 1), ("alerts_bruteforce", "high", 1)}


def test_quarantine_recovery_inserts_valid_rows_once_and_retains_invalid_rows(
    spark, lake
):
    recoverable_json = json.dumps(make_payload(event(event_id="mended", source="WEB")))
    unrecoverable_json = json.dumps(
        make_payload(event(source="fax")) | {"ts": "1741608000"}
    )
    quarantined_df = parse_messages(
        make_archive_df(spark, recoverable_json, recoverable_json, unrecoverable_json)
    ).select(*schemas.QUARANTINED.names)
    for _ in range(2):
        recover_quarantine(quarantined_df, lake)
    assert read_event_ids(lake) == ["mended"]
    remaining_df = lake.read(REMAINING_QUARANTINE).select(
        "raw_json", "rejection_reason"
    )
    assert list(map(tuple, remaining_df.collect())) == [
        (unrecoverable_json, "unknown_source")
    ]


def test_daily_upsert_is_idempotent_and_leaves_other_dates_unchanged(spark, lake):
    def make_alerts_df(*alerts):
        rows = [
            dict(zip(FEED_COLUMNS, (*alert, "port_scan", "high"))) for alert in alerts
        ]
        return make_df(spark, rows, schemas.ALERT_FACT)

    upsert_daily_alerts(lake, make_alerts_df((START, "a"), (NEXT_DAY, "a")), batch_no=1)
    next_day_files = data_files(f"{lake.path(LIVE_DAILY_ALERTS)}/alert_date=2025-03-17")
    for _ in range(2):
        upsert_daily_alerts(
            lake, make_alerts_df((START, "a"), (START, "b"), (None, None)), batch_no=2
        )

    metrics_by_date = {
        row.alert_date: tuple(row)[3:] for row in lake.read(LIVE_DAILY_ALERTS).collect()
    }
    assert metrics_by_date == {
        date(2025, 3, 16): (3, 2, 1, 2),
        date(2025, 3, 17): (1, 1, 1, 1),
        None: (1, 0, 2, 2),
    }
    assert (
        next_day_files
        and data_files(f"{lake.path(LIVE_DAILY_ALERTS)}/alert_date=2025-03-17")
        == next_day_files
    )


def test_only_higher_revision_reactivates_withdrawn_indicator(spark, lake):
    def apply_and_get_active_revisions(
        revision: int, withdrawn: bool = False
    ) -> list[int]:
        change = {
            "indicator_id": 1,
            "revision": revision,
            "received_at": START,
            "withdrawn": withdrawn,
        }
        apply_feed_changes(lake, make_df(spark, [change], schemas.FEED_CHANGE))
        return [row.revision for row in read_active_indicators(lake).collect()]

    assert apply_and_get_active_revisions(1) == [1]
    assert (
        apply_and_get_active_revisions(3, withdrawn=True)
        == apply_and_get_active_revisions(2)
        == []
    )
    assert apply_and_get_active_revisions(4) == apply_and_get_active_revisions(4) == [4]


def test_upsert_preserves_existing_files_until_compaction_threshold(
    spark, lake, monkeypatch
):
    def upsert_and_list_files(num_indicators: int, revision: int) -> dict:
        base_change = {"revision": revision, "received_at": START, "withdrawn": False}
        changes = [
            base_change | {"indicator_id": indicator_id}
            for indicator_id in range(num_indicators)
        ]
        apply_feed_changes(lake, make_df(spark, changes, schemas.FEED_CHANGE))
        return data_files(lake.path(INDICATORS))

    monkeypatch.setattr(compaction, "_SPARE_FILES_PER_MERGE", 2)
    assert (
        upsert_and_list_files(1000, 1).items() < upsert_and_list_files(100, 3).items()
    )
    assert (
        len(upsert_and_list_files(200, 2)) == 1
        and lake.stored_rows(INDICATORS).count() == 1000
    )
    assert dict(read_active_indicators(lake).groupBy("revision").count().collect()) == {
        1: 800,
        2: 100,
        3: 100,
    }


def test_keyed_table_is_rewritten_when_large_files_are_mostly_superseded(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(compaction, "_SPARE_FILES_PER_MERGE", 1)
    monkeypatch.setattr(compaction, "TARGET_FILE_BYTES", 20_000)
    for revision, num_indicators in enumerate([5000, 5000, 5000, 1, 1]):
        changes = [
            {"indicator_id": indicator_id, "revision": revision}
            for indicator_id in range(num_indicators)
        ]
        apply_feed_changes(lake, make_df(spark, changes, schemas.FEED_CHANGE))
    assert dict(lake.stored_rows(INDICATORS).groupBy("revision").count().collect()) == {
        2: 4999,
        4: 1,
    }


def test_existing_ids_are_bloom_filtered_by_batch_before_shuffle(spark):
    existing_df = spark.range(200_000).selectExpr("string(id) AS event_id")
    batch_df = make_df(spark, [event(event_id=str(i)) for i in range(199_000, 201_000)])
    assert 1000 <= bloom_semi_join(existing_df, batch_df, ["event_id"]).count() <= 1010
    assert filter_new_events(batch_df, batch_df, existing_df).count() == 1000
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(
        filter_new_events(batch_df, batch_df, existing_df)
    )


def test_undersized_bloom_filter_has_no_false_negatives_and_is_consistent_across_operations(
    spark, monkeypatch
):
    monkeypatch.setattr("lakewarden.functions.rows._FILTER_WORDS", 4)
    df = spark.range(1000).selectExpr(
        "id", "nullif(id, 0) AS key", "'payload' AS value"
    )
    keys_df = spark.range(50).selectExpr("nullif(id, 0) AS key")
    matched_ids = {row.id for row in bloom_semi_join(df, keys_df, ["key"]).collect()}
    assert set(range(50)) < matched_ids < set(range(1000))
    assert {row.id for row in bloom_anti_join(df, keys_df, ["key"]).collect()} == set(
        range(1000)
    ) - matched_ids

    nullified_df = nullify_bloom_misses(df, keys_df, ["key"], ["value"])
    assert nullified_df.columns == df.columns and nullified_df.count() == 1000
    assert {row.id for row in nullified_df.collect() if row.value} == matched_ids


def test_raw_json_breaks_ties_but_is_not_cached_or_shuffled_for_other_messages(
    spark, lake, monkeypatch
):
    first_message = message(event(event_id="a", host="b"))
    tied_message = first_message | {
        "raw_json": " " + first_message["raw_json"].replace('"b"', '"c"')
    }
    plans, original_replace_all = [], Lake.replace_all

    def capture_plan(self, dfs_by_table):
        plans.append(get_query_plan(dfs_by_table[EVENTS]))
        return original_replace_all(self, dfs_by_table)

    monkeypatch.setattr(Lake, "replace_all", capture_plan)
    replay_archive(
        make_df(spark, [first_message, tied_message], schemas.RAW_MESSAGE), lake
    )
    assert lake.read(EVENTS).first().host == "c"
    assert "raw_json" not in plans[0] and "InMemoryRelation" not in plans[0]


@pytest.mark.parametrize("moves", [0, 2])
def test_interrupted_expiry_retains_alert_evidence_without_double_counting(
    spark, lake, monkeypatch, moves
):
    evidence_event = event(event_id="held")
    recent_event = event(NEXT_DAY, event_id="recent", src_ip="b")
    insert_new_events(
        lake,
        make_df(
            spark,
            [
                evidence_event,
                recent_event,
                event(src_ip="b", bytes=5),
                event(src_ip="b"),
            ],
        ),
    )
    next_day_files = data_files(f"{lake.path(EVENTS)}/event_date=2025-03-17")
    alert_rows = [
        bruteforce_alert(None),
        bruteforce_alert(),
        bruteforce_alert(src_ip="b", severity="high"),
    ]
    alerts_df = make_df(spark, alert_rows, schemas.BRUTEFORCE_ALERT)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        inject_crash_after_moves(patch, moves)
        expire_events(lake, alerts_df, NEXT_DAY + 7 * DAY)
    for _ in range(2):
        expire_events(lake, alerts_df, NEXT_DAY + 7 * DAY)
    assert (
        read_event_ids(lake) == ["held", "recent"]
        and next_day_files.items() < data_files(lake.path(EVENTS)).items()
    )
    assert list(map(tuple, expired_totals(lake).collect())) == [
        (START.date(), "web", 2, 5)
    ]
