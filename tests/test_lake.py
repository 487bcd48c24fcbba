"""Tests for lake table reads and writes, and for storage of intermediate results."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import raise_error, spark_partition_id

from lakewarden import Lake, schemas
from lakewarden.operators.parsing import with_event_date
from lakewarden.session import configured, session_settings
from lakewarden.sources.extracts import (
    REPARTITION_TASKS_KEY,
    read_extract,
    read_for_json,
)
from lakewarden.sources.files import SharedPath
from lakewarden.sources.scratch import releasing, get_scratch_root, stored
from lakewarden.sources.tables import EVENTS, QUARANTINE
from tests.comparison import assert_same_rows
from tests.samples import START, at, crash, data_files, event, failure, make_df


def test_reading_missing_table_returns_empty_df_with_schema(lake):
    df = lake.read(EVENTS)
    assert df.isEmpty() and df.schema == schemas.DATED_EVENT


def test_reading_corrupt_table_raises_error(lake):
    table_dir = Path(lake.path(QUARANTINE))
    table_dir.mkdir(parents=True)
    (table_dir / "part-0.parquet").write_text(
        "made up for the test: this is no Parquet file"
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        lake.read(QUARANTINE).count()


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_events_are_partitioned_by_date_and_source(spark, lake, table_format):
    lake, df = replace(lake, table_format=table_format), with_event_date(
        make_df(spark, [event(), failure(at(720))])
    )
    assert_same_rows(lake.replace(EVENTS, df), df)
    partitions = {
        str(path.relative_to(lake.path(EVENTS)))
        for path in Path(lake.path(EVENTS)).glob("*/*")
    }
    assert partitions == {
        "event_date=2025-03-16/source=web",
        "event_date=2025-03-17/source=auth",
    }


def test_replace_partition_with_no_matching_rows_clears_partition(spark, lake):
    events_df = with_event_date(make_df(spark, [event(), failure(at(720))]))
    lake.replace(EVENTS, events_df)
    lake.replace_partition(EVENTS, START.date(), events_df.where("source = 'auth'"))
    assert [row.source for row in lake.read(EVENTS).collect()] == ["auth"]


def test_batch_write_to_streaming_table_is_rejected(lake):
    (Path(lake.path(QUARANTINE)) / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="belongs to a stream"):
        lake.replace(QUARANTINE, make_df(lake.spark, [], schemas.QUARANTINED))


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    paths = stored(spark.range(3), "numbers").inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)


def test_single_message_file_is_repartitioned_for_parallel_parsing(spark, small_dir):
    with configured(spark, {REPARTITION_TASKS_KEY: "5"}):
        messages_df = read_for_json(spark, small_dir, "log_messages")
    assert messages_df.select(spark_partition_id()).distinct().count() == 5
    assert_same_rows(messages_df, read_extract(spark, small_dir, "log_messages"))


def test_job_cleans_up_only_its_own_intermediate_results(spark):
    existing_df = stored(spark.range(3), "earlier")
    with releasing(spark):
        path, *_ = stored(spark.range(3), "own").inputFiles()
    assert not SharedPath(spark, path).exists() and existing_df.count() == 3


def make_quarantined_df(spark, num_rows: int):
    return make_df(
        spark, [{"raw_json": str(i)} for i in range(num_rows)], schemas.QUARANTINED
    )


def test_readers_see_previous_version_during_rebuild_and_after_failure(spark, lake):
    lake.replace(QUARANTINE, make_quarantined_df(spark, 10))
    with pytest.raises(Exception, match="made-up fault"), lake.replacing() as stage:
        stage(QUARANTINE, make_quarantined_df(spark, 3))
        assert lake.read(QUARANTINE).count() == 10
        events_df = stored(with_event_date(make_df(spark, [event()])), "events")
        stage(
            EVENTS,
            events_df.withColumn("host", raise_error("made-up fault").cast("string")),
        )
    assert lake.read(QUARANTINE).count() == 10 and not data_files(
        f"{lake.root}/staging"
    )
    assert lake.replace(QUARANTINE, lake.read(QUARANTINE).limit(4)).count() == 4


def test_snapshot_stays_readable_after_rebuild_and_older_versions_are_retired(
    spark, lake
):
    lake.append(QUARANTINE, make_quarantined_df(spark, 1))
    for num_rows in (2, 3, 4):
        snapshot_df = lake.read(QUARANTINE)
        assert (
            lake.replace(QUARANTINE, make_quarantined_df(spark, num_rows)).count()
            == num_rows
        )
        assert snapshot_df.count() == num_rows - 1
    assert len(
        list(Path(lake.root, "silver/quarantine").glob("*/*"))
    ) == 2 and data_files(f"{lake.root}/retired")


@pytest.mark.parametrize("first_write", [None, Lake.append, Lake.replace])
@pytest.mark.parametrize("dies_in", ["move_to", "write_text"])
def test_rebuild_failure_before_commit_leaves_table_unchanged(
    spark, lake, monkeypatch, first_write, dies_in
):
    def make_events_df(num_rows: int):
        return with_event_date(make_df(spark, [event()] * num_rows))

    if first_write:
        first_write(lake, EVENTS, make_events_df(10))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(SharedPath, dies_in, crash)
        lake.replace(EVENTS, make_events_df(3))
    assert lake.read(EVENTS).count() == (10 if first_write else 0)
    assert lake.replace(EVENTS, make_events_df(5)).count() == 5


def test_delta_format_configures_session_extension_and_catalog():
    assert "Delta" in session_settings("delta")["spark.sql.extensions"]
    assert (
        "DeltaCatalog" in session_settings("delta")["spark.sql.catalog.spark_catalog"]
    )
    assert "spark.sql.extensions" not in session_settings("parquet")
