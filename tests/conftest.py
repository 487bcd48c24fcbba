"""Shared fixtures: a session-scoped local SparkSession and the test data directories."""

import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakewarden import Lake, build_session
from lakewarden.session import FILESYSTEM_CHECKPOINT_MANAGER
from lakewarden.sources.extracts import EXTRACT_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.samples import get_query_plan, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone. This one has a half-hour offset and starts DST on 2025-03-09.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Reduce startup overhead for the many small jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": FILESYSTEM_CHECKPOINT_MANAGER,
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("lakewarden tests", "local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_extracts_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_extracts_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_extracts_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_extracts_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(EXTRACT_SCHEMAS, [])
    )


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic and edge-case extracts."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def append_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, list[str]]:
    """Capture the query plan of each DataFrame appended during the test, keyed by table name."""
    plans = defaultdict(list)
    original_append = Lake.append

    def append_spy(lake, table, df) -> None:
        plans[table.name].append(get_query_plan(df))
        original_append(lake, table, df)

    monkeypatch.setattr(Lake, "append", append_spy)
    return plans
