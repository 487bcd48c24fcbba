"""Spark session setup, with helpers for temporary config overrides and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
TUNING_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Opening files on shared storage is slow, so avoid coalescing many small table partitions into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Compression would double the cost of caching a micro-batch that is read only a few times.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Several streams in one session use more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # RocksDB spills streaming state to disk instead of filling the heap, and each batch uploads only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Session settings required by each table format. Its connector must also be on the classpath.
FORMAT_SETTINGS = {
    "delta": {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }
}

# Use as spark.sql.streaming.checkpointFileManagerClass when checkpoints are on a mounted disk, where
# Spark's default manager spawns several processes per file rename.
FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

_CONFIG_LOCK = RLock()


def session_settings(
    table_format: str = "parquet", config: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Merge the tuning and table format settings, applying any overrides from `config`."""
    return {
        **TUNING_SETTINGS,
        **FORMAT_SETTINGS.get(table_format, {}),
        **(config or {}),
    }


def build_session(
    app_name: str = "lakewarden",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
    table_format: str = "parquet",
) -> SparkSession:
    """Get or create a session configured with `session_settings`. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=session_settings(table_format, config)
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings under a lock. Streams started inside the block keep the overrides."""
    with _CONFIG_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns their results in order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
