"""Helpers for persisting intermediate results so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakewarden.sources.files import SharedPath

# Stack of scratch paths to delete, with one list per active `releasing` block.
_pending_cleanup: list[list[str]] = []


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lakewarden-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    path = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    if _pending_cleanup:
        _pending_cleanup[-1].append(path)
    return path


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the paths allocated by `new_scratch_path` within the block. Assumes one job per process."""
    _pending_cleanup.append([])
    try:
        yield
    finally:
        for path in _pending_cleanup.pop():
            SharedPath(spark, path).remove()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage, preserving partitioning and order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has size statistics, which
    Spark uses to decide whether to broadcast it in a join.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
