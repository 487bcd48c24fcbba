"""Helpers for running vectorised Python over corpus partitions in batches of a few megabytes of text."""

import ctypes
import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.llm.ragged import to_list_array, split_by_weight
from lakewarden.sources.files import SharedPath
from lakewarden.sources.scratch import get_scratch_root

_SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20
_SUMS_PER_ROW = 32
_ARCHIVE_NAME = "lakewarden-modules.zip"
_DISTRIBUTION_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to executors and cap the Arrow batch size unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default lets batches of long texts reach 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _DISTRIBUTION_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        archive_path = SharedPath(spark, get_scratch_root(spark)) / _ARCHIVE_NAME
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(str(archive_path))


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Sort each batch by `column` length and yield slices of whole rows with about `slice_bytes` of that column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        size_order = np.argsort(sizes, kind="stable")
        for row_range in split_by_weight(sizes[size_order], slice_bytes):
            yield batch.take(size_order[row_range])
        release_memory()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of rows to produce the columns in `output_ddl`. The `text` column must be non-null."""
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, "text", min(slice_bytes, _SLICE_BYTES)):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Replace `text` with the `output_ddl` columns that `func` computes from it, preserving all other columns.

    For models that store many values per word, lower `slice_bytes` to pass less text to each call.
    """
    other_fields = df.drop("text").schema

    def process_slice(batch: pa.RecordBatch) -> list:
        return [*batch.drop_columns("text").columns, *func(batch["text"])]

    return map_slices(
        df,
        process_slice,
        f"{other_fields.toDDL()}, {output_ddl}" if other_fields else output_ddl,
        slice_bytes,
    )


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of a fixed `shape` that `func` yields for each partition's batches.

    Partial sums are split into chunks and aggregated in a shuffle, so the driver collects only one array.
    """
    size = int(np.prod(shape))
    num_chunks = -(-size // _SUMS_PER_ROW)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_chunks, _SUMS_PER_ROW))
        for term in func(batches):
            total.reshape(-1)[:size] += term.reshape(-1)
        nonzero_chunks = np.flatnonzero(total.any(axis=1))
        values = to_list_array(
            total[nonzero_chunks].reshape(-1),
            np.full(len(nonzero_chunks), _SUMS_PER_ROW),
        )
        yield pa.record_batch({"piece": nonzero_chunks, "values": values})

    prepare_workers(df.sparkSession)
    sum_expr = expr(
        f"array({', '.join(f'sum(values[{i}])' for i in range(_SUMS_PER_ROW))})"
    ).alias("values")
    totals = (
        df.mapInArrow(sum_partition, "piece long, values array<double>")
        .groupBy("piece")
        .agg(sum_expr)
        .toArrow()
    )
    result = np.zeros((num_chunks, _SUMS_PER_ROW))
    result[totals["piece"].to_numpy()] = (
        pc.list_flatten(totals["values"]).to_numpy().reshape(-1, _SUMS_PER_ROW)
    )
    return result.reshape(-1)[:size].reshape(shape)
