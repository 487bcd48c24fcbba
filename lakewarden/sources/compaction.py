"""Small-file compaction, and append-based upserts that require periodic compaction."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    pmod,
    regexp_replace,
    xxhash64,
)

from lakewarden.functions.rows import create_literal_df
from lakewarden.sources.lake import DELTA, Lake, get_latest_records, relative_file_path
from lakewarden.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
_SPARE_FILES_PER_MERGE = 32


def compact(
    lake: Lake,
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    min_files_saved: int = 1,
) -> int:
    """Compact files under half the target size, in each partition where that saves at least `min_files_saved` files.

    Returns the number of compacted partitions. Their small files are rewritten with one task per output file, and
    for keyed tables, superseded rows within those files are dropped. Larger files and concurrently appended files
    are not touched. If a run is interrupted, the next run completes its pending rewrites first.
    """
    if lake.table_format == DELTA:
        if not lake.exists(table):
            return 0
        return (
            lake.spark.sql(f"OPTIMIZE delta.`{lake.path(table)}`")
            .first()
            .metrics.partitionsOptimized
        )

    lake.finish_rewrites(table)
    small_files: dict[str, dict[str, int]] = defaultdict(dict)
    for path, size in lake.folder(table).data_files().items():
        if 2 * size < target_bytes:
            small_files[path.rpartition("/")[0]][path] = size
    output_counts = {
        partition: -(-sum(sizes.values()) // target_bytes)
        for partition, sizes in small_files.items()
    }
    task_counts = {
        partition: count
        for partition, count in output_counts.items()
        if len(small_files[partition]) - count >= min_files_saved
    }
    if task_counts:
        paths = [path for partition in task_counts for path in small_files[partition]]
        lake.replace_files(
            table,
            paths,
            _repartition_by_task_counts(
                table, lake.read_files(table, paths), task_counts
            ),
        )
    return len(task_counts)


def upsert(lake: Lake, table: Table, changes: DataFrame) -> None:
    """Upsert into a keyed table by appending the changes, then compact the table if it is fragmented."""
    lake.append(table, changes)
    compact_if_fragmented(lake, table)


def compact_if_fragmented(lake: Lake, table: Table) -> None:
    """Compact a keyed table once enough small files accumulate, amortizing the cost over many appends.

    If most rows are still superseded after compaction, rewrite the table with only the latest records.
    """
    if lake.table_format != DELTA and compact(
        lake, table, TARGET_FILE_BYTES, _SPARE_FILES_PER_MERGE
    ):
        row_count, key_count = (
            lake.stored_rows(table)
            .agg(F.count("*"), approx_count_distinct(xxhash64(*table.key)))
            .first()
        )
        if row_count > 2 * key_count:
            lake.replace(table, lake.read(table))


def _repartition_by_task_counts(
    table: Table, rows: DataFrame, task_counts: dict[str, int]
) -> DataFrame:
    """Distribute each table partition's rows across its tasks by hash. `task_counts` is keyed by partition directory."""
    task_ranges, total_tasks = [], 0
    for partition, count in task_counts.items():
        task_ranges.append((partition, total_tasks, count))
        total_tasks += count
    partition_dir = regexp_replace(relative_file_path(table), "/?[^/]*$", "")
    hashed_rows = rows.withColumns(
        {
            "_folder": partition_dir,
            "_turn": xxhash64("_metadata.file_name", *rows.columns),
        }
    )
    # Safe to broadcast: the lookup has at most one row per table partition.
    task_lookup = broadcast(
        create_literal_df(
            rows.sparkSession, task_ranges, "_folder string, _first int, _tasks int"
        )
    )
    task_id = (col("_first") + pmod("_turn", "_tasks")).cast("int")
    return (
        get_latest_records(table, hashed_rows)
        .join(task_lookup, "_folder", "left")
        .repartitionById(total_tasks, task_id)
    )
