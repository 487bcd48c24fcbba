"""Batch reads and writes of lake tables. Assumes a single writer per table at a time.

A full overwrite creates a new version in a subfolder, which readers switch to once it is marked complete. The previous
version is retained for in-flight reads. Replacement files are first written under `<lake>/staging`. Obsolete files are
moved to `<lake>/retired`, to be deleted by the storage lifecycle policy.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, desc, lit, split, url_decode
from pyspark.sql.streaming import DataStreamReader

from lakewarden.functions.rows import first_per_key, create_empty_df, bloom_semi_join
from lakewarden.session import run_concurrently
from lakewarden.settings import Settings
from lakewarden.sources.files import SharedPath
from lakewarden.sources.scratch import cached, new_scratch_path
from lakewarden.sources.tables import Table

# Delta tracks its schema and data files in its own transaction log. Requires the Delta connector.
DELTA = "delta"
_VERSIONS, _COMPLETE = "_versions", "_COMPLETE"
# Manifest of the files being replaced. Written to the staging directory last.
_REPLACES_MARKER = "_REPLACES"


def null_safe_isin(column: str, values: Collection) -> Column:
    """Build an `isin` predicate that can also match nulls and supports partition pruning."""
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | col(column).isNull() if None in values else in_values


def partition_filter(table: Table, df: DataFrame) -> Column:
    """Build a predicate on the first partition column that matches nulls and the values present in `df`.

    Values are compared as strings because a date may fall in year 0.
    """
    column = col(table.partition_by[0]).cast("string")
    return (
        column.isin([row[0] for row in df.select(column).distinct().collect()])
        | column.isNull()
    )


def get_latest_records(table: Table, df: DataFrame) -> DataFrame:
    """Return the latest record for each key, or all rows if the table has no key."""
    return (
        first_per_key(df, table.key, [*map(desc, table.newest_by)]) if table.key else df
    )


def relative_file_path(table: Table) -> Column:
    """Return each row's file path relative to the table directory. Spark URI-encodes it, except for plus signs."""
    depth = len(table.partition_by) + 1
    encoded_path = array_join(
        F.slice(split("_metadata.file_path", "/"), -depth, depth), "/"
    )
    return url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))


@dataclass(frozen=True)
class Lake:
    """A directory of tables stored in a single format: `parquet`, `orc` or `delta`."""

    spark: SparkSession
    root: str
    table_format: str = "parquet"

    @classmethod
    def of(cls, spark: SparkSession, settings: Settings) -> "Lake":
        """Create a lake from the deployment settings."""
        return cls(spark, settings.lake_path, settings.table_format)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, table: Table) -> str:
        """Return the path of the table's current data directory."""
        return str(self.folder(table))

    def folder(self, table: Table) -> SharedPath:
        """Return the directory of the latest complete version, or the table root if there is none."""
        return [self._home(table), *self._complete_versions(table)][-1]

    def exists(self, table: Table) -> bool:
        """Return whether the table directory exists, even if no write has completed yet."""
        return self._home(table).exists()

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. A missing table reads as empty; any other error is raised."""
        return get_latest_records(table, self.stored_rows(table))

    def stored_rows(self, table: Table) -> DataFrame:
        """Like `read`, but include the superseded rows still stored in a keyed table."""
        return (
            self._load(table, self.spark.read)
            if self.exists(table)
            else create_empty_df(self.spark, table.schema)
        )

    def require(self, table: Table) -> DataFrame:
        """Like `read`, but fail if the table is missing. Use where treating it as empty would be unsafe."""
        return get_latest_records(table, self._load(table, self.spark.read))

    def read_files(self, table: Table, relative_paths: Iterable[str]) -> DataFrame:
        """Read the stored rows of specific files or partitions, given relative to the table directory."""
        base = self.path(table)
        if not (paths := [f"{base}/{path}" for path in relative_paths]):
            return create_empty_df(self.spark, table.schema)
        return self.spark.read.load(
            paths, self.table_format, table.schema, basePath=base
        ).select(*table.schema.names)

    def stream(self, table: Table) -> DataFrame:
        """Read an existing append-only table as a stream, starting with its current rows."""
        return self._load(table, self.spark.readStream)

    def expose(self, tables: Iterable[Table]) -> None:
        """Register each table's current snapshot as a temp view of the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def check_writable(self, table: Table) -> None:
        """Raise if a streaming file sink owns the table, since readers only see files in the sink's metadata log."""
        if (self.folder(table) / "_spark_metadata").exists():
            raise ValueError(
                f"{self.path(table)} belongs to a stream and cannot be written by a batch job"
            )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        self._save(table, _rebalance(table, df), "append")

    def append_missing(
        self, table: Table, df: DataFrame, within: Column | None = None
    ) -> None:
        """Append the rows missing from a partitioned table (`EXCEPT ALL` semantics), making retries idempotent.

        `within` is a predicate that all input rows satisfy, such as a batch ID filter. If no stored row matches it,
        the input is appended without comparison. This check scans `df` an extra time, so it should be cached.
        """

        def read_existing(new_df: DataFrame) -> DataFrame:
            existing_df = self.read(table).where(partition_filter(table, new_df))
            return existing_df if within is None else existing_df.where(within)

        if within is not None and (
            not self.exists(table) or read_existing(df).isEmpty()
        ):
            self.append(table, df)
            return
        with cached(df.select(*table.schema.names)) as new_df:
            if not new_df.isEmpty():
                self.append(
                    table,
                    new_df.exceptAll(
                        bloom_semi_join(
                            read_existing(new_df), new_df, table.schema.names
                        )
                    ),
                )

    @contextmanager
    def replacing(self) -> Iterator[Callable[[Table, DataFrame], DataFrame]]:
        """Yield a function that stages a table's new contents and returns the staged rows.

        The tables are replaced when the block exits. Until then, or if it fails, readers see the old data.
        Delta tables are instead overwritten immediately, each in a separate commit.
        """
        staging_dirs: dict[Table, SharedPath] = {}

        def stage(table: Table, df: DataFrame) -> DataFrame:
            if self.table_format == DELTA:
                self._save(
                    table,
                    _rebalance(table, df),
                    "overwrite",
                    partitionOverwriteMode="static",
                )
                return self.read(table)
            self.finish_rewrites(table)
            staging_dirs[table] = self._stage(table, _rebalance(table, df))
            return self._load(table, self.spark.read, staging_dirs[table])

        try:
            yield stage
        except Exception:
            for staging_dir in staging_dirs.values():
                staging_dir.remove()
            raise
        for table, staging_dir in staging_dirs.items():
            self._add_version(table, staging_dir)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and read it back."""
        with self.replacing() as stage:
            stage(table, df)
        return self.read(table)

    def replace_all(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> dict[str, DataFrame]:
        """Stage tables concurrently, replace them if all writes succeed, and read them back, keyed by name."""
        with self.replacing() as stage:
            run_concurrently(
                self.spark,
                *(partial(stage, table, df) for table, df in dfs_by_table.items()),
            )
        return {table.name: self.read(table) for table in dfs_by_table}

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in `df`, which must not read from this table."""
        self._save(
            table, _rebalance(table, df), "overwrite", partitionOverwriteMode="dynamic"
        )

    def replace_partition(self, table: Table, value: object, df: DataFrame) -> None:
        """Overwrite the top-level partition for a date or numeric `value`, clearing it if `df` has no matching rows."""
        partition_col = table.partition_by[0]
        df = _rebalance(table, df.where(col(partition_col) == value))
        if self.table_format == DELTA:
            self._save(
                table, df, "overwrite", replaceWhere=f"{partition_col} = '{value}'"
            )
        else:
            self.finish_rewrites(table)
            subdir = f"{partition_col}={value}"
            self.replace_files(
                table,
                [
                    f"{subdir}/{path}"
                    for path in (self.folder(table) / subdir).data_files()
                ],
                df,
            )

    def replace_files(
        self, table: Table, relative_paths: Collection[str], df: DataFrame
    ) -> None:
        """Replace only the given files with `df`, writing one file per task and partition.

        `df` may read from the files being replaced. Call `finish_rewrites` before selecting those files.
        """
        staging_dir = self._stage(table, df)
        (staging_dir / f"{_REPLACES_MARKER}.partial").write_text(
            json.dumps(list(relative_paths))
        )
        (staging_dir / f"{_REPLACES_MARKER}.partial").move_to(
            staging_dir / _REPLACES_MARKER
        )
        self._move_files_in(table, staging_dir)
        staging_dir.remove()

    def finish_rewrites(self, table: Table) -> None:
        """Complete any `replace_files` call that was interrupted after staging its data."""
        for staging_dir in self._aside("staging", table).children():
            if (staging_dir / _REPLACES_MARKER).exists():
                self._move_files_in(table, staging_dir)

    def _load(
        self,
        table: Table,
        reader: DataFrameReader | DataStreamReader,
        path: SharedPath | None = None,
    ) -> DataFrame:
        schema = None if self.table_format == DELTA else table.schema
        return reader.load(
            str(path or self.folder(table)), self.table_format, schema
        ).select(*table.schema.names)

    def _aside(self, area: str, table: Table) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{area}/{table.layer}/{table.name}")

    def _home(self, table: Table) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{table.layer}/{table.name}")

    def _complete_versions(self, table: Table) -> list[SharedPath]:
        """List the version directories marked complete, oldest first."""
        versions = sorted((self._home(table) / _VERSIONS).children(), key=str)
        return [version for version in versions if (version / _COMPLETE).exists()]

    def _stage(self, table: Table, df: DataFrame) -> SharedPath:
        staging_dir = self._aside("staging", table) / _unique_name()
        try:
            self._save(table, df, "error", str(staging_dir))
        except Exception:
            staging_dir.remove()
            raise
        return staging_dir

    def _add_version(self, table: Table, staging_dir: SharedPath) -> None:
        """Commit the staged data as a new version, then retire everything older than the previous version."""
        table_root = self._home(table)
        previous = self._complete_versions(table)[-1:]
        version_number = int(previous[0].name.split("-")[0]) + 1 if previous else 1
        version_dir = (
            table_root / f"{_VERSIONS}/{version_number:09d}-{staging_dir.name}"
        )
        staging_dir.move_to(version_dir)
        (version_dir / _COMPLETE).write_text("")
        for entry in (
            table_root.children() + (table_root / _VERSIONS).children()
            if previous
            else []
        ):
            if entry.name not in (_VERSIONS, version_dir.name, previous[0].name):
                entry.move_to(self._aside("retired", table) / entry.name)

    def _move_files_in(self, table: Table, staging_dir: SharedPath) -> None:
        """Move staged files into the table and retire the files they replace.

        Safe to retry: every step is idempotent and the manifest is moved last.
        """
        table_dir = self.folder(table)
        retired_dir = self._aside("retired", table) / staging_dir.name
        for path in staging_dir.data_files():
            (staging_dir / path).move_to(table_dir / path)
        for path in json.loads((staging_dir / _REPLACES_MARKER).read_text()):
            if (old_file := table_dir / path).exists():
                old_file.move_to(retired_dir / path)
        (staging_dir / _REPLACES_MARKER).move_to(retired_dir / _REPLACES_MARKER)

    def _save(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        path: str | None = None,
        **options: str,
    ) -> None:
        self.check_writable(table)
        writer = df.select(*table.schema.names).write.partitionBy(*table.partition_by)
        writer.save(path or self.path(table), self.table_format, mode, **options)


def _unique_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def _rebalance(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance so that small table partitions get one file each and large ones are split across tasks."""
    return (
        df.hint("rebalance", *map(col, table.partition_by))
        if table.partition_by or table.key
        else df
    )
