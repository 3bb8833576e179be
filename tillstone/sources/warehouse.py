"""Named Parquet tables with atomic writes.

Spark cannot overwrite Parquet files that it is reading, and a failed overwrite loses the existing data. Each write
therefore goes to its own folder and is committed by a small version file listing the table's data folders::

    <warehouse>/<table>/data/_write=<id>/[<column>=<value>/...]part-*.parquet
    <warehouse>/<table>/versions/<number>.json

Files are immutable, and a run can delete only its own writes. Each table should have a single writer at a time.
"""

import contextlib
import json
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.operators.frames import column_named
from tillstone.operators.tasks import limit_scan_size
from tillstone.session import run_concurrently
from tillstone.sources.folders import Folder
from tillstone.sources.scratch import new_scratch_location

Partition = Mapping[str, Any]
CommitMetadata = Mapping[str, Any]

# Spark's placeholder for a null partition value in a folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Tables are written in bulk and retained, so use stronger compression than Spark's default.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` are committed atomically with the data, so job progress stays consistent with it."""

    number: int
    schema: dict
    partition_by: list[str]
    folders: list[str]
    notes: dict

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


def require_schema(table: str, expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaMismatchError`` unless both schemas have the same columns and types in the same order."""
    if expected.simpleString() != actual.simpleString():
        raise SchemaMismatchError(
            f"{table}: expected {expected.simpleString()}, got {actual.simpleString()}"
        )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle rows so that a small partition is written as one file and a large one is split across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


class Warehouse:
    """A collection of versioned tables under one root folder.

    Each written table is registered for ``spark.sql`` as a temporary view named ``<view_prefix><table>``. Use
    different prefixes to avoid name collisions between warehouses that share a session.
    """

    def __init__(
        self, spark: SparkSession, location: str | os.PathLike, view_prefix: str = ""
    ):
        self.spark, self.view_prefix = spark, view_prefix
        self._root = Folder(spark, os.fspath(location))
        self.location = self._root.location
        self._opened: dict[str, tuple[TableVersion, DataFrame]] = {}
        self._own_writes: dict[str, Callable[[], object]] = {}

    def tables(self) -> list[str]:
        """Return the names of all tables with at least one committed write."""
        return [
            path.partition("/")[0]
            for path in self._root.glob(_version_file_path("*", 1))
        ]

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return self.version(table) is not None

    def version(self, table: str) -> TableVersion | None:
        """Return the table's current version, or None if no write has been committed."""
        if not (table.isascii() and table.isidentifier()):
            raise ValueError(f"not a plain table name: {table!r}")
        latest_path = self._root.last(f"{table}/versions/*.json")
        return (
            TableVersion(**json.loads(self._root.read_text(latest_path)))
            if latest_path
            else None
        )

    def notes(self, table: str) -> dict:
        """Return the current version's commit metadata, or an empty dict if the table does not exist."""
        version = self.version(table)
        return version.notes if version else {}

    def partition_columns(self, table: str) -> list[str]:
        """Return the table's partition columns."""
        return self._current(table).partition_by

    def read(
        self, table: str, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        version = self._current(table)
        if partitions is None:
            return self._open(table, version)
        return self._scan(
            table, replace(version, folders=_get_partition_folders(version, partitions))
        )

    def register(self) -> None:
        """Register all tables, including those written by earlier sessions, as temporary views for ``spark.sql``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(self.view_prefix + table)

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        replace_schema: bool = False,
        notes: CommitMetadata | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Create or replace a table and return its stored rows. Schema changes require ``replace_schema``.

        ``gather=False`` skips the shuffle by partition columns, so each task writes a file per partition it holds.
        """
        previous = self.version(table)
        if previous and not replace_schema:
            require_schema(table, previous.struct, df.schema)
        folders = self._write(table, df, partition_by, gather)
        version_number = previous.number + 1 if previous else 1
        version = TableVersion(
            version_number,
            df.schema.jsonValue(),
            list(partition_by),
            folders,
            dict(notes or {}),
        )
        return self._publish(table, version)

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Create or replace several tables concurrently and return their stored rows."""
        return run_concurrently(
            self.spark,
            [partial(self.overwrite, table, df) for table, df in tables.items()],
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Append rows and return the full table. A missing table is created, partitioned by ``partition_by``."""
        return self.replace_partitions(
            table, df, [], partition_by=partition_by, notes=notes
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partitions: Iterable[Partition],
        *,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Atomically drop ``partitions`` and append ``df``, then return the full table.

        Each partition spec gives values for some or all partition columns. A dropped partition that receives no
        rows ends up empty; existing files in other partitions are untouched. A missing table is created,
        partitioned by ``partition_by``.
        """
        previous = self.version(table)
        if previous is None:
            return self.overwrite(
                table, df, partition_by=partition_by, notes=notes, gather=gather
            )
        require_schema(table, previous.struct, df.schema)
        dropped_folders = set(_get_partition_folders(previous, partitions))
        folders = [
            folder for folder in previous.folders if folder not in dropped_folders
        ]
        folders += self._write(table, df, previous.partition_by, gather)
        version = replace(
            previous,
            number=previous.number + 1,
            folders=folders,
            notes={**previous.notes, **(notes or {})},
        )
        return self._publish(table, version)

    def compact(self, table: str) -> DataFrame:
        """Rewrite a table to compact the small files left by repeated appends."""
        version = self._current(table)
        df = self.read(table).hint("rebalance")
        return self.overwrite(
            table, df, partition_by=version.partition_by, notes=version.notes
        )

    def unused_folders(self, table: str) -> list[str]:
        """List folders from superseded or failed writes, for a retention job to delete once no job is using them."""
        version = self._current(table)
        data_path = f"{table}/data"
        active_folders = {f"{data_path}/{folder}" for folder in version.folders}
        active_writes = {
            f"{data_path}/{folder.partition('/')[0]}" for folder in version.folders
        }
        unused = []
        for write_path in self._root.glob(f"{data_path}/*"):
            candidates = (
                self._leaves(write_path, version.partition_by)
                if write_path in active_writes
                else [write_path]
            )
            unused += [
                f"{self.location}/{folder}"
                for folder in candidates
                if folder not in active_folders
            ]
        return unused

    def discard_own_copies(self, table: str) -> list[str]:
        """Delete superseded writes made by this instance and return the remaining unused folders."""
        for folder in self.unused_folders(table):
            if cleanup := self._own_writes.pop(folder, None):
                cleanup()
        return self.unused_folders(table)

    def _leaves(self, write_path: str, partition_by: Sequence[str]) -> list[str]:
        return self._root.glob(
            "/".join([write_path, *[f"{column}=*" for column in partition_by]])
        )

    def _current(self, table: str) -> TableVersion:
        version = self.version(table)
        if version is None:
            raise LookupError(f"no table {table} in {self.location}")
        return version

    def _open(self, table: str, version: TableVersion) -> DataFrame:
        """Return the DataFrame for a version, reusing it so that its immutable files are listed only once."""
        cached_version, df = self._opened.get(table, (None, None))
        if cached_version != version:
            df = self._scan(table, version)
            self._opened[table] = (version, df)
        return df

    def _scan(self, table: str, version: TableVersion) -> DataFrame:
        schema = version.struct
        if not version.folders:
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        data_path = f"{self.location}/{table}/data"
        reader = self.spark.read.schema(schema).option("basePath", data_path)
        stored_df = reader.parquet(
            *[f"{data_path}/{folder}" for folder in version.folders]
        )
        return stored_df.select(*map(column_named, schema.names))

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str], gather: bool
    ) -> list[str]:
        if not df.columns:
            return []
        location, cleanup = self._root.removable_child(f"{table}/data/_write=w")
        self._own_writes[location], folder = cleanup, location.rpartition("/")[2]
        writer = (
            rebalance_for_write(df, partition_by) if gather else df
        ).write.options(**PARQUET_OPTIONS)
        # Each task sorts its rows by partition. Without a rebalance they may come straight from a scan, so cap its size.
        with contextlib.nullcontext() if gather else limit_scan_size(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(location, mode="append")
        return [
            leaf.removeprefix(f"{table}/data/")
            for leaf in self._leaves(f"{table}/data/{folder}", partition_by)
        ]

    def _publish(self, table: str, version: TableVersion) -> DataFrame:
        self._root.publish_text(
            _version_file_path(table, version.number), json.dumps(asdict(version))
        )
        stored_df = self._open(table, version)
        stored_df.createOrReplaceTempView(self.view_prefix + table)
        return stored_df


WarehouseTarget = Warehouse | str | os.PathLike | None


def open_warehouse(spark: SparkSession, target: WarehouseTarget) -> Warehouse:
    """Return the warehouse at ``target``.

    If ``target`` is None, create a temporary warehouse that lasts until the application exits. Its SQL views are
    named ``trial_<table>``.
    """
    if target is None:
        return Warehouse(
            spark, new_scratch_location(spark, "warehouse"), view_prefix="trial_"
        )
    return target if isinstance(target, Warehouse) else Warehouse(spark, target)


def _version_file_path(table: str, version_number: int) -> str:
    return f"{table}/versions/{version_number:010d}.json"


def _get_partition_folders(
    version: TableVersion, partitions: Iterable[Partition]
) -> list[str]:
    specs = []
    for partition in partitions:
        if unknown_columns := set(partition) - set(version.partition_by):
            raise ValueError(f"not partition columns: {sorted(unknown_columns)}")
        specs.append(
            {
                f"{name}={NULL_PARTITION if value is None else value}"
                for name, value in partition.items()
            }
        )
    path_segments = {
        folder: set(map(unquote, folder.split("/"))) for folder in version.folders
    }
    return [
        folder
        for folder in version.folders
        if any(spec <= path_segments[folder] for spec in specs)
    ]
