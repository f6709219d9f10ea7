"""Versioned Parquet tables organized by layer, and their write operations.

Every write goes to a new ``write=<id>`` directory inside the table. It is committed atomically by publishing
a small manifest in ``_versions`` that lists the table's directories and committed load IDs. Until then, or if
the write fails, readers see the previous version. Only one run may write to a table at a time.

A run deletes the directories it wrote once they are two versions out of date. Directories from earlier
runs are retained; :meth:`Table.unused_folders` lists them.
"""

from __future__ import annotations

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from farelake.periods import Period
from farelake.session import held_setting
from farelake.storage import files
from farelake.storage.scratch import cached, ddl, new_folder_path

log = logging.getLogger(__name__)

Partitions = Collection[str | None]
Transform = Callable[[DataFrame], DataFrame]

# Above this many output partitions, a task sorts its remaining rows. Out-of-range dates give a monthly file dozens.
MAX_OPEN_FILES = 100

_WAREHOUSE_MARKER = "_WAREHOUSE"
_STREAM_FOLDER = "write=stream"

# Spark's directory name for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partitions may be written concurrently, but commits must be serialized.
_publish_lock = threading.Lock()


class IncompleteTableError(RuntimeError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class Partitioning:
    """One partition level of a table: a SQL ``expression`` over its columns, stored as ``column``.

    Set ``scattered`` when every task holds a few rows of many partitions, so that rows are rebalanced
    before a write. This avoids one small file per task and partition and, unlike a plain repartition,
    still splits a skewed partition across tasks. For date partitioning, ``time`` names the column that
    the expression truncates to a date.
    """

    column: str
    expression: str
    scattered: bool = False
    time: str | None = None

    def overlaps(self, period: Period) -> str:
        """Return a partition pruning predicate for the partitions that overlap ``period``."""
        lower_bound = self.expression.replace(
            f"`{self.time}`", f"DATE '{period.start}'"
        )
        return f"{self.column} >= {lower_bound} AND {self.column} < DATE '{period.end}'"


BY_SOURCE_FILE = Partitioning("source_file", "file_month")


def by_day(time_col: str, scattered: bool = True) -> Partitioning:
    return Partitioning("day_start", f"CAST(`{time_col}` AS DATE)", scattered, time_col)


def by_month(time_col: str) -> Partitioning:
    return Partitioning("month_start", f"trunc(`{time_col}`, 'month')", time=time_col)


@dataclass(frozen=True)
class TableSpec:
    """A table's location, schema and layout. Declaring the columns lets readers skip schema inference.

    A partition can be overwritten independently. ``subfolders`` adds a second level, used only for read pruning.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None
    order_by: tuple[str, ...] = ()
    subfolders: Partitioning | None = None

    @property
    def full_name(self) -> str:
        return f"{self.layer}_{self.name}"

    @property
    def levels(self) -> list[Partitioning]:
        return [level for level in (self.partitioning, self.subfolders) if level]


@dataclass(frozen=True)
class _Version:
    """A version manifest. ``writes`` maps each write directory to its live partitions, or ``[""]`` for all of it."""

    number: int = 0
    writes: Mapping[str, list[str]] = field(default_factory=dict)
    loads: Collection[str] = ()

    def folders(self) -> set[str]:
        return {
            f"{write_dir}/{name}".rstrip("/")
            for write_dir, names in self.writes.items()
            for name in names
        }


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("/")[2].partition("=")[2]
    return None if value == _NULL_PARTITION else unquote(value)


def _normalize_partitions(partitions: Partitions) -> set[str | None]:
    return {partition or None for partition in partitions}


class Warehouse:
    """A root directory with one subdirectory per layer. ``root`` defaults to a new path in the shared directory.

    Jobs overwrite tables, so a non-empty directory is rejected unless it is already a warehouse.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder_path(spark)
        self._own = files.OwnedPaths(spark)
        contents = files.list_names(spark, self.root)
        if not contents:
            files.write_text(spark, f"{self.root}/{_WAREHOUSE_MARKER}")
        elif _WAREHOUSE_MARKER not in contents:
            raise ValueError(f"{self.root} is neither empty nor a warehouse")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.path(spec.layer, spec.name), spec, self._own)

    def tables(self) -> list[Table]:
        """Return all stored tables. Their schemas are inferred from their files on read."""
        layers = (
            name
            for name in files.list_names(self.spark, self.root)
            if name != _WAREHOUSE_MARKER
        )
        names = (
            (layer, name)
            for layer in layers
            for name in files.list_names(self.spark, f"{self.root}/{layer}")
        )
        return [
            table
            for layer, name in names
            if (table := self[TableSpec(layer, name, {})]).exists()
        ]

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL that references stored tables as ``<layer>_<name>``, such as ``gold_hourly``."""
        tokens = set(re.findall(r"\w+", statement.lower()))
        for table in self.tables():
            if table.spec.full_name in tokens:
                table.scan().createOrReplaceTempView(table.spec.full_name)
        return self.spark.sql(statement)


class Table:
    """A versioned Parquet table. Partition values are passed as strings, with None for null."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, own: files.OwnedPaths
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._own = own

    def exists(self) -> bool:
        return self._newest_number() > 0

    def loads(self) -> list[str]:
        """Return the IDs of the files, batches or runs loaded into the table."""
        return sorted(self._version().loads)

    def partitions(self) -> set[str | None]:
        return set(map(_parse_partition_value, self._version().folders()))

    def write_count(self) -> int:
        """Return the number of write directories in the current version."""
        return len(self._version().writes)

    def scan(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table with its partition columns. If ``partitions`` is given, list and read only those."""
        version = self._version()
        if not version.number:
            raise IncompleteTableError(f"{self.path} is missing or half-written")
        selected = None if partitions is None else _normalize_partitions(partitions)
        folders = sorted(
            name
            for name in version.folders()
            if selected is None or _parse_partition_value(name) in selected
        )
        reader = self.spark.read.option("basePath", self.path)
        if self.spec.columns:
            partition_schema = {
                level.column: "date" if level.time else "string"
                for level in self.spec.levels
            }
            reader = reader.schema(ddl({**self.spec.columns, **partition_schema}))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).drop(
            "write"
        )

    def read(
        self, partitions: Partitions | None = None, period: Period | None = None
    ) -> DataFrame:
        """Return the declared columns of :meth:`scan`, optionally filtered to ``period`` with partition pruning."""
        df = self.scan(partitions)
        if period:
            level = next(level for level in self.spec.levels if level.time)
            df = df.filter(level.overlaps(period)).filter(period.contains(level.time))
        return df.selectExpr(*self.spec.columns)

    def read_in_order(self) -> DataFrame:
        return self.read().orderBy(*map(F.asc_nulls_last, self.spec.order_by))

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct partition values of ``df``, at most one per partition directory."""
        values_df = df.selectExpr(
            f"{self.spec.partitioning.expression} AS value"
        ).distinct()
        return [
            row.value
            for row in values_df.selectExpr("CAST(value AS STRING) AS value").collect()
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns of ``df``, then append the partition columns."""
        cast_exprs = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.spec.columns.items()
        ]
        return df.selectExpr(
            *cast_exprs,
            *(f"{level.expression} AS {level.column}" for level in self.spec.levels),
        )

    def create_if_absent(self) -> Table:
        return self if self.exists() else self._publish({})

    def stream_folder(self) -> str:
        """Return the output directory for Spark's file sink, whose metadata log tracks the committed files."""
        if not self.exists():
            files.write_text(self.spark, f"{self.path}/{_STREAM_FOLDER}/_STREAM")
            self._publish({_STREAM_FOLDER: [""]})
        return f"{self.path}/{_STREAM_FOLDER}"

    def writing(self) -> AbstractContextManager[None]:
        """Return a context manager that enables concurrent file writers, one per output partition in each task.

        Spark would otherwise buffer all of a task's rows to sort them by partition. Tables that are shuffled
        or sorted anyway keep that default.
        """
        partitioning = self.spec.partitioning
        if not partitioning or partitioning.scattered or self.spec.order_by:
            return nullcontext()
        return held_setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
        )

    def record(self, load_id: str) -> Table:
        return self._publish({}, loads=[load_id])

    def replace(self, df: DataFrame, loads: Collection[str] = ()) -> Table:
        """Overwrite the table with ``df`` and reset its load IDs to ``loads``."""
        return self._publish(self._write(self._writer(df)), dropped=None, loads=loads)

    def append(self, df: DataFrame) -> Table:
        return self.exchange((), self._writer(df))

    def replace_partitions(
        self, df: DataFrame, expected: Partitions = (), loads: Collection[str] = ()
    ) -> Table:
        """Overwrite the partitions present in ``df``, and clear any ``expected`` partitions that receive no rows."""
        new_writes = self._write(self._writer(df))
        written_partitions = (
            _parse_partition_value(name)
            for names in new_writes.values()
            for name in names
        )
        return self._publish(new_writes, [*expected, *written_partitions], loads)

    def exchange(self, partitions: Partitions, writer: DataFrameWriter) -> Table:
        """Drop ``partitions`` and add the output of ``writer``, which must match the table's partitioning and order."""
        return self._publish(self._write(writer), partitions)

    def update(self, partitions: Partitions, transform: Transform) -> Table:
        """Rewrite ``partitions`` by applying ``transform`` to their existing rows."""
        return self.exchange(partitions, self._writer(transform(self.read(partitions))))

    def merge(
        self,
        changes_df: DataFrame,
        combine: Transform,
        load_id: str | None = None,
        follows: str | None = None,
    ) -> bool:
        """Merge ``changes_df`` into the affected partitions. Skip and return False if ``load_id`` is already committed.

        ``combine`` receives the union of the changes and the existing rows of their partitions, and returns
        the rows to write. ``follows`` is the preceding load ID, which is pruned because it can never be replayed.
        """
        version = self._version()
        loads = [] if load_id is None else [load_id]
        if load_id in version.loads:
            log.info("%s already holds %s", self.path, load_id)
            return False
        if not version.number:
            self.replace(combine(changes_df), loads)
            return True
        with cached(changes_df):
            affected_partitions = self.partitions_of(changes_df)
            merged_df = combine(
                self.read(affected_partitions)
                .select(*changes_df.columns)
                .union(changes_df)
            )
            self._publish(
                self._write(self._writer(merged_df)),
                affected_partitions,
                loads,
                forgotten=follows,
            )
        return True

    def remove_unused(self) -> None:
        """Immediately delete the :meth:`unused_folders` written by this run. Readers of older versions will fail."""
        self._own.remove(self.unused_folders())

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories. They are safe to delete while no job is running."""
        version, unused = self._version(), []
        for write_dir in (
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("write=")
        ):
            if write_dir not in version.writes:
                unused.append(write_dir)
            elif version.writes[write_dir] != [""]:
                names = set(
                    files.list_names(self.spark, f"{self.path}/{write_dir}")
                ) - set(version.writes[write_dir])
                unused += (
                    f"{write_dir}/{name}" for name in sorted(names) if "=" in name
                )
        return [f"{self.path}/{folder}" for folder in unused]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self.conform(df)
        sort_cols = self.spec.order_by
        partition_cols = [level.column for level in self.spec.levels]
        if not partition_cols:
            return (df.orderBy(*sort_cols) if sort_cols else df).write
        if self.spec.partitioning.scattered:
            df = df.hint("rebalance", *partition_cols)
        return (
            df.sortWithinPartitions(*partition_cols, *sort_cols) if sort_cols else df
        ).write.partitionBy(*partition_cols)

    def _write(self, writer: DataFrameWriter) -> dict[str, list[str]]:
        write_dir = f"write=w{uuid.uuid4().hex[:15]}"
        folder = f"{self.path}/{write_dir}"
        self._own.add(folder)
        try:
            with self.writing():
                writer.parquet(folder)
        except Exception:
            self._own.remove([folder])
            # Keep tracking the directory: tasks that are still being cancelled can write more files.
            self._own.add(folder)
            raise
        if not self.spec.partitioning:
            return {write_dir: [""]}
        partition_dirs = [
            name for name in files.list_names(self.spark, folder) if "=" in name
        ]
        self._own.add(*(f"{folder}/{name}" for name in partition_dirs))
        if not partition_dirs:
            self._own.remove([folder])
        return {write_dir: partition_dirs}

    def _publish(
        self,
        new_writes: Mapping[str, list[str]],
        dropped: Partitions | None = (),
        loads: Collection[str] = (),
        forgotten: str | None = None,
    ) -> Table:
        """Commit a version in which ``new_writes`` replace the ``dropped`` partitions, or the whole table if None."""
        with _publish_lock:
            current = self._version()
            base, dropped_values = (
                (_Version(), set())
                if dropped is None
                else (current, _normalize_partitions(dropped))
            )
            retained_writes = {
                write_dir: [
                    name
                    for name in names
                    if not name or _parse_partition_value(name) not in dropped_values
                ]
                for write_dir, names in base.writes.items()
            }
            writes = {
                write_dir: names
                for write_dir, names in {**retained_writes, **new_writes}.items()
                if names
            }
            manifest = {
                "writes": writes,
                "loads": sorted({*base.loads, *loads} - {forgotten}),
            }
            files.publish_text(
                self.spark, self._version_file(current.number + 1), json.dumps(manifest)
            )
            self._own.add(self._version_file(current.number + 1))
            self._remove_predecessor(current)
        log.info("published version %d of %s", current.number + 1, self.path)
        return self

    def _remove_predecessor(self, version: _Version) -> None:
        manifest_path = self._version_file(version.number - 1)
        if version.number > 1 and files.exists(self.spark, manifest_path):
            previous = self._version(version.number - 1)
            superseded = {*previous.folders(), *previous.writes} - {
                *version.folders(),
                *version.writes,
            }
            self._own.remove(
                [manifest_path, *(f"{self.path}/{folder}" for folder in superseded)]
            )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number}.json"

    def _newest_number(self) -> int:
        names = files.list_names(self.spark, f"{self.path}/_versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _version(self, number: int | None = None) -> _Version:
        number = number or self._newest_number()
        if not number:
            return _Version()
        return _Version(
            number,
            **json.loads(files.read_text(self.spark, self._version_file(number))),
        )
