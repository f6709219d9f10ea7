"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farelake.session import held_setting, release_native_memory
from farelake.storage.files import OwnedPaths

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized: WeakSet[DataFrame] = WeakSet()
_paths_to_release: ContextVar[OwnedPaths | None] = ContextVar(
    "to_release", default=None
)


def new_folder_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory, ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/farelake-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a :func:`new_folder_path`, registered for cleanup by the enclosing :func:`releasing_scratch`, if any."""
    path = new_folder_path(spark)
    if (scratch_paths := _paths_to_release.get()) is not None:
        scratch_paths.add(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet and reading it back.

    This truncates the lineage, so downstream steps do not rescan the trips and recovering from executor
    loss only takes a file read. It also gives the optimizer an accurate size for broadcast decisions.
    """
    if rows in _materialized:
        return rows
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path)
    release_native_memory(spark)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Long-running streams need this for every micro-batch."""
    scratch_paths = OwnedPaths(spark)
    token = _paths_to_release.set(scratch_paths)
    try:
        yield
    finally:
        _paths_to_release.reset(token)
        scratch_paths.remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends, not at a later garbage collection."""
    return held_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` inside the block and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, such as fitted coefficients.

    Converting through Arrow embeds the rows in the query plan, which avoids starting a Python worker.
    """
    if not rows:
        return spark.range(0).selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items())
        )
    table = pa.table([list(values) for values in zip(*rows)], names=list(columns))
    return spark.createDataFrame(table, ddl(columns))
