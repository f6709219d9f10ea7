"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

# Limit the files inspected, since each one costs a file system request.
MAX_MEASURED_FILES = 2000


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and any missing parents, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file, creating parent folders as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has published {path}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def input_within_limits(
    df: DataFrame, max_bytes: int, max_rows: int | None = None
) -> bool:
    """Check whether the input files of ``df`` are within the file count, total size and total row limits.

    Does not trigger a Spark job. Row counts come from Parquet footers, so other formats always fail
    the check when ``max_rows`` is set.
    """
    spark = df.sparkSession
    uris = df.inputFiles()
    total_bytes = 0
    total_rows = 0
    if (
        len(uris) > MAX_MEASURED_FILES
        or max_rows is not None
        and not all(uri.endswith(".parquet") for uri in uris)
    ):
        return False
    hadoop_conf = spark._jsc.hadoopConfiguration()
    to_hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    to_input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath
    open_reader = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).open
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    for uri in uris:
        input_file = to_input_file(to_hadoop_path(unquote(uri)), hadoop_conf)
        total_bytes += input_file.getLength()
        if total_bytes > max_bytes:
            return False
        if max_rows is not None:
            with closing(open_reader(input_file, options)) as reader:
                total_rows += reader.getRecordCount()
            if total_rows > max_rows:
                return False
    return total_bytes > 0


class OwnedPaths:
    """Tracks the files and folders created by a run, so that cleanup never deletes anything else."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def add(self, *paths: str) -> None:
        self._paths.update(paths)

    def remove(self, paths: Iterable[str] | None = None) -> None:
        """Delete the given ``paths``, ignoring untracked ones. Defaults to all tracked paths."""
        for path in (
            self._paths.copy() if paths is None else self._paths.intersection(paths)
        ):
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
            self._paths.discard(path)


class Ledger:
    """A persistent set of names, such as the files already loaded.

    Each name is stored as an empty marker file, so entries are recorded atomically and concurrent
    writers of different names never conflict.
    """

    _SUFFIX = ".done"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def record(self, name: str) -> None:
        write_text(self._spark, self._entry(name))

    def names(self) -> list[str]:
        entries = list_names(self._spark, self._folder)
        return sorted(
            unquote(entry.removesuffix(self._SUFFIX))
            for entry in entries
            if entry.endswith(self._SUFFIX)
        )

    def __contains__(self, name: str) -> bool:
        return exists(self._spark, self._entry(name))

    def _entry(self, name: str) -> str:
        return f"{self._folder}/{quote(name, safe='')}{self._SUFFIX}"
