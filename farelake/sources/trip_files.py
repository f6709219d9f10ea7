"""Read Parquet trip files with schema drift."""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from farelake.operators.shape import conform_to_schema
from farelake.sources.schemas import TRIP_COLUMNS
from farelake.storage.scratch import ddl


def read_trip_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all files at ``paths`` into the trip schema. Columns missing from a file are null for its rows.

    Schemas are merged on the executors. On a type conflict, the sorted file list is bisected recursively,
    which finds the month where the type changed without inspecting each file individually.
    """
    try:
        return conform_to_schema(
            spark.read.option("mergeSchema", True).parquet(*paths), TRIP_COLUMNS
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    file_paths = sorted(
        map(unquote, spark.read.schema(ddl(TRIP_COLUMNS)).parquet(*paths).inputFiles())
    )
    midpoint = len(file_paths) // 2
    return read_trip_files(spark, *file_paths[:midpoint]).union(
        read_trip_files(spark, *file_paths[midpoint:])
    )
