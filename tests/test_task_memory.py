"""No task buffers all of its input trips in memory."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.operators import dedup
from farelake.plans.bronze import TRIPS, bronze_trips_load
from farelake.quality.trips import trip_quarantine
from farelake.sources.folder import SourceFolder
from farelake.sources.landing import land_trip_files_once
from farelake.streaming.trips import DISTINCT_TRIPS, stream_bronze_ingest
from tests.builders import trip, write_sources

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MONTHS = 12


@pytest.fixture
def year_dir(tmp_path):
    trips = [
        trip(f"2024-{month + 1:02}-05 08:10", minutes)
        for month in range(MONTHS)
        for minutes in range(100)
    ]
    return write_sources(tmp_path / "sources", taxi_trips=trips)


@pytest.fixture
def sorting(spark, monkeypatch):
    """Record whether each partitioned write reaches the concurrent writer limit, which makes Spark sort the rows."""
    sort_flags = []
    original_parquet = DataFrameWriter.parquet
    original_limit = spark.conf.get(MAX_FILE_WRITERS_KEY)

    def spy_parquet(writer, path):
        max_writers = int(spark.conf.get(MAX_FILE_WRITERS_KEY))
        original_parquet(writer, path)
        if partition_dirs := {
            file.parent for file in Path(path).glob("*=*/**/*.parquet")
        }:
            sort_flags.append(len(partition_dirs) >= max_writers)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    yield sort_flags
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == original_limit


def test_bronze_load_writes_without_sorting(spark, year_dir, sorting):
    assert bronze_trips_load(spark, year_dir).count() == 100
    assert sorting == [False, False]


def test_stream_allows_one_file_writer_per_partition_while_running(
    spark, year_dir, monkeypatch
):
    limits = []
    original_await = StreamingQuery.awaitTermination
    original_limit = spark.conf.get(MAX_FILE_WRITERS_KEY)

    def spy_await_termination(query, timeout):
        limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))
        return original_await(query, timeout)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", spy_await_termination)
    assert stream_bronze_ingest(spark, year_dir).count() == MONTHS
    assert (
        min(limits) > MONTHS and spark.conf.get(MAX_FILE_WRITERS_KEY) == original_limit
    )


def test_quarantine_writes_without_sorting(spark, year_dir, sorting):
    assert trip_quarantine(spark, year_dir).isEmpty()
    assert sorting == [False]


def test_table_replace_writes_without_sorting(spark, warehouse, year_dir, sorting):
    assert (
        warehouse[TRIPS].replace(SourceFolder(spark, year_dir).trips()).read().count()
        == 100 * MONTHS
    )
    assert sorting == [False]


def test_find_new_rows_limits_rows_per_task(spark, warehouse, year_dir, monkeypatch):
    monkeypatch.setattr(dedup, "TASK_ROWS", 40)
    trips_df = SourceFolder(spark, year_dir).trips()
    new_df = dedup.find_new_rows(warehouse[DISTINCT_TRIPS], trips_df.union(trips_df))
    partition_sizes = [
        size
        for _, size in new_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 100 * MONTHS and max(partition_sizes) <= 40


def test_landing_writes_without_sorting(spark, year_dir, sorting):
    assert land_trip_files_once(spark, year_dir).count() == MONTHS
    assert sorting == [False, False]
