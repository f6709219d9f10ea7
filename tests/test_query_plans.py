"""Test the physical plan properties that determine whether a job scales to large and skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from farelake.jobs import JOBS, TOPICS
from farelake.operators import lookup
from farelake.operators.dedup import append_unseen
from farelake.plans import bronze, silver
from farelake.plans.cleaning import with_zone
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP, TRIP_COLUMNS
from farelake.storage.tables import TableSpec, Warehouse, by_day
from farelake.streaming.trips import DISTINCT_TRIPS
from tests.builders import write_raw_file, trip, write_sources
from tests.shuffles import collect_shuffle_metrics

BATCH_JOBS = [name for name, job in JOBS.items() if job not in TOPICS["Streams"]]
# These jobs write trips partitioned by day, so they shuffle to colocate each day's rows.
DAY_PARTITIONED_JOBS = ("reissued_days_replace", "weather_revision_restate")


@pytest.fixture
def plan_of(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet, including both tables and intermediate results."""
    dfs, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: dfs.append(writer._df) or write(writer, path),
    )
    return dfs


def get_operators_after_scans(plan, table):
    """Yield the downstream operator names for each scan of ``table``, in execution order."""
    ancestors = []
    for line in plan.splitlines():
        if node := re.match(r"([ :|]*[+:]- )(?:\*\(\d+\) )?(\w+)", line):
            ancestors = [
                (depth, name) for depth, name in ancestors if depth < node.end(1)
            ]
            if node[2] == "FileScan" and f"/{table}.parquet" in line:
                yield [name for _, name in reversed(ancestors)]
            ancestors.append((node.end(1), node[2]))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_aggregates_trips_before_shuffle_and_avoids_cross_joins(
    spark, odd_dir, plan_of, written, name
):
    result_df = JOBS[name](spark, odd_dir)
    for plan in map(plan_of, [result_df, *written]):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        for operators in get_operators_after_scans(plan, "taxi_trips"):
            first_agg_or_exchange = next(
                (op for op in operators if op.endswith(("Aggregate", "Exchange"))), ""
            )
            assert (
                not first_agg_or_exchange.endswith("Exchange")
                or name in DAY_PARTITIONED_JOBS
            ), operators


@pytest.fixture
def unbroadcast(spark, sample_dir):
    """Return the sample sources in a session with automatic broadcast joins disabled, to simulate large lookups."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return SourceFolder(session, sample_dir)


def max_shuffled_rows(dfs, wider_than=0):
    return max(
        count
        for df in dfs
        for count, width in collect_shuffle_metrics(df)
        if width > wider_than
    )


def test_refund_matching_shuffles_only_charges_of_refunded_trips(unbroadcast, written):
    result_df = JOBS["refund_matching"](unbroadcast.spark, unbroadcast.folder)
    assert max_shuffled_rows([result_df, *written]) < 0.15 * unbroadcast.trips().count()


def test_batch_deduplication_does_not_shuffle_stored_trips(unbroadcast, written):
    table = Warehouse(unbroadcast.spark)[DISTINCT_TRIPS]
    trips_df = unbroadcast.trips()
    append_unseen(table, trips_df)
    stored_count = table.read().count()
    written.clear()
    append_unseen(table, trips_df.filter(f"pmod(hash({PICKUP}), 100) = 0"))
    assert (
        max_shuffled_rows(written) < 0.15 * stored_count == 0.15 * table.read().count()
    )


@pytest.mark.parametrize("name", ["net_daily_revenue", "stratified_trip_sample"])
def test_deduplication_shuffles_hashes_instead_of_full_rows(
    spark, sample_dir, written, name
):
    result_df = JOBS[name](spark, sample_dir)
    assert (
        max_shuffled_rows([result_df, *written], wider_than=24)
        < 0.5 * SourceFolder(spark, sample_dir).trips().count()
    )


def test_monthly_load_uses_partition_pruning(spark, odd_dir, plan_of, written):
    bronze.bronze_trips_load(spark, odd_dir)
    [load_plan] = [plan for plan in map(plan_of, written) if "/landing/trips/" in plan]
    assert re.search(
        r"PartitionFilters: \[[^\]]*month_start#\d+ >= 2024-01-01[^\]]*< 2024-02-01",
        load_plan,
    )


def test_silver_reads_seven_trip_columns_without_shuffling_trips(
    spark, sample_dir, plan_of
):
    sources = SourceFolder(spark, sample_dir)
    plan = plan_of(
        silver.enrich(sources.trips(), sources.zone_lookup(), sources.city_weather())
    )
    [operators] = get_operators_after_scans(plan, "taxi_trips")
    assert operators.count("BroadcastHashJoin") == 3 and not any(
        op.endswith("Exchange") for op in operators
    )
    [scan] = [line for line in plan.splitlines() if "/taxi_trips.parquet" in line]
    assert scan.partition("ReadSchema: ")[2].count(":") == 7
    assert "GreaterThanOrEqual(total_amount,0.0)" in scan
    assert "the_geom" not in plan


def test_zone_lookup_is_broadcast_when_it_fits_without_geometry(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 50_000)
    sources = SourceFolder(spark, sample_dir)
    assert not lookup.fits_broadcast(sources.zone_lookup())
    joined_df = with_zone(sources.trips(), sources.zone_lookup(), "pickup")
    assert "strategy=broadcast" in plan_of(joined_df, "extended")


def test_weather_array_tables_are_shuffled_once_each_and_never_broadcast(
    spark, sample_dir, plan_of
):
    plan = plan_of(silver.weather_realign(spark, sample_dir))
    assert "Broadcast" not in plan and plan.count("Exchange") == 3


@pytest.fixture
def crowded(spark, tmp_path):
    """Return sources skewed toward one zone and day, in a session with AQE size thresholds lowered to 8 KB."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.files.minPartitionNum", "8")
    source_dir = write_sources(
        tmp_path, taxi_trips=[trip("2024-01-06", pulocationid=2)]
    )
    for _ in range(4):
        write_raw_file(
            source_dir,
            "taxi_trips",
            [trip(total_amount=cents / 100) for cents in range(3000)],
        )
    return SourceFolder(session, source_dir)


def test_skewed_zone_is_split_across_tasks_when_lookup_is_not_broadcast(crowded):
    joined_df = with_zone(crowded.trips(), crowded.zone_lookup(), "pickup")
    rows_per_task = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 12_001
    assert max(rows_per_task.values()) <= 3001


def test_skewed_day_partition_is_written_by_multiple_tasks(crowded):
    table = Warehouse(crowded.spark)[
        TableSpec("bronze", "days", TRIP_COLUMNS, by_day(PICKUP))
    ]
    table.replace(crowded.trips())
    assert [
        len(table.read([day]).inputFiles()) for day in ("2024-01-05", "2024-01-06")
    ] == [4, 1]
