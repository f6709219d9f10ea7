"""Streaming jobs produce the same table regardless of batch boundaries, batch order or restarts."""

import threading
import time
from pathlib import Path

import pytest
from farelake.storage.tables import Table
from farelake.streaming import metrics, trips, weather, zones
from farelake.streaming.sinks import Pace
from tests.builders import (
    at,
    changed_partitions,
    data_files,
    write_raw_file,
    hourly_lists,
    raw_response,
    trip,
    weather_document,
    write_sources,
)
from tests.compare import assert_matches_sql, assert_same_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Each job's final write in a micro-batch. Stopping right after it leaves the batch written but not checkpointed.
LAST_WRITES = {
    trips.stream_trip_dedup: "append",
    metrics.stream_hourly_metrics: "merge",
    metrics.stream_daily_borough_upsert: "merge",
    metrics.stream_quality_monitor: "replace_partitions",
    zones.stream_sliding_zone_demand: "merge",
    zones.stream_zone_busy_spells: "merge",
    weather.stream_latest_weather: "append",
}


def test_failed_batch_exposes_no_rows_until_retried(spark, warehouse, tmp_path):
    source_dir = write_sources(
        tmp_path, taxi_trips=[trip(), trip(file_month="2024-02")]
    )
    trips_dir = tmp_path / "taxi_trips.parquet"
    parquet_bytes = next(trips_dir.iterdir()).read_bytes()
    # Write a truncated file so the batch fails partway through.
    (trips_dir / "second.parquet").write_bytes(parquet_bytes[:-20])
    with pytest.raises(Exception, match="second.parquet"):
        trips.stream_bronze_ingest(spark, source_dir, warehouse.root)
    assert not spark.streams.active
    assert warehouse[trips.BRONZE_TRIPS].read().isEmpty()

    (trips_dir / "second.parquet").write_bytes(parquet_bytes)
    result_df = trips.stream_bronze_ingest(spark, source_dir, warehouse.root)
    assert_same_rows(
        result_df.select("destination", "row_count"), [("bronze", 2), ("late", 2)]
    )


def test_late_trip_merges_two_existing_busy_spells(spark, warehouse, tmp_path):
    source_dir = write_sources(
        tmp_path, taxi_trips=[trip("2024-01-31 23:30"), trip("2024-02-01 00:30")]
    )
    assert zones.stream_zone_busy_spells(spark, source_dir, warehouse.root).count() == 2
    write_raw_file(source_dir, "taxi_trips", [trip("2024-02-01 00:00")])
    spells_df = zones.stream_zone_busy_spells(spark, source_dir, warehouse.root)
    assert_same_rows(
        spells_df, [(1, at("2024-01-31 23:30"), at("2024-02-01 00:30"), 3, 30.0)]
    )


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (zones.stream_zone_busy_spells, zones.BUSY_SPELLS),
        (zones.stream_sliding_zone_demand, zones.SLIDING_DEMAND),
        (trips.stream_trip_dedup, trips.DISTINCT_TRIPS),
    ],
)
def test_single_day_batch_across_many_zones_changes_only_its_partition(
    spark, warehouse, tmp_path, job, spec
):
    def build_trips(*pickup_times):
        return [
            trip(pickup_time, pulocationid=zone_id)
            for pickup_time in pickup_times
            for zone_id in range(100)
        ]

    source_dir = write_sources(
        tmp_path,
        taxi_trips=build_trips(
            "2024-01-04 12:00", "2024-01-05 12:00", "2024-01-06 12:00"
        ),
    )
    job(spark, source_dir, warehouse.root)
    files_before = data_files(warehouse[spec])
    write_raw_file(
        source_dir, "taxi_trips", build_trips("2024-01-05 12:00", "2024-01-05 12:20")
    )
    assert_matches_sql(job(spark, source_dir, warehouse.root), job, source_dir)
    assert changed_partitions(files_before, data_files(warehouse[spec])) == {
        "2024-01-05"
    }


def test_latest_weather_appends_latest_records_and_compacts_periodically(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(weather, "BATCHES_PER_COMPACTION", 2)
    source_dir = write_sources(tmp_path)
    table = warehouse[weather.LATEST_WEATHER]
    file_listings = []
    for day in (2, 3, 1):
        hourly = hourly_lists(f"2024-01-0{day}", [float(day)])
        write_raw_file(
            source_dir,
            "weather_json",
            [
                raw_response(100 * day + n, hourly, point=(1.0, n / 2))
                for n in range(40)
            ],
        )
        latest_df = weather.stream_latest_weather(spark, source_dir, warehouse.root)
        file_listings.append(data_files(table))
    assert file_listings[0].items() < file_listings[1].items()
    assert table.read().count() == latest_df.filter("temperature = 3").count() == 40


def test_running_totals_match_sql_with_auto_broadcast_disabled(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    job = metrics.stream_daily_borough_upsert
    assert_matches_sql(job(session, odd_dir), job, odd_dir)


def test_hourly_metrics_apply_weather_updates_unless_stale(spark, warehouse, tmp_path):
    source_dir = write_sources(tmp_path, taxi_trips=[trip("2024-01-05 08:10")])
    temperatures = [
        metrics.stream_hourly_metrics(spark, source_dir, warehouse.root)
        .first()
        .temperature
    ]
    for response_id, temperature in ((5, 1.0), (4, 2.0), (6, None)):
        hourly = hourly_lists("2024-01-05 08:00", [temperature])
        write_raw_file(
            source_dir, "weather_docs", [weather_document(response_id, hourly)]
        )
        temperatures.append(
            metrics.stream_hourly_metrics(spark, source_dir, warehouse.root)
            .first()
            .temperature
        )
    assert temperatures == [None, 1.0, 1.0, None]


def test_state_partitions_temporarily_override_session_shuffle_partitions(
    spark, warehouse, odd_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 500)
    metrics.stream_quality_monitor(
        session, odd_dir, warehouse.root, Pace(state_partitions=3)
    )
    state_store_dirs = Path(
        f"{warehouse[metrics.CHECKS_PER_FILE].path}.checkpoint"
    ).glob("state/0/[0-9]*")
    assert len(list(state_store_dirs)) == 3
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"


def test_invalid_responses_are_quarantined(spark, warehouse, tmp_path):
    source_dir = write_sources(tmp_path, weather_json=[raw_response(1, None)])
    write_raw_file(
        source_dir,
        "weather_json",
        [raw_response(2, hourly_lists("2024-01-01", [1.0])), raw_response(3, "{}")],
    )
    assert (
        weather.stream_latest_weather(
            spark, source_dir, warehouse.root, ONE_FILE_PER_BATCH
        ).count()
        == 1
    )
    quarantined_df = (
        warehouse[weather.INVALID_RESPONSES].read().select("response_id", "problem")
    )
    assert_same_rows(quarantined_df, [(1, "unreadable"), (3, "no_data")])


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    source_dir = write_sources(tmp_path, taxi_trips=[trip()])
    job_args = (spark, source_dir, warehouse.root, Pace(every="100 milliseconds"))
    job_thread = threading.Thread(target=trips.stream_silver_enrich, args=job_args)
    job_thread.start()
    while job_thread.is_alive() and not spark.streams.active:
        time.sleep(0.05)
    [query] = spark.streams.active
    try:
        query.processAllAvailable()
        write_raw_file(source_dir, "taxi_trips", [trip(), trip()])
        query.processAllAvailable()
    finally:
        query.stop()
        job_thread.join()
    assert warehouse[trips.SILVER_TRIPS].read().count() == 3
