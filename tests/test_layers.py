"""Test the end-to-end pipeline from input files to dashboard, and the layer jobs' auxiliary tables."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.operators.checks import CheckFailedError
from farelake.periods import Period
from farelake.plans import bronze, gold, silver, weather_files
from farelake.plans.refresh import (
    Inputs,
    full_refresh_run,
    land_inputs,
    refresh,
    table_sizes,
)
from farelake.plans.table_checks import results_table_spec
from farelake.quality import trips as trip_quality
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import DROPOFF, PICKUP
from farelake.storage.tables import IncompleteTableError
from tests.builders import (
    at,
    data_files,
    write_raw_file,
    hourly_lists,
    raw_response,
    trip,
    weather_document,
    write_sources,
    zone,
)
from tests.compare import assert_same_rows
from tests.faults import with_injected_failure, expect_injected_failure

TRIPS = [
    trip("2024-01-05 08:10", total_amount=10.0, trip_distance=-1.0),
    trip("2024-01-05 08:50", total_amount=20.0, trip_distance=4.0, dolocationid=99),
    trip("2024-01-06 09:00", total_amount=0.0, pulocationid=2, file_month="2024-02"),
    trip("2024-01-06 09:00", total_amount=-5.0),
    trip("2024-01-06 09:00", pulocationid=3),
    trip("2024-02-01 00:00"),
]
EXPECTED_HOURLY = [
    (at("2024-01-05 08:00"), 2, 15.0, 1.5, 8.0, 0.0),
    (at("2024-01-06 09:00"), 1, 0.0, 2.0, None, None),
]
EXPECTED_DAILY = [
    (at("2024-01-05"), "North", 2, 30.0),
    (at("2024-01-06"), "South", 1, 0.0),
]
WEATHER = hourly_lists("2024-01-05", [float(hour) for hour in range(24)])


@pytest.fixture
def inputs(spark, warehouse, tmp_path):
    documents = [
        weather_document(1, hourly_lists("2024-01-05 08:00", [-9.0])),
        weather_document(2, WEATHER),
    ]
    source_dir = write_sources(
        tmp_path / "raw", taxi_trips=TRIPS, weather_docs=documents
    )
    return land_inputs(warehouse, SourceFolder(spark, source_dir))


def test_refresh_records_failed_bronze_check_and_continues(warehouse, inputs):
    refresh(warehouse, inputs)
    assert_same_rows(
        warehouse[results_table_spec(bronze.TRIPS)].read(),
        [("distance_not_negative", "bronze", 5, 1, False)],
    )
    assert_same_rows(
        warehouse[results_table_spec(bronze.ZONES)].read(),
        [("zone_id_unique", "bronze", 3, 0, True)],
    )
    assert_same_rows(warehouse[gold.HOURLY].read(), EXPECTED_HOURLY)
    assert_same_rows(warehouse[gold.DAILY].read(), EXPECTED_DAILY)


def test_new_run_overwrites_every_table(warehouse, inputs):
    steps = refresh(warehouse, inputs, run_id="a")
    sizes = table_sizes(warehouse).collect()
    assert refresh(warehouse, inputs, run_id="a") == []
    assert refresh(warehouse, inputs, run_id="b") == steps
    assert_same_rows(table_sizes(warehouse), sizes)
    assert (
        refresh(warehouse, inputs, Period.parse("2024-02-01..2024-03-01"), run_id="b")
        == steps
    )
    assert_same_rows(
        warehouse[gold.DAILY].read(), [(at("2024-02-01"), "North", 1, 10.0)]
    )


def test_new_run_ingests_new_source_files_but_resumed_run_does_not(
    spark, warehouse, tmp_path
):
    initial_weather = [weather_document(1, hourly_lists("2024-01-05 08:00", [1.0]))]
    source_dir = write_sources(
        tmp_path / "raw", taxi_trips=[trip()], weather_docs=initial_weather
    )
    initial_sizes = full_refresh_run(
        spark, source_dir, warehouse.root, run_id="a"
    ).collect()
    write_raw_file(
        source_dir,
        "weather_docs",
        [weather_document(2, hourly_lists("2024-01-05 08:00", [9.0, 9.0]))],
    )
    write_raw_file(source_dir, "taxi_zones", [zone(4, "Heath", "West")])
    write_raw_file(source_dir, "taxi_trips", [trip(pulocationid=4)])
    assert_same_rows(
        full_refresh_run(spark, source_dir, warehouse.root, run_id="a"), initial_sizes
    )
    assert_same_rows(
        full_refresh_run(spark, source_dir, warehouse.root),
        full_refresh_run(spark, source_dir),
    )
    assert_same_rows(
        warehouse[gold.HOURLY].read(),
        [(at("2024-01-05 08:00"), 2, 10.0, 2.0, 9.0, 0.0)],
    )


def test_refresh_resumes_after_gold_write_failure_without_rewriting_completed_tables(
    warehouse, inputs, monkeypatch
):
    original_daily_metrics = gold.daily_borough_metrics
    with monkeypatch.context() as patch, expect_injected_failure():
        patch.setattr(
            gold,
            "daily_borough_metrics",
            lambda df: with_injected_failure(original_daily_metrics(df)),
        )
        refresh(warehouse, inputs, run_id="a")
    with pytest.raises(IncompleteTableError):
        warehouse[gold.DAILY].read()
    completed_tables = [
        warehouse[table]
        for table in (bronze.TRIPS, bronze.ZONES, silver.TRIPS, gold.HOURLY)
    ]
    files_before = list(map(data_files, completed_tables))

    assert refresh(warehouse, inputs, run_id="a") == ["gold_daily", "dashboard"]
    assert list(map(data_files, completed_tables)) == files_before
    assert_same_rows(warehouse[gold.DAILY].read(), EXPECTED_DAILY)


def test_failed_source_does_not_block_other_bronze_loads(warehouse, inputs):
    with pytest.raises(Exception, match="no-such-file"):
        refresh(
            warehouse,
            Inputs(inputs.trips, f"{warehouse.root}/no-such-file", inputs.weather),
            run_id="a",
        )
    assert refresh(warehouse, inputs, run_id="a", stop_before="gold_hourly") == [
        "bronze_zones",
        "silver_trips",
    ]


def test_failed_silver_check_blocks_gold_build(warehouse, inputs, monkeypatch):
    original_enrich = silver.enrich
    monkeypatch.setattr(
        silver,
        "enrich",
        lambda *args: original_enrich(*args).withColumn("total_amount", F.lit(None)),
    )
    for _ in range(2):
        with pytest.raises(CheckFailedError, match="total_amount_not_null: 3"):
            refresh(warehouse, inputs, run_id="a")
    assert not warehouse[gold.HOURLY].exists()


def test_weather_join_respects_time_zone(warehouse, inputs):
    refresh(warehouse, inputs, time_zone="America/New_York", stop_before="gold_daily")
    assert_same_rows(
        warehouse[gold.HOURLY].read().select("temperature"), [(13.0,), (None,)]
    )


def test_refresh_loads_files_in_upstream_formats(warehouse, tmp_path):
    trips_path, zones_path, weather_path = (
        tmp_path / name for name in ("trips.parquet", "zones.csv", "weather.json")
    )
    zone_ids = {
        "PULocationID": pa.array([1], pa.int32()),
        "DOLocationID": pa.array([2], pa.int32()),
    }
    timestamps = {PICKUP: [at("2024-01-05 08:10")], DROPOFF: [at("2024-01-05 08:20")]}
    measures = {
        "passenger_count": [2.0],
        "trip_distance": [3.0],
        "total_amount": [12.5],
        "Airport_fee": [0.0],
    }
    pq.write_table(pa.table({**zone_ids, **timestamps, **measures}), trips_path)
    zones_path.write_text("OBJECTID,Borough,Location ID,Zone\n7,North,1,Harbour\n")
    weather_path.write_text(
        json.dumps({"latitude": 40.7, "timezone": "GMT", "hourly": WEATHER})
    )
    refresh(
        warehouse,
        Inputs(str(trips_path), str(zones_path), str(weather_path)),
        stop_before="dashboard",
    )
    assert_same_rows(
        warehouse[gold.HOURLY].read(),
        [(at("2024-01-05 08:00"), 1, 12.5, 3.0, 8.0, 0.0)],
    )


def test_gold_is_written_in_sorted_order(spark, warehouse, sample_dir):
    gold.gold_daily_borough_metrics(spark, sample_dir, warehouse.root)
    files = sorted(Path(warehouse[gold.DAILY].path).rglob("*.parquet"))
    keys = [
        (row["day"], row["pickup_borough"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(keys) > 100 and keys == sorted(keys)


def test_weather_load_quarantines_invalid_responses_and_overwrites_previous_load(
    spark, warehouse, odd_dir, tmp_path
):
    bronze.bronze_weather_load(spark, odd_dir, warehouse.root)
    # The truncated body and the error response are synthetic test data.
    responses = [
        raw_response(1, WEATHER),
        raw_response(2, '{"hourly": {"ti'),
        raw_response(3, '{"error": true}'),
    ]
    elements_df = bronze.bronze_weather_load(
        spark, write_sources(tmp_path, weather_json=responses), warehouse.root
    )
    assert_same_rows(elements_df.groupBy("response_id").count(), [(1, 72)])
    assert_same_rows(
        warehouse[bronze.POINT_WEATHER].read().select("response_id"), [(1,)]
    )
    invalid_df = (
        warehouse[bronze.INVALID_RESPONSES]
        .read()
        .select("response_id", "problem", "body")
    )
    assert_same_rows(
        invalid_df,
        [(2, "unreadable", responses[1]["body"]), (3, "no_data", responses[2]["body"])],
    )


def test_response_files_are_landed_unchanged_and_latest_fetch_takes_precedence(
    spark, warehouse, tmp_path
):
    # These bodies, including the empty and concatenated ones, are synthetic test data.
    pretty_json = json.dumps(
        {"hourly": hourly_lists("2024-01-05", [None]), "place": "Île"},
        indent=2,
        ensure_ascii=False,
    )
    responses = [
        raw_response(1, f"{pretty_json}\r\n", "2024-03-01"),
        raw_response(2, hourly_lists("2024-01-05", [5.0, 6.0]), "2024-02-01"),
        raw_response(3, None),
        raw_response(4, pretty_json * 2, "2024-04-01"),
    ]
    hourly_df = weather_files.weather_files_load(
        spark, write_sources(tmp_path, weather_json=responses), warehouse.root
    )
    assert_same_rows(
        hourly_df.select("temperature", "fetched_at"),
        [(None, at("2024-03-01")), (6.0, at("2024-02-01"))],
    )
    landed_files = sorted(
        Path(warehouse.path("landing", "weather_files")).rglob("*.json")
    )
    assert [path.read_bytes() for path in landed_files] == [
        (response["body"] or "").encode() for response in responses
    ]
    invalid_df = warehouse[weather_files.UNUSABLE_FILES].read()
    assert_same_rows(
        invalid_df, [("0/3.json", "unreadable"), ("0/4.json", "unreadable")]
    )


def test_invalid_zone_lines_are_quarantined_with_raw_text_and_reason(
    spark, warehouse, odd_dir
):
    parsed_df = bronze.zone_export_parse(spark, odd_dir, warehouse.root)
    lines_df = SourceFolder(spark, odd_dir).read("zone_csv_lines")
    invalid_df = lines_df.join(
        parsed_df.filter("status IN ('malformed', 'bad_id')").select(
            "line_no", "status"
        ),
        "line_no",
    )
    assert_same_rows(warehouse[bronze.INVALID_ZONE_LINES].read(), invalid_df)
    assert_same_rows(
        warehouse[bronze.ZONE_EXPORT].read(),
        parsed_df.filter("status = 'ok'").drop("status"),
    )


def test_union_of_accepted_and_rejected_trips_equals_input(spark, warehouse, odd_dir):
    trip_quality.trip_quarantine(spark, odd_dir, warehouse.root)
    accepted_df, rejected_df = (
        warehouse[table].read()
        for table in (trip_quality.ACCEPTED, trip_quality.REJECTED)
    )
    assert_same_rows(
        accepted_df.union(rejected_df.drop("reason")),
        SourceFolder(spark, odd_dir).trips(),
    )
