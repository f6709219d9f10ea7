"""Test incremental loads for partition isolation, idempotency, order independence and failure recovery."""

from datetime import date
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.incremental import backfill, drift, hourly, reissues
from farelake.incremental import weather as weather_updates
from farelake.incremental import zones as zone_updates
from farelake.plans import silver
from farelake.sources.weather import city_weather
from farelake.sources.zones import zone_lookup
from farelake.storage import files
from farelake.storage.tables import Table, Warehouse
from tests.builders import (
    ZONES,
    at,
    changed_partitions,
    data_files,
    create_raw_df,
    hourly_lists,
    raw_response,
    trip,
    weather_document,
    write_sources,
)
from tests.compare import assert_same_rows
from tests.faults import with_injected_failure, expect_injected_failure, stop_after


@pytest.fixture
def zones(spark):
    return zone_lookup(create_raw_df(spark, "taxi_zones", ZONES))


@pytest.fixture
def trips(spark):
    return lambda *rows: create_raw_df(spark, "taxi_trips", rows)


def test_backfill_overwrites_only_requested_month_even_if_all_rows_are_filtered_out(
    warehouse, trips, zones
):
    feb_trip = trip("2024-02-05 08:00")
    backfill.load_months(
        warehouse, trips(trip(), trip(), feb_trip), zones, ["2024-01", "2024-02"]
    )
    tables = [warehouse[backfill.MONTHLY_BRONZE], warehouse[backfill.MONTHLY_SILVER]]
    files_before = list(map(data_files, tables))
    backfill.load_months(
        warehouse,
        trips(trip(total_amount=-1.0), feb_trip, feb_trip),
        zones,
        ["2024-01"],
    )
    assert (
        list(map(changed_partitions, files_before, map(data_files, tables)))
        == [{"2024-01"}] * 2
    )
    assert_same_rows(
        tables[0].read().select("file_month"), [("2024-01",), ("2024-02",)]
    )
    assert_same_rows(tables[1].read().select("file_month"), [("2024-02",)])


def test_backfill_with_empty_month_list_loads_nothing(spark, warehouse, odd_dir):
    assert backfill.monthly_backfill(
        spark, odd_dir, warehouse.root, months=[]
    ).isEmpty()
    assert warehouse[backfill.MONTHLY_BRONZE].read().isEmpty()


def test_hourly_merge_loads_only_requested_or_unprocessed_months(
    spark, warehouse, tmp_path, monkeypatch
):
    source_dir = write_sources(tmp_path, taxi_trips=[trip(), trip("2024-02-05")])
    assert (
        hourly.gold_hourly_merge(
            spark, source_dir, warehouse.root, months=["2024-01"]
        ).count()
        == 1
    )
    merged_months = []
    monkeypatch.setattr(
        hourly, "merge_file", lambda *args: merged_months.append(args[-1])
    )
    hourly.gold_hourly_merge(spark, source_dir, warehouse.root)
    assert set(merged_months) == {"2024-02"}


def test_late_arriving_trips_are_merged_exactly_once_after_interruption(
    warehouse, trips, zones
):
    hourly.merge_file(
        warehouse,
        trips(trip(), trip(trip_distance=None), trip("2023-12-01")),
        zones,
        "2024-01",
    )
    late_df = trips(trip(total_amount=40.0, trip_distance=5.0, file_month="2024-02"))
    with stop_after(files, "publish_text"):
        hourly.merge_file(warehouse, late_df, zones, "2024-02")
    assert not hourly.merge_file(warehouse, late_df, zones, "2024-02")
    assert_same_rows(
        hourly.read_merged_hourly_metrics(warehouse),
        [(at("2024-01-05 08:00"), 3, 20.0, 3.5, 2, "2024-02")],
    )
    assert warehouse[hourly.HOURLY_SUMS].loads() == ["2024-01", "2024-02"]


def create_reissue_df(spark, revision, *rows):
    metadata = {"service_day": date(2024, 1, 5), "revision": revision}
    return create_raw_df(spark, "trip_reissues", [{**row, **metadata} for row in rows])


def test_reissues_apply_only_newer_revisions_and_preserve_other_partitions(
    spark, warehouse, trips, zones
):
    reissues.write_initial_partitions(
        warehouse,
        trips(trip(), trip(pulocationid=2), trip("2024-01-06"), trip(None)),
        zones,
    )
    tables = [warehouse[reissues.REVISED_TRIPS], warehouse[reissues.REVISED_DAILY]]
    files_before = list(map(data_files, tables))
    newer_df = create_reissue_df(spark, 10, trip(total_amount=7.0), trip("2024-01-06"))
    older_df = create_reissue_df(spark, 9, trip())
    applied_days = [
        reissues.apply_reissues(warehouse, df, zones)
        for df in (newer_df, older_df, newer_df)
    ]
    assert applied_days == [["2024-01-05"], [], []]
    assert (
        list(map(changed_partitions, files_before, map(data_files, tables)))
        == [{"2024-01-05"}] * 2
    )
    assert tables[0].read().count() == 3
    expected = [
        (at("2024-01-05"), "North", 1, 7.0, 10),
        (at("2024-01-06"), "North", 1, 10.0, None),
    ]
    assert_same_rows(tables[1].read(), expected)


def test_reissue_interrupted_between_table_writes_is_reapplied(
    spark, warehouse, trips, zones
):
    reissues.write_initial_partitions(warehouse, trips(trip()), zones)
    reissue_df = create_reissue_df(spark, 1, trip(total_amount=7.0))
    with stop_after(Table, "replace_partitions"):
        reissues.apply_reissues(warehouse, reissue_df, zones)
    reissues.apply_reissues(warehouse, reissue_df, zones)
    assert_same_rows(
        warehouse[reissues.REVISED_DAILY].read(),
        [(at("2024-01-05"), "North", 1, 7.0, 1)],
    )


def test_weather_merge_is_order_independent_and_idempotent(spark, tmp_path):
    invalid_response = raw_response(3, "")
    older_batch = [
        raw_response(
            9, hourly_lists("2024-01-31 23:00", [1.0, 2.0], [0.1, 0.2]), "2024-02-01"
        ),
        invalid_response,
    ]
    newer_batch = [
        raw_response(
            1, hourly_lists("2024-02-01", [None, None], [0.9, None]), "2024-03-01"
        )
    ]
    expected = [
        (at("2024-01-31 23:00"), 1.0, 0.1, at("2024-02-01")),
        (at("2024-02-01 00:00"), 2.0, 0.9, at("2024-03-01")),
        (at("2024-02-01 01:00"), None, None, at("2024-03-01")),
    ]
    for i, (first, second) in enumerate(permutations((older_batch, newer_batch))):
        warehouse = Warehouse(spark, f"{tmp_path}/{i}")
        for batch in (first, second, first):
            weather_updates.merge_responses(
                warehouse, create_raw_df(spark, "weather_json", batch)
            )
        stored_df = warehouse[weather_updates.POINT_HOURS].read()
        assert_same_rows(
            stored_df.select(
                "observation_time", "temperature", "precipitation", "last_fetched_at"
            ),
            expected,
        )
        assert_same_rows(
            warehouse[weather_updates.UNMERGED_RESPONSES].read().select("response_id"),
            [(3,)],
        )


def test_weather_merge_preserves_unaffected_days_and_points(spark, warehouse):
    def merge_batch(first_id, num_points, temperatures):
        hourly_data = hourly_lists("2024-01-05 23:00", temperatures)
        responses = [
            raw_response(first_id + i, hourly_data, point=(40.0, float(i)))
            for i in range(num_points)
        ]
        weather_updates.merge_responses(
            warehouse, create_raw_df(spark, "weather_json", responses)
        )

    merge_batch(0, 50, [1.0, 2.0])
    table = warehouse[weather_updates.POINT_HOURS]
    files_before = data_files(table)
    merge_batch(100, 40, [7.0])
    assert changed_partitions(files_before, data_files(table)) == {"2024-01-05"}
    assert_same_rows(
        table.read().groupBy("temperature").count(), [(1.0, 10), (2.0, 50), (7.0, 40)]
    )


def test_restated_silver_matches_full_rebuild_and_preserves_unchanged_partitions(
    spark, warehouse, trips, zones
):
    trips_df = trips(
        *map(
            trip,
            (
                "2024-01-05 23:30",
                "2024-01-06 00:30",
                "2024-01-06 05:00",
                "2024-01-07 00:30",
            ),
        )
    )
    documents = [
        weather_document(1, hourly_lists("2024-01-05 23:00", [1.0, 2.0])),
        weather_document(2, hourly_lists("2024-01-05 23:00", [1.0, None])),
    ]
    old_df, new_df = (
        city_weather(create_raw_df(spark, "weather_docs", docs))
        for docs in (documents[:1], documents)
    )
    table = warehouse[weather_updates.SILVER_BY_DAY].replace(
        silver.enrich(trips_df, zones, old_df)
    )
    files_before = data_files(table)
    assert_same_rows(
        weather_updates.restate_weather(warehouse, new_df),
        [(at("2024-01-06"), 1, 2.0, None, 0.0, 0.0)],
    )
    assert_same_rows(table.read(), silver.enrich(trips_df, zones, new_df))
    assert changed_partitions(files_before, data_files(table)) == {"2024-01-06"}
    assert weather_updates.restate_weather(warehouse, new_df).isEmpty()


def test_zones_upsert_is_idempotent_after_failed_write(spark, warehouse, odd_dir):
    zone_updates.zones_upsert(spark, odd_dir, warehouse.root)
    table = warehouse[zone_updates.CURRENT_ZONES]
    rows_before = table.read().collect()
    with expect_injected_failure():
        table.replace(with_injected_failure(create_raw_df(spark, "taxi_zones", ZONES)))
    changes_df = zone_updates.zones_upsert(spark, odd_dir, warehouse.root)
    assert {row.change for row in changes_df.collect()} == {"unchanged", "absent"}
    assert_same_rows(table.read(), rows_before)


def test_load_drifted_files_normalizes_schema_and_reports_drift(warehouse, tmp_path):
    old_path = str(tmp_path / "old.parquet")
    new_path = str(tmp_path / "new.parquet")
    pq.write_table(
        pa.table({"passenger_count": [2.0, None], "file_month": ["2019-01"] * 2}),
        old_path,
    )
    added_columns = {"Airport_fee": [1.75], "a.b": ["x"]}
    pq.write_table(
        pa.table({"passenger_count": [3], "file_month": ["2024-01"], **added_columns}),
        new_path,
    )
    loaded_df = drift.load_drifted_files(warehouse, [old_path, new_path])
    assert_same_rows(
        loaded_df.select("passenger_count", "airport_fee"),
        [(2, None), (None, None), (3, 1.75)],
    )
    report_df = (
        warehouse[drift.DRIFT_REPORT]
        .read()
        .filter("column_name IN ('passenger_count', 'airport_fee', 'a.b')")
    )
    expected = [
        (old_path, "passenger_count", "retyped", "double", "bigint"),
        (old_path, "airport_fee", "missing", None, "double"),
        (new_path, "a.b", "unknown", "string", None),
    ]
    assert_same_rows(report_df, expected)
