"""Test reading and landing raw inputs. The malformed files and response bodies are synthetic."""

import json
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from farelake.sources import landing, trip_files, weather, zones
from farelake.storage.scratch import create_literal_df
from tests.builders import (
    at,
    changed_partitions,
    data_files,
    create_raw_df,
    hourly_lists,
    raw_response,
    trip,
    zone,
)
from tests.compare import assert_same_rows
from tests.faults import stop_after

MONTHS = ["2024-01", "2024-02"]
TRIPS = [trip("2024-01-05 08:00"), trip("2024-01-05 08:00"), trip("2024-02-05 08:00")]


def test_landing_skips_already_landed_files(spark, warehouse):
    trips_df = create_raw_df(spark, "taxi_trips", TRIPS)
    table = warehouse[landing.LANDED_TRIPS]
    assert landing.land_trips(warehouse, trips_df, MONTHS[:1]) == MONTHS[:1]
    files_before = data_files(table)
    assert landing.land_trips(warehouse, trips_df, MONTHS) == MONTHS[1:]
    assert landing.land_trips(warehouse, trips_df, MONTHS) == []
    assert changed_partitions(files_before, data_files(table)) == {"2024-02"}
    assert_same_rows(landing.read_landed_trips(warehouse), trips_df)


def test_interrupted_copy_is_not_treated_as_landed(spark, warehouse):
    with stop_after(DataFrameWriter, "parquet"):
        landing.land_trips(
            warehouse, create_raw_df(spark, "taxi_trips", TRIPS[:1]), MONTHS
        )
    assert landing.read_landed_trips(warehouse).isEmpty()
    trips_df = create_raw_df(spark, "taxi_trips", TRIPS)
    assert landing.land_trips(warehouse, trips_df, MONTHS) == MONTHS
    assert_same_rows(landing.read_landed_trips(warehouse), trips_df)


def test_zones_round_trip_through_csv_and_are_landed_once(spark, warehouse):
    names = [
        "",
        " ",
        "N/A",
        "null",
        '"',
        '""',
        'a,"b"',
        "#1",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\tÎle ",
        None,
    ]
    rows = [
        zone(key, name, name, the_geom=name, shape_area=1e-7 / 3)
        for key, name in enumerate(names)
    ]
    original_df = create_raw_df(
        spark,
        "taxi_zones",
        [*rows, zone(None, None, None), zone(-1, "a", "b", the_geom="1 2," * 50_000)],
    )
    landing.land_zones(warehouse, original_df)
    path = landing.land_zones(warehouse, create_raw_df(spark, "taxi_zones", []))
    assert_same_rows(zones.read_zone_csv(spark, path), original_df)


def test_zone_csv_without_zone_column_is_rejected(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        "Shape Geometry,Shape Length,Shape Area,Borough,Location ID,Name\n,,,North,1,Harbour\n"
    )
    with pytest.raises(ValueError, match="lacks Zone"):
        zones.read_zone_csv(spark, str(path)).collect()


def test_read_trip_files_preserves_columns_despite_schema_drift(spark, tmp_path):
    columns_per_file = [
        {"passenger_count": [1.0]},
        {"passenger_count": [2.0], "airport_fee": [1.25]},
        {"passenger_count": [3], "Airport_fee": [1.75]},
        {"passenger_count": pa.array([4], pa.int32()), "Airport_fee": [2.0]},
    ]
    for month, columns in enumerate(columns_per_file):
        pq.write_table(pa.table(columns), tmp_path / f"trips {month}.parquet")
    trips_df = trip_files.read_trip_files(spark, str(tmp_path))
    assert_same_rows(
        trips_df.select("passenger_count", "airport_fee"),
        [(1, None), (2, 1.25), (3, 1.75), (4, 2.0)],
    )


def test_responses_without_ids_load_from_any_json_layout_and_keep_latest_fetch(
    spark, tmp_path
):
    def make_response(hour, temperature, fetched_at=None):
        return {
            "fetched_at": fetched_at,
            "hourly": hourly_lists(f"2024-01-05 {hour:02}:00", [temperature]),
        }

    newer = [make_response(hour, 9.0, "2024-03-01T00:00:00") for hour in range(6)]
    older = [make_response(hour, 1.0, "2024-02-01T00:00:00") for hour in range(6)]
    (tmp_path / "a.json").write_text("\n".join(map(json.dumps, newer)) + "\n")
    (tmp_path / "b.json").write_text(json.dumps(older, indent=1))
    (tmp_path / "c.json").write_text(json.dumps(make_response(6, 1.0)))
    (tmp_path / "d.json").write_text(json.dumps(make_response(6, 9.0), indent=4))
    hourly_df = weather.city_weather(
        weather.read_weather_documents(spark, str(tmp_path))
    )
    assert_same_rows(hourly_df.select("temperature"), [(9.0,)] * 7)


def test_type_mismatch_nulls_only_the_affected_reading(spark):
    readings = ["cold", 2, True, "3", 1.5, 1e300]
    hourly = {
        "time": ["2024-01-01T00:00", 17],
        "temperature_2m": readings,
        "precipitation": "none",
    }
    parsed = weather.parse_responses(
        create_raw_df(spark, "weather_json", [raw_response(1, hourly)])
    ).first()
    assert parsed.problem is None
    assert parsed.hourly == (
        ["2024-01-01T00:00", "17"],
        [None, 2.0, None, None, 1.5, 1e300],
        None,
    )


def reference_parse_error(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "unreadable"
    match document:
        case {"hourly": {"time": list()}}:
            return None
        case dict():
            return "no_data"
    return "unreadable"


def test_parse_errors_on_fuzzed_bodies_match_python_json(spark):
    rng = Random(1)
    valid_body = '{"a": [-1.5e2, {"b": "c"}], "hourly": {"time": ["x", null], "precipitation": [0.1, 20]}, "z": true}'
    fragments = [
        *'{}[]",:\\ \n\t0-.e/',
        "",
        "",
        "",
        "null",
        "NaN",
        "{}",
        "[]",
        '"k": 1,',
        "\0",
        "\ufeff",
    ]

    def mutate(body):
        start = rng.randrange(len(body) + 1)
        return (
            body[:start]
            + rng.choice(fragments)
            + body[start + rng.choice((0, 0, 1, 1, 2, 5, 11, 100)) :]
        )

    bodies = [mutate(valid_body) for _ in range(3000)] + [
        mutate(mutate(valid_body)) for _ in range(3000)
    ]
    bodies += [
        valid_body + suffix
        for suffix in ('],"x":[1', ",{}", ",{}]}", "]}", '],"_items":[{}')
    ]
    responses_df = create_raw_df(
        spark,
        "weather_json",
        [raw_response(*id_and_body) for id_and_body in enumerate(bodies)],
    )
    actual = {
        bodies[row.response_id]: row.problem
        for row in weather.parse_responses(responses_df).collect()
    }
    assert actual == {body: reference_parse_error(body) for body in bodies}


def test_local_weather_has_one_row_per_wall_clock_hour_across_dst(spark):
    def make_timestamps(day, *hours):
        return [at(f"{day} {hour:02}:00") for hour in hours]

    timestamps = make_timestamps("2024-03-10", 6, 7, 8) + make_timestamps(
        "2023-11-05", 5, 6, 7
    )
    schema = {
        "hour": "timestamp_ntz",
        "temperature": "double",
        "precipitation": "double",
    }
    gmt_df = create_literal_df(
        spark, [(ts, float(ts.hour), 0.0) for ts in timestamps], schema
    )
    local_df = weather.to_local_time(gmt_df, "America/New_York").select(
        "hour", "temperature"
    )
    expected = zip(
        make_timestamps("2024-03-10", 1, 2, 3, 4) + make_timestamps("2023-11-05", 1, 2),
        (6.0, 7.0, 7.0, 8.0, 5.0, 7.0),
    )
    assert_same_rows(local_df, expected)
