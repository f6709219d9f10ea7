"""Small raw tables with many edge cases. All values are synthetic, including malformed lines and response bodies."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from farelake.sources.schemas import PICKUP
from tests.builders import (
    INFINITY,
    NAN,
    hourly_lists,
    raw_response,
    trip,
    weather_document,
    zone,
)

EDGE_TIMES = (
    None,
    "1969-12-31 23:59:59.5",
    "2023-11-05 01:30",
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00",
    "2024-01-31 23:59:59.999999",
    "2024-02-01 00:00",
    "2024-02-29 12:15",
    "2024-03-10 01:59:59",
    "2024-03-10 02:30",
    "2024-03-10 03:00",
    "2024-03-31 23:45",
    "2024-04-01 00:00",
    "2024-04-01 00:00:00.000001",
    "2031-07-04 10:00",
)
INVALID_TIME_LABELS = (
    None,
    "",
    "noon",
    "2024-02-30T05:00",
    "2024-01-02T24:00",
    "2024-01-02 05:00",
    "2024-01-02T05:00:00",
)
HUGE_ID = 2**40


def _multipolygon_wkt(lon: float, lat: float) -> str:
    return f"MULTIPOLYGON ((({lon} {lat}, {lon + 0.02} {lat}, {lon} {lat + 0.01}, {lon} {lat})))"


def _zones() -> list[dict]:
    return [
        zone(
            1,
            "Harbour",
            "North",
            the_geom=_multipolygon_wkt(-74.0, 40.7),
            shape_length=0.1,
            shape_area=1e-5,
        ),
        zone(
            1,
            "Harbour",
            "North",
            the_geom=_multipolygon_wkt(-74.1, 40.6),
            shape_length=0.2,
        ),
        zone(1, None, "West"),
        zone(
            2,
            'The "Old" Market, East ',
            "South",
            the_geom=_multipolygon_wkt(-73.9, 40.8),
        ),
        zone(2, "Market", "West"),
        zone(3, "Marsh", None, the_geom=_multipolygon_wkt(-73.7, 40.5)),
        zone(3, "Fen", "North"),
        zone(4, "Île\\Haute", "north "),
        zone(5, "Two\nlines", "N/A"),
        zone(6, None, ""),
        zone(HUGE_ID, " Harbour", "Île", shape_area=NAN),
        zone(None, "Nowhere", "North", the_geom=_multipolygon_wkt(-73.0, 41.0)),
        zone(None, None, None),
    ]


def _trips(rng: Random) -> list[dict]:
    def sample_value(default: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def generate_trip() -> dict:
        days = rng.choice((2, 14, 14, 91))
        pickup = sample_value(
            datetime(2024, 1, 1) + timedelta(days=rng.uniform(0, days)), *EDGE_TIMES
        )
        row = trip(
            pickup,
            minutes=sample_value(
                rng.uniform(2, 70), None, -5, 0, 0.01, 1, 180, 180.01, 1440, 1441
            ),
            vendorid=sample_value(1, 2, None),
            passenger_count=sample_value(rng.randint(1, 4), 0, None),
            trip_distance=sample_value(
                round(rng.uniform(0.3, 12), 2),
                None,
                NAN,
                0.0,
                -0.0,
                -3.5,
                100.0,
                31_000.0,
            ),
            store_and_fwd_flag=sample_value("N", "n", "", None),
            pulocationid=sample_value(
                rng.choice((1, 1, 1, 2, 2, 4, 5)), 3, 6, HUGE_ID, -1, 99, None
            ),
            dolocationid=sample_value(rng.choice((1, 2, 2, 4, 5)), 3, 6, 7, 99, None),
            payment_type=sample_value(1, 2, None),
            tip_amount=sample_value(rng.choice((0.0, 2.5)), None, NAN),
            airport_fee=sample_value(0.0, 1.75, None),
            total_amount=sample_value(
                round(rng.uniform(8, 30), 2),
                None,
                NAN,
                0.0,
                -0.0,
                -12.5,
                0.125,
                9_000.0,
            ),
        )
        return {
            **row,
            "file_month": sample_value(
                min(max(row["file_month"], "2024-01"), "2024-03"), "2024-03", "2024/2 b"
            ),
        }

    rows = [generate_trip() for _ in range(1500)]
    refunds = [
        {**row, "total_amount": -row["total_amount"]}
        for row in rows[:90]
        if row["total_amount"]
    ]
    cross_file_duplicates = [{**row, "file_month": "2024-03"} for row in rows[60:120]]
    infinite_value_rows = [
        trip(None, total_amount=INFINITY),
        trip(pulocationid=99, trip_distance=INFINITY),
    ]
    exact_duplicates = [trip("2024-01-02 09:00")] * 800
    return (
        rows
        + refunds
        + refunds[:10]
        + cross_file_duplicates
        + infinite_value_rows
        + exact_duplicates
    )


def _reissues(trips: list[dict]) -> list[dict]:
    def build_revision(day: date, revision: int, rows: list[dict]) -> list[dict]:
        return [{**row, "service_day": day, "revision": revision} for row in rows]

    jan_2_trips = [
        row for row in trips if row[PICKUP] and row[PICKUP].date() == date(2024, 1, 2)
    ]
    amended = [{**row, "total_amount": 11.0} for row in jan_2_trips[:20]]
    return [
        *build_revision(
            date(2024, 1, 2),
            10,
            jan_2_trips[20:-300] + amended + [trip(None), trip("2024-01-04 10:00")],
        ),
        *build_revision(date(2024, 1, 2), 9, jan_2_trips[:5]),
        *build_revision(date(2024, 1, 3), 1, [trip("2024-01-03 10:00")]),
        *build_revision(date(2024, 1, 3), 2, [trip("2024-01-09 10:00")]),
        *build_revision(
            date(2024, 1, 5), -1, [trip("2024-01-05 10:00", total_amount=-1.0)]
        ),
        *build_revision(date(2025, 6, 1), 1, [trip("2025-06-01 00:00")] * 2),
    ]


def _zone_lines() -> list[dict]:
    header = "Shape Geometry,Shape Length,Shape Area,Zone,Location ID,Borough"
    long_ring = ", ".join(["-74.0 40.7"] * 5000)
    lines = [
        header,
        f'"MULTIPOLYGON ((({long_ring})))",0.5,1e-4,Harbour,1,North',
        ',NaN,n/a,"The ""New"" Market, East ",002,',
        ',.5,-2.,Market,"2",West',
        '"",1f, 2,"",3,N/A',
        ",,,Back\\slash,8, Île ",
        ",,,,6,",
        header,
        "",
        None,
        " ",
        '"MULTIPOLYGON (((-74.0 40.7, -74',
        ',,,Cut,9,"North',
        ",,Five,10,North",
        ",,,Seven,11,North,",
        *(
            f",,,Bad id,{invalid_id},North"
            for invalid_id in ("", "-1", "1.0", " 7", "x", "١٢", "1" * 19)
        ),
        f",,,Longest id,{'9' * 18},North",
    ]
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]


def _readings(rng: Random, first_hour: str, hours: int) -> dict:
    temperatures = [
        None if rng.random() < 0.05 else round(rng.uniform(-8, 9), 1)
        for _ in range(hours)
    ]
    return hourly_lists(
        first_hour,
        temperatures,
        [rng.choice((0.0,) * 12 + (0.4, 2.0, None)) for _ in range(hours)],
    )


def _corrupt_readings(readings: dict) -> dict:
    timestamps = [
        *readings["time"][:3],
        *INVALID_TIME_LABELS,
        readings["time"][0],
        readings["time"][1][:-2] + "30",
        *readings["time"][12:],
    ]
    return {
        **readings,
        "time": timestamps,
        "precipitation": readings["precipitation"][:-4],
    }


def _weather_documents(rng: Random) -> list[dict]:
    return [
        weather_document(1, _readings(rng, "2024-01-01", 480), "2024-01-25"),
        weather_document(
            2, _corrupt_readings(_readings(rng, "2024-01-02", 30)), "2024-02-08"
        ),
        weather_document(
            3,
            hourly_lists("2024-01-06", [1.0, *[None] * 11, 4.0, *[None] * 12, 2.0], []),
            "2024-02-09",
        ),
        weather_document(
            4, {**_readings(rng, "2024-01-09", 6), "temperature_2m": None}, "2024-02-10"
        ),
        weather_document(
            5,
            {**_readings(rng, "2024-01-10", 6), "time": ["2024-01-10T00:00"]},
            "2024-02-11",
        ),
        weather_document(6, _readings(rng, "2024-03-09", 560), "2024-04-05"),
        weather_document(
            7,
            hourly_lists("2023-11-05 01:00", [NAN, 1.0, 2.0, 3.0, 4.0, 5.0]),
            "2024-04-06",
        ),
        weather_document(8, hourly_lists("2024-01-01", []), "2024-04-07"),
        weather_document(9, None, "2024-04-08"),
    ]


def _raw_responses(rng: Random) -> list[dict]:
    valid_json = json.dumps({"hourly": _readings(rng, "2024-01-20", 3)})
    bodies = [
        *(_readings(rng, f"2024-01-0{day}", 240) for day in (1, 1, 2, 3, 5, 8)),
        _corrupt_readings(_readings(rng, "2024-01-31 12:00", 30)),
        _readings(rng, "2024-03-10", 5),
        {"time": ["2024-01-02T09:00"], "temperature_2m": [3, 4], "wind": [1]},
        {"time": [], "temperature_2m": [1.5], "precipitation": None},
        {"time": [None], "temperature_2m": [None], "precipitation": [0]},
        {"time": "2024-01-01T00:00", "temperature_2m": [1.0]},
        {"temperature_2m": [1.0]},
        json.dumps(
            {"hourly": _readings(rng, "2024-01-02", 12), "latitude": 1.0}, indent=2
        )
        + "\n",
        *(
            None,
            "",
            " ",
            "null",
            "7",
            "{}",
            '{"hourly": null}',
            '{"error": true, "reason": "limit"}',
        ),
        *(
            valid_json[:-1],
            valid_json[:60],
            valid_json + "}",
            valid_json + valid_json,
            f"[{valid_json}]",
            valid_json.replace('"', "'"),
        ),
        "<html><body>Bad gateway</body></html>",
    ]
    points = ((40.7, -74.0), (40.7, -74.0), (40.81, -73.88))
    fetch_dates = ("2024-01-20", "2024-02-01", "2024-02-01", "2024-04-02")
    responses = [
        raw_response(i, body, rng.choice(fetch_dates), points[i % 3])
        for i, body in enumerate(bodies)
    ]
    return [
        *responses,
        raw_response(-1, None, point=(40.5, -73.7)),
        raw_response(
            -2, hourly_lists("2024-01-03", [60.0, -0.0, 2.25]), point=(0.0, 0.0)
        ),
        raw_response(-3, hourly_lists("2024-01-04", [NAN, 1.0]), point=(0.0, 0.0)),
    ]


def _list_table(rng: Random, values: list) -> list[dict]:
    elements = [
        {"parent_id": parent_id, "list_idx": position, "value": value}
        for parent_id in rng.sample(("a", "A", "a ", ""), 3)
        for position, value in enumerate(values)
    ]
    return rng.sample(elements, len(elements) - 8)


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build raw tables covering nulls, NaN, day and month boundaries, and both DST transitions.

    Duplicates of a single trip make up a third of the trip rows.
    """
    rng = Random(7)
    trips = _trips(rng)
    readings = _corrupt_readings(_readings(rng, "2024-03-10", 20))
    return {
        "taxi_trips": trips,
        "trip_reissues": _reissues(trips),
        "taxi_zones": _zones(),
        "zone_csv_lines": _zone_lines(),
        "weather_docs": _weather_documents(rng),
        "weather_json": _raw_responses(rng),
        "weather_times": _list_table(rng, readings["time"]),
        "weather_temperatures": _list_table(rng, readings["temperature_2m"]),
        "weather_precipitations": _list_table(rng, readings["precipitation"]),
    }
