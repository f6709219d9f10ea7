"""Test reports on small inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from farelake.jobs import JOBS
from tests.builders import (
    NAN,
    ZONES,
    at,
    hourly_lists,
    raw_response,
    trip,
    weather_document,
    write_sources,
    zone,
)
from tests.compare import assert_same_rows

JANUARY = at("2024-01-01")
FRIDAY = at("2024-01-05")


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_sources(tmp_path, **tables))


def weather(*spans):
    return [weather_document(i, hourly_lists(*span)) for i, span in enumerate(spans)]


def trips_with_amounts(*amounts, **columns):
    return [trip(total_amount=amount, **columns) for amount in amounts]


def test_quality_checks_count_violations_before_and_after_cleaning(run):
    trips = [
        trip(trip_distance=-1.0),
        trip(pulocationid=9),
        *trips_with_amounts(None),
        trip("2024-02-01", trip_distance=-2.0),
    ]
    zones = [
        *ZONES,
        zone(1, "Dock", "North"),
        zone(None, "A", "B"),
        zone(None, "C", "D"),
    ]
    expected = [
        ("distance_not_negative", "before", 4, 2, False),
        ("distance_not_negative", "after", 3, 1, False),
        ("zone_id_unique", "before", 6, 1, False),
        ("zone_id_unique", "after", 4, 0, True),
        ("pickup_borough_not_null", "before", 3, 1, False),
        ("pickup_borough_not_null", "after", 1, 0, True),
        ("total_amount_not_null", "before", 3, 1, False),
        ("total_amount_not_null", "after", 1, 0, True),
    ]
    assert_same_rows(
        run("quality_check_report", taxi_trips=trips, taxi_zones=zones), expected
    )


def test_freshness_allows_exactly_one_day_of_lag_and_excludes_future_rows(run):
    trips = [trip("2024-03-31"), trip("2030-01-01"), trip(None)]
    documents = weather(("2024-03-30 23:00", [None]))
    expected = [
        ("trips", at("2024-03-31"), 86_400, 1, True),
        ("city_weather", at("2024-03-30 23:00"), 90_000, 0, False),
        ("point_weather", None, None, 0, False),
    ]
    assert_same_rows(
        run("freshness_check", taxi_trips=trips, weather_docs=documents), expected
    )


def test_duplicate_lookup_keys_are_reported_with_join_fanout(run):
    documents = weather(("2024-01-05 08:00", [1.0, 2.0]), ("2024-01-05 08:00", [3.0]))
    trips = [trip(), trip("2024-01-05 09:10")]
    zones = [*ZONES, ZONES[0], ZONES[0]]
    duplicates_df = run(
        "lookup_fanout_check",
        taxi_trips=trips,
        taxi_zones=zones,
        weather_docs=documents,
    )
    expected_zone_rows = [("pickup_zone", "1", 3, 2, 4), ("dropoff_zone", "1", 3, 0, 0)]
    assert_same_rows(
        duplicates_df,
        [*expected_zone_rows, ("weather_hour", "2024-01-05T08:00", 2, 1, 1)],
    )


def test_reconciliation_counts_dropped_trips_by_reason(run):
    dropped = [*trips_with_amounts(-1.0, None, pulocationid=3), trip(pulocationid=3)]
    incomplete = [trip("2024-01-05 09:10", total_amount=NAN), trip("2024-01-05 10:10")]
    documents = weather(("2024-01-05 08:00", [1.0, 2.0]))
    daily_df = run(
        "layer_reconciliation",
        taxi_trips=[trip(), trip(), *dropped, *incomplete],
        weather_docs=documents,
    )
    assert_same_rows(daily_df, [(FRIDAY, 7, 2, 1, 4, 2)])


def test_refund_cancels_one_charge_with_matching_trip_and_amount(run):
    trips = [
        *trips_with_amounts(10.0, 10.0, -10.0, -4.0, 0.0),
        *trips_with_amounts(-10.0, vendorid=2),
        *trips_with_amounts(7.0, -7.0, pickup=None),
    ]
    expected = [(FRIDAY, 2, 3, 1, 20.0, 10.0, 14.0), (None, 1, 1, 1, 7.0, 7.0, 0.0)]
    assert_same_rows(run("refund_matching", taxi_trips=trips), expected)


def test_fare_is_outlier_only_beyond_three_iqr_fences(run):
    trips = [
        *trips_with_amounts(*[20.0] * 8, 16.99, 17.0, 23.0, 23.01),
        *trips_with_amounts(*[20.0] * 8, 500.0, dolocationid=3),
    ]
    outliers_df = run("fare_outliers", taxi_trips=trips).select(
        "total_amount", "q1_cents", "q3_cents", "side"
    )
    assert_same_rows(
        outliers_df, [(16.99, 2000, 2000, "low"), (23.01, 2000, 2000, "high")]
    )


def test_demand_spikes_and_drops_are_flagged_against_weekly_baseline(run):
    fridays = [at("2024-01-05 08:00") + timedelta(weeks=week) for week in range(1, 13)]
    trips = (
        [*map(trip, fridays)] * 16
        + [trip("2024-01-06 03:00")] * 4
        + [trip("2024-01-07 03:00")] * 3
    )
    expected = [
        (1, at("2024-01-05 08:00"), 0, 16.0, -4.0),
        (1, at("2024-01-06 03:00"), 4, 0.0, 4.0),
    ]
    assert_same_rows(run("demand_anomalies", taxi_trips=trips), expected)


def test_only_short_weather_gaps_are_filled(run):
    documents = weather(
        ("2024-01-05", [0.0], [0.5]),
        ("2024-01-05 12:00", [6.0]),
        ("2024-01-06 01:00", [9.0]),
    )
    trips = [trip(f"2024-01-05 {hour:02}:30") for hour in (0, 3, 4, 13)]
    expected = [
        (0.0, "measured", 0.5, 0),
        (1.5, "interpolated", 0.5, 3),
        (2.0, "interpolated", None, None),
    ]
    hourly_df = run("weather_gap_fill", taxi_trips=trips, weather_docs=documents).drop(
        "hour", "total_trips"
    )
    assert_same_rows(hourly_df, [*expected, (None, "missing", 0.0, 1)])


def test_rain_lift_compares_wet_and_dry_demand_at_same_hour_of_week(run):
    wet = ("2024-01-05 08:00", [1.0, 1.0], [2.0, 2.0])
    dry = [(f"2024-01-{day} 08:00", [1.0]) for day in (12, 19)]
    trips = (
        [trip()] * 6
        + [trip("2024-01-05 09:10"), trip("2024-01-26 08:10")]
        + [trip("2024-01-12 08:10")] * 3
    )
    assert_same_rows(
        run("rain_demand_lift", taxi_trips=trips, weather_docs=weather(wet, *dry)),
        [(1, 1, 6, 1.5, 4.0)],
    )


def test_reissue_diff_uses_latest_revision_and_counts_duplicates(run):
    revisions = {
        1: trips_with_amounts(99.0),
        3: [*trips_with_amounts(10.0, 10.0, 7.0), trip("2024-01-06")],
    }
    reissues = [
        {**row, "service_day": date(2024, 1, 5), "revision": n}
        for n, rows in revisions.items()
        for row in rows
    ]
    changes_df = run(
        "reissue_change_report",
        taxi_trips=trips_with_amounts(10.0, 10.0, 10.0, -5.0),
        trip_reissues=reissues,
    )
    assert_same_rows(changes_df, [(date(2024, 1, 5), 3, 4, 3, 2, 2, 1, 30.0, 27.0)])


def test_revenue_rollup_reports_share_of_parent_level(run):
    trips = [
        *trips_with_amounts(10.0, -10.0),
        *trips_with_amounts(30.0, pulocationid=4),
        *trips_with_amounts(60.0, pulocationid=2),
    ]
    expected = [
        ("zone", JANUARY, "North", 1, 1, 10.0, 25.0),
        ("zone", JANUARY, "North", 4, 1, 30.0, 75.0),
        ("zone", JANUARY, "South", 2, 1, 60.0, 100.0),
        ("borough", JANUARY, "North", None, 2, 40.0, 40.0),
        ("borough", JANUARY, "South", None, 1, 60.0, 60.0),
        ("month", JANUARY, None, None, 3, 100.0, 100.0),
        ("total", None, None, None, 3, 100.0, None),
    ]
    assert_same_rows(
        run(
            "revenue_rollup",
            taxi_trips=trips,
            taxi_zones=[*ZONES, zone(4, "Heath", "North")],
        ),
        expected,
    )


def test_refetch_plan_covers_days_with_missing_readings_in_any_year(run):
    responses = [
        raw_response(
            1,
            hourly_lists("2031-05-01", [1.0] * 30 + [None] + [1.0] * 65),
            point=(1.0, 1.0),
        ),
        raw_response(2, hourly_lists("2031-05-03", [1.0] * 24), point=(2.0, 2.0)),
        raw_response(3, None, point=(3.0, 3.0)),
    ]
    plan_df = run("weather_refetch_plan", weather_json=responses)
    requests_df = plan_df.selectExpr(
        "int(latitude)", "day(start_date)", "day(end_date)", "days"
    )
    assert_same_rows(
        requests_df, [(1, 2, 2, 1), (2, 1, 2, 2), (2, 4, 4, 1), (3, 1, 4, 4)]
    )


def test_temperature_bias_includes_points_without_overlapping_hours(run):
    bodies = [
        hourly_lists("2024-01-05", readings)
        for readings in ([1.0, 1.0], [2.0, 2.0], [3.0, 7.0])
    ]
    bodies += [hourly_lists("2024-02-05", [5.0]), None]
    responses = [
        raw_response(i, body, point=(float(i), 0.0)) for i, body in enumerate(bodies)
    ]
    expected = [
        (0.0, 2, -1.0, 1.0),
        (1.0, 2, 0.0, 0.0),
        (2.0, 2, 3.0, 5.0),
        (3.0, 0, None, None),
        (4.0, 0, None, None),
    ]
    assert_same_rows(
        run("point_temperature_bias", weather_json=responses).drop("longitude"),
        expected,
    )


def test_revenue_is_reassigned_only_for_zones_that_change_borough(run):
    lines = [",,,Harbour,1,South", ",,,Old Market,2,South", ",,,Marsh,3,South"]
    export = [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]
    trips = [
        *trips_with_amounts(10.0, 5.0, -5.0),
        trip(pulocationid=2),
        trip(pulocationid=3),
    ]
    expected = [
        (JANUARY, "North", "South", 1, 2, 15.0),
        (JANUARY, None, "South", 1, 1, 10.0),
    ]
    assert_same_rows(
        run("zone_export_impact", taxi_trips=trips, zone_csv_lines=export), expected
    )


def test_charge_breakdown_reports_residual_as_unexplained(run):
    trips = [
        trip(tip_amount=3.0, tolls_amount=2.0, total_amount=15.5),
        trip(fare_amount=20.0, total_amount=20.0),
    ]
    metrics = (
        "total_trips",
        "total_fare",
        "fare_amount",
        "tolls_amount",
        "mta_tax",
        "unexplained",
        "tip_percentage",
    )
    assert_same_rows(
        run("charge_breakdown", taxi_trips=trips).select(*metrics),
        [(2, 35.5, 30.0, 2.0, 0.0, 0.5, 10.0)],
    )


def test_speeds_are_relative_to_fastest_hour_with_enough_trips(run):
    night = [trip("2024-01-05 03:00", minutes=5)] * 50
    rush = [trip(minutes=minutes) for minutes in (10, 20, 40)]
    speeds_df = run(
        "congestion_profile",
        taxi_trips=[*night, *rush, trip("2024-01-05 04:00", minutes=4)],
    )
    expected = [(3, 50, 24.0, 100.0), (4, 1, 30.0, 125.0), (8, 3, 6.0, 25.0)]
    assert_same_rows(speeds_df.drop("pickup_borough", "weekend"), expected)
