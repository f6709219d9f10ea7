"""Test that delivery quality reports detect and quantify injected data issues."""

from datetime import timedelta

import pytest

from farelake.analytics.revenue import compute_net_revenue
from farelake.periods import Period
from farelake.quality import deliveries
from farelake.sources.zones import zone_lookup
from tests.builders import ZONES, at, create_raw_df, trip
from tests.compare import assert_same_rows


def test_outages_are_reported_only_for_high_volume_vendors(spark):
    hours = [
        at("2024-01-01") + timedelta(hours=hour)
        for hour in range(336)
        if not 22 <= hour <= 25
    ]
    trips_df = create_raw_df(
        spark, "taxi_trips", [trip(hour) for hour in hours] * 6 + [trip(vendorid=2)]
    )
    outages_df = deliveries.find_vendor_outages(
        trips_df, Period.parse("2024-01-01..2024-01-15")
    )
    assert_same_rows(
        outages_df, [(1, at("2024-01-01 22:00"), at("2024-01-02 01:00"), 4, 24.0)]
    )


def hourly_trips(spark, period, trips_per_hour, is_missing):
    hours = (
        at(str(period.start)) + timedelta(hours=offset)
        for offset in range(period.hours)
    )
    return create_raw_df(
        spark,
        "taxi_trips",
        [trip(hour) for hour in hours if not is_missing(hour)] * trips_per_hour,
    )


def test_detects_full_day_outage_with_one_week_of_data(spark):
    week = Period.parse("2024-01-01..2024-01-08")
    outages_df = deliveries.find_vendor_outages(
        hourly_trips(spark, week, 20, lambda hour: hour.day == 3), week
    )
    assert_same_rows(
        outages_df, [(1, at("2024-01-03 00:00"), at("2024-01-03 23:00"), 24, 480.0)]
    )


def test_dst_gap_is_not_reported_as_outage(spark):
    period = Period.parse("2024-03-01..2024-03-15")
    trips_df = hourly_trips(
        spark, period, 20, lambda hour: hour == at("2024-03-10 02:00")
    )
    assert deliveries.find_vendor_outages(trips_df, period).isEmpty()


def test_delivered_period_uses_file_months_and_ignores_outlier_pickups(spark):
    trips_df = create_raw_df(
        spark,
        "taxi_trips",
        [trip("2009-01-01", file_month="2025-11"), trip("2025-12-24")],
    )
    assert deliveries.get_delivered_period(trips_df) == Period.parse(
        "2025-11-01..2026-01-01"
    )


def test_unit_change_to_cents_reports_drift_only_in_total_amount(spark):
    february_trips = [
        trip("2024-02-05 08:10", total_amount=amount)
        for amount in (10.0, 1000.0, 1000.0, 1000.0)
    ]
    drift_df = deliveries.measure_drift_between_files(
        create_raw_df(spark, "taxi_trips", [trip(), *february_trips])
    )
    [row] = drift_df.filter("moved_percentage > 0").collect()
    assert (row.file_month, row.previous, row.feature) == (
        "2024-02",
        "2024-01",
        "total_amount_below",
    )
    assert row.moved_percentage == pytest.approx(75)


def test_monthly_completeness_accounts_for_late_arriving_trips(spark):
    trips_df = create_raw_df(
        spark, "taxi_trips", [trip(), trip(), trip(), trip(file_month="2024-03")]
    )
    completeness_df = deliveries.completeness_by_file(trips_df).select(
        "file_month", "delivered_percentage"
    )
    assert_same_rows(completeness_df, [("2024-01", 75.0), ("2024-03", 100.0)])


def test_net_revenue_deduplicates_records_across_files(spark):
    charge, refund, rebill = (
        trip(total_amount=amount) for amount in (10.0, -10.0, 8.0)
    )
    trips_df = create_raw_df(
        spark,
        "taxi_trips",
        [charge, {**charge, "file_month": "2024-02"}, refund, refund, rebill],
    )
    revenue_df = compute_net_revenue(
        trips_df, zone_lookup(create_raw_df(spark, "taxi_zones", ZONES))
    )
    assert_same_rows(revenue_df, [(at("2024-01-05"), "North", 28.0, 10.0, 10.0, 8.0)])
