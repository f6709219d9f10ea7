"""Quality reports for the monthly trip files: late-arriving rows, feed outages and distribution drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.clock import from_gmt, hour_of_week, minutes_between, to_gmt
from farelake.functions.numbers import percent
from farelake.operators.checks import measure_distribution_drift
from farelake.operators.series import fill_empty_hours
from farelake.periods import JANUARY_2024, Period
from farelake.plans.cleaning import filter_billed
from farelake.plans.gold import (
    pickup_hour,
    pickup_month,
    trip_count,
    count_and_fare_aggs,
)
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import CITY_TIME_ZONE, DROPOFF, PICKUP, ROUTE

CODE_COLUMNS = ("vendorid", "ratecodeid", "payment_type", "passenger_count", *ROUTE)
# Exclusive upper bounds for bucketing numeric features, with an open-ended bucket at each end.
BAND_LIMITS = (0, 1, 2, 3, 5, 10, 15, 20, 30, 50, 100, 200)
# A gap is an outage if the probability of zero trips under Poisson arrivals is below this threshold.
OUTAGE_P_VALUE = 0.0001


def completeness_by_file(trips: DataFrame) -> DataFrame:
    """Return billed trip totals per pickup month and file, with the month's cumulative percentage delivered."""
    totals = (
        filter_billed(trips, PICKUP)
        .groupBy(pickup_month(), "file_month")
        .agg(*count_and_fare_aggs())
    )
    month_window = Window.partitionBy("month")
    running_total, month_total = (
        F.sum("total_trips").over(w)
        for w in (month_window.orderBy("file_month"), month_window)
    )
    return totals.withColumn(
        "delivered_percentage", percent(running_total, month_total)
    )


def month_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each pickup month's completeness after each file, to show how long to wait for late data.

    Returns one row per pickup month and file with billed trips for that month. ``delivered_percentage``
    is cumulative over that file and all earlier ones.
    """
    return completeness_by_file(SourceFolder(spark, source_dir).trips())


def measure_drift_between_files(trips: DataFrame) -> DataFrame:
    """Measure the distribution drift of each trip feature between consecutive files."""

    def bucketize(column: str) -> str:
        when_clauses = " ".join(
            f"WHEN {column} < {limit} THEN {limit}" for limit in BAND_LIMITS
        )
        return f"CASE {when_clauses} WHEN {column} IS NOT NULL THEN double('inf') END AS {column}_below"

    features = trips.withColumn("minutes", minutes_between(PICKUP, DROPOFF)).selectExpr(
        "file_month",
        *CODE_COLUMNS,
        f"hour({PICKUP}) AS hour_of_day",
        *map(bucketize, ("trip_distance", "minutes", "total_amount")),
    )
    return measure_distribution_drift(
        features, features.columns[1:], batch="file_month"
    )


def file_distribution_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each monthly file with the previous one to detect code or unit changes that pass validation.

    Returns one row per file and feature. See :func:`farelake.operators.checks.measure_distribution_drift`
    for the metric definitions.
    """
    return measure_drift_between_files(SourceFolder(spark, source_dir).trips())


def get_delivered_period(trips: DataFrame) -> Period | None:
    """Return the period from the first file month through the last, or None if there are none.

    Pickup times are not used because some are off by years.
    """
    month_expr = "try_cast(file_month || '-01' AS DATE)"
    first_month, last_month = trips.selectExpr(
        f"min({month_expr})", f"max({month_expr})"
    ).first()
    return first_month and Period(first_month, Period.month_of(last_month).end)


def find_vendor_outages(
    trips: DataFrame, period: Period, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Find statistically significant gaps of consecutive hours without records for each vendor.

    An hour's expected trip count is the mean for the same hour in other weeks, falling back to the
    same hour on other days. Hours skipped by daylight saving time neither count toward nor end a gap.
    """

    def leave_one_out_mean(time_slot: Column) -> Column:
        window = Window.partitionBy("vendorid", time_slot)
        return F.try_divide(
            F.sum("total_trips").over(window) - F.col("total_trips"),
            F.count("*").over(window) - 1,
        )

    vendor_trips = trips.filter(period.contains(PICKUP)).filter("vendorid IS NOT NULL")
    hourly_counts = fill_empty_hours(
        vendor_trips.groupBy("vendorid", pickup_hour()).agg(trip_count()),
        "vendorid",
        period,
    )
    with_expected = hourly_counts.filter(
        from_gmt(to_gmt("hour", time_zone), time_zone) == F.col("hour")
    ).withColumns(
        {
            "expected": F.coalesce(
                leave_one_out_mean(hour_of_week("hour")),
                leave_one_out_mean(F.hour("hour")),
            ),
            "run": F.count_if(F.col("total_trips") > 0).over(
                Window.partitionBy("vendorid").orderBy("hour")
            ),
        }
    )
    gaps = (
        with_expected.filter("total_trips = 0")
        .groupBy("vendorid", "run")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count("*").alias("hours"),
            F.sum("expected").alias("expected_trips"),
        )
    )
    return gaps.filter(F.exp(-F.col("expected_trips")) < OUTAGE_P_VALUE).drop("run")


def trip_feed_outages(
    spark: SparkSession, source_dir: str, period: Period | None = None
) -> DataFrame:
    """Detect meter vendor feed outages that could otherwise be mistaken for a lack of demand.

    Returns one row per outage, with inclusive bounds and an estimate of the missing trips. ``period``
    defaults to all months from the first file through the last.
    """
    trips = SourceFolder(spark, source_dir).trips()
    # With no files the result is empty for any period, so the fallback is arbitrary.
    return find_vendor_outages(
        trips, period or get_delivered_period(trips) or JANUARY_2024
    )
