"""Route reports: top routes, travel times and speeds. A route is an ordered pair of pickup and dropoff zones."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.clock import is_weekend, seconds_between
from farelake.functions.numbers import percent
from farelake.operators.quantiles import MEDIAN, exact_quantiles
from farelake.plans.cleaning import (
    LONGEST_RIDE_MINUTES,
    filter_billed,
    clean_trips,
    filter_plausible_trips,
    with_zone,
)
from farelake.plans.gold import pickup_day, count_and_fare_aggs
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import DROPOFF, PICKUP, ROUTE

MIN_FREE_FLOW_TRIPS = 30


def filter_valid_duration_trips(trips: DataFrame) -> DataFrame:
    """Return billed trips with a known route and a plausible duration, adding the duration as ``seconds``."""
    billed_trips = filter_billed(trips, *ROUTE).withColumn(
        "seconds", seconds_between(PICKUP, DROPOFF)
    )
    return billed_trips.filter(F.col("seconds").between(1, LONGEST_RIDE_MINUTES * 60))


def get_top_routes(trips: DataFrame, zones: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` routes per day and pickup borough. Each task shuffles only its local top N."""
    totals = (
        filter_billed(trips, *ROUTE)
        .groupBy(pickup_day(), *ROUTE)
        .agg(*count_and_fare_aggs())
    )
    rank_window = Window.partitionBy("day", "pickup_borough").orderBy(
        F.desc("total_trips"), *ROUTE
    )
    top_routes = (
        with_zone(totals, zones, "pickup")
        .filter("pickup_borough IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    return with_zone(top_routes, zones, "dropoff").select(
        "day",
        "pickup_borough",
        "place",
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
        "total_fare",
    )


def top_routes_per_day(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Return the busiest routes (ten by default) per day and pickup borough, with zone names.

    ``place`` is the 1-based rank by trip count. Ties are broken by ascending zone IDs.
    """
    sources = SourceFolder(spark, source_dir)
    return get_top_routes(sources.trips(), sources.zone_lookup(), places)


def route_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact median and 90th-percentile travel time per route, for weekdays and weekends.

    Includes trips lasting from one second to three hours. Both percentiles are observed values, not interpolated.
    """
    valid_trips = filter_valid_duration_trips(
        SourceFolder(spark, source_dir).trips()
    ).withColumn("weekend", is_weekend(PICKUP))
    quantiles = {"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)}
    return exact_quantiles(
        valid_trips, [*ROUTE, "weekend"], "seconds", quantiles, count_as="trips"
    )


def compute_hourly_speeds(silver_trips: DataFrame) -> DataFrame:
    """Compute median speed and its percentage of free-flow speed per borough, weekend flag and hour of day.

    Free-flow speed is the borough's highest median among hours with at least ``MIN_FREE_FLOW_TRIPS`` trips.
    """
    speeds = filter_plausible_trips(silver_trips).select(
        "pickup_borough",
        is_weekend(PICKUP).alias("weekend"),
        F.hour(PICKUP).alias("hour_of_day"),
        F.expr("floor(600 * trip_distance / minutes) / 10 AS mph"),
    )
    medians = exact_quantiles(
        speeds,
        ["pickup_borough", "weekend", "hour_of_day"],
        "mph",
        {"median_mph": MEDIAN},
        "trips",
    )
    eligible_mph = F.when(F.col("trips") >= MIN_FREE_FLOW_TRIPS, F.col("median_mph"))
    free_flow_mph = F.max(eligible_mph).over(Window.partitionBy("pickup_borough"))
    return medians.withColumn(
        "free_flow_percentage", percent("median_mph", free_flow_mph)
    )


def congestion_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute traffic speed per borough and hour of day, for weekdays and weekends.

    Returns one row per pickup borough, weekend flag and hour of day with plausible trips.
    """
    sources = SourceFolder(spark, source_dir)
    return compute_hourly_speeds(clean_trips(sources.trips(), sources.zone_lookup()))
