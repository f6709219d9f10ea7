"""Approximate analytics using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.quantiles import approximate_quantiles
from farelake.operators.sampling import stratified_sample
from farelake.plans.cleaning import filter_billed, clean_trips
from farelake.plans.gold import pickup_day
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP, ROUTE, TRIP_FACTS
from farelake.storage.tables import TableSpec, Warehouse

ROUTE_SKETCHES = TableSpec(
    "gold", "route_sketches", {"day": "date", "trips": "bigint", "sketch": "binary"}
)

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FARE_RANK_ERROR = 0.002
# 2^14 registers use at most 16 KB per daily sketch and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _clean_trips_by_day(sources: SourceFolder) -> DataFrame:
    trips = clean_trips(sources.trips(), sources.zone_lookup())
    return trips.select(pickup_day(), "pickup_borough", *TRIP_FACTS, *ROUTE)


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of the total per day and borough, which absurd amounts cannot bend.

    Each estimate is an amount that occurs, and its rank is off by at most ``FARE_RANK_ERROR`` of the group's
    trips.
    """
    trips = _clean_trips_by_day(SourceFolder(spark, source_dir))
    return approximate_quantiles(
        trips,
        ["day", "pickup_borough"],
        "total_amount",
        FARE_QUANTILES,
        count_as="trips",
        rank_error=FARE_RANK_ERROR,
    )


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Count billed trips and build a HyperLogLog ``sketch`` of their routes per pickup ``day``."""
    by_day = filter_billed(trips, PICKUP, *ROUTE).groupBy(
        F.col(PICKUP).cast("date").alias("day")
    )
    return by_day.agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE), HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into trip counts and estimated distinct ``routes`` per day, per month and overall."""
    periods_expr = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', date(NULL)) AS (level, period_start)"
    return (
        sketches.selectExpr(periods_expr, "trips", "sketch")
        .groupBy("level", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )


def approx_distinct_routes(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog route sketches and use them to estimate distinct route counts.

    Returns one row per day, per month and overall. A route driven on several days counts once per period.
    """
    sketches = build_daily_route_sketches(SourceFolder(spark, source_dir).trips())
    return estimate_distinct_routes(
        Warehouse(spark, root)[ROUTE_SKETCHES].replace(sketches).read()
    )


def find_frequent_routes(trips: DataFrame, min_share: float) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all billed trips.

    Exact counting needs one counter per zone pair in each task. This is as compact as a frequent-items
    sketch and faster, so ``estimated_trips`` is an exact count.
    """
    counts = (
        filter_billed(trips, *ROUTE)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("estimated_trips"))
    )
    with_total = counts.withColumn(
        "total_trips", counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(f"estimated_trips >= {min_share:.12f} * total_trips")


def approx_heavy_routes(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter routes by share of all trips.

    Returns one row per route with at least ``min_share`` of ``total_trips``.
    """
    return find_frequent_routes(SourceFolder(spark, source_dir).trips(), min_share)


def stratified_trip_sample(
    spark: SparkSession, source_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of clean trips (1% by default), stratified by day and borough.

    Every stratum is covered. ``weight`` is the number of trips a sampled row represents, so weighted sums
    estimate population totals.
    """
    strata = ["day", "pickup_borough"]
    sample = stratified_sample(
        _clean_trips_by_day(SourceFolder(spark, source_dir)), strata, one_in, seed
    )
    return sample.selectExpr(
        *strata, "stratum_rows AS stratum_trips", "weight", *TRIP_FACTS, *ROUTE
    )
