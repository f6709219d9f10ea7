"""Quality checks for trip records: rejected rows, duplicates, refunds and outliers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import day_start
from farelake.functions.numbers import is_finite, sum_where
from farelake.operators.bloom import BloomFilter
from farelake.operators.dedup import deduplicate_by_key
from farelake.operators.lookup import lookup_join
from farelake.operators.quantiles import LOWER_QUARTILE, UPPER_QUARTILE, exact_quantiles
from farelake.parallel import run_concurrently
from farelake.plans.cleaning import filter_billed
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import DROPOFF, PICKUP, ROUTE, TRIP_COLUMNS, TRIP_FACTS
from farelake.storage.scratch import materialize
from farelake.storage.tables import BY_SOURCE_FILE, TableSpec, Warehouse

ACCEPTED = TableSpec("silver", "accepted_trips", TRIP_COLUMNS, BY_SOURCE_FILE)
REJECTED = TableSpec(
    "quarantine", "trips", {**TRIP_COLUMNS, "reason": "string"}, BY_SOURCE_FILE
)

# Natural key of a ride. The most selective column comes first,
# so Spark can resolve most sort comparisons on that column alone.
RIDE_KEY = (PICKUP, DROPOFF, "vendorid", *ROUTE)

MIN_ROUTE_TRIPS = 10
MIN_IQR_CENTS = 100
IQR_MULTIPLIER = 3


def with_rejection_reason(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first cleaning rule each trip violates, or null for a clean trip."""
    pickup_zones = zones.selectExpr(
        "location_id AS pulocationid", "borough IS NOT NULL AS has_borough"
    )
    reason = f"""CASE WHEN {PICKUP} IS NULL THEN 'no_pickup_time'
                      WHEN total_amount IS NULL THEN 'amount_missing'
                      WHEN total_amount < 0 THEN 'amount_negative'
                      WHEN has_borough IS NULL THEN 'zone_unknown'
                      WHEN NOT has_borough THEN 'borough_missing' END"""
    return (
        lookup_join(trips, pickup_zones, "pulocationid")
        .withColumn("reason", F.expr(reason))
        .drop("has_borough")
    )


def trip_quarantine(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Split trips into accepted and quarantine tables, and return the rejected rows with their reasons.

    Every input row is written to one of the two tables, so no trip is silently dropped.
    """
    warehouse = Warehouse(spark, root)
    sources = SourceFolder(spark, source_dir)
    classified_trips = with_rejection_reason(sources.trips(), sources.zone_lookup())
    run_concurrently(
        spark,
        [
            partial(
                warehouse[ACCEPTED].replace, classified_trips.filter("reason IS NULL")
            ),
            partial(
                warehouse[REJECTED].replace,
                classified_trips.filter("reason IS NOT NULL"),
            ),
        ],
    )
    return (
        warehouse[REJECTED].read().select(*TRIP_FACTS, *ROUTE, "file_month", "reason")
    )


def deduplicate_rides(trips: DataFrame) -> DataFrame:
    """Keep each ride's highest-total record from its latest file, with the original row count in ``records``."""
    return deduplicate_by_key(
        trips, RIDE_KEY, ["file_month", "total_amount"], count_as="records"
    )


def trips_keep_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate repeated, refunded and rebilled records to one row per ride.

    There is no trip id, so records are matched on vendor, pickup and dropoff times, and pickup and dropoff
    zones using null-safe equality.
    """
    detail_cols = (
        "file_month",
        "total_amount",
        "passenger_count",
        "trip_distance",
        "payment_type",
    )
    trips = SourceFolder(spark, source_dir).trips()
    return deduplicate_rides(
        trips.select("vendorid", PICKUP, DROPOFF, *ROUTE, *detail_cols)
    )


def refunds_per_day(trips: DataFrame) -> DataFrame:
    """Aggregate charges, refunds and matched charge-refund pairs by pickup day.

    A charge and a refund match if they share a ride key and absolute amount. Each group's pair count
    is the smaller of its charge and refund counts, which avoids a self-join. A Bloom filter identifies
    rides with no refund, so their charges can be pre-aggregated by day before the shuffle.
    """
    ride_hash = F.xxhash64(*RIDE_KEY)
    refund_filter = BloomFilter(
        trips.filter("total_amount < 0").select(ride_hash.alias("ride"))
    )
    match_key = F.when(
        refund_filter.may_contain(ride_hash),
        F.struct(*RIDE_KEY, F.abs("total_amount").alias("amount")),
    )
    transactions = trips.filter("total_amount <> 0").withColumns(
        {"day": day_start(PICKUP), "bill": match_key}
    )
    totals_by_key = transactions.groupBy("day", "bill").agg(
        F.expr("count_if(total_amount > 0) AS charges"),
        F.expr("count_if(total_amount < 0) AS refunds"),
        sum_where("total_amount", F.expr("total_amount > 0")).alias("charged"),
    )
    return (
        totals_by_key.withColumn("pairs", F.least("charges", "refunds"))
        .groupBy("day")
        .agg(
            *(F.sum(name).alias(name) for name in ("charges", "refunds", "pairs")),
            F.sum("charged").alias("gross_fare"),
            sum_where(F.expr("pairs * bill.amount"), F.expr("pairs > 0")).alias(
                "cancelled_fare"
            ),
            sum_where(
                F.expr("(refunds - pairs) * bill.amount"), F.expr("refunds > pairs")
            ).alias("unpaired_refunds"),
        )
    )


def refund_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match refunds to the charges they cancel, to show how much dropping only the refunds overstates revenue.

    Returns one row per pickup day, plus one for trips with no pickup time. Each record is matched at most once.
    """
    return refunds_per_day(SourceFolder(spark, source_dir).trips())


def find_fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose total is outside their route's IQR fences, with ``side`` set to high or low."""
    billed_trips = filter_billed(trips, *ROUTE).filter(is_finite("total_amount"))
    billed_trips = billed_trips.withColumn(
        "cents", F.expr("floor(total_amount * 100 + 0.5)")
    )
    quartiles = {"q1_cents": LOWER_QUARTILE, "q3_cents": UPPER_QUARTILE}
    route_stats = exact_quantiles(
        billed_trips, ROUTE, "cents", quartiles, count_as="trips"
    )
    fence_expr = f"try_multiply({IQR_MULTIPLIER}, greatest(q3_cents - q1_cents, {MIN_IQR_CENTS})) AS fence"
    route_fences = materialize(
        route_stats.filter(F.col("trips") >= MIN_ROUTE_TRIPS).selectExpr(
            *ROUTE, *quartiles, fence_expr
        )
    )
    return (
        lookup_join(billed_trips, route_fences, ROUTE, "inner")
        .filter("cents - q3_cents > fence OR q1_cents - cents > fence")
        .selectExpr(
            *TRIP_FACTS,
            *ROUTE,
            *quartiles,
            "if(cents > q3_cents, 'high', 'low') AS side",
        )
    )


def fare_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag trips whose total amount is an outlier for their route.

    An outlier is more than three times the interquartile range (IQR) below Q1 or above Q3, using a minimum
    IQR of one dollar. Routes with fewer than ten trips are skipped.
    """
    return find_fare_outliers(SourceFolder(spark, source_dir).trips())
