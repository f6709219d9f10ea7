"""Revenue reports: totals by location, charge breakdowns and net revenue after refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.numbers import percent, sum_where
from farelake.operators.dedup import is_duplicate_candidate
from farelake.operators.stats import percent_of_total
from farelake.plans.cleaning import (
    IS_BILLED,
    UNEXPLAINED_AMOUNT,
    filter_billed,
    clean_trips,
    with_zone,
    zoned_trips,
)
from farelake.plans.gold import pickup_day, pickup_month, count_and_fare_aggs
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import CHARGES, METER_COLUMNS, PICKUP


def compute_borough_flows(silver_trips: DataFrame) -> DataFrame:
    """Aggregate trips by month and borough pair, with each pair's share of the pickup borough's trips."""
    flows = silver_trips.groupBy(pickup_month(), "pickup_borough", "dropoff_borough")
    totals = flows.agg(
        *count_and_fare_aggs(), F.avg("trip_distance").alias("avg_distance")
    )
    return totals.withColumn(
        "percentage", percent_of_total("total_trips", ["month", "pickup_borough"])
    )


def borough_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a monthly origin-destination matrix of trip count, revenue and trip share by borough.

    Trips with an unknown dropoff location are grouped under a null ``dropoff_borough``.
    """
    sources = SourceFolder(spark, source_dir)
    return compute_borough_flows(zoned_trips(sources.trips(), sources.zone_lookup()))


def compute_revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute zone, borough, month and grand totals, each with its revenue share of the parent ``level``.

    Trips are pre-aggregated by zone and month so the rollup does not replicate them for every level.
    """
    zone_totals = (
        filter_billed(trips, PICKUP)
        .groupBy(pickup_month(), "pulocationid")
        .agg(*count_and_fare_aggs())
    )
    rollup = (
        with_zone(zone_totals, zones, "pickup")
        .filter("pickup_borough IS NOT NULL")
        .rollup("month", "pickup_borough", "pulocationid")
        .agg(
            F.expr(
                "array('zone', 'borough', 'month', 'total')[bit_count(grouping_id())] AS level"
            ),
            F.expr("sum(total_trips) AS total_trips"),
            F.expr("sum(total_fare) AS total_fare"),
        )
    )
    parent_keys = [
        "level",
        F.expr("if(level = 'month', NULL, month)"),
        F.expr("if(level = 'zone', pickup_borough, NULL)"),
    ]
    share = F.when(
        F.col("level") != "total", percent_of_total("total_fare", parent_keys)
    ).alias("fare_percentage")
    return rollup.select(
        "level",
        "month",
        "pickup_borough",
        "pulocationid",
        "total_trips",
        "total_fare",
        share,
    )


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up trips and revenue by month, borough and zone, with subtotals and each row's share of its parent.

    ``level`` is ``zone``, ``borough``, ``month`` or ``total``; grouping columns below a row's level are null.
    """
    sources = SourceFolder(spark, source_dir)
    return compute_revenue_rollup(sources.trips(), sources.zone_lookup())


def aggregate_charges_by_payment(silver_trips: DataFrame) -> DataFrame:
    """Sum each charge and the unitemized revenue (``unexplained``) by month, borough and payment type."""
    totals = silver_trips.groupBy(pickup_month(), "pickup_borough", "payment_type").agg(
        *count_and_fare_aggs(),
        *(F.expr(f"nvl(sum({charge}), 0) AS {charge}") for charge in CHARGES),
        # Summing whole cents per trip is exact; subtracting the large totals would yield mostly floating-point error.
        F.expr(f"sum(rint(100 * {UNEXPLAINED_AMOUNT})) / 100 AS unexplained"),
    )
    return totals.withColumn("tip_percentage", percent("tip_amount", "fare_amount"))


def charge_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down revenue into fares, tips, tolls, taxes and surcharges by month, borough and payment type.

    ``tip_percentage`` is tips as a percentage of fares. Cash tips are not recorded.
    """
    sources = SourceFolder(spark, source_dir)
    return aggregate_charges_by_payment(
        clean_trips(sources.trips(), sources.zone_lookup())
    )


def compute_net_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute gold-layer ``total_fare``, duplicate and refund deductions, and net fare per day and pickup borough.

    Only records with a duplicate hash are shuffled in full for comparison. The rest are aggregated map-side.
    """
    valid_trips = with_zone(
        trips.filter("total_amount IS NOT NULL"), zones, "pickup"
    ).filter("pickup_borough IS NOT NULL")
    dedup_key = F.when(
        is_duplicate_candidate(valid_trips, list(METER_COLUMNS)),
        F.struct(*METER_COLUMNS),
    )
    groups = (
        valid_trips.withColumns({"record": dedup_key, "is_billed": F.expr(IS_BILLED)})
        .groupBy(pickup_day(), "pickup_borough", "is_billed", "record")
        .agg(F.sum("total_amount").alias("amount"), F.count("record").alias("copies"))
    )
    is_billed = F.col("is_billed")
    deduped_amount = F.coalesce("record.total_amount", "amount")
    return groups.groupBy("day", "pickup_borough").agg(
        sum_where("amount", is_billed).alias("total_fare"),
        sum_where(
            (F.col("copies") - 1) * deduped_amount, is_billed & (F.col("copies") > 1)
        ).alias("repeated_fare"),
        sum_where(-deduped_amount, ~is_billed).alias("refunded_fare"),
        F.sum(deduped_amount).alias("net_fare"),
    )


def net_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute revenue per day and borough after deduplicating records and subtracting refunds.

    The gold layer includes duplicates and excludes refunds, so it overstates revenue.
    """
    sources = SourceFolder(spark, source_dir)
    return compute_net_revenue(sources.trips(), sources.zone_lookup())
