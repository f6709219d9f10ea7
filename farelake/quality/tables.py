"""Table-level quality checks: validation rules, freshness, column profiling and row count reconciliation."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import day_start
from farelake.functions.numbers import nan_to_null, sum_where
from farelake.operators.checks import (
    RESULT_COLUMNS,
    measure_freshness,
    profile_columns,
    run_checks,
)
from farelake.operators.lookup import lookup_join
from farelake.operators.shape import union_all
from farelake.periods import JANUARY_2024, Period
from farelake.plans.cleaning import IS_BILLED, IS_CLEAN, with_zone
from farelake.plans.gold import pickup_hour
from farelake.plans.table_checks import silver_checks, trip_checks, zone_checks
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import CHARGES, PICKUP, READINGS
from farelake.sources.weather import explode_hourly_entries
from farelake.sources.zones import deduplicate_zones, zone_lookup
from farelake.storage.tables import TableSpec, Warehouse

CHECK_REPORT = TableSpec("checks", "before_and_after", RESULT_COLUMNS)
PROFILED_COLUMNS = ("passenger_count", "trip_distance", *CHARGES, "total_amount")


def check_before_and_after_cleaning(
    trips: DataFrame, raw_zones: DataFrame, period: Period
) -> DataFrame:
    """Run each layer check ``before`` and ``after`` the step it validates, in a single pass over the trips."""
    in_period = period.contains(PICKUP)
    all_trip_checks = [
        *trip_checks("before"),
        *trip_checks("after", in_period),
        *silver_checks("before", in_period),
        *silver_checks("after", in_period & F.expr(IS_CLEAN)),
    ]
    return union_all(
        [
            run_checks(
                with_zone(trips, zone_lookup(raw_zones), "pickup"), all_trip_checks
            ),
            run_checks(raw_zones, zone_checks("before")),
            run_checks(deduplicate_zones(raw_zones), zone_checks("after")),
        ]
    )


def quality_check_report(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Run the table checks before and after cleaning, and store the violation counts and pass flags.

    Returns one row per check and stage. Comparing the stages shows which violations cleaning removes and
    which propagate to gold.
    """
    sources = SourceFolder(spark, source_dir)
    results = check_before_and_after_cleaning(
        sources.trips(), sources.read("taxi_zones"), period
    )
    return Warehouse(spark, root)[CHECK_REPORT].replace(results).read()


def freshness_check(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = datetime(2024, 4, 1),
    limit: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Check whether each source has data within ``limit`` of ``as_of``, ignoring future-dated rows.

    Returns one row each for trips, city weather and point weather.
    """
    sources = SourceFolder(spark, source_dir)
    freshness_inputs = {
        "trips": (sources.trips(), PICKUP),
        "city_weather": (
            explode_hourly_entries(sources.read("weather_docs"), []),
            "observation_time",
        ),
        "point_weather": (sources.read("weather_json"), "fetched_at"),
    }
    return union_all(
        measure_freshness(df, time_col, as_of, int(limit.total_seconds())).select(
            F.lit(source).alias("source"), "*"
        )
        for source, (df, time_col) in freshness_inputs.items()
    )


def trip_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each numeric column per monthly file: missing, negative, zero and distinct counts, and range.

    Profiling runs before any cleaning, so it reflects the raw source data.
    """
    return profile_columns(
        SourceFolder(spark, source_dir).trips(), PROFILED_COLUMNS, by=["file_month"]
    )


def reconcile_layer_counts(
    bronze_trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count the trips dropped by each cleaning rule and those reaching silver and the dashboard, per pickup day."""
    hourly_stats = (
        with_zone(bronze_trips, zones, "pickup")
        .groupBy(pickup_hour())
        .agg(
            F.expr("count(*) AS loaded"),
            F.expr(f"count_if({IS_BILLED}) AS billed"),
            F.expr(f"count_if({IS_CLEAN}) AS clean"),
            F.expr(f"avg(total_amount) FILTER (WHERE {IS_CLEAN}) AS avg_fare"),
            F.expr(f"avg(trip_distance) FILTER (WHERE {IS_CLEAN}) AS avg_distance"),
        )
    )
    metric_cols = ("avg_fare", "avg_distance", *READINGS)
    is_complete = reduce(and_, (nan_to_null(name).isNotNull() for name in metric_cols))
    return (
        lookup_join(hourly_stats, weather, "hour")
        .groupBy(day_start("hour").alias("day"))
        .agg(
            F.expr("sum(loaded) AS bronze_trips"),
            F.expr("sum(loaded - billed) AS dropped_amount"),
            F.expr("sum(billed - clean) AS dropped_borough"),
            F.expr("sum(clean) AS silver_trips"),
            sum_where("clean", is_complete).alias("dashboard_trips"),
        )
    )


def layer_reconciliation(
    spark: SparkSession, source_dir: str, period: Period = JANUARY_2024
) -> DataFrame:
    """Reconcile daily trip counts across bronze, silver and the dashboard.

    The bronze count equals the silver count plus the trips dropped by the amount and borough rules. The
    dashboard also excludes trips in hours with incomplete metrics.
    """
    sources = SourceFolder(spark, source_dir)
    trips = sources.trips().filter(period.contains(PICKUP))
    return reconcile_layer_counts(trips, sources.zone_lookup(), sources.city_weather())
