"""Gold layer: trip metrics aggregated by hour, and by day and borough."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import hour_start, month_start, window_start
from farelake.operators.lookup import lookup_join
from farelake.parallel import run_concurrently
from farelake.periods import JANUARY_2024, Period
from farelake.plans import silver
from farelake.plans.cleaning import clean_trips, zoned_trips
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP, READINGS
from farelake.storage.tables import TableSpec, Warehouse

HOURLY_METRICS = {
    "total_trips": "bigint",
    "avg_fare": "double",
    "avg_distance": "double",
    "temperature": "double",
    "precipitation": "double",
}
DAILY_COLUMNS = {
    "day": "timestamp_ntz",
    "pickup_borough": "string",
    "total_trips": "bigint",
    "total_fare": "double",
}

HOURLY = TableSpec(
    "gold", "hourly", {"hour": "timestamp_ntz", **HOURLY_METRICS}, order_by=("hour",)
)
DAILY = TableSpec("gold", "daily", DAILY_COLUMNS, order_by=("day", "pickup_borough"))


def pickup_hour() -> Column:
    """Return the ``hour`` grouping key. Trips with a null pickup time are dropped."""
    return hour_start(PICKUP).alias("hour")


def pickup_day() -> Column:
    """Return the ``day`` grouping key, truncated to midnight. Trips with a null pickup time are dropped."""
    return window_start(PICKUP, "1 day").alias("day")


def pickup_month() -> Column:
    """Return the ``month`` grouping key, truncated to the start of the month; null if the pickup time is null."""
    return month_start(PICKUP).alias("month")


def trip_count() -> Column:
    return F.expr("count(*) AS total_trips")


def count_and_fare_aggs() -> list[Column]:
    return [trip_count(), F.expr("sum(total_amount) AS total_fare")]


def means() -> list[Column]:
    return [
        F.expr("avg(total_amount) AS avg_fare"),
        F.expr("avg(trip_distance) AS avg_distance"),
    ]


def count_and_mean_aggs() -> list[Column]:
    return [trip_count(), *means()]


def hourly_metrics(silver_trips: DataFrame) -> DataFrame:
    """Aggregate trips by pickup hour. Weather is constant within an hour, so ``max`` just picks that value."""
    return silver_trips.groupBy(pickup_hour()).agg(
        *count_and_mean_aggs(), *(F.max(name).alias(name) for name in READINGS)
    )


def hourly_metrics_from_raw(
    trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute :func:`hourly_metrics` from raw trips, joining weather after aggregation rather than per trip."""
    return lookup_join(
        clean_trips(trips, zones).groupBy(pickup_hour()).agg(*count_and_mean_aggs()),
        weather,
        "hour",
    )


def daily_borough_metrics(silver_trips: DataFrame) -> DataFrame:
    return silver_trips.groupBy(pickup_day(), "pickup_borough").agg(
        *count_and_fare_aggs()
    )


def build_hourly(warehouse: Warehouse) -> None:
    warehouse[HOURLY].replace(hourly_metrics(warehouse[silver.TRIPS].read()))


def build_daily(warehouse: Warehouse, silver_table: TableSpec = silver.TRIPS) -> None:
    warehouse[DAILY].replace(daily_borough_metrics(warehouse[silver_table].read()))


def build_from_sources(
    warehouse: Warehouse, sources: SourceFolder, period: Period
) -> None:
    """Rebuild silver and both gold tables directly from the raw tables."""
    silver.build_from_sources(warehouse, sources, period)
    run_concurrently(
        warehouse.spark,
        [partial(build_hourly, warehouse), partial(build_daily, warehouse)],
    )


def gold_hourly_metrics(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Build silver, then the hourly gold table: trip count, average fare and distance, and weather.

    Returns one row per pickup hour with clean trips. Outliers are included in the averages.
    """
    warehouse = Warehouse(spark, root)
    silver.build_from_sources(warehouse, SourceFolder(spark, source_dir), period)
    build_hourly(warehouse)
    return warehouse[HOURLY].read_in_order()


def gold_daily_borough_metrics(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Build silver, then the daily gold table: trip count and revenue by day and pickup borough.

    Borough names are not normalized, so spelling variants are grouped separately.
    """
    warehouse = Warehouse(spark, root)
    sources = SourceFolder(spark, source_dir)
    trips = sources.trips().filter(period.contains(PICKUP))
    warehouse[silver.ZONED_TRIPS].replace(zoned_trips(trips, sources.zone_lookup()))
    build_daily(warehouse, silver.ZONED_TRIPS)
    return warehouse[DAILY].read_in_order()
