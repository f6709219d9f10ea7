"""Streaming aggregations for gold metrics and data quality checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.checks import (
    RESULT_COLUMNS,
    Check,
    non_negative,
    row_check,
    run_checks,
)
from farelake.operators.dedup import deduplicate_by_key
from farelake.operators.nested import POSITION
from farelake.operators.shape import union_all
from farelake.operators.stats import percent_of_total
from farelake.plans import gold
from farelake.plans.cleaning import clean_trips, classify_arrival, with_zone
from farelake.plans.table_checks import trip_checks
from farelake.sources.schemas import READINGS
from farelake.sources.weather import explode_hourly_entries
from farelake.storage.tables import BY_SOURCE_FILE, TableSpec, Warehouse, by_month
from farelake.streaming.sinks import AVAILABLE_NOW, Pace, for_each_update

# The two column groups of an hourly row. Their leading columns increase with each version, so max() picks the latest.
_TRIP_TOTALS = ("total_trips", "avg_fare", "avg_distance")
_WEATHER_ENTRY = ("response_id", POSITION, *READINGS)

HOURLY = TableSpec(
    "gold",
    "streamed_hourly",
    {**gold.HOURLY.columns, "response_id": "bigint", POSITION: "bigint"},
    by_month("hour"),
    order_by=("hour",),
)
DAILY = TableSpec(
    "gold",
    "streamed_daily",
    {**gold.DAILY_COLUMNS, "percentage": "double"},
    by_month("day"),
)
CHECKS_PER_FILE = TableSpec(
    "checks",
    "streamed_trips",
    {"file_month": "string", **RESULT_COLUMNS},
    BY_SOURCE_FILE,
)


def build_hourly_stream(
    trips_df: DataFrame, zones_df: DataFrame, weather_docs_df: DataFrame
) -> DataFrame:
    """Union and aggregate both streams into one row of trip totals per ``hour`` and one row per weather entry.

    Unlike a stream-stream join, neither input waits for the other and no individual trips are kept in state.
    """
    pickups_df = clean_trips(trips_df, zones_df).select(
        gold.pickup_hour(), "total_amount", "trip_distance"
    )
    weather_df = explode_hourly_entries(
        weather_docs_df, ["response_id"]
    ).withColumnRenamed("observation_time", "hour")
    return (
        union_all([pickups_df, weather_df])
        .groupBy("hour", *_WEATHER_ENTRY)
        .agg(F.count("total_amount").alias("total_trips"), *gold.means())
    )


def newest_per_hour(rows: DataFrame) -> DataFrame:
    """Return the latest trip totals and the latest weather entry for each ``hour``."""
    latest_df = rows.groupBy("hour").agg(
        F.max(F.struct(*_TRIP_TOTALS)).alias("totals"),
        F.max(F.struct(*_WEATHER_ENTRY)).alias("entry"),
    )
    return latest_df.select("hour", "totals.*", "entry.*")


def stream_hourly_metrics(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the hourly gold metrics as trips and weather responses arrive, in either order.

    The table also stores weather for hours without trips, so that it is available for late-arriving trips.
    """
    sources = pace.with_state(spark, source_dir)
    table = Warehouse(spark, root)[HOURLY]
    hourly_df = build_hourly_stream(
        pace.read(sources, "taxi_trips"),
        sources.zone_lookup(),
        pace.read(sources, "weather_docs"),
    )
    pace.run(
        [
            for_each_update(
                table, hourly_df, partial(table.merge, combine=newest_per_hour)
            )
        ]
    )
    return (
        table.create_if_absent()
        .read()
        .filter("total_trips > 0")
        .select(*gold.HOURLY.columns)
    )


def newest_per_day_and_borough(totals: DataFrame) -> DataFrame:
    """Keep the latest (highest) running total per day and borough, and add its ``percentage`` of the day's trips."""
    latest_df = deduplicate_by_key(
        totals.select(*gold.DAILY_COLUMNS), ["day", "pickup_borough"], ["total_trips"]
    )
    return latest_df.withColumn("percentage", percent_of_total("total_trips", ["day"]))


def stream_daily_borough_upsert(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert trip count, revenue and share of daily trips per day and borough as trips arrive.

    Returns the stored table. A single late-arriving trip changes the share of every borough on its day.
    """
    sources = pace.with_state(spark, source_dir)
    table = Warehouse(spark, root)[DAILY]
    daily_df = gold.daily_borough_metrics(
        clean_trips(pace.read(sources, "taxi_trips"), sources.zone_lookup())
    )
    pace.run(
        [
            for_each_update(
                table,
                daily_df,
                partial(table.merge, combine=newest_per_day_and_borough),
            )
        ]
    )
    return table.create_if_absent().read()


def arrival_checks() -> list[Check]:
    """Return the data quality checks for raw trips enriched with their pickup borough."""
    stage = "arrival"
    return [
        *trip_checks(stage),
        row_check("amount_present", stage, F.isnull("total_amount")),
        non_negative("amount_not_negative", stage, "total_amount"),
        row_check("pickup_borough_known", stage, F.isnull("pickup_borough")),
        row_check("pickup_in_month", stage, classify_arrival() != "bronze"),
    ]


def stream_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming trips and keep running totals per monthly file. Failed checks do not stop the stream.

    Returns one row per file and check. A trip can fail several checks.
    """
    sources = pace.with_state(spark, source_dir)
    table = Warehouse(spark, root)[CHECKS_PER_FILE]
    trips_df = with_zone(
        pace.read(sources, "taxi_trips"), sources.zone_lookup(), "pickup"
    )
    results_df = run_checks(trips_df, arrival_checks(), by=["file_month"])
    pace.run([for_each_update(table, results_df, table.replace_partitions)])
    return table.create_if_absent().read().drop("stage")
