"""Transformations from gold tables to dashboard datasets, and jobs that return the sorted results.

Jobs read only the gold tables when given a warehouse ``root``. Otherwise, they aggregate the raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.clock import HOURS_PER_WEEK, month_start
from farelake.functions.numbers import format_count_with_percent, round_half_even
from farelake.operators.series import long_moving_average
from farelake.operators.stats import (
    correlation_matrix,
    percent_of_total,
    with_trend_line,
)
from farelake.periods import JANUARY_2024, Period
from farelake.plans import gold
from farelake.plans.cleaning import clean_trips
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP
from farelake.storage.scratch import materialize
from farelake.storage.tables import TableSpec, Warehouse


def drop_incomplete_rows(gold_df: DataFrame) -> DataFrame:
    """Drop rows containing a null or NaN. In practice, these are the hours without weather data."""
    return gold_df.dropna()


def hourly_volume(hours: DataFrame) -> DataFrame:
    return hours.select("hour", "total_trips")


def weekly_moving_average(hours: DataFrame) -> DataFrame:
    """Return hourly trip counts with a centered 168-row moving average. The window extends across missing hours."""
    return long_moving_average(
        hourly_volume(hours),
        "total_trips",
        "hour",
        HOURS_PER_WEEK,
        block=month_start("hour"),
    )


def metric_correlations(hours: DataFrame) -> DataFrame:
    matrix_df = correlation_matrix(hours, list(gold.HOURLY_METRICS))
    return matrix_df.select(
        "metric_x", "metric_y", round_half_even("correlation", 2).alias("correlation")
    )


def trips_against_temperature(hours: DataFrame) -> DataFrame:
    return with_trend_line(
        hours.select("hour", "temperature", "total_trips"), "temperature", "total_trips"
    )


def mean_trips_by_hour_of_day(hours: DataFrame) -> DataFrame:
    by_hour_of_day = hours.groupBy(F.hour("hour").alias("hour_of_day"))
    return by_hour_of_day.agg(
        F.count("*").alias("hours"), F.avg("total_trips").alias("avg_trips")
    )


def borough_bars(totals: DataFrame) -> DataFrame:
    """Sum ``total_trips`` by ``pickup_borough`` and add the percentage share, ascending rank and label."""
    borough_df = totals.groupBy("pickup_borough").agg(
        F.sum("total_trips").alias("total_trips")
    )
    ranked_df = borough_df.withColumns(
        {
            "percentage": percent_of_total("total_trips"),
            "bar_order": F.row_number().over(
                Window.orderBy("total_trips", "pickup_borough")
            ),
        }
    )
    return ranked_df.withColumn(
        "label", format_count_with_percent("total_trips", "percentage")
    )


def _read_or_build_gold(
    spark: SparkSession, source_dir: str, root: str, table: TableSpec, period: Period
) -> DataFrame:
    """Read a gold table filtered to ``period``, building it first if it does not exist."""
    warehouse = Warehouse(spark, root)
    if not warehouse[table].exists():
        gold.build_from_sources(warehouse, SourceFolder(spark, source_dir), period)
    return warehouse[table].read().filter(period.contains(table.order_by[0]))


def complete_hourly_metrics(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Return the hourly metrics used by the dashboard, limited to hours with complete weather data."""
    if root:
        return drop_incomplete_rows(
            _read_or_build_gold(spark, source_dir, root, gold.HOURLY, period)
        )
    sources = SourceFolder(spark, source_dir)
    trips = sources.trips().filter(period.contains(PICKUP))
    return drop_incomplete_rows(
        gold.hourly_metrics_from_raw(
            trips, sources.zone_lookup(), sources.city_weather()
        )
    )


def hourly_moving_average(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Return hourly trip counts with their centered seven-day moving average.

    One row per hour with complete data. The average is null near both ends, where the window has fewer than 168 rows.
    """
    return weekly_moving_average(
        materialize(complete_hourly_metrics(spark, source_dir, root, period))
    ).orderBy("hour")


def metric_correlation_matrix(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Compute correlations between hourly trips, fare, distance, temperature and precipitation, to two decimals.

    One row per ordered pair of metrics, using hours with complete data. The correlation is null if either is constant.
    """
    return metric_correlations(complete_hourly_metrics(spark, source_dir, root, period))


def temperature_trend(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Fit a least-squares linear regression of hourly trip counts on temperature.

    One row per hour with complete data, with its ``fitted`` value. The regression statistics repeat in every row.
    """
    hourly_df = complete_hourly_metrics(spark, source_dir, root, period)
    return trips_against_temperature(hourly_df).orderBy("temperature", "hour")


def hour_of_day_profile(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Return the mean trip count for each hour of the day.

    ``hours`` is the number of hours with complete data in each mean. Hours without trips are excluded, not zero-filled.
    """
    return mean_trips_by_hour_of_day(
        complete_hourly_metrics(spark, source_dir, root, period)
    ).orderBy("hour_of_day")


def borough_share(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Return each pickup borough's trip count and share of all trips, ranked and labelled for a bar chart.

    ``bar_order`` starts at 1 for the borough with the fewest trips. Trips in hours without weather data are included.
    """
    if root:
        return borough_bars(
            _read_or_build_gold(spark, source_dir, root, gold.DAILY, period)
        ).orderBy("bar_order")
    sources = SourceFolder(spark, source_dir)
    trips = clean_trips(
        sources.trips().filter(period.contains(PICKUP)), sources.zone_lookup()
    )
    return borough_bars(trips.groupBy("pickup_borough").agg(gold.trip_count())).orderBy(
        "bar_order"
    )
