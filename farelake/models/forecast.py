"""Forecast next week's hourly demand for each pickup zone.

The model is multiplicative, with factors for citywide weekly seasonality, rain, temperature, zone volume
and zone seasonality. Each factor is the ratio of observed trips to the trips predicted by the preceding
factors. Factors estimated from few trips are shrunk toward 1, so low-volume zones follow the citywide
pattern and high-volume zones follow their own history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.clock import (
    HOURS_PER_WEEK,
    add_hours,
    hours_between,
    is_weekend,
    timestamp_ntz_literal,
)
from farelake.operators.lookup import lookup_join
from farelake.operators.series import fill_empty_hours
from farelake.periods import Period
from farelake.plans.cleaning import filter_billed
from farelake.plans.gold import pickup_hour, trip_count
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import CITY_TIME_ZONE, PICKUP
from farelake.sources.weather import to_local_time
from farelake.storage.scratch import materialize

HISTORY = Period(date(2024, 1, 1), date(2024, 3, 25))
HALF_LIFE_WEEKS = 6
DEGREES_PER_BAND = 4

# Each factor's grouping columns and prior strength: the trip count at which it is shrunk halfway toward 1.
Factors = Sequence[tuple[Sequence[str], float]]
CITY_FACTORS: Factors = (
    (("weekend", "hour_of_day"), 0.5),
    (("is_wet",), 100),
    (("warmth",), 500),
    (("weekday", "hour_of_day"), 50),
)
ZONE_FACTORS: Factors = (
    (("pulocationid",), 0),
    (("pulocationid", "hour_of_day"), 8),
    (("pulocationid", "hour_of_day", "weekend"), 15),
    (("pulocationid", "hour_of_day", "weekend", "weekday"), 200),
)


def _with_calendar(hourly_df: DataFrame, history: Period) -> DataFrame:
    """Add calendar columns, the corresponding ``target`` hour in the forecast week, and a recency ``weight``.

    The weight decays exponentially with age and is 0 after ``history`` to prevent data leakage.
    """
    weeks_back = F.ceil(
        hours_between("hour", timestamp_ntz_literal(history.end)) / HOURS_PER_WEEK
    )
    return hourly_df.withColumns(
        {
            "hour_of_day": F.hour("hour"),
            "weekday": F.weekday("hour"),
            "weekend": is_weekend("hour"),
            "target": add_hours("hour", weeks_back * HOURS_PER_WEEK),
            "weight": F.when(
                weeks_back > 0, F.pow(0.5, weeks_back / HALF_LIFE_WEEKS)
            ).otherwise(0),
        }
    )


def _aggregate_zone_hours(trips: DataFrame, history: Period) -> DataFrame:
    """Compute ``total_trips`` and the weighted count ``seen`` for each zone and hour with pickups.

    Demand spikes are poor predictors of next week, so counts above the zone's third-busiest hour in
    ``history`` are dampened logarithmically.
    """
    totals = (
        filter_billed(trips, "pulocationid")
        .groupBy("pulocationid", pickup_hour())
        .agg(trip_count())
    )
    historical_count = F.when(history.contains("hour"), F.col("total_trips"))
    zone_window = Window.partitionBy("pulocationid").orderBy(historical_count.desc())
    third_busiest = F.nth_value(historical_count, 3).over(
        zone_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    spike_ratio = F.greatest(F.col("total_trips") / third_busiest, F.lit(1.0))
    weighted_count = (
        F.col("weight") * F.col("total_trips") * (1 + F.log(spike_ratio)) / spike_ratio
    )
    return _with_calendar(totals, history).select(
        *totals.columns, "target", weighted_count.alias("seen")
    )


def _apply_factors(hourly_df: DataFrame, factors: Factors) -> DataFrame:
    for partition_cols, prior in factors:
        window_sql = f"OVER (PARTITION BY {', '.join(partition_cols)})"
        ratio_sql = f"(sum(seen) {window_sql} + {prior}) / (sum(weight * expected) {window_sql} + {prior})"
        hourly_df = hourly_df.withColumn("expected", F.expr(f"expected * {ratio_sql}"))
    return hourly_df


def _forecast_city(
    zone_hours: DataFrame, calendar: DataFrame, weather: DataFrame, history: Period
) -> DataFrame:
    """Return citywide ``expected`` trips per forecast hour, and the ``weight`` of its history relative to that forecast."""
    temperature_band_sql = f"floor(temperature / {DEGREES_PER_BAND}) AS warmth"
    hourly_df = lookup_join(
        calendar,
        weather.selectExpr("hour", "precipitation > 0 AS is_wet", temperature_band_sql),
        "hour",
    )
    hourly_df = hourly_df.join(
        zone_hours.groupBy("hour").agg(F.sum("seen").alias("seen")), "hour", "left"
    ).fillna({"seen": 0})
    fitted = _apply_factors(
        _with_calendar(hourly_df, history).withColumn("expected", F.lit(1.0)),
        CITY_FACTORS,
    )
    forecast_sql = "max_by(expected, hour)"
    by_target_hour = fitted.groupBy("target", "hour_of_day", "weekday", "weekend")
    totals = by_target_hour.agg(
        F.expr(f"{forecast_sql} AS expected"),
        F.expr(f"sum(weight * expected) / {forecast_sql} AS weight"),
    )
    return totals.withColumnRenamed("target", "hour")


def forecast_week(trips: DataFrame, weather: DataFrame, history: Period) -> DataFrame:
    """Forecast the following week's hourly trips for zones with trips in ``history``. ``weather`` is keyed by local hour."""
    forecast_period = Period(history.end, history.end + timedelta(weeks=1))
    full_period = Period(history.start, forecast_period.end)
    zone_hours = materialize(
        _aggregate_zone_hours(trips.filter(full_period.contains(PICKUP)), history)
    )
    city_forecast = _forecast_city(
        zone_hours, full_period.calendar(trips.sparkSession), weather, history
    )
    zone_totals = zone_hours.groupBy("pulocationid", "target").agg(
        F.expr("sum(seen) AS seen"),
        F.expr("sum(if(hour = target, total_trips, 0)) AS actual_trips"),
        F.expr(
            "sum(if(hour = target - INTERVAL 7 DAYS, total_trips, 0)) AS last_week_trips"
        ),
    )
    zone_series = fill_empty_hours(
        zone_totals.withColumnRenamed("target", "hour"), "pulocationid", forecast_period
    )
    forecasts = _apply_factors(
        lookup_join(zone_series, city_forecast, "hour"), ZONE_FACTORS
    ).filter("expected > 0")
    return forecasts.selectExpr(
        "pulocationid",
        "hour",
        "actual_trips",
        "last_week_trips",
        "expected AS forecast_trips",
    )


def zone_demand_forecast(
    spark: SparkSession, source_dir: str, history: Period = HISTORY
) -> DataFrame:
    """Forecast each pickup zone's hourly trips for the week after ``history``, alongside the actual counts.

    Returns one row per zone and hour. ``last_week_trips`` is the seasonal naive baseline.
    """
    sources = SourceFolder(spark, source_dir)
    return forecast_week(
        sources.trips(), to_local_time(sources.city_weather(), CITY_TIME_ZONE), history
    )
