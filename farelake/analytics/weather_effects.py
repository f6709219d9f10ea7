"""Reports on the relationship between weather and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.analytics.demand import compute_zone_demand
from farelake.analytics.weather_matching import count_trips_per_hour
from farelake.functions.clock import add_hours, hour_of_week
from farelake.functions.numbers import sum_where
from farelake.operators.lookup import lookup_join
from farelake.operators.shape import with_null_row
from farelake.operators.stats import correlation, correlation_matrix, line_fit
from farelake.periods import FIRST_QUARTER_2024, Period
from farelake.plans.cleaning import clean_trips, with_weather
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import READINGS

TRIP_METRICS = ("passenger_count", "trip_distance", "total_amount", *READINGS)


def fit_weather_trends(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a linear regression of demand on temperature per zone, and correlate demand with each weather reading.

    Uses only hours with non-null temperature and precipitation.
    """
    joined = lookup_join(
        demand,
        weather.filter("temperature IS NOT NULL AND precipitation IS NOT NULL"),
        "hour",
    )
    trends = joined.groupBy("pulocationid").agg(
        F.count("temperature").alias("hours"),
        *line_fit("temperature", "total_trips"),
        *(
            correlation(reading, "total_trips").alias(f"{reading}_corr")
            for reading in READINGS
        ),
    )
    return trends.drop("r2")


def zone_weather_trends(
    spark: SparkSession, source_dir: str, period: Period = FIRST_QUARTER_2024
) -> DataFrame:
    """Measure each pickup zone's weather sensitivity using a temperature regression and weather correlations.

    Returns one row per zone. Hours without trips count as zero demand.
    """
    sources = SourceFolder(spark, source_dir)
    return fit_weather_trends(
        compute_zone_demand(sources.trips(), period), sources.city_weather()
    )


def compute_precipitation_lift(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each zone's ratio of trips in wet hours to a dry-hour baseline matched by hour of week."""
    hour_of_week_stats = (
        lookup_join(demand, weather, "hour")
        .groupBy("pulocationid", hour_of_week("hour"))
        .agg(
            F.expr("count_if(precipitation > 0) AS wet_hours"),
            F.expr("sum(total_trips) FILTER (WHERE precipitation > 0) AS wet_trips"),
            F.expr("avg(total_trips) FILTER (WHERE precipitation = 0) AS dry_mean"),
        )
    )
    has_baseline = F.isnotnull("dry_mean")
    totals = hour_of_week_stats.groupBy("pulocationid").agg(
        sum_where("wet_hours", has_baseline).alias("wet_hours"),
        sum_where("wet_trips", has_baseline).alias("wet_trips"),
        sum_where(F.expr("wet_hours * dry_mean"), has_baseline).alias("expected_trips"),
    )
    return totals.withColumn("lift", F.try_divide("wet_trips", "expected_trips"))


def rain_demand_lift(
    spark: SparkSession, source_dir: str, period: Period = FIRST_QUARTER_2024
) -> DataFrame:
    """Compute each pickup zone's demand lift in wet hours relative to dry hours at the same hour of week.

    Returns one row per zone. A ``lift`` of 1.2 means 20% more trips than the dry-hour baseline.
    """
    sources = SourceFolder(spark, source_dir)
    return compute_precipitation_lift(
        compute_zone_demand(sources.trips(), period), sources.city_weather()
    )


def compute_lagged_correlations(
    hourly_trips: DataFrame, weather: DataFrame, max_shift: int
) -> DataFrame:
    """Correlate hourly ``total_trips`` with each weather reading ``shift_hours`` later, for every shift."""
    shifted = with_null_row(hourly_trips).withColumn(
        "shift_hours", F.expr(f"explode(sequence(-{max_shift}, {max_shift}))")
    )
    joined = lookup_join(
        shifted.withColumn("hour", add_hours("hour", F.col("shift_hours"))),
        weather,
        "hour",
    )
    return (
        joined.unpivot(
            ["shift_hours", "total_trips"], list(READINGS), "metric", "reading"
        )
        .groupBy("metric", "shift_hours")
        .agg(
            F.count("reading").alias("pairs"),
            correlation("reading", "total_trips").alias("correlation"),
        )
    )


def lagged_weather_correlation(
    spark: SparkSession, source_dir: str, max_shift: int = 12
) -> DataFrame:
    """Cross-correlate hourly trip counts with weather to detect lagged effects and timestamp offsets.

    Returns one row per weather metric and shift. A positive shift pairs trips with a later weather timestamp.
    """
    sources = SourceFolder(spark, source_dir)
    return compute_lagged_correlations(
        count_trips_per_hour(sources.trips()), sources.city_weather(), max_shift
    )


def trip_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute trip-level correlations of passenger count, distance, total amount and weather per pickup borough.

    Returns one row per borough and ordered pair of metrics. ``pairs`` counts trips where both are non-null.
    """
    sources = SourceFolder(spark, source_dir)
    trips = with_weather(
        clean_trips(sources.trips(), sources.zone_lookup()), sources.city_weather()
    )
    return correlation_matrix(trips, TRIP_METRICS, by=["pickup_borough"])
