"""Refine the basic hourly weather lookup with time zone alignment, gap filling and nearest-point matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.clock import add_hours, hour_start, minutes_between, to_gmt
from farelake.operators.lookup import lookup_join
from farelake.operators.nearest import find_nearest_point
from farelake.plans.cleaning import filter_billed
from farelake.plans.gold import pickup_hour, trip_count
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import CITY_TIME_ZONE, POINT, READINGS
from farelake.sources.weather import point_weather
from farelake.sources.zones import zone_centres
from farelake.storage.scratch import materialize

MAX_INTERPOLATION_HOURS = 12
MAX_FORWARD_FILL_HOURS = 3


def count_trips_per_hour(trips: DataFrame) -> DataFrame:
    return filter_billed(trips).groupBy(pickup_hour()).agg(trip_count())


def with_prevailing_weather(
    hourly_trips: DataFrame, weather: DataFrame, time_zone: str
) -> DataFrame:
    """Join weather on ``gmt_hour``, and add the temperature for the unconverted local ``hour`` for comparison."""
    converted = hourly_trips.withColumn("gmt_hour", to_gmt("hour", time_zone))
    joined = lookup_join(
        converted, weather.withColumnRenamed("hour", "gmt_hour"), "gmt_hour"
    )
    comparison = lookup_join(
        joined,
        weather.selectExpr("hour", "temperature AS unshifted_temperature"),
        "hour",
    )
    return comparison.select(
        "hour", "gmt_hour", "total_trips", *READINGS, "unshifted_temperature"
    )


def local_time_weather(
    spark: SparkSession, source_dir: str, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Join hourly trips to weather, converting local pickup times to match the GMT weather timestamps.

    Returns one row per pickup hour with billed trips. ``unshifted_temperature`` is the result of joining
    without time zone conversion.
    """
    sources = SourceFolder(spark, source_dir)
    return with_prevailing_weather(
        count_trips_per_hour(sources.trips()), sources.city_weather(), time_zone
    )


def fill_weather_gaps(weather: DataFrame) -> DataFrame:
    """Fill short gaps in the weather lookup by interpolating temperature and forward-filling precipitation.

    Each reading is exploded to the surrounding hours, and a grouped aggregation selects the nearest
    readings for each hour. This avoids a window that would sort the whole series in a single task.
    """
    max_gap_hours = MAX_INTERPOLATION_HOURS
    candidates = (
        weather.select(
            F.col("hour").alias("read_at"), hour_start("hour").alias("near"), *READINGS
        )
        .withColumn(
            "offset", F.expr(f"explode(sequence(-{max_gap_hours}, {max_gap_hours}))")
        )
        .withColumn("hour", add_hours("near", F.col("offset")))
        .withColumn("age", minutes_between("read_at", "hour"))
        .selectExpr(
            "hour",
            *READINGS,
            "if(temperature IS NOT NULL AND age >= 0, age, NULL) AS since",
            "if(temperature IS NOT NULL AND age <= 0, -age, NULL) AS until",
            f"if(precipitation IS NOT NULL AND age BETWEEN 0 AND {MAX_FORWARD_FILL_HOURS * 60}, age, NULL) AS carried",
        )
    )
    nearest = candidates.groupBy("hour").agg(
        *(
            F.min(offset_col).alias(offset_col)
            for offset_col in ("since", "until", "carried")
        ),
        F.expr("min_by(temperature, since) AS before"),
        F.expr("min_by(temperature, until) AS after"),
        F.expr("min_by(precipitation, carried) AS precipitation"),
    )
    can_interpolate = f"since + until <= {max_gap_hours * 60}"
    return nearest.selectExpr(
        "hour",
        f"""CASE WHEN since = 0 THEN before
                 WHEN {can_interpolate} THEN before + (after - before) * since / (since + until) END AS temperature""",
        f"CASE WHEN since = 0 THEN 'measured' WHEN {can_interpolate} THEN 'interpolated' END AS temperature_source",
        "precipitation",
        "int(carried / 60) AS precipitation_age",
    )


def weather_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join hourly trips to gap-filled weather, so hours in short gaps do not have to be dropped.

    Returns one row per pickup hour with billed trips. Temperature is interpolated between readings up to
    12 hours apart, and precipitation is forward-filled for up to 3 hours. ``temperature_source`` and
    ``precipitation_age`` identify imputed values.
    """
    sources = SourceFolder(spark, source_dir)
    joined = lookup_join(
        count_trips_per_hour(sources.trips()),
        fill_weather_gaps(sources.city_weather()),
        "hour",
    )
    return joined.fillna({"temperature_source": "missing"})


def with_nearest_weather(
    trips: DataFrame, raw_zones: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count billed trips per zone and hour, and join the readings from each zone's nearest weather point.

    Points are selected by coordinates alone, so only the response bodies of selected points are parsed.
    """
    centres = zone_centres(raw_zones).withColumnRenamed("location_id", "pulocationid")
    nearest_points = materialize(
        find_nearest_point(centres, "pulocationid", responses.select(*POINT))
    )
    readings = point_weather(lookup_join(responses, nearest_points, POINT, "left_semi"))
    hourly_trips = (
        filter_billed(trips, "pulocationid")
        .groupBy("pulocationid", pickup_hour())
        .agg(trip_count())
    )
    trips_with_point = lookup_join(
        hourly_trips, nearest_points, "pulocationid", "inner"
    )
    joined = trips_with_point.join(
        readings.withColumnRenamed("observation_time", "hour"), ["hour", *POINT], "left"
    )
    return joined.select("pulocationid", "hour", "total_trips", *POINT, *READINGS)


def nearest_point_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each zone's hourly trips to weather from the nearest point instead of a single citywide point.

    Returns one row per pickup zone and hour with billed trips. Zones without a geometry are excluded.
    """
    sources = SourceFolder(spark, source_dir)
    return with_nearest_weather(
        sources.trips(), sources.read("taxi_zones"), sources.read("weather_json")
    )


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate hourly ``readings`` by point and day, and add a centered seven-day moving average of temperature."""
    daily = readings.groupBy(
        *POINT, F.col("observation_time").cast("date").alias("day")
    ).agg(
        F.count("temperature").alias("hours"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
    )
    week_window = (
        Window.partitionBy(*POINT).orderBy(F.unix_date("day")).rangeBetween(-3, 3)
    )
    has_full_week = F.count("avg_temperature").over(week_window) == 7
    return daily.withColumn(
        "week_temperature",
        F.when(has_full_week, F.avg("avg_temperature").over(week_window)),
    )


def point_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily weather per point from the raw responses, with a centered seven-day mean temperature.

    Returns one row per point and date. ``week_temperature`` is null unless all seven days have a temperature.
    """
    return aggregate_daily_weather(
        point_weather(SourceFolder(spark, source_dir).read("weather_json"))
    )
