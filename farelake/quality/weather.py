"""Quality checks for weather data: malformed responses, coverage gaps and per-point temperature bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.clock import parse_time_label
from farelake.functions.numbers import is_finite
from farelake.operators.lookup import lookup_join
from farelake.operators.quantiles import MEDIAN, exact_quantiles
from farelake.operators.series import merge_intervals
from farelake.operators.shape import union_all
from farelake.periods import FIRST_QUARTER_2024, Period
from farelake.plans.gold import pickup_hour
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP, POINT
from farelake.sources.weather import parse_responses, point_weather
from farelake.storage.scratch import materialize

MIN_POINTS_PER_HOUR = 3


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return a ``status`` for each raw response, plus array lengths and issue counts if it contains data."""
    hourly_arrays = parse_responses(responses).select(
        "response_id",
        "problem",
        F.expr("nvl(hourly.time, array()) AS labels"),
        F.expr("nvl(hourly.temperature_2m, array()) AS temperatures"),
        F.expr("nvl(hourly.precipitation, array()) AS precipitations"),
        F.array_compact(F.transform("hourly.time", parse_time_label)).alias("times"),
    )
    status = """CASE WHEN problem IS NOT NULL THEN problem
                     WHEN size(labels) = 0 THEN 'no_data'
                     WHEN size(labels) <> size(temperatures) OR size(labels) <> size(precipitations) THEN 'ragged'
                     ELSE 'ok' END AS status"""
    count_exprs = {
        "time_count": "size(labels)",
        "temperature_count": "size(temperatures)",
        "precipitation_count": "size(precipitations)",
        "null_readings": "size(filter(temperatures || precipitations, reading -> reading IS NULL))",
        "bad_labels": "size(labels) - size(times)",
        "repeated_labels": "size(times) - size(array_distinct(times))",
    }
    select_exprs = [
        f"if(size(labels) > 0, {expr}, NULL) AS {name}"
        for name, expr in count_exprs.items()
    ]
    return hourly_arrays.selectExpr("response_id", status, *select_exprs)


def weather_response_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate that each raw weather response can be parsed and that its arrays have equal lengths.

    Returns one row per response, with a ``status`` of ``unreadable``, ``no_data``, ``ragged`` or ``ok``.
    """
    return audit_responses(SourceFolder(spark, source_dir).read("weather_json"))


def find_coverage_gaps(
    trips: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """Find ranges of consecutive hours in ``period`` with a missing reading, by joining to an hourly calendar."""
    calendar = lookup_join(
        period.calendar(trips.sparkSession),
        weather.withColumn("labelled", F.lit(True)),
        "hour",
    )
    pickup_counts = trips.filter(period.contains(PICKUP)).groupBy(pickup_hour()).count()
    missing_hours = calendar.filter(
        "temperature IS NULL OR precipitation IS NULL"
    ).join(pickup_counts, "hour", "left")
    hourly_intervals = missing_hours.selectExpr(
        "hour AS first_hour",
        "hour AS last_hour",
        "1 AS hours",
        "if(labelled, 0, 1) AS unlabelled_hours",
        "nvl(count, 0) AS trips",
    )
    return merge_intervals(
        hourly_intervals, [], "first_hour", "last_hour", max_gap="1 hour"
    )


def weather_coverage_gaps(
    spark: SparkSession, source_dir: str, period: Period = FIRST_QUARTER_2024
) -> DataFrame:
    """Find ranges of hours with incomplete weather data and count the trips in each.

    Returns one row per gap, with inclusive bounds. The dashboard has to exclude these hours.
    """
    sources = SourceFolder(spark, source_dir)
    return find_coverage_gaps(sources.trips(), sources.city_weather(), period)


def find_missing_day_ranges(
    points: DataFrame, readings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Find each point's ranges of consecutive days that are missing a reading in at least one of their 24 hours.

    ``period`` defaults to the range from the first through the last day on which any point has an entry.
    """
    is_complete_hour = "temperature IS NOT NULL AND precipitation IS NOT NULL AND minute(observation_time) = 0"
    by_point_day = readings.groupBy(
        *POINT, F.col("observation_time").cast("date").alias("day")
    )
    daily_counts = materialize(
        by_point_day.agg(F.expr(f"count_if({is_complete_hour}) AS full_hours"))
    )
    if period:
        first_day = F.lit(period.start)
        last_day = F.lit(period.end) - 1
    else:
        date_bounds = daily_counts.selectExpr(
            "string(min(day))", "string(max(day))"
        ).first()
        first_day, last_day = (F.lit(day).cast("date") for day in date_bounds)
    # Treat the day before the range as a complete sentinel day, so that every gap follows a complete day.
    sentinels = points.distinct().withColumn("day", first_day - 1)
    complete_days = union_all(
        [
            daily_counts.filter("full_hours = 24").filter(
                F.col("day").between(first_day, last_day)
            ),
            sentinels,
        ]
    )
    next_complete_day = F.lead("day").over(Window.partitionBy(*POINT).orderBy("day"))
    gaps = complete_days.select(
        *POINT,
        F.expr("day + 1 AS start_date"),
        F.coalesce(next_complete_day - 1, last_day).alias("end_date"),
    )
    return gaps.withColumn("days", F.datediff("end_date", "start_date") + 1).filter(
        "days > 0"
    )


def weather_refetch_plan(
    spark: SparkSession, source_dir: str, period: Period | None = None
) -> DataFrame:
    """List the requests, by point and date range, needed to backfill missing weather data.

    Returns one row per request, with inclusive dates. ``period`` defaults to all days spanned by the responses.
    """
    responses = SourceFolder(spark, source_dir).read("weather_json")
    return find_missing_day_ranges(
        responses.select(*POINT), point_weather(responses), period
    )


def temperature_bias(points: DataFrame, readings: DataFrame) -> DataFrame:
    """Measure each point's temperature deviation from the median across all points in the same hour."""
    valid_readings = materialize(
        readings.filter(is_finite("temperature")).select(
            *POINT, "observation_time", "temperature"
        )
    )
    scaled_readings = valid_readings.withColumn(
        "tenths", F.expr("floor(temperature * 10 + 0.5)")
    )
    medians = exact_quantiles(
        scaled_readings,
        ["observation_time"],
        "tenths",
        {"median": MEDIAN},
        count_as="points",
    )
    baseline = materialize(medians.filter(F.col("points") >= MIN_POINTS_PER_HOUR))
    with_baseline = union_all(
        [lookup_join(valid_readings, baseline, "observation_time", "inner"), points]
    )
    return with_baseline.groupBy(*POINT).agg(
        F.expr("count(median) AS hours"),
        F.expr("avg(temperature - median / 10) AS bias"),
        F.expr("max(abs(temperature - median / 10)) AS largest_difference"),
    )


def point_temperature_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify weather points with a warm or cold bias before their readings are assigned to zones.

    Returns one row per point. Only hours with readings from at least three points are compared. A point
    with no such hours has 0 ``hours`` and a null bias.
    """
    responses = SourceFolder(spark, source_dir).read("weather_json")
    return temperature_bias(responses.select(*POINT), point_weather(responses))
