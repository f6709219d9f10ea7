"""Trip demand reports: trends, weekly seasonality, anomalies and vehicle flow.

Every report first aggregates trips by zone or borough and hour, using map-side partial aggregation.
Downstream window functions process at most one row per zone and hour, regardless of trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.clock import (
    HOURS_PER_WEEK,
    hour_of_week,
    hour_start,
    week_start,
)
from farelake.functions.numbers import percent
from farelake.operators.intervals import hourly_load
from farelake.operators.lookup import lookup_join
from farelake.operators.series import centered_moving_average, fill_empty_hours
from farelake.operators.stats import percent_of_total
from farelake.periods import FIRST_QUARTER_2024, Period
from farelake.plans.cleaning import filter_billed, clean_trips, with_zone
from farelake.plans.gold import (
    HOURLY_METRICS,
    pickup_hour,
    trip_count,
    count_and_fare_aggs,
    count_and_mean_aggs,
)
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import DROPOFF, PICKUP
from farelake.storage.tables import TableSpec, Warehouse, by_month

ZONE_HOURLY = TableSpec(
    "gold",
    "zone_hourly",
    {
        "pulocationid": "bigint",
        "hour": "timestamp_ntz",
        "pickup_zone": "string",
        "pickup_borough": "string",
        **HOURLY_METRICS,
    },
    by_month("hour"),
)

ANOMALY_SCORE_THRESHOLD = 4
MAX_TRIP_HOURS = 24


def compute_zone_demand(trips: DataFrame, period: Period) -> DataFrame:
    """Return zero-filled hourly ``total_trips`` over ``period`` for each zone with a billed pickup in that period."""
    pickups = filter_billed(trips, "pulocationid").filter(period.contains(PICKUP))
    return fill_empty_hours(
        pickups.groupBy("pulocationid", pickup_hour()).agg(trip_count()),
        "pulocationid",
        period,
    )


def compute_borough_demand(
    trips: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Like :func:`compute_zone_demand`, but grouped by ``pickup_borough`` and including ``total_fare``."""
    pickups = clean_trips(trips.filter(period.contains(PICKUP)), zones)
    totals = pickups.groupBy("pickup_borough", pickup_hour()).agg(
        *count_and_fare_aggs()
    )
    return fill_empty_hours(totals, "pickup_borough", period)


def aggregate_zone_hourly(
    trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute hourly gold metrics per pickup zone. Zone names and weather are joined after aggregation."""
    totals = (
        filter_billed(trips, "pulocationid")
        .groupBy("pulocationid", pickup_hour())
        .agg(*count_and_mean_aggs())
    )
    return lookup_join(
        with_zone(totals, zones, "pickup").filter("pickup_borough IS NOT NULL"),
        weather,
        "hour",
    )


def zone_hourly_metrics(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write hourly trip count, mean fare, mean distance and weather per pickup zone to a gold table.

    Returns one row per zone ID and hour with clean trips. Zones that share a name are not merged.
    """
    sources = SourceFolder(spark, source_dir)
    metrics = aggregate_zone_hourly(
        sources.trips(), sources.zone_lookup(), sources.city_weather()
    )
    return Warehouse(spark, root)[ZONE_HOURLY].replace(metrics).read()


def zone_moving_average(
    spark: SparkSession, source_dir: str, period: Period = FIRST_QUARTER_2024
) -> DataFrame:
    """Compute hourly trip counts and their centered seven-day moving average per pickup zone.

    Returns one row per zone and hour of ``period``. Hours without trips are zero-filled, and the average is
    null in the first and last half week.
    """
    demand = compute_zone_demand(SourceFolder(spark, source_dir).trips(), period)
    return centered_moving_average(
        demand, "total_trips", "hour", HOURS_PER_WEEK, by=["pulocationid"]
    )


def detect_demand_anomalies(demand: DataFrame, num_weeks: int) -> DataFrame:
    """Find outliers in :func:`compute_zone_demand` output using a leave-one-out z-score per zone and hour of week.

    The baseline variance is floored at the Poisson variance (the mean) and at 1. The threshold check
    is cross-multiplied to use whole numbers, so rounding cannot drop a score exactly on the threshold.
    """
    baseline_size = num_weeks - 1
    slot_window = "OVER (PARTITION BY pulocationid, slot)"
    stats = (
        demand.withColumns(
            {"slot": hour_of_week("hour"), "own": F.col("total_trips").cast("double")}
        )
        .selectExpr(
            "*",
            f"sum(own) {slot_window} - own AS total",
            f"sum(own * own) {slot_window} - own * own AS squares",
        )
        .selectExpr(
            "*",
            f"{baseline_size} * own - total AS excess",
            f"greatest({baseline_size} * squares - total * total, {baseline_size} * total, {baseline_size * baseline_size}) AS noise",
        )
    )
    return stats.filter(
        f"noise > 0 AND excess * excess >= {ANOMALY_SCORE_THRESHOLD**2} * noise"
    ).selectExpr(
        "pulocationid",
        "hour",
        "total_trips",
        f"total / {baseline_size} AS expected",
        "excess / sqrt(noise) AS score",
    )


def demand_anomalies(
    spark: SparkSession, source_dir: str, period: Period = FIRST_QUARTER_2024
) -> DataFrame:
    """Find hours in which a zone's trip count is unusually high or low for that hour of week.

    Returns one row per zone and hour that is at least four standard deviations from ``expected``.
    ``period`` must span a whole number of weeks.
    """
    return detect_demand_anomalies(
        compute_zone_demand(SourceFolder(spark, source_dir).trips(), period),
        period.weeks,
    )


def decompose_demand(demand: DataFrame, key: str) -> DataFrame:
    """Decompose gap-free hourly ``total_trips`` per ``key`` into ``trend``, ``seasonal`` and ``remainder``."""
    smoothed = centered_moving_average(
        demand, "total_trips", "hour", HOURS_PER_WEEK, by=[key]
    )
    seasonal = F.avg(F.expr("total_trips - moving_avg")).over(
        Window.partitionBy(key, hour_of_week("hour"))
    )
    components = smoothed.select(
        key,
        "hour",
        "total_trips",
        F.col("moving_avg").alias("trend"),
        seasonal.alias("seasonal"),
    )
    return components.withColumn("remainder", F.expr("total_trips - trend - seasonal"))


def demand_decomposition(
    spark: SparkSession, source_dir: str, period: Period = FIRST_QUARTER_2024
) -> DataFrame:
    """Decompose each borough's hourly trip counts into a seven-day trend, weekly seasonality and a residual.

    Returns one row per borough and hour of ``period``. ``trend`` and ``remainder`` are null in the first and
    last half week.
    """
    sources = SourceFolder(spark, source_dir)
    return decompose_demand(
        compute_borough_demand(sources.trips(), sources.zone_lookup(), period),
        "pickup_borough",
    )


def compute_weekly_profile(demand: DataFrame, key: str) -> DataFrame:
    """Compute mean trips, mean fare and share of weekly trips per ``key``, weekday (Monday = 1) and hour of day."""
    profile = demand.groupBy(
        key,
        (F.weekday("hour") + 1).alias("weekday"),
        F.hour("hour").alias("hour_of_day"),
    ).agg(
        F.expr("sum(total_trips) AS trips"),
        F.expr("avg(total_trips) AS avg_trips"),
        F.expr("try_divide(sum(total_fare), sum(total_trips)) AS avg_fare"),
    )
    return profile.withColumn("percentage", percent_of_total("trips", [key])).drop(
        "trips"
    )


def borough_week_profile(
    spark: SparkSession, source_dir: str, period: Period = FIRST_QUARTER_2024
) -> DataFrame:
    """Compute each borough's mean trip count and fare by weekday and hour of day.

    Returns 168 rows per borough. Hours without trips count as zero in ``avg_trips``.
    """
    sources = SourceFolder(spark, source_dir)
    return compute_weekly_profile(
        compute_borough_demand(sources.trips(), sources.zone_lookup(), period),
        "pickup_borough",
    )


def compute_week_over_week(trips: DataFrame) -> DataFrame:
    """Compute growth over the previous calendar week and trip count rank per zone and week with billed pickups."""
    pickups = filter_billed(trips, PICKUP, "pulocationid")
    weekly_counts = pickups.groupBy(
        "pulocationid", week_start(PICKUP).alias("week_start")
    ).agg(trip_count())
    zone_window = Window.partitionBy("pulocationid").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(zone_window)) == 7
    )
    previous_trips = F.when(
        is_consecutive_week, F.lag("total_trips").over(zone_window)
    ).otherwise(0)
    return weekly_counts.withColumn("previous_trips", previous_trips).withColumns(
        {
            "growth_percentage": percent(
                F.expr("total_trips - previous_trips"), "previous_trips"
            ),
            "week_rank": F.rank().over(
                Window.partitionBy("week_start").orderBy(F.desc("total_trips"))
            ),
        }
    )


def weekly_zone_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute week-over-week trip growth and weekly rank for each pickup zone.

    Returns one row per zone and week with trips; weeks start on Monday. Growth is null if the previous week
    had no trips, and ties share a rank.
    """
    return compute_week_over_week(SourceFolder(spark, source_dir).trips())


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals, net flow and cumulative net flow since midnight per zone and hour."""

    def select_events(zone_col: str, time_col: str, is_arrival: bool) -> DataFrame:
        events = filter_billed(trips, zone_col).select(
            zone_col, hour_start(time_col), F.lit(is_arrival)
        )
        return events.toDF("location_id", "hour", "arrives")

    flows = (
        select_events("pulocationid", PICKUP, is_arrival=False)
        .union(select_events("dolocationid", DROPOFF, is_arrival=True))
        .groupBy("location_id", "hour")
        .agg(
            F.expr("count_if(NOT arrives) AS departures"),
            F.expr("count_if(arrives) AS arrivals"),
        )
        .withColumn("net_flow", F.expr("arrivals - departures"))
    )
    day_window = Window.partitionBy("location_id", F.col("hour").cast("date")).orderBy(
        "hour"
    )
    return flows.withColumn(
        "day_balance",
        F.sum("net_flow").over(day_window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def zone_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute hourly arrivals minus departures per zone, with a daily running total to show where taxis accumulate.

    Returns one row per zone ID and hour with a pickup or dropoff. A trip missing the zone or timestamp at one
    endpoint is still counted at the other.
    """
    return compute_net_flow(SourceFolder(spark, source_dir).trips())


def trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute active trip count, occupied time and peak concurrency per hour.

    Returns one row per hour with an active billed trip. The peak is a lower bound on the number of taxis in service.
    """
    load = hourly_load(
        filter_billed(SourceFolder(spark, source_dir).trips()),
        PICKUP,
        DROPOFF,
        MAX_TRIP_HOURS,
    )
    return load.withColumnsRenamed({"active": "active_trips", "peak": "peak_trips"})
