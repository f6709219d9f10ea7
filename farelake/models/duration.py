"""Predict trip duration from features available at pickup time."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from farelake.models.training import SCORING_START, TripModel, split_by_pickup
from farelake.plans.cleaning import (
    LONGEST_RIDE_MINUTES,
    SHORTEST_RIDE_MINUTES,
    filter_plausible_trips,
    with_weather,
)
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import CITY_TIME_ZONE, PICKUP, ROUTE
from farelake.sources.weather import to_local_time
from farelake.storage.tables import Warehouse

# Traffic and rain have a multiplicative effect on duration, so the model is linear in log minutes.
DURATION_MODEL = TripModel(
    "trip_duration",
    shrinkage=3,
    prior_labels=(math.log(10), math.log(20)),
    categories={
        "zone": "pulocationid",
        "time_of_week": f"hour({PICKUP}) + if(weekday({PICKUP}) >= 5, 24, 0)",
        "is_wet": "precipitation > 0",
        "distance_band": "floor(log2(1 + trip_distance))",
    },
    numbers={"log_distance": "log1p(trip_distance)"},
)


def train(warehouse: Warehouse, trips: DataFrame, weather: DataFrame) -> PipelineModel:
    """Fit the model on the plausible ``trips`` and save it. ``weather`` is keyed by local hour."""
    return DURATION_MODEL.train(
        warehouse,
        with_weather(filter_plausible_trips(trips), weather),
        "ln(minutes)",
        LinearRegression(),
    )


def predict(model: PipelineModel, trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, the predicted median duration. Expects trips with a plausible distance."""
    minutes_sql = f"least(greatest(exp(prediction), {SHORTEST_RIDE_MINUTES}), {LONGEST_RIDE_MINUTES})"
    scored = DURATION_MODEL.apply(model, with_weather(trips, weather))
    return scored.selectExpr(*trips.columns, f"{minutes_sql} AS predicted_minutes")


def trip_duration_model(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    cutoff: date = SCORING_START,
) -> DataFrame:
    """Train and save a duration model on the trips before ``cutoff``, then score the later trips.

    Returns one row per plausible holdout trip, with its actual and predicted duration in minutes.
    """
    sources = SourceFolder(spark, source_dir)
    weather = to_local_time(sources.city_weather(), CITY_TIME_ZONE)
    train_trips, holdout_trips = split_by_pickup(sources.trips(), cutoff)
    scored = predict(
        train(Warehouse(spark, root), train_trips, weather),
        filter_plausible_trips(holdout_trips),
        weather,
    )
    return scored.selectExpr(
        PICKUP,
        *ROUTE,
        "trip_distance",
        "minutes AS actual_minutes",
        "predicted_minutes",
    )
