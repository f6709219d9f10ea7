"""Regression models of a trip's total amount on distance, duration and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.numbers import is_finite
from farelake.operators.regression import fit_huber_lines, fit_least_squares
from farelake.plans.cleaning import (
    HAS_PLAUSIBLE_DISTANCE,
    filter_billed,
    clean_trips,
    filter_plausible_trips,
    with_weather,
)
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import READINGS
from farelake.storage.scratch import create_literal_df, materialize

FARE_FEATURES = ("trip_distance", "minutes", *READINGS)
MIN_BOROUGH_TRIPS = 100
# The Huber loss is quadratic for residuals up to this many dollars and linear beyond that.
HUBER_DELTA_DOLLARS = 5


def fit_robust_fare_lines(silver_trips: DataFrame) -> DataFrame:
    """Fit a Huber regression of total amount on distance for each ``pickup_borough`` with enough trips.

    Taximeters record cents and hundredths of a mile, so many trips share the same values. The trips are
    scanned once, and the fit iterates over the much smaller set of distinct, weighted points.
    """
    valid_trips = silver_trips.filter(HAS_PLAUSIBLE_DISTANCE).filter(
        is_finite("total_amount")
    )
    observations = valid_trips.selectExpr(
        "pickup_borough", "trip_distance AS x", "total_amount AS y"
    )
    weighted_points = materialize(
        observations.groupBy("pickup_borough", "x", "y").agg(
            F.count("*").alias("weight")
        )
    )
    borough_stats = weighted_points.groupBy("pickup_borough").agg(
        F.expr("sum(weight) AS trips"), F.expr("min(x) < max(x) AS varies")
    )
    trip_counts = dict(
        borough_stats.filter(f"varies AND trips >= {MIN_BOROUGH_TRIPS}")
        .drop("varies")
        .collect()
    )
    lines = fit_huber_lines(
        weighted_points, "pickup_borough", list(trip_counts), HUBER_DELTA_DOLLARS
    )
    return create_literal_df(
        silver_trips.sparkSession,
        [(borough, trip_counts[borough], *line) for borough, line in lines.items()],
        {
            "pickup_borough": "string",
            "trips": "bigint",
            "intercept": "double",
            "slope": "double",
        },
    )


def robust_fare_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the total against the distance for each borough, in a way that absurd amounts cannot bend.

    One row per pickup borough with at least 100 usable trips: the base price as ``intercept`` and the price
    per mile as ``slope``.
    """
    sources = SourceFolder(spark, source_dir)
    return fit_robust_fare_lines(clean_trips(sources.trips(), sources.zone_lookup()))


def fit_fare_coefficients(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit total amount by least squares on plausible trips with complete weather data. Returns one row per ``term``."""
    valid_trips = filter_billed(
        with_weather(filter_plausible_trips(trips), weather), *READINGS
    ).filter(is_finite("total_amount"))
    fit = fit_least_squares(valid_trips, FARE_FEATURES, "total_amount")
    terms = ("intercept", *FARE_FEATURES)
    return create_literal_df(
        trips.sparkSession,
        [
            (term, coefficient, fit.rows, fit.r2)
            for term, coefficient in zip(terms, fit.coefficients or [None] * len(terms))
        ],
        {"term": "string", "coefficient": "double", "trips": "bigint", "r2": "double"},
    )


def fare_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress a trip's total amount on its distance, its duration and the weather.

    Returns one row per term, with the coefficient in dollars per unit of that feature. Coefficients are null
    if the fit has no unique solution.
    """
    sources = SourceFolder(spark, source_dir)
    return fit_fare_coefficients(sources.trips(), sources.city_weather())
