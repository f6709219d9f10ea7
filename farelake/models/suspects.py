"""Detect anomalous trips whose values pass rule-based validation but are inconsistent with each other.

No tariff or speed limit is assumed. Baselines are learned from the trip data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import minutes_between
from farelake.functions.geo import METRES_PER_MILE, great_circle_metres
from farelake.operators.lookup import lookup_join
from farelake.operators.outliers import Signal, with_deviations
from farelake.plans.cleaning import UNEXPLAINED_AMOUNT
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import DROPOFF, PICKUP, ROUTE, ZONE_ID_OF
from farelake.sources.zones import zone_centres

ANOMALY_THRESHOLD = 6

# asinh is a log-like transform that also handles zero and negative values. Amounts use absolute values
# because a refund duplicates the original trip with the amounts negated.
_SCALED_FEATURES = {
    "_beeline": "asinh(2 * beeline_miles)",
    "_distance": "asinh(2 * trip_distance)",
    "_duration": "asinh(minutes / 2)",
    "_fare": "asinh(abs(fare_amount))",
    "_total": "asinh(abs(total_amount))",
    "_unexplained": f"asinh({UNEXPLAINED_AMOUNT})",
}
SIGNALS = (
    Signal(
        "distance_for_zones",
        "_distance - nvl(_beeline, 0)",
        ("floor(2 * _beeline)",),
        min_spread=0.15,
    ),
    Signal(
        "duration_for_distance",
        "_duration - _distance",
        ("floor(2 * _distance)",),
        min_spread=0.15,
    ),
    Signal(
        "fare_for_ride",
        "_fare",
        ("floor(3 * _distance)", "ratecodeid", "floor(2 * _duration)"),
        min_spread=0.1,
    ),
    Signal(
        "total_for_fare",
        "_total - _fare",
        ("payment_type", "floor(2 * _fare)"),
        min_spread=0.1,
    ),
    Signal(
        "total_for_charges",
        "_unexplained",
        ("isnull(congestion_surcharge)",),
        min_spread=0.25,
    ),
)


def _with_straight_line_distance(trips: DataFrame, centres: DataFrame) -> DataFrame:
    for role, zone_id_col in ZONE_ID_OF.items():
        column_mapping = {
            "location_id": zone_id_col,
            "latitude": f"{role}_north",
            "longitude": f"{role}_east",
        }
        trips = lookup_join(
            trips, centres.withColumnsRenamed(column_mapping), zone_id_col
        )
    distance_metres = great_circle_metres(
        "pickup_north", "pickup_east", "dropoff_north", "dropoff_east"
    )
    return trips.withColumn("beeline_miles", distance_metres / METRES_PER_MILE)


def score_trips(trips: DataFrame, raw_zones: DataFrame) -> DataFrame:
    """Return every trip with its deviation for each of ``SIGNALS`` and a ``score``, the largest absolute deviation.

    If the score is at least ``ANOMALY_THRESHOLD``, ``suspicion`` names the signal that produced it. Trips
    with too little data to compare score 0.
    """
    enriched_trips = _with_straight_line_distance(
        trips, zone_centres(raw_zones)
    ).withColumn("minutes", minutes_between(PICKUP, DROPOFF))
    deviations = with_deviations(
        enriched_trips.withColumns(
            {
                name: F.expr(feature_sql)
                for name, feature_sql in _SCALED_FEATURES.items()
            }
        ),
        SIGNALS,
    )
    signal_names = [signal.name for signal in SIGNALS]
    when_clauses = " ".join(f"WHEN abs({name}) THEN '{name}'" for name in signal_names)
    scored = deviations.withColumn(
        "score", F.greatest(F.lit(0.0), *map(F.abs, signal_names))
    )
    return scored.select(
        *(
            "vendorid",
            PICKUP,
            DROPOFF,
            *ROUTE,
            "trip_distance",
            "fare_amount",
            "total_amount",
            "file_month",
            "score",
        ),
        F.expr(
            f"if(score >= {ANOMALY_THRESHOLD}, CASE score {when_clauses} END, NULL) AS suspicion"
        ),
        *signal_names,
    )


def suspect_trip_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip's combination of zones, distance, duration and charges.

    Returns one row per trip record. ``score`` is in standard deviations from comparable trips, and
    ``suspicion`` names the strongest signal for trips flagged for review.
    """
    sources = SourceFolder(spark, source_dir)
    return score_trips(sources.trips(), sources.read("taxi_zones"))
