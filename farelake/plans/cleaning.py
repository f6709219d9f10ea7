"""Trip cleaning rules and enrichment with zone and weather lookups.

All transformations support streaming and avoid shuffling trips as long as the lookups are small.
``zones`` must be unique by ``location_id``, and ``weather`` by ``hour``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import hour_start, minutes_between, month_label
from farelake.operators.lookup import lookup_join
from farelake.sources.schemas import CHARGES, DROPOFF, PICKUP, ZONE_ID_OF

# Excludes refunds (negative amounts) and null amounts.
IS_BILLED = "total_amount >= 0"
IS_CLEAN = f"{PICKUP} IS NOT NULL AND {IS_BILLED} AND pickup_borough IS NOT NULL"

# The difference between the total and the sum of the itemized charges.
UNEXPLAINED_AMOUNT = (
    f"(total_amount - ({' + '.join(f'nvl({charge}, 0)' for charge in CHARGES)}))"
)

# Speed metrics, travel times and models use only trips within these bounds.
HAS_PLAUSIBLE_DISTANCE = "trip_distance > 0 AND trip_distance <= 100"
SHORTEST_RIDE_MINUTES = 1
LONGEST_RIDE_MINUTES = 180


def filter_billed(trips: DataFrame, *required_cols: str) -> DataFrame:
    """Return trips with a non-negative total and no nulls in ``required_cols``."""
    return trips.filter(
        " AND ".join([IS_BILLED, *(f"{name} IS NOT NULL" for name in required_cols)])
    )


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a plausible distance and duration, adding the duration as ``minutes``."""
    with_duration = trips.filter(HAS_PLAUSIBLE_DISTANCE).withColumn(
        "minutes", minutes_between(PICKUP, DROPOFF)
    )
    return with_duration.filter(
        F.col("minutes").between(SHORTEST_RIDE_MINUTES, LONGEST_RIDE_MINUTES)
    )


def with_zone(df: DataFrame, zones: DataFrame, role: str) -> DataFrame:
    """Add the ``pickup`` or ``dropoff`` borough and zone name; both are null for unmatched ids."""
    join_key = ZONE_ID_OF[role]
    zone_lookup = zones.selectExpr(
        f"location_id AS {join_key}",
        f"borough AS {role}_borough",
        f"zone AS {role}_zone",
    )
    return lookup_join(df, zone_lookup, join_key)


def with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Join weather by pickup ``hour`` to trips with a pickup time; readings are null for unmatched hours."""
    return lookup_join(trips.withColumn("hour", hour_start(PICKUP)), weather, "hour")


def clean_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup borough and zone name, and keep billed trips with a non-null pickup time and borough."""
    return with_zone(trips, zones, "pickup").filter(IS_CLEAN)


def zoned_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Apply :func:`clean_trips` and add the dropoff borough and zone. Trips with an unmatched dropoff are kept."""
    return with_zone(clean_trips(trips, zones), zones, "dropoff")


def classify_arrival() -> Column:
    """Label trips ``bronze`` if the pickup month matches the file month, else ``late``, ``early`` or ``undated``."""
    pickup_month = month_label(PICKUP)
    file_month = F.col("file_month")
    return (
        F.when(pickup_month == file_month, "bronze")
        .when(pickup_month < file_month, "late")
        .when(pickup_month > file_month, "early")
        .otherwise("undated")
    )
