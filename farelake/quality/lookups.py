"""Join fan-out and referential integrity checks between trips and lookups. Only per-key counts are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import hour_start, parse_time_label
from farelake.functions.numbers import sum_where
from farelake.operators.checks import find_duplicate_keys
from farelake.operators.lookup import lookup_join
from farelake.operators.shape import union_all
from farelake.plans.cleaning import IS_BILLED
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP, ZONE_ID_OF


def _measure_key_fanout(
    lookup_name: str,
    lookup: DataFrame,
    join_key: Column,
    trips: DataFrame,
    trip_key: Column,
) -> DataFrame:
    """Find duplicate ``lookup_key`` values in ``lookup`` and count trips whose ``trip_key`` matches their ``join_key``."""
    duplicate_keys = find_duplicate_keys(lookup, "lookup_key").withColumn(
        "key", join_key
    )
    return duplicate_keys.join(
        trips.groupBy(trip_key.alias("key")).count(), "key", "left"
    ).selectExpr(
        f"'{lookup_name}' AS lookup",
        "string(lookup_key) AS lookup_key",
        "matches",
        "nvl(count, 0) AS trips",
        "nvl(count, 0) * (matches - 1) AS extra_rows",
    )


def measure_join_fanout(
    trips: DataFrame, raw_zones: DataFrame, weather_documents: DataFrame
) -> DataFrame:
    """Return the duplicate keys in the raw lookups and the ``extra_rows`` that each would add to a join."""
    zone_ids = raw_zones.selectExpr("location_id AS lookup_key")
    time_labels = weather_documents.selectExpr("explode(hourly.time) AS lookup_key")
    return union_all(
        [
            _measure_key_fanout(
                "pickup_zone",
                zone_ids,
                F.col("lookup_key"),
                trips,
                F.col("pulocationid"),
            ),
            _measure_key_fanout(
                "dropoff_zone",
                zone_ids,
                F.col("lookup_key"),
                trips,
                F.col("dolocationid"),
            ),
            _measure_key_fanout(
                "weather_hour",
                time_labels,
                parse_time_label("lookup_key"),
                trips,
                hour_start(PICKUP),
            ),
        ]
    )


def lookup_fanout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys in the raw zone and weather lookups and count the trips each would duplicate.

    Returns one row per lookup and duplicate key. An empty result means the lookups are safe to join
    without deduplication.
    """
    sources = SourceFolder(spark, source_dir)
    return measure_join_fanout(
        sources.trips(), sources.read("taxi_zones"), sources.read("weather_docs")
    )


def find_unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find zone ids that are null, missing from the lookup or have no borough, with affected trips per ``role``."""
    stack_args = ", ".join(
        f"'{role}', {zone_id}" for role, zone_id in ZONE_ID_OF.items()
    )
    zone_refs = trips.selectExpr(
        PICKUP,
        "total_amount",
        f"stack({len(ZONE_ID_OF)}, {stack_args}) AS (role, location_id)",
    )
    valid_zone_ids = zones.filter("borough IS NOT NULL").select("location_id")
    unmatched = (
        lookup_join(zone_refs, valid_zone_ids, "location_id", "left_anti")
        .groupBy("role", "location_id")
        .agg(
            F.count("*").alias("trips"),
            sum_where("total_amount", F.expr(IS_BILLED)).alias("total_fare"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    return lookup_join(
        unmatched, zones.selectExpr("location_id", "true AS listed"), "location_id"
    ).selectExpr(
        "role",
        "location_id",
        "CASE WHEN location_id IS NULL THEN 'null_id' WHEN listed THEN 'no_borough' ELSE 'not_listed' END AS problem",
        "trips",
        "total_fare",
        "first_pickup",
        "last_pickup",
    )


def zone_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report zone ids that do not resolve to a borough, with the affected trips and revenue.

    Returns one row per id and role. Silver drops trips with an unresolved pickup id but keeps those with
    an unresolved dropoff id.
    """
    sources = SourceFolder(spark, source_dir)
    return find_unmatched_zones(sources.trips(), sources.zone_lookup())
