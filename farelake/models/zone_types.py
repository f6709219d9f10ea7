"""Cluster pickup zones by their hourly demand profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.operators.clustering import k_means
from farelake.operators.lookup import lookup_join
from farelake.plans.cleaning import filter_billed
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP
from farelake.storage.scratch import materialize

MIN_ZONE_TRIPS = 20


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Build a ``profile`` of 24 hourly trip shares for each zone with at least ``MIN_ZONE_TRIPS`` billed trips."""
    hourly_counts = (
        filter_billed(trips, PICKUP, "pulocationid")
        .groupBy("pulocationid", F.hour(PICKUP).alias("hour_of_day"))
        .count()
    )
    zones = hourly_counts.groupBy("pulocationid").agg(
        F.expr("sum(count) AS trips"),
        F.expr("map_from_entries(collect_list(struct(hour_of_day, count))) AS counts"),
    )
    profile_expr = (
        "transform(sequence(0, 23), hour -> nvl(counts[hour], 0) / trips) AS profile"
    )
    return zones.filter(F.col("trips") >= MIN_ZONE_TRIPS).selectExpr(
        "pulocationid", "trips", profile_expr
    )


def cluster_zones(trips: DataFrame, clusters: int) -> DataFrame:
    """Run k-means on :func:`build_hourly_profiles` and number the clusters in order of their smallest zone id."""
    assignments = k_means(
        materialize(build_hourly_profiles(trips)), "profile", clusters
    )
    min_zone_ids = assignments.groupBy("cluster").agg(
        F.min("pulocationid").alias("smallest")
    )
    cluster_numbers = min_zone_ids.withColumn(
        "number", F.row_number().over(Window.orderBy("smallest")) - 1
    )
    renumbered = lookup_join(assignments, cluster_numbers, "cluster")
    return renumbered.selectExpr(
        "pulocationid", "trips", "number AS cluster", "squared_distance"
    )


def zone_profile_clusters(
    spark: SparkSession, source_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by daily demand pattern, such as office, residential, nightlife and airport zones.

    Returns one row per zone with at least 20 billed trips. Profiles are normalized, so clusters depend on
    pickup times rather than trip volume.
    """
    return cluster_zones(SourceFolder(spark, source_dir).trips(), clusters)
