"""Graph analytics on taxi zones. Trips are aggregated to one edge per route before any graph algorithm runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.analytics.routes import filter_valid_duration_trips
from farelake.operators.graph import connected_components, page_rank, shortest_paths
from farelake.operators.lookup import lookup_join
from farelake.operators.quantiles import MEDIAN, exact_quantiles
from farelake.plans.cleaning import filter_billed
from farelake.plans.gold import pickup_month
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP, ROUTE
from farelake.storage.scratch import materialize

MIN_EDGE_TRIPS = 5

_EDGE_COLUMN_MAPPING = {"pulocationid": "source", "dolocationid": "target"}


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's departures and PageRank ``score`` in the trip graph for each hour of day."""
    valid_trips = filter_billed(trips, PICKUP, *ROUTE).withColumnsRenamed(
        _EDGE_COLUMN_MAPPING
    )
    edges = valid_trips.groupBy(
        F.hour(PICKUP).alias("hour_of_day"), "source", "target"
    ).agg(F.count("*").alias("weight"))
    ranked = page_rank(materialize(edges), ["hour_of_day"])
    return ranked.withColumnsRenamed(
        {"node": "location_id", "out_weight": "departures"}
    )


def zone_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank zones by trip-weighted PageRank for each hour of day.

    Returns one row per hour of day and zone ID in that hour's trips. Scores sum to 1 within each hour.
    """
    return compute_zone_pagerank(SourceFolder(spark, source_dir).trips())


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest paths over routes with at least ``MIN_EDGE_TRIPS`` trips, weighted by median duration."""
    interzone_trips = (
        filter_valid_duration_trips(trips)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .filter("source <> target")
    )
    medians = exact_quantiles(
        interzone_trips,
        ["source", "target"],
        "seconds",
        {"weight": MEDIAN},
        count_as="trips",
    )
    edges = materialize(medians.filter(F.col("trips") >= MIN_EDGE_TRIPS).drop("trips"))
    return lookup_join(shortest_paths(edges), edges, ["source", "target"]).selectExpr(
        "source AS from_id",
        "target AS to_id",
        "length AS seconds",
        "hops AS links",
        "weight AS direct_seconds",
    )


def zone_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate travel times between zones using shortest paths, including pairs with few direct trips.

    Returns one row per ordered zone pair reachable via routes with at least five trips. ``direct_seconds`` is
    null unless such a route connects the pair directly.
    """
    return compute_shortest_travel_times(SourceFolder(spark, source_dir).trips())


def cluster_market_areas(trips: DataFrame) -> DataFrame:
    """Find monthly connected components of the graph linking each zone to its most frequent destination."""
    interzone_trips = (
        filter_billed(trips, PICKUP, *ROUTE)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .filter("source <> target")
    )
    flows = interzone_trips.groupBy(pickup_month(), "source", "target").count()
    endpoints = flows.selectExpr(
        "month",
        "stack(2, source, struct(-count AS rank, target), target, NULL) AS (node, choice)",
    )
    zones = materialize(
        endpoints.groupBy("month", "node").agg(
            F.expr("min(choice).target AS main_destination")
        )
    )
    # Add a self-loop for zones with only arrivals to keep them in the graph.
    edges = zones.selectExpr(
        "month", "node AS source", "nvl(main_destination, node) AS target"
    )
    areas = connected_components(edges, ["month"])
    areas_with_size = lookup_join(
        areas, areas.groupBy("month", "component").count(), ["month", "component"]
    )
    return lookup_join(areas_with_size, zones, ["month", "node"]).selectExpr(
        "month",
        "node AS location_id",
        "main_destination",
        "component AS area_id",
        "count AS area_zones",
    )


def zone_market_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster zones into monthly market areas by their dominant trip flows, as an alternative to boroughs.

    Returns one row per month and zone ID. ``area_id`` is the lowest zone ID in the area.
    """
    return cluster_market_areas(SourceFolder(spark, source_dir).trips())
