"""Deterministic k-means, independent of row order and partitioning.

K-means is prone to poor local optima, so many initializations (starts) run together, with the start id as
a grouping key. Each iteration is one aggregation over all points, and only cluster summaries are collected.
"""

from __future__ import annotations

import json
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

CENTRE_TOLERANCE = 1e-12
MAX_ITERATIONS = 1000
# Reassign a single point only if that reduces the total squared distance by more than this fraction.
MIN_COST_REDUCTION = 0.005


class Cluster(NamedTuple):
    centre: list[float]
    size: int = 1


ClustersByStart = dict[int, list[Cluster]]


def k_means(
    points: DataFrame, vector_col: str, num_clusters: int, num_starts: int = 32
) -> DataFrame:
    """Add each point's ``cluster`` and its ``squared_distance`` to the cluster centre.

    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct vectors. Runs
    ``num_starts`` initializations to convergence and keeps the one with the lowest total squared distance.
    """
    active = _init_centres(points, vector_col, num_clusters, num_starts)
    converged = []
    for _ in range(MAX_ITERATIONS):
        if not active:
            *_, best = min(converged, default=[[]])
            return _assign_clusters(points, vector_col, {0: best}).select(
                *points.columns, "squared_distance", "cluster"
            )
        for start, stats in _summarize_clusters(points, vector_col, active).items():
            current = active.pop(start)
            cost = sum(row.cost for row in stats.values())
            if updated := _lloyd_step(current, stats) or _hartigan_step(
                current, stats, cost
            ):
                active[start] = updated
            else:
                # Round so floating-point summation order cannot break ties between equally good clusterings.
                converged.append((round(cost, 9), start, current))
    raise RuntimeError(f"k-means has not settled after {MAX_ITERATIONS} steps")


def _lloyd_step(current: list[Cluster], stats: dict[int, Row]) -> list[Cluster] | None:
    """Apply Lloyd's update, or return None if nothing changes. Reseed empty clusters at the farthest point."""
    reseeded = Cluster(max(row.farthest for row in stats.values()).vector)
    updated = [
        Cluster(stats[idx].mean, stats[idx].size) if idx in stats else reseeded
        for idx in range(len(current))
    ]
    shifts = np.subtract(
        *(
            [[*centre, size] for centre, size in clusters]
            for clusters in (updated, current)
        )
    )
    return updated if np.abs(shifts).max() > CENTRE_TOLERANCE else None


def _hartigan_step(
    current: list[Cluster], stats: dict[int, Row], cost: float
) -> list[Cluster] | None:
    """Apply Hartigan's update: moving a point to a small, farther cluster can lower the cost as its centre shifts."""
    cost_reduction, source, target, point = max(row.best_move for row in stats.values())
    if cost_reduction <= max(MIN_COST_REDUCTION * cost, CENTRE_TOLERANCE):
        return None
    updated = list(current)
    for idx, size_delta in ((source, -1), (target, 1)):
        centre, size = current[idx]
        vector_sum = np.multiply(centre, size) + np.multiply(point, size_delta)
        updated[idx] = Cluster(
            (vector_sum / (size + size_delta)).tolist(), size + size_delta
        )
    return updated


def _assign_clusters(
    points: DataFrame, vector_col: str, clusters_by_start: ClustersByStart
) -> DataFrame:
    """Return one row per point and ``start``, with the nearest ``cluster`` and all candidates in ``_options``."""
    records = [
        {"start": start, "_clusters": [*map(Cluster._asdict, clusters)]}
        for start, clusters in clusters_by_start.items()
    ]
    schema = "array<struct<start: int, _clusters: array<struct<centre: array<double>, size: bigint>>>>"
    exploded = points.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(records)), schema))
    )
    squared_diffs = f"zip_with(`{vector_col}`, other.centre, (ours, theirs) -> (ours - theirs) * (ours - theirs))"
    distance_expr = f"aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)"
    candidate_struct = f"struct({distance_expr} AS squared_distance, number AS cluster, other.size AS _size)"
    candidates_expr = f"explode(array(transform(_clusters, (other, number) -> {candidate_struct}))) AS _options"
    return exploded.selectExpr("*", candidates_expr).selectExpr(
        "*", "inline(array(array_min(_options)))"
    )


def _init_centres(
    points: DataFrame, vector_col: str, num_clusters: int, num_starts: int
) -> ClustersByStart:
    """Sample centres weighted by squared distance to the nearest one (k-means++; Arthur and Vassilvitskii, 2007).

    Taking the minimum of exponential draws, each divided by its weight, gives a weighted sample in one aggregation.
    """
    clusters_by_start: ClustersByStart = {start: [] for start in range(num_starts)}
    for centre_idx in range(num_clusters):
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64("start", F.lit(centre_idx), *points.columns), 11
            )
            + 1
        ) / 2.0**53
        sampling_key = -F.log(uniform) / F.coalesce("squared_distance", F.lit(1.0))
        candidates = _assign_clusters(points, vector_col, clusters_by_start).filter(
            "nvl(squared_distance, 1) > 0"
        )
        for start, centre in (
            candidates.groupBy("start")
            .agg(F.min(F.struct(sampling_key, vector_col))[vector_col])
            .collect()
        ):
            clusters_by_start[start].append(Cluster(centre))
    return {
        start: clusters for start, clusters in clusters_by_start.items() if clusters
    }


def _summarize_clusters(
    points: DataFrame, vector_col: str, clusters_by_start: ClustersByStart
) -> dict[int, dict[int, Row]]:
    """Collect the ``mean``, ``size``, ``cost``, ``farthest`` point and ``best_move`` per start and cluster."""
    num_dims = len(next(iter(clusters_by_start.values()))[0].centre)
    removal_gain = "nvl(try_divide(squared_distance * _size, _size - 1), 0)"
    insertion_cost = "other.squared_distance * other._size / (other._size + 1)"
    move_expr = f"struct(IF(other.cluster = cluster, 0, {removal_gain} - {insertion_cost}), cluster, other.cluster AS to, `{vector_col}`)"
    grouped = _assign_clusters(points, vector_col, clusters_by_start).groupBy(
        "start", "cluster"
    )
    summaries = grouped.agg(
        F.expr(
            f"array({', '.join(f'avg(`{vector_col}`[{dim}])' for dim in range(num_dims))}) AS mean"
        ),
        F.expr("count(*) AS size"),
        F.expr("sum(squared_distance) AS cost"),
        F.expr(f"max(struct(squared_distance, `{vector_col}` AS vector)) AS farthest"),
        F.expr(
            f"max(array_max(transform(_options, other -> {move_expr}))) AS best_move"
        ),
    )
    stats_by_start = defaultdict(dict)
    for row in summaries.collect():
        stats_by_start[row.start][row.cluster] = row
    return stats_by_start
