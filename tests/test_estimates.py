"""Test estimates and network analytics against exact brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest

from farelake.analytics import estimates, network
from tests import brute_force
from tests.compare import assert_same_rows, select


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    groups = select(
        source_dir,
        "SELECT day, pickup_borough, list(total_amount) FROM clean_trips GROUP BY ALL",
    )
    rows_by_key = {
        row[:2]: row
        for row in estimates.approx_fare_quantiles(spark, source_dir).collect()
    }
    assert len(rows_by_key) == len(groups)
    for day, borough, amounts in groups:
        row, size, sorted_amounts = (
            rows_by_key[day, borough],
            len(amounts),
            np.sort(amounts),
        )
        assert row.trips == size
        for name, p in estimates.FARE_QUANTILES.items():
            count_lt, count_le = (
                np.searchsorted(sorted_amounts, row[name], side)
                for side in ("left", "right")
            )
            assert (
                count_lt < count_le
                and count_lt <= (p + 0.005) * size + 1
                and count_le >= (p - 0.005) * size - 1
            )


def test_approx_distinct_routes_are_within_five_percent(spark, source_dir):
    exact = select(
        source_dir,
        """SELECT level, period_start, count(*), count(DISTINCT (pulocationid, dolocationid))
           FROM (SELECT *, unnest(['day', 'month', 'all']) AS level, unnest([day, month, NULL])::DATE AS period_start
                 FROM billed_trips WHERE day IS NOT NULL AND pulocationid + dolocationid IS NOT NULL)
           GROUP BY ALL""",
    )
    estimated = {
        row[:3]: row.routes
        for row in estimates.approx_distinct_routes(spark, source_dir).collect()
    }
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_stratified_sample_is_subset_of_trips_and_covers_every_stratum(
    spark, source_dir
):
    sample_df = estimates.stratified_trip_sample(spark, source_dir)
    trips_df = sample_df.drop("stratum_trips", "weight")
    population = select(
        source_dir, f"SELECT {', '.join(trips_df.columns)} FROM clean_trips"
    )
    sizes = Counter(row[:2] for row in population)
    sample_sizes = {stratum: math.ceil(size / 100) for stratum, size in sizes.items()}
    expected = [
        (*stratum, sizes[stratum], sizes[stratum] / k)
        for stratum, k in sample_sizes.items()
        for _ in range(k)
    ]
    assert_same_rows(
        sample_df.select("day", "pickup_borough", "stratum_trips", "weight"), expected
    )

    def serialize_row(row):
        return str(
            [value + 0.0 if isinstance(value, float) else value for value in row]
        )

    assert Counter(map(serialize_row, trips_df.collect())) <= Counter(
        map(serialize_row, population)
    )


def test_zone_flow_rank_matches_reference_pagerank_per_hour(spark, source_dir):
    hourly_routes = select(
        source_dir,
        """SELECT hour(hour), list((pulocationid, dolocationid)) FROM billed_trips
           WHERE hour IS NOT NULL AND pulocationid + dolocationid IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        (hour, *row)
        for hour, routes in hourly_routes
        for row in brute_force.page_rank(Counter(routes), 0.85)
    ]
    assert_same_rows(network.zone_flow_rank(spark, source_dir), expected)


def test_zone_travel_times_match_reference_shortest_paths(spark, source_dir):
    routes = select(
        source_dir,
        """SELECT (pulocationid, dolocationid), list(floor(duration)::BIGINT ORDER BY duration) FROM billed_trips
           WHERE pulocationid <> dolocationid AND floor(duration) BETWEEN 1 AND 10800 GROUP BY ALL""",
    )
    edge_weights = {
        route: seconds[(len(seconds) - 1) // 2]
        for route, seconds in routes
        if len(seconds) >= 5
    }
    expected = [
        (*path, edge_weights.get(path[:2]))
        for path in brute_force.shortest_paths(edge_weights)
    ]
    assert_same_rows(network.zone_travel_times(spark, source_dir), expected)
