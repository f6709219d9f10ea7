import math

import numpy as np

from farelake.functions.geo import EARTH_RADIUS_METRES
from farelake.operators.nearest import find_nearest_point
from farelake.storage.scratch import create_literal_df
from tests.builders import NAN
from tests.compare import assert_same_rows

POINT_SCHEMA = {"latitude": "double", "longitude": "double"}


def haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = np.radians([a, b])
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return int(
        2
        * EARTH_RADIUS_METRES
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def assert_nearest(spark, queries, candidates):
    queries_df = create_literal_df(
        spark,
        [(key, *query) for key, query in enumerate(queries)],
        {"key": "bigint", **POINT_SCHEMA},
    )
    result_df = find_nearest_point(
        queries_df,
        "key",
        create_literal_df(spark, [*candidates, *candidates, (NAN, 0.0)], POINT_SCHEMA),
    )
    expected = [
        min(candidates, key=lambda point: (haversine_metres(query, point), point))
        for query in queries
    ]
    assert_same_rows(result_df, [(key, *point) for key, point in enumerate(expected)])


def test_matches_brute_force_at_city_and_global_scale(spark):
    rng = np.random.default_rng(3)
    coordinates = np.vstack(
        [
            rng.normal((40.7, -74), 0.05, (200, 2)),
            rng.uniform((-90, -180), (90, 180), (80, 2)),
        ]
    )
    queries, candidates = (
        list(map(tuple, subset.tolist()))
        for subset in (coordinates[::2], coordinates[1::2])
    )
    assert_nearest(
        spark,
        [*queries, candidates[0], (90.0, 0.0), (0.0, 179.99)],
        [*candidates, (0.0, -179.99)],
    )


def test_breaks_ties_by_lowest_latitude_then_longitude(spark):
    assert_nearest(
        spark,
        [(0.0, 0.0), (0.0, 90.0)],
        [(1.0, 0.0), (-1.0, 0.0), (0.0, 91.0), (0.0, 89.0)],
    )


def test_finds_single_candidate_near_antipode(spark):
    assert_nearest(spark, [(-40.0, 106.0)], [(40.7, -74.0)])


def test_returns_null_coordinates_when_there_are_no_candidates(spark):
    queries_df = create_literal_df(
        spark, [(1, 40.7, -74.0)], {"key": "bigint", **POINT_SCHEMA}
    )
    assert_same_rows(
        find_nearest_point(
            queries_df, "key", create_literal_df(spark, [], POINT_SCHEMA)
        ),
        [(1, None, None)],
    )
