import numpy as np
import pytest

from farelake.operators import clustering
from farelake.operators.regression import LinearFit, fit_huber_lines, fit_least_squares
from farelake.storage.scratch import create_literal_df
from tests import brute_force
from tests.builders import NAN


def fit(spark, a, b, y):
    df = create_literal_df(
        spark, np.column_stack([a, b, y]).tolist(), dict.fromkeys("aby", "double")
    )
    return fit_least_squares(df, ["a", "b"], "y")


def test_least_squares_recovers_coefficients_of_very_different_scale(spark):
    a, b = np.random.default_rng(4).normal((1e6, 0), (1e3, 1e-4), (200, 2)).T
    model = fit(spark, a, b, 3 + 0.002 * a - 5000 * b)
    assert (model.rows, model.r2) == (200, pytest.approx(1))
    assert model.coefficients == pytest.approx([3, 0.002, -5000])


def test_least_squares_returns_no_coefficients_without_unique_solution(spark):
    a, y = np.random.default_rng(5).normal(size=(2, 40))
    assert fit(spark, a, 0.3 * a + 0.1, y) == LinearFit(40)
    assert fit(spark, a, np.full(40, 0.1), y) == LinearFit(40)
    assert fit(spark, a, np.append(a[1:], NAN), y) == LinearFit(40)
    assert fit(spark, a[:2], y[:2], y[2:4]) == LinearFit(2)
    assert fit(spark, [], [], []) == LinearFit(0)


def test_constant_target_has_coefficients_but_no_r2(spark):
    model = fit(spark, *np.random.default_rng(6).normal(size=(2, 40)), np.full(40, 7.1))
    assert (model.coefficients, model.r2) == (
        pytest.approx([7.1, 0, 0], abs=1e-9),
        None,
    )


def test_huber_regression_converges_on_pathological_inputs(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(0.1, 30, 301)
    y_true = 3 + 2.5 * x
    groups = {
        "exact": (x, y_true),
        "absurd amounts": (
            x,
            np.where(np.arange(301) % 20 == 0, 1e300, y_true + rng.normal(0, 3, 301)),
        ),
        "nearly all far off": (x, 5000 + y_true + rng.normal(0, 900, 301)),
        "two distances": (np.where(x < 29, 1.0, 1.01), y_true),
        "flat minimum": (
            np.repeat([1.0, 1.01], [4, 96]),
            np.abs(rng.normal(0, 2000, 100)),
        ),
        "all zero": (x, 0 * x),
    }
    rows = [
        (name, *point, 2)
        for name, points in groups.items()
        for point in np.column_stack(points).tolist()
    ]
    points_df = create_literal_df(
        spark,
        rows,
        {"name": "string", "x": "double", "y": "double", "weight": "bigint"},
    )
    fitted_lines = fit_huber_lines(points_df, "name", list(groups), delta=5)
    for name, (distances, totals) in groups.items():
        assert brute_force.huber_gradient(
            distances, totals, fitted_lines[name], 5
        ) == pytest.approx([0, 0], abs=1e-7), name


def cluster(spark, vectors, n_clusters):
    points_df = create_literal_df(
        spark, list(enumerate(vectors)), {"key": "bigint", "vector": "array<double>"}
    )
    return sorted(clustering.k_means(points_df, "vector", n_clusters).collect())


def test_k_means_assigns_each_point_to_nearest_centroid(spark):
    vectors = np.random.default_rng(8).normal(size=(40, 3))
    rows = cluster(spark, vectors.tolist(), 4)
    distances = brute_force.distances_to_means(vectors, [row.cluster for row in rows])
    assert distances.shape == (40, 4)
    assert [row.cluster for row in rows] == distances.argmin(axis=1).tolist()
    assert [row.squared_distance for row in rows] == pytest.approx(
        distances.min(axis=1)
    )


def test_k_means_finds_global_optimum(spark):
    vectors = np.random.default_rng(9).normal(size=(8, 2))
    cost = sum(row.squared_distance for row in cluster(spark, vectors.tolist(), 3))
    assert cost == pytest.approx(brute_force.min_k_means_cost(vectors, 3))


def test_k_means_weights_vectors_by_frequency(spark):
    frequent_vectors = [[0.7, 0.3, 0.0, 0.0, 0.0]] * 50 + [
        [0.3, 0.7, 0.0, 0.0, 0.0]
    ] * 50
    rows = cluster(spark, frequent_vectors + np.eye(5)[2:].tolist(), 4)
    assert sum(row.squared_distance for row in rows) == pytest.approx(1.0)


def test_k_means_caps_clusters_at_distinct_vector_count(spark):
    rows = cluster(spark, [[0.0, 1.0], [1.0, 0.0], [0.0, 1.0]], 4)
    assert rows[0].cluster == rows[2].cluster != rows[1].cluster
    assert cluster(spark, [], 4) == []
