import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from farelake.operators import quantiles, stats
from farelake.storage.scratch import create_literal_df
from tests.builders import NAN
from tests.compare import assert_same_rows


def test_correlation_matrix_matches_pandas_on_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "a": base + 1e4,
            "b": base + rng.normal(size=300),
            "c": -(base**3),
            "flat": 0.1,
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    df = create_literal_df(spark, pdf.to_numpy().tolist(), dict.fromkeys(pdf, "double"))
    pearson = pdf.corr()
    expected = [
        (
            x,
            y,
            int((pdf[x] + pdf[y]).count()),
            None if "flat" in (x, y) else float(pearson[x][y]),
        )
        for x in pdf
        for y in pdf
    ]
    assert_same_rows(stats.correlation_matrix(df, list(pdf)), expected)


def test_trend_line_matches_numpy(spark):
    x, y = np.random.default_rng(2).normal(size=(2, 50)).tolist()
    (slope, intercept), r2 = np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1] ** 2
    points_df = create_literal_df(
        spark, list(zip(x, y)), {"x": "double", "y": "double"}
    )
    expected = [
        (a, b, intercept + slope * a, slope, intercept, r2) for a, b in zip(x, y)
    ]
    assert_same_rows(stats.with_trend_line(points_df, "x", "y"), expected)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(0.1, float(y)) for y in range(30)], (None, None, None, None)),
        ([(float(x), 0.1) for x in range(30)], (0.0, 0.1, None, None)),
        ([(1.0, 2.0), (3.0, None)], (None, None, None, None)),
        ([], (None, None, None, None)),
    ],
    ids=["constant x", "constant y", "one pair", "no rows"],
)
def test_undefined_fits_are_null(spark, points, expected):
    df = create_literal_df(spark, points, {"x": "double", "y": "double"})
    assert_same_rows(
        df.agg(*stats.line_fit("x", "y"), stats.correlation("x", "y")), [expected]
    )


def test_exact_quantiles_use_nearest_rank(spark):
    groups = {
        size: sorted(np.random.default_rng(size).integers(-9, 30, size).tolist())
        for size in (1, 2, 10, 11, 900)
    }
    probabilities = {
        "low": quantiles.LOWER_QUARTILE,
        "middle": quantiles.MEDIAN,
        "high": Fraction(9, 10),
    }
    rows = [(size, value) for size in groups for value in groups[size]]
    df = create_literal_df(spark, rows, {"key": "bigint", "value": "bigint"})
    expected = [
        (n, n, *(groups[n][math.ceil(p * n) - 1] for p in probabilities.values()))
        for n in groups
    ]
    assert_same_rows(
        quantiles.exact_quantiles(df, ["key"], "value", probabilities, "size"), expected
    )


def test_approximate_quantiles_rank_nan_above_every_number(spark):
    df = create_literal_df(
        spark, [(value,) for value in (NAN, 3.0, 1.0, NAN, 2.0)], {"value": "double"}
    )
    estimates_df = quantiles.approximate_quantiles(
        df, [], "value", {"p50": 0.5, "p90": 0.9}, "size", rank_error=0.001
    )
    assert_same_rows(estimates_df, [(5, 3.0, NAN)])
