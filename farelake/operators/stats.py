"""Single-pass aggregates for percentages, correlations and least-squares regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import nan_to_null, percent
from farelake.operators.shape import with_null_row


def percent_of_total(value_col: str, by: Sequence[str | Column] = ()) -> Column:
    """Return ``value_col`` as a percentage of its group total. Intended for pre-aggregated rows."""
    return percent(value_col, F.sum(value_col).over(Window.partitionBy(*by)))


def _varies(value_col: str, other_col: str) -> str:
    """Build a SQL aggregate that checks whether ``value_col`` varies where ``other_col`` is not null.

    Compares min and max because floating-point error can give a constant column a nonzero variance.
    """
    paired = f"if(`{other_col}` IS NOT NULL, `{value_col}`, NULL)"
    return f"min({paired}) < max({paired})"


def correlation(x: str, y: str) -> Column:
    """Return an aggregate for Pearson's r over non-null pairs; null if either column is constant.

    Spark's built-in ``corr`` fails on a constant column in ANSI mode.
    """
    pair = f"`{y}`, `{x}`"
    pearson = f"try_divide(regr_sxy({pair}), sqrt(regr_sxx({pair}) * regr_syy({pair})))"
    return F.expr(f"if({_varies(x, y)} AND {_varies(y, x)}, {pearson}, NULL)")


def line_fit(x: str, y: str) -> list[Column]:
    """Return ``slope``, ``intercept`` and ``r2`` aggregates for the least-squares regression of ``y`` on ``x``.

    All three are null if ``x`` is constant; ``r2`` is also null if ``y`` is constant.
    """
    pair = f"`{y}`, `{x}`"
    return [
        F.expr(f"if({_varies(x, y)}, regr_slope({pair}), NULL) AS slope"),
        F.expr(f"if({_varies(x, y)}, regr_intercept({pair}), NULL) AS intercept"),
        F.expr(f"if({_varies(x, y)} AND {_varies(y, x)}, regr_r2({pair}), NULL) AS r2"),
    ]


def with_trend_line(points: DataFrame, x: str, y: str) -> DataFrame:
    """Add the global :func:`line_fit` columns and each row's ``fitted`` value. Scans ``points`` twice."""
    fit = points.agg(*line_fit(x, y)).select(F.struct("*")).scalar()
    fitted = points.withColumn("_line", fit).select(
        "*", F.expr(f"_line.intercept + _line.slope * `{x}` AS fitted")
    )
    return fitted.select(*points.columns, "fitted", "_line.*")


def moments(metrics: Sequence[str]) -> list[Column]:
    """Return aggregates for the ``rows`` count and the ``means``, ``lows``, ``highs`` and ``covariances`` arrays.

    ``covariances`` is the full covariance matrix of ``metrics``; symmetric entries are computed once.
    """

    def agg_array_sql(agg_func: str) -> str:
        return f"array({', '.join(f'{agg_func}(double(`{metric}`))' for metric in metrics)})"

    def covariance_row_sql(x: str) -> str:
        return f"array({', '.join(f'covar_pop(`{min(x, y)}`, `{max(x, y)}`)' for y in metrics)})"

    return [
        F.expr("count(*) AS rows"),
        F.expr(f"{agg_array_sql('avg')} AS means"),
        F.expr(f"{agg_array_sql('min')} AS lows"),
        F.expr(f"{agg_array_sql('max')} AS highs"),
        F.expr(f"array({', '.join(map(covariance_row_sql, metrics))}) AS covariances"),
    ]


def correlation_matrix(
    df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``pairs`` and ``correlation`` for every ordered pair (``metric_x``, ``metric_y``) per ``by`` group.

    Nulls and NaNs are excluded pairwise. Instead of keeping separate sums for every pair, a single
    pass computes :func:`moments` per null pattern, and each pair then pools the patterns in which both
    metrics are present. Without ``by``, the full matrix is returned even for empty input.
    """
    values = df.select(*by, *(nan_to_null(metric).alias(metric) for metric in metrics))
    if not by:
        values = with_null_row(values)
    bitmask = " + ".join(
        f"if(`{metric}` IS NULL, 0, {1 << bit}L)" for bit, metric in enumerate(metrics)
    )
    filled = values.selectExpr(
        *by,
        f"{bitmask} AS present",
        *(f"nvl(`{name}`, 0) AS `{name}`" for name in metrics),
    )
    metric_names = f"array({', '.join(map(repr, metrics))})"
    pair_moments = (
        filled.groupBy(*by, "present")
        .agg(*moments(metrics))
        .selectExpr("*", f"posexplode({metric_names}) AS (x, metric_x)")
        .selectExpr("*", f"posexplode({metric_names}) AS (y, metric_y)")
        .selectExpr(
            "*", "if(getbit(present, x) + getbit(present, y) = 2, rows, NULL) AS used"
        )
    )
    return _pool_null_patterns(pair_moments, [*by, "metric_x", "metric_y"])


def _pool_null_patterns(pair_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute correlations by summing within-pattern and between-pattern scatter (law of total covariance)."""
    window = f"OVER (PARTITION BY {', '.join(f'`{key}`' for key in keys)})"
    offsets = [
        f"means[{i}] - sum(used * means[{i}]) {window} / sum(used) {window} AS offset_{i}"
        for i in "xy"
    ]

    def scatter(i: str, j: str) -> str:
        return f"sum(used * (covariances[{i}][{j}] + offset_{i} * offset_{j}))"

    def has_variance(i: str) -> str:
        return (
            f"min(if(used > 0, lows[{i}], NULL)) < max(if(used > 0, highs[{i}], NULL))"
        )

    pearson = f"try_divide({scatter('x', 'y')}, sqrt({scatter('x', 'x')} * {scatter('y', 'y')}))"
    return (
        pair_moments.selectExpr("*", *offsets)
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(used), 0) AS pairs"),
            F.expr(
                f"if({has_variance('x')} AND {has_variance('y')}, {pearson}, NULL) AS correlation"
            ),
        )
    )
