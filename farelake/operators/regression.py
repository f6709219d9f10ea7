"""Linear regression using Spark aggregations. Only summary statistics are collected to the driver."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farelake.operators.stats import moments
from farelake.storage.scratch import create_literal_df

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
DEPENDENCE_TOLERANCE = 1e-11

# Hessian weights for points outside the quadratic region of the Huber loss. 1 gives iteratively reweighted
# least squares, which always descends but slowly; near 0 gives Newton's method, which is exact near the optimum.
DAMPINGS = (1.0, 0.1, 0.003, 1e-9)
# A Newton step within this tolerance is applied as the final update.
STEP_TOLERANCE = 1e-5
# A smaller loss reduction per point is rounding noise, which would prevent convergence on a flat minimum.
MIN_GAIN = 1e-12
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LinearFit:
    """A regression result. ``coefficients`` is the intercept, then one per feature, or None if not unique."""

    rows: int
    coefficients: list[float] | None = None
    r2: float | None = None


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Fit an ordinary least-squares regression of ``target`` in one pass. The input must not contain nulls.

    Solving from correlations rather than raw sums of squares keeps feature scale from affecting
    numerical precision or the collinearity check.
    """
    summary = df.agg(*moments([*features, target])).first()
    has_variance = [low != high for low, high in zip(summary.lows, summary.highs)]
    if not all(has_variance[:-1]) or not np.isfinite(summary.covariances).all():
        return LinearFit(summary.rows)
    covariances = np.array(summary.covariances)
    means = np.array(summary.means)
    stddevs = np.sqrt(np.diag(covariances)[:-1])
    target_covariances = covariances[:-1, -1]
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < DEPENDENCE_TOLERANCE:
        return LinearFit(summary.rows)
    slopes = np.linalg.solve(correlations, target_covariances / stddevs) / stddevs
    r2 = (
        float(slopes @ target_covariances / covariances[-1, -1])
        if has_variance[-1]
        else None
    )
    return LinearFit(
        summary.rows, [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], r2
    )


def fit_huber_lines(
    points: DataFrame, by: str, groups: Sequence[Hashable], delta: float
) -> dict[Hashable, list[float]]:
    """Return the intercept and slope that minimize each group's Huber loss with threshold ``delta``.

    ``points`` must have ``x``, ``y`` and ``weight`` columns, with at least two distinct ``x`` values per
    group. Each iteration scans it once for all groups, evaluates several candidate steps and keeps the best.
    """
    coefficients = {group: np.zeros(2) for group in groups}
    steps = {group: [np.zeros(2)] for group in groups}
    for _ in range(MAX_ITERATIONS):
        if not steps:
            return {group: coef.tolist() for group, coef in coefficients.items()}
        best_steps = _select_best_steps(points, by, coefficients, steps, delta)
        steps = {}
        for group, best in best_steps.items():
            step = np.array([best.intercept_step, best.slope_step])
            if best.loss_change < 0:
                coefficients[group] += step
            # The initial zero step only computes derivatives. After that, no improvement means convergence.
            if step.any() and -best.loss_change <= MIN_GAIN * (
                best.inside[0] + best.outside[0]
            ):
                continue
            candidates = [_damped_newton_step(best, damping) for damping in DAMPINGS]
            if np.abs(candidates[-1]).max() > STEP_TOLERANCE:
                steps[group] = candidates
            else:
                coefficients[group] += candidates[-1]
    raise RuntimeError(
        f"the lines of {list(steps)} have not settled after {MAX_ITERATIONS} passes"
    )


def _damped_newton_step(sums: Row, damping: float) -> np.ndarray:
    sum_w, sum_wx, sum_wxx = np.array(sums.inside) + damping * np.array(sums.outside)
    return np.linalg.lstsq([[sum_w, sum_wx], [sum_wx, sum_wxx]], sums.pull, rcond=None)[
        0
    ]


def _select_best_steps(
    points: DataFrame,
    by: str,
    coefficients: Mapping[Hashable, np.ndarray],
    steps: Mapping[Hashable, Sequence[np.ndarray]],
    delta: float,
) -> dict[Hashable, Row]:
    """Return each group's lowest-loss step, with the negative gradient and Hessian terms after that step."""
    parameter_schema = dict.fromkeys(
        ("intercept", "slope", "intercept_step", "slope_step"), "double"
    )
    candidates_df = create_literal_df(
        points.sparkSession,
        [
            (group, *coefficients[group], *step)
            for group, candidates in steps.items()
            for step in np.unique(candidates, axis=0)
        ],
        {by: dict(points.dtypes)[by], **parameter_schema},
    )

    def clip(value: str, limit: str) -> str:
        return f"greatest(least({value}, {limit}), -({limit}))"

    def huber_loss(residual: str) -> str:
        return (
            f"{clip(residual, 'delta')} * ({residual} - {clip(residual, 'delta')} / 2)"
        )

    def weighted_power_sums(weight: str, num_terms: int) -> str:
        return f"array({', '.join(f'sum(weight * {weight} * {power})' for power in ('1', 'x', 'x * x')[:num_terms])})"

    # Safe to broadcast: there is at most one candidate per group and damping factor.
    joined = points.join(F.broadcast(candidates_df), by).withColumns(
        {
            "delta": F.lit(float(delta)),
            "before": F.expr("y - intercept - slope * x"),
            "shift": F.expr("intercept_step + slope_step * x"),
        }
    )
    # In the linear region, the loss change does not depend on the residual's magnitude. Clip the residual
    # so that extreme outliers do not cause catastrophic cancellation.
    joined = joined.selectExpr(
        "*",
        "before - shift AS after",
        f"{clip('before', 'delta + abs(shift)')} AS near",
    )
    step_stats = joined.groupBy(by, "intercept_step", "slope_step").agg(
        F.expr(
            f"sum(weight * ({huber_loss('near - shift')} - {huber_loss('near')})) AS loss_change"
        ),
        F.expr(f"{weighted_power_sums(clip('after', 'delta'), 2)} AS pull"),
        F.expr(f"{weighted_power_sums('if(abs(after) <= delta, 1, 0)', 3)} AS inside"),
        F.expr(
            f"{weighted_power_sums('if(abs(after) <= delta, 0, delta / abs(after))', 3)} AS outside"
        ),
    )
    rows_by_loss_desc = sorted(step_stats.collect(), key=lambda row: -row.loss_change)
    return {row[by]: row for row in rows_by_loss_desc}
