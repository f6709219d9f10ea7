"""Per-group quantiles computed without shuffling a group's raw rows to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import INFINITY

MEDIAN = Fraction(1, 2)
LOWER_QUARTILE = Fraction(1, 4)
UPPER_QUARTILE = Fraction(3, 4)


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    count_as: str,
    copies: str = "1",
) -> DataFrame:
    """Return each group's row count n and, for each quantile p, the value at sorted position ceil(p * n).

    Intended for discrete values, such as seconds or cents. Rows are pre-aggregated into a histogram,
    so the window processes one row per distinct value regardless of group size. ``copies`` is a SQL
    expression for each row's frequency weight.
    """
    histogram = df.groupBy(*by, value_col).agg(F.expr(f"sum({copies}) AS _rows"))
    ordered_window = Window.partitionBy(*by).orderBy(value_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_through": F.sum("_rows").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_size": F.sum("_rows").over(unbounded_window),
        }
    )
    quantile_aggs = [
        F.expr(
            f"min(if(_through * {p.denominator} >= _size * {p.numerator}, `{value_col}`, NULL))"
        ).alias(name)
        for name, p in quantiles.items()
    ]
    return cumulative.groupBy(*by).agg(F.max("_size").alias(count_as), *quantile_aggs)


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_as: str,
    rank_error: float,
) -> DataFrame:
    """Return each group's row count and approximate quantiles, accurate to within ``rank_error`` in rank.

    Each task shuffles one small sketch per group. The sketches cannot order NaN, so it is replaced
    with infinity, and infinite estimates are mapped back to the group's maximum.
    """
    sortable_value = F.nanvl(value_col, F.lit(INFINITY))
    summaries = df.groupBy(*by).agg(
        F.count("*").alias(count_as),
        F.max(value_col).alias("_greatest"),
        F.percentile_approx(
            sortable_value, list(quantiles.values()), round(1 / rank_error)
        ).alias("_estimates"),
    )
    estimates = [
        f"if(_estimates[{index}] = double('inf'), _greatest, _estimates[{index}]) AS {name}"
        for index, name in enumerate(quantiles)
    ]
    return summaries.selectExpr(*by, count_as, *estimates)
