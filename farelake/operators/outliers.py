"""Score rows against their peer groups with robust z-scores, so outliers do not distort the baseline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.lookup import lookup_join
from farelake.operators.quantiles import (
    LOWER_QUARTILE,
    MEDIAN,
    UPPER_QUARTILE,
    exact_quantiles,
)
from farelake.storage.scratch import materialize

# A peer group with fewer rows falls back to the baseline of a broader group.
MIN_PEERS = 20
# Values are bucketed at this width, so a peer group of any size reduces to a histogram of bounded length.
GRID_STEP = 0.01
# Sentinel magnitude for NaN and infinities, larger than the logarithm of any ratio of finite numbers.
NOT_FINITE = 1500
# Interquartile range (IQR) of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


@dataclass(frozen=True)
class Signal:
    """A ``value`` expected to be similar across rows with the same ``peers``. Both are given as SQL expressions.

    The value should be on a log scale. ``min_spread`` is a lower bound on its spread, so a small
    deviation within a near-constant peer group does not get an extreme score. If a group is too
    small, it is broadened by dropping ``peers`` expressions, starting with the last.
    """

    name: str
    value: str
    peers: tuple[str, ...]
    min_spread: float

    def peer_keys(self) -> list[str]:
        """Return SQL expressions for the row's peer group keys, from the most specific to the global group."""
        # xxhash64 skips nulls, so hash a null indicator for each expression as well.
        parts = [f"'{self.name}'", *(f"{peer}, isnull({peer})" for peer in self.peers)]
        return [
            f"xxhash64({', '.join(parts[:count])})"
            for count in range(len(parts), 0, -1)
        ]

    def grid_value(self) -> str:
        """Return a SQL expression for the value's histogram bucket, preserving nulls."""
        num_buckets = round(2 * NOT_FINITE / GRID_STEP)
        return f"width_bucket(nanvl({self.value}, {NOT_FINITE}), -{NOT_FINITE}, {NOT_FINITE}, {num_buckets})"


def _compute_peer_baselines(df: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Compute the median and spread per most specific peer group, falling back to broader groups if it is too small."""
    stack_args = ", ".join(
        f"array({', '.join(signal.peer_keys())}), {signal.grid_value()}"
        for signal in signals
    )
    values = df.selectExpr(
        f"stack({len(signals)}, {stack_args}) AS (groups, value)"
    ).filter("value IS NOT NULL")
    histogram = materialize(values.groupBy("groups", "value").count())
    exploded = histogram.selectExpr("*", "posexplode(groups) AS (width, group)")
    quartiles = {"low": LOWER_QUARTILE, "median": MEDIAN, "high": UPPER_QUARTILE}
    group_stats = exact_quantiles(
        exploded, ["group"], "value", quartiles, count_as="size", copies="count"
    )
    candidates = (
        exploded.select("groups", "width", "group")
        .distinct()
        .join(group_stats, "group")
    )
    baseline_expr = (
        f"struct(median AS _median, (high - low) / {NORMAL_IQR}D AS _spread)"
    )
    return (
        candidates.filter(f"size >= {MIN_PEERS} OR width = size(groups) - 1")
        .groupBy(F.expr("groups[0] AS _peers"))
        .agg(F.expr(f"min_by({baseline_expr}, width) AS norm"))
        .select("_peers", "norm.*")
    )


def with_deviations(df: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Add a robust z-score column per signal: the number of standard deviations above the peer group median.

    The standard deviation is estimated from the IQR, and the score is null only if the value is null. One
    pass computes the baselines for all signals and a second applies them.
    """
    baselines = materialize(_compute_peer_baselines(df, signals))
    for signal in signals:
        z_score_expr = f"({signal.grid_value()} - _median) / greatest(_spread, {signal.min_spread / GRID_STEP}D)"
        joined = lookup_join(
            df.withColumn("_peers", F.expr(signal.peer_keys()[0])), baselines, "_peers"
        )
        df = joined.withColumn(signal.name, F.expr(z_score_expr)).drop(
            *baselines.columns
        )
    return df
