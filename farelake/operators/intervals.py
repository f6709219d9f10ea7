"""Concurrency metrics for overlapping time intervals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import (
    SECONDS_PER_HOUR,
    add_hours,
    timestamp_ntz_literal,
    seconds_between,
)


def hourly_load(
    intervals: DataFrame, start_col: str, end_col: str, longest_hours: int
) -> DataFrame:
    """Compute the ``active`` interval count, ``occupied_seconds`` and ``peak`` concurrency per clock ``hour``.

    Timestamps are truncated to seconds, and the end is exclusive. Intervals that are empty,
    reversed or longer than ``longest_hours`` are ignored.

    Intervals are split at hour boundaries, so the sweep line runs independently per hour and needs no
    global running count. Start and end events are pre-aggregated per second, which limits each window
    partition to 3,600 rows.
    """
    origin = timestamp_ntz_literal(date.min)
    hour_seconds = SECONDS_PER_HOUR
    endpoints = F.struct(
        seconds_between(origin, start_col).alias("since"),
        seconds_between(origin, end_col).alias("until"),
    )
    # A generator evaluates the endpoints once; plain columns would be recomputed for each bound of the filter.
    valid_intervals = intervals.select(F.inline(F.array(endpoints))).filter(
        f"until - since BETWEEN 1 AND {longest_hours * hour_seconds}"
    )
    # The first and last hour boundaries are clamped to the interval's start and end.
    # An end exactly on the hour needs no decrement, because the next hour's count starts from zero.
    hour_boundaries = f"sequence(since - since % {hour_seconds}, until + {hour_seconds - 1}, {hour_seconds})"
    deltas = (
        valid_intervals.withColumn("cut", F.explode(F.expr(hour_boundaries)))
        .filter("cut <> until")
        .selectExpr(
            "least(greatest(cut, since), until) AS second",
            "if(cut < until, 1, -1) AS step",
        )
        .groupBy("second")
        .agg(F.expr("count_if(step = 1) AS opened"), F.expr("sum(step) AS step"))
        .selectExpr("*", f"second div {hour_seconds} AS piece")
    )
    running_window = (
        Window.partitionBy("piece")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deltas.withColumn("running", F.sum("step").over(running_window))
        .groupBy("piece")
        .agg(
            add_hours(origin, F.col("piece")).alias("hour"),
            F.expr("sum(opened) AS active"),
            F.expr(
                f"sum(step * ({hour_seconds} - second % {hour_seconds})) AS occupied_seconds"
            ),
            F.expr("max(running) AS peak"),
        )
        .drop("piece")
    )
