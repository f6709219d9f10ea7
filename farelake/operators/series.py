"""Operators for ordered series: running totals, moving averages, gap filling and interval merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import add_hours, hours_between, timestamp_ntz_literal
from farelake.periods import Period

WINDOWS_PER_CHUNK = 16


def running_total(
    df: DataFrame,
    value: Column,
    block: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``running_total`` and ``series_total`` of ``value`` to series of any length.

    A plain window sorts an entire series in one task. This instead computes a cumulative sum within
    each ``block`` and offsets it by the totals of preceding blocks, so only the block totals are
    processed in a single task. ``block`` must be non-null and non-decreasing along ``order_by``, such
    as the month of a timestamp. ``df`` is scanned twice, and the ``by`` columns must not be null.
    """
    keys = [*by, "_block"]
    with_block = df.withColumns({"_block": block, "_value": value})
    series_window = Window.partitionBy(*by).orderBy("_block")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = with_block.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    offsets = block_totals.select(
        *keys,
        (F.sum("_sum").over(series_window) - F.col("_sum")).alias("_offset"),
        F.sum("_sum").over(unbounded_window).alias("series_total"),
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = with_block.withColumn(
        "_in_block", F.sum("_value").over(cumulative_window)
    ).join(offsets, keys)
    return totals.select(
        *df.columns, F.expr("_offset + _in_block AS running_total"), "series_total"
    )


def centered_moving_average(
    df: DataFrame, count_col: str, order_by: str, size: int, by: Sequence[str]
) -> DataFrame:
    """Add ``moving_avg``, the mean of ``count_col`` over a centered window of ``size`` rows per ``by`` group.

    An even-sized window has one more preceding row than following rows. Rows with an incomplete window
    get null. The mean is derived from the difference of two cumulative sums, which is exact for counts
    and costs the same for any ``size``; a sliding frame would sum ``size`` values for every row.
    """
    window = Window.partitionBy(*by).orderBy(order_by)
    cumulative = df.withColumn(
        "_through",
        F.sum(count_col).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    end_cumsum = F.lead("_through", (size - 1) // 2).over(window)
    preceding_cumsum = F.lag(F.col("_through") - F.col(count_col), size // 2).over(
        window
    )
    return cumulative.withColumn(
        "moving_avg", (end_cumsum - preceding_cumsum) / size
    ).drop("_through")


def long_moving_average(
    df: DataFrame, count_col: str, order_by: str, size: int, block: Column
) -> DataFrame:
    """Compute :func:`centered_moving_average` for a single series, distributed across tasks.

    Rows are numbered (see :func:`running_total` for ``block``) and split into chunks that overlap
    enough to cover the windows at their boundaries. The overlap is dropped after averaging.
    """
    chunk_size = size * WINDOWS_PER_CHUNK
    chunk_ids = f"sequence(greatest(running_total - {size}, 0) div {chunk_size}, (running_total + {size}) div {chunk_size})"
    chunked = running_total(df, F.lit(1), block, [order_by]).withColumn(
        "_chunk", F.explode(F.expr(chunk_ids))
    )
    averaged = centered_moving_average(
        chunked, count_col, order_by, size, by=["_chunk"]
    )
    return averaged.filter(f"_chunk = running_total div {chunk_size}").select(
        *df.columns, "moving_avg"
    )


def fill_empty_hours(totals: DataFrame, key: str, period: Period) -> DataFrame:
    """Return a row per ``key`` and ``hour`` of ``period``, zero-filling the other columns for missing hours.

    Each row is exploded to cover the gap up to the key's next row. This scans ``totals`` once, avoids
    a calendar join, and leaves the result partitioned by ``key`` for downstream window functions.
    """
    start = timestamp_ntz_literal(period.start)
    window = Window.partitionBy(key).orderBy("_index")
    hour_ranges = totals.withColumn("_index", hours_between(start, "hour")).withColumns(
        {
            "_from": F.when(F.row_number().over(window) == 1, 0).otherwise(
                F.col("_index")
            ),
            "_until": F.lead("_index", 1, period.hours).over(window),
        }
    )
    value_cols = [name for name in totals.columns if name not in (key, "hour")]
    return hour_ranges.withColumn(
        "_filled", F.expr("explode(sequence(_from, _until - 1))")
    ).select(
        key,
        add_hours(start, F.col("_filled")).alias("hour"),
        *(
            F.expr(f"if(_filled = _index, `{name}`, 0) AS `{name}`")
            for name in value_cols
        ),
    )


def merge_intervals(
    intervals: DataFrame, by: Sequence[str], start: str, end: str, max_gap: str
) -> DataFrame:
    """Merge intervals at most ``max_gap`` apart within each ``by`` group, summing all other columns.

    ``max_gap`` is a duration such as ``"30 minutes"``. Overlapping and nested intervals are supported,
    so the result can be merged incrementally with later intervals.
    """
    window = Window.partitionBy(*by).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col(start) > previous_max_end + F.expr(f"INTERVAL {max_gap}")
    sessionized = intervals.withColumn("_opens", is_new_session).withColumn(
        "_spell", F.count_if("_opens").over(window)
    )
    sums = [
        F.sum(name).alias(name)
        for name in intervals.columns
        if name not in (*by, start, end)
    ]
    return (
        sessionized.groupBy(*by, "_spell")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *sums)
        .drop("_spell")
    )
