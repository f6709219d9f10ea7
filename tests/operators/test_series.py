from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelake.operators import series
from farelake.operators.intervals import hourly_load
from farelake.periods import Period
from farelake.storage.scratch import create_literal_df
from tests.builders import at
from tests.compare import assert_same_rows


def rolling_mean(counts, size):
    return [
        None if np.isnan(mean) else mean
        for mean in pd.Series(counts).rolling(size, center=True).mean()
    ]


def random_counts(length):
    return np.random.default_rng(length).integers(0, 50, length).tolist()


@pytest.mark.parametrize("size", [1, 5, 6, 168])
def test_centered_moving_average_matches_pandas_per_group(spark, size):
    counts = {
        "long": random_counts(400),
        "exact": random_counts(size),
        "short": random_counts(3),
    }
    expected = [
        (name, 3 * step, values[step], mean)
        for name, values in counts.items()
        for step, mean in enumerate(rolling_mean(values, size))
    ]
    df = create_literal_df(
        spark,
        [row[:3] for row in expected],
        {"name": "string", "step": "bigint", "count": "bigint"},
    )
    assert_same_rows(
        series.centered_moving_average(df, "count", "step", size, by=["name"]), expected
    )


@pytest.mark.parametrize("size", [5, 6, 168])
def test_long_moving_average_matches_pandas_across_blocks(spark, size):
    counts = random_counts(6000)
    df = create_literal_df(
        spark, list(enumerate(counts)), {"step": "bigint", "count": "bigint"}
    )
    averages_df = series.long_moving_average(
        df, "count", "step", size, block=F.floor(F.sqrt("step"))
    )
    assert_same_rows(averages_df, zip(range(6000), counts, rolling_mean(counts, size)))


def test_running_totals_continue_across_blocks(spark):
    counts = random_counts(100)
    df = create_literal_df(
        spark, list(enumerate(counts)), {"step": "bigint", "count": "bigint"}
    )
    totals_df = series.running_total(df, F.col("count"), F.expr("step div 7"), ["step"])
    assert_same_rows(
        totals_df, zip(range(100), counts, accumulate(counts), [sum(counts)] * 100)
    )


def test_fill_empty_hours_covers_entire_period(spark):
    totals = {("a", 0): 3, ("a", 2): 4, ("b", 23): 5}
    hours = [at(f"2024-03-10 {hour:02}:00") for hour in range(24)]
    schema = {"key": "string", "hour": "timestamp_ntz", "count": "bigint"}
    df = create_literal_df(
        spark,
        [(key, hours[hour], count) for (key, hour), count in totals.items()],
        schema,
    )
    filled_df = series.fill_empty_hours(
        df, "key", Period.parse("2024-03-10..2024-03-11")
    )
    assert_same_rows(
        filled_df,
        [
            (key, hours[hour], totals.get((key, hour), 0))
            for key in "ab"
            for hour in range(24)
        ],
    )


def to_timestamps(*times):
    return tuple(time and at(f"2024-03-10 {time}") for time in times)


def test_merge_intervals_handles_nested_intervals_and_inclusive_max_gap(spark):
    intervals = [
        ("01:00", "05:00"),
        ("02:00", "02:10"),
        ("05:30", "05:30"),
        ("06:00:01", "06:10"),
    ]
    schema = {"since": "timestamp_ntz", "until": "timestamp_ntz", "count": "bigint"}
    df = create_literal_df(
        spark, [(*to_timestamps(*interval), 1) for interval in intervals], schema
    )
    merged_df = series.merge_intervals(df, [], "since", "until", "30 minutes")
    assert_same_rows(
        merged_df,
        [
            (*to_timestamps("01:00", "05:30"), 3),
            (*to_timestamps("06:00:01", "06:10"), 1),
        ],
    )


def test_hourly_load_counts_spanned_hours_and_treats_adjacent_intervals_as_disjoint(
    spark,
):
    intervals = [
        ("01:30", "04:00"),
        ("03:00", "03:10"),
        ("03:10", "03:20"),
        ("09:00", "09:00"),
        ("09:00", None),
    ]
    df = create_literal_df(
        spark,
        [to_timestamps(*interval) for interval in intervals],
        dict.fromkeys(("a", "b"), "timestamp_ntz"),
    )
    expected = zip(
        to_timestamps("01:00", "02:00", "03:00"),
        (1, 1, 3),
        (1800, 3600, 4800),
        (1, 1, 2),
    )
    assert_same_rows(hourly_load(df, "a", "b", longest_hours=24), expected)
