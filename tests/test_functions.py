"""Test column expressions against Python's date handling, number formatting and CSV writer."""

import csv
import io
import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.functions import clock, csv_text, geo, numbers
from farelake.periods import Period
from farelake.storage.scratch import create_literal_df
from tests.builders import INFINITY, NAN, at
from tests.odd_rows import INVALID_TIME_LABELS


def evaluate(spark, expression, data_type, values):
    """Evaluate ``expression`` over a ``value`` column built from ``values`` and return the results as a list."""
    df = create_literal_df(spark, [(value,) for value in values], {"value": data_type})
    return [row[0] for row in df.select(expression).collect()]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    def evaluate_in_dst_gap(expression):
        return evaluate(
            spark, expression, "timestamp_ntz", [at("2024-03-10 02:47:13")]
        )[0]

    assert evaluate_in_dst_gap(clock.hour_start("value")) == at("2024-03-10 02:00")
    assert evaluate_in_dst_gap(clock.window_start("value", "15 minutes")) == at(
        "2024-03-10 02:45"
    )
    assert evaluate_in_dst_gap(clock.day_start("value")) == at("2024-03-10")
    assert evaluate_in_dst_gap(clock.week_start("value")) == date(2024, 3, 4)
    assert evaluate_in_dst_gap(clock.month_label("value")) == "2024-03"
    assert evaluate_in_dst_gap(clock.hour_of_week("value")) == 6 * 24 + 2
    assert evaluate_in_dst_gap(clock.add_hours("value", -1)) == at(
        "2024-03-10 01:47:13"
    )


def test_durations_use_wall_clock_time_across_dst_transition(spark):
    start = clock.timestamp_ntz_literal(at("2024-03-10 01:30"))
    ends = [at("2024-03-10 03:30:30.9"), None]
    assert evaluate(
        spark, clock.seconds_between(start, "value"), "timestamp_ntz", ends
    ) == [7230, None]
    assert evaluate(
        spark, clock.minutes_between(start, "value"), "timestamp_ntz", ends
    ) == [120.515, None]


def test_to_gmt_uses_pre_transition_offset_for_dst_gaps_and_overlaps(spark):
    local_times = map(at, ("2024-03-10 02:00", "2024-03-10 03:00", "2023-11-05 01:00"))
    gmt_times = evaluate(
        spark, clock.to_gmt("value", "America/New_York"), "timestamp_ntz", local_times
    )
    assert gmt_times == [
        at("2024-03-10 07:00"),
        at("2024-03-10 07:00"),
        at("2023-11-05 05:00"),
    ]


def test_parse_time_label_requires_exact_format(spark):
    labels = [
        "2024-03-10T02:00",
        "2024-01-02T05:00\n",
        " 2024-01-02T05:00",
        "2024-1-2T05:00",
        *INVALID_TIME_LABELS,
    ]
    parsed = evaluate(spark, clock.parse_time_label("value"), "string", labels)
    assert parsed == [at("2024-03-10 02:00")] + [None] * (len(labels) - 1)


def test_rounding_matches_numpy_and_normalizes_negative_zero(spark):
    values = [0.125, 0.135, 0.145, -0.125, 0.995, -0.004]
    rounded = evaluate(spark, numbers.round_half_even("value", 2), "double", values)
    assert rounded == np.round(values, 2).tolist()
    assert math.copysign(1, rounded[-1]) == 1


def test_label_rounding_matches_python_formatting(spark):
    percentages = [0.0, 0.05, 0.25, 0.75, 12.25, 12.35, 6.65, 99.95, 100.0]
    labels = evaluate(
        spark,
        numbers.format_count_with_percent(F.lit(1_234_567), "value"),
        "double",
        percentages,
    )
    assert labels == [f"1,234,567 ({percentage:.1f}%)" for percentage in percentages]


def test_nan_and_infinities_are_not_finite(spark):
    finite = evaluate(
        spark,
        numbers.is_finite("value"),
        "double",
        [1e308, NAN, INFINITY, -INFINITY, None],
    )
    assert finite == [True, False, False, False, None]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('aé ,"\\', max_size=6), min_size=3, max_size=3),
        min_size=1,
        max_size=30,
    )
)
def test_split_record_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = evaluate(
        spark,
        csv_text.split_record("value", 3),
        "string",
        buffer.getvalue().splitlines(),
    )
    assert fields == [[field or None for field in record] for record in records]


def test_split_record_returns_null_for_truncated_record_or_wrong_field_count(spark):
    lines = ['a,b,"c', '"a,b,c', "a,b", "a,b,c,", 'a,b,"c""']
    assert evaluate(spark, csv_text.split_record("value", 3), "string", lines) == [
        None
    ] * len(lines)


def test_great_circle_distances_along_the_equator(spark):
    metres = geo.great_circle_metres(F.lit(0.0), F.lit(179.5), F.lit(0.0), "value")
    metres_per_degree = math.radians(geo.EARTH_RADIUS_METRES)
    assert evaluate(spark, metres, "double", [179.5, -179.5, -0.5]) == pytest.approx(
        [0, metres_per_degree, 180 * metres_per_degree]
    )


def test_period_parsing_and_validation():
    assert Period.month_of(date(2023, 12, 9)) == Period.parse("2023-12-01..2024-01-01")
    assert Period.parse("2024-03-10..2024-03-11").hours == 24
    with pytest.raises(ValueError, match="must end after"):
        Period.parse("2024-01-01..2024-01-01")
    with pytest.raises(ValueError, match="whole number of weeks"):
        assert Period.parse("2024-01-01..2024-01-09").weeks
