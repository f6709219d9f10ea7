from collections import Counter

import pytest

from farelake.operators import sampling
from farelake.storage.scratch import create_literal_df
from tests.compare import assert_same_rows

COLUMNS = {"stratum": "string", "value": "bigint"}
# Duplicates of a single row make up a third of the large stratum.
ROWS = (
    [("large", value) for value in range(4000)]
    + [("large", None)] * 2000
    + [("odd", 7)] * 11
    + [("single", 1)]
)


def draw_sample(spark, rows, seed=0):
    return sampling.stratified_sample(
        create_literal_df(spark, rows, COLUMNS), ["stratum"], 10, seed
    ).collect()


@pytest.fixture(scope="module")
def sample(spark):
    return draw_sample(spark, ROWS)


def test_sample_size_per_stratum_is_exact_fraction_rounded_up(sample):
    stratum_counts = Counter(
        (row.stratum, row.stratum_rows, row.weight) for row in sample
    )
    assert stratum_counts == {
        ("large", 6000, 10.0): 600,
        ("odd", 11, 5.5): 2,
        ("single", 1, 1.0): 1,
    }
    assert Counter(row[:2] for row in sample) <= Counter(ROWS)


def test_duplicate_rows_are_sampled_individually(sample):
    assert sum(row.value is None for row in sample) == pytest.approx(200, abs=45)


def test_sample_depends_on_seed_but_not_row_order(spark, sample):
    assert_same_rows(draw_sample(spark, ROWS[::-1]), sample)
    assert Counter(draw_sample(spark, ROWS, seed=1)) != Counter(sample)


def test_sample_is_unchanged_by_small_chunks_and_underestimated_cutoff(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 300)
    monkeypatch.setattr(sampling, "DRAWS_PER_BLOCK", 50)
    monkeypatch.setattr(sampling, "CUTOFF_SAFETY", 0)
    assert_same_rows(draw_sample(spark, ROWS), sample)
