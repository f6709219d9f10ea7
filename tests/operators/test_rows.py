"""Tests for operators that filter, reshape and look up rows."""

import pytest
from pyspark.sql import functions as F

from farelake.operators import bloom, lookup, nested
from farelake.operators.checks import (
    CheckFailedError,
    non_negative,
    not_null,
    require_passed,
    run_checks,
    unique,
)
from farelake.operators.dedup import (
    ROW_HASH,
    append_unseen,
    deduplicate_by_key,
    find_new_rows,
)
from farelake.storage.files import input_within_limits
from farelake.storage.scratch import create_literal_df, materialize
from farelake.storage.tables import Partitioning, TableSpec
from tests.builders import NAN
from tests.compare import assert_same_rows


@pytest.fixture(params=["broadcast", "too large to broadcast"])
def either_join(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 1)
    return request.param


def test_deduplicate_keeps_max_row_by_code_point_with_nulls_last(spark):
    rows = [
        (1, "Z", 9),
        (1, "a", None),
        (1, None, 8),
        (2, "z", 1),
        (2, "é", 2),
        (None, "a", 3),
        (None, "a", 4),
    ]
    for input_rows in (rows, rows[::-1]):
        df = create_literal_df(
            spark, input_rows, {"key": "bigint", "name": "string", "other": "bigint"}
        )
        deduplicated_df = deduplicate_by_key(df, ["key"], ["name"], count_as="copies")
        assert_same_rows(
            deduplicated_df, [(1, "a", None, 3), (2, "é", 2, 2), (None, "a", 4, 2)]
        )


def test_find_new_rows_uses_null_and_nan_safe_equality(spark, warehouse):
    schema = {"a": "double", "b": "double"}
    incoming_df = create_literal_df(
        spark, [(1.0, None), (None, 1.0), (None, 1.0), (NAN, -0.0), (2.0, 2.0)], schema
    )
    target_table = warehouse[
        TableSpec(
            "bronze",
            "seen",
            {**schema, ROW_HASH: "bigint"},
            Partitioning("part", "'all'"),
        )
    ]
    append_unseen(
        target_table,
        create_literal_df(spark, [(1.0, None), (NAN, 0.0), (3.0, 3.0)], schema),
    )
    assert_same_rows(
        find_new_rows(target_table, incoming_df).drop(ROW_HASH),
        [(None, 1.0), (2.0, 2.0)],
    )


def test_lookup_join_respects_broadcast_limit_without_changing_results(
    spark, either_join
):
    lookup_df = materialize(
        create_literal_df(
            spark, [(1, "one"), (None, "none")], {"key": "bigint", "name": "string"}
        )
    )
    df = create_literal_df(spark, [(1,), (1,), (2,), (None,)], {"key": "bigint"})
    assert lookup.fits_broadcast(lookup_df) == (either_join == "broadcast")
    assert_same_rows(
        lookup.lookup_join(df, lookup_df, "key"),
        [(1, "one"), (1, "one"), (2, None), (None, None)],
    )


def test_small_file_over_row_limit_is_not_broadcast(spark):
    compressible_df = materialize(
        spark.range(lookup.BROADCAST_LIMIT_ROWS + 1).selectExpr("id DIV 500000 AS key")
    )
    assert input_within_limits(compressible_df, 100_000) and not lookup.fits_broadcast(
        compressible_df
    )


@pytest.mark.parametrize(
    ("max_words", "most_mistaken"),
    [(bloom.MAX_WORDS, 0.015), (1, 0.6)],
    ids=["roomy", "crowded"],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, most_mistaken
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    may_contain = bloom.BloomFilter(
        spark.range(100_000).select(F.xxhash64("id").alias("h"))
    ).may_contain(F.xxhash64("id"))
    assert spark.range(100_000).filter(may_contain).count() == 100_000
    assert (
        spark.range(-100_000, 0).filter(may_contain).count() < most_mistaken * 100_000
    )


def test_child_table_join_and_zip_align_elements_by_position(spark):
    documents = [
        (1, ["a", None, "c"], [1.0]),
        (2, ["d"], [None, 2.0]),
        (3, [], [3.0]),
        (4, ["e"], None),
    ]
    parent_df = create_literal_df(
        spark,
        documents,
        {"id": "bigint", "labels": "array<string>", "readings": "array<double>"},
    )
    array_columns = {"label": "labels", "reading": "readings"}
    expected = [
        (1, 0, "a", 1.0),
        (1, 1, None, None),
        (1, 2, "c", None),
        (2, 0, "d", None),
        (4, 0, "e", None),
    ]
    child_dfs = {
        name: nested.explode_to_child_table(parent_df, "id", source)
        for name, source in array_columns.items()
    }
    assert_same_rows(nested.join_child_tables("id", child_dfs), expected)
    assert_same_rows(
        nested.zip_lists(parent_df, ["id"], array_columns),
        [*expected, (2, 1, None, 2.0), (3, 0, None, 3.0)],
    )


def test_all_checks_are_reported_when_some_fail(spark):
    df = create_literal_df(
        spark,
        [(1, -1.0), (1, None), (None, NAN), (None, -0.0)],
        {"key": "bigint", "value": "double"},
    )
    checks = [
        unique("once", "raw", "key"),
        non_negative("sign", "raw", "key"),
        not_null("value", "raw"),
    ]
    results = run_checks(df, checks)
    expected = [
        ("once", "raw", 4, 1, False),
        ("sign", "raw", 4, 0, True),
        ("value_not_null", "raw", 4, 1, False),
    ]
    assert_same_rows(results, expected)
    with pytest.raises(
        CheckFailedError, match="once: 1 violations; value_not_null: 1 violations"
    ):
        require_passed(results)
