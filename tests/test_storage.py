"""Test that tables remain consistent when a write is interrupted at any stage."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from farelake.parallel import run_concurrently
from farelake.periods import Period
from farelake.storage import files
from farelake.storage.compaction import compact, file_counts
from farelake.storage.scratch import (
    CHECKPOINT_SETTING,
    create_literal_df,
    materialize,
    releasing_scratch,
)
from farelake.storage.tables import (
    IncompleteTableError,
    Partitioning,
    TableSpec,
    Warehouse,
    by_month,
)
from tests.builders import changed_partitions, data_files
from tests.compare import assert_same_rows
from tests.faults import with_injected_failure, expect_injected_failure, stop_after

COUNTS = TableSpec(
    "gold", "counts", {"key": "string", "count": "bigint"}, Partitioning("part", "key")
)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("count").alias("count"))


@pytest.fixture
def counts(spark):
    return lambda *rows: create_literal_df(spark, rows, COUNTS.columns)


@pytest.fixture
def table(warehouse, counts):
    return warehouse[COUNTS].replace(counts(("a", 1), ("b", 2)), loads=["first"])


def parquet_files(table):
    return {
        str(path.relative_to(table.path))
        for path in Path(table.path).rglob("*.parquet")
    }


def test_reading_missing_or_partially_written_table_raises(warehouse, counts):
    with pytest.raises(IncompleteTableError):
        warehouse[COUNTS].read()
    with expect_injected_failure():
        warehouse[COUNTS].replace(with_injected_failure(counts(("b", 2))))
    with pytest.raises(IncompleteTableError):
        warehouse[COUNTS].read()


@pytest.mark.parametrize("write", ["replace", "replace_partitions", "append"])
def test_write_failure_before_commit_preserves_existing_rows(table, counts, write):
    files_before = parquet_files(table)
    with expect_injected_failure():
        getattr(table, write)(with_injected_failure(counts(("b", 9))))
    with stop_after(DataFrameWriter, "parquet"):
        getattr(table, write)(counts(("b", 9)))
    with stop_after(files, "write_text"):
        getattr(table, write)(counts(("b", 9)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    table.remove_unused()
    assert parquet_files(table) == files_before


def test_replace_retains_previous_snapshot_and_removes_older_files(table, counts):
    original_files = parquet_files(table)
    snapshot_df = table.read()
    table.replace(counts(("c", 3)))
    assert snapshot_df.count() == 2
    table.replace(counts(("d", 4)))
    assert not original_files & parquet_files(table)


def test_unused_files_from_earlier_run_are_listed_but_never_removed(
    spark, warehouse, table, counts
):
    original_files = parquet_files(table)
    reopened_table = Warehouse(spark, warehouse.root)[COUNTS]
    reopened_table.replace(counts(("c", 3))).replace(counts(("d", 4))).remove_unused()
    [unused] = reopened_table.unused_folders()
    assert original_files < parquet_files(table) and all(
        f"{table.path}/{name}".startswith(unused) for name in original_files
    )


def test_warehouse_rejects_directory_with_unrelated_data(
    spark, table, warehouse, tmp_path
):
    assert Warehouse(spark, warehouse.root)[COUNTS].read().count() == 2
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        Warehouse(spark, str(tmp_path))


def test_stored_tables_can_be_queried_by_name(table, warehouse):
    assert_same_rows(
        warehouse.sql(
            "SELECT sum(count) AS all_counts FROM Gold_Counts WHERE part = 'b'"
        ),
        [(2,)],
    )


def test_partition_values_support_arbitrary_strings(warehouse, counts):
    keys = ["01", "1", "a/b", "x=y%20z", "*?[{a,b}]", " é ", None]
    table = warehouse[COUNTS].replace(counts(*((key, 1) for key in keys)))
    assert_same_rows(table.read(), [(key, 1) for key in keys])
    for key in keys:
        assert_same_rows(table.read([key, "absent"]), [(key, 1)])
    assert table.read([]).isEmpty()


def test_replace_partitions_clears_expected_partitions_and_preserves_others(
    table, counts
):
    files_before = data_files(table)
    table.replace_partitions(counts(("c", 3)), expected=["b", "c", "d"])
    assert_same_rows(table.read(), [("a", 1), ("c", 3)])
    assert changed_partitions(files_before, data_files(table)) == {"b", "c"}


def test_append_ignores_orphan_files_from_aborted_write(table, counts):
    [committed_dir] = Path(table.path).glob("write=*")
    shutil.copytree(committed_dir, Path(table.path) / "write=killed")
    assert_same_rows(
        table.append(counts(("c", 3))).read(), [("a", 1), ("b", 2), ("c", 3)]
    )


def test_merge_is_idempotent_per_load_id(table, counts):
    files_before = data_files(table)
    merged = [
        table.merge(counts(("b", 5), ("c", 1)), add_up, load_id)
        for load_id in ("first", "second", "second")
    ]
    assert merged == [False, True, False]
    assert_same_rows(table.read(), [("a", 1), ("b", 7), ("c", 1)])
    assert changed_partitions(files_before, data_files(table)) == {"b", "c"}


def test_merge_interrupted_during_write_leaves_table_unchanged(table, counts):
    with expect_injected_failure():
        table.merge(
            counts(("b", 5)), lambda rows: with_injected_failure(add_up(rows)), "second"
        )
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    table.merge(counts(("b", 5)), add_up, "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 7)])


@pytest.mark.parametrize(("next_load", "expected"), [("second", 7), ("third", 12)])
def test_merge_interrupted_after_commit_is_applied_exactly_once(
    table, counts, next_load, expected
):
    with stop_after(files, "publish_text"):
        table.merge(counts(("b", 5)), add_up, "second")
    table.merge(counts(("b", 5)), add_up, next_load)
    assert_same_rows(table.read(), [("a", 1), ("b", expected)])


def test_merge_writes_rows_once(table, counts, monkeypatch):
    paths, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: paths.append(path) or write(writer, path),
    )
    table.merge(counts(("b", 5)), add_up, "second", follows="first")
    assert len(paths) == 1 and table.loads() == ["second"]


def test_compaction_produces_fewer_sorted_files_and_preserves_rows(spark, warehouse):
    table = warehouse[
        TableSpec("bronze", "days", {"day": "date"}, by_month("day"), order_by=("day",))
    ]
    loads = [
        [(date(2024, 1, 31 - load - offset),) for offset in (0, 20, 20)] + [(None,)]
        for load in range(9)
    ]
    for rows in [*loads, [(date(2024, 2, 1),)]]:
        table.append(create_literal_df(spark, rows, table.spec.columns).coalesce(1))
    rows_before = table.read().collect()
    with stop_after(DataFrameWriter, "parquet"):
        compact(table, max_file_rows=10)
    assert_same_rows(table.read(), rows_before)

    assert set(compact(table, max_file_rows=10)) == {"2024-01-01", None}
    assert_same_rows(table.read(), rows_before)
    assert (
        file_counts(table)
        .filter("largest > 10 OR files > 2 * ceil(rows / 10)")
        .isEmpty()
    )
    assert parquet_files(table) == set(data_files(table))
    for path in Path(table.path).glob("*/month_start=2024-01-01/*.parquet"):
        stored_days = pq.ParquetFile(path).read()["day"].to_pylist()
        assert stored_days == sorted(stored_days)
    assert compact(table, max_file_rows=10) == []
    assert table.read(period=Period.parse("2024-01-31..2024-02-02")).count() == 2


def test_releasing_scratch_deletes_only_files_created_in_its_scope(spark, counts):
    retained_df = materialize(counts(("a", 1)))
    with releasing_scratch(spark):
        [temporary_df] = run_concurrently(
            spark, [lambda: materialize(counts(("b", 2)))]
        )
        assert materialize(retained_df) is retained_df
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (retained_df, temporary_df)
    ] == [True, False]


def test_intermediate_results_are_written_to_checkpoint_dir(spark, counts):
    uris = materialize(counts(("a", 1))).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert uris and all(Path(checkpoint_dir).name in uri for uri in uris)


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
