"""Compare results as multisets of rows, with each other or against a job's reference SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from farelake.plain_sql import plain_sql, with_common_ctes
from farelake.sources.schemas import SOURCE_TABLES

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``source_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def select(source_dir: str, statement: str) -> list[tuple]:
    """Run ``statement`` against the raw tables and common CTEs, and return its rows."""
    with connect(source_dir) as connection:
        return connection.sql(with_common_ctes(statement)).fetchall()


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error does not change the row order."""
    exact_key = [
        str(value) if value is not None and not isinstance(value, float) else ""
        for value in row
    ]
    approx_key = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return exact_key, approx_key


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, job: Callable, source_dir: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the reference SQL for ``job``."""
    with connect(source_dir) as connection:
        expected = connection.sql(plain_sql(job))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df, expected.fetchall())
