"""Load trip files with schema drift in their column names and types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farelake.operators.shape import conform_to_schema, union_all
from farelake.parallel import run_concurrently
from farelake.sources.schemas import TRIP_COLUMNS
from farelake.storage.scratch import create_literal_df
from farelake.storage.tables import BY_SOURCE_FILE, TableSpec, Warehouse

STANDARD_TRIPS = TableSpec("bronze", "standard_trips", TRIP_COLUMNS, BY_SOURCE_FILE)
DRIFT_REPORT = TableSpec(
    "checks",
    "schema_drift",
    dict.fromkeys(
        ("path", "column_name", "drift", "found_type", "standard_type"), "string"
    ),
)


def diff_schemas(
    schema: StructType, expected_types: Mapping[str, str]
) -> Iterator[tuple[str, str, str | None, str | None]]:
    """Yield ``(name, drift, actual_type, expected_type)`` for each ``missing``, ``retyped`` or ``unknown`` column."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    for name, data_type in expected_types.items():
        if actual_types.get(name) != data_type:
            yield name, (
                "retyped" if name in actual_types else "missing"
            ), actual_types.get(name), data_type
    for name, data_type in actual_types.items():
        if name not in expected_types:
            yield name, "unknown", data_type, None


def load_drifted_files(warehouse: Warehouse, paths: Sequence[str]) -> DataFrame:
    """Load the Parquet files at ``paths`` into one table with the standard schema and write a drift report.

    Files with the same schema share one scan, so the query plan grows with the number of schemas, not files.
    """
    spark = warehouse.spark
    source_dfs = run_concurrently(
        spark, [partial(spark.read.format("parquet").load, path) for path in paths]
    )
    paths_by_schema: dict[StructType, list[str]] = defaultdict(list)
    report_rows = []
    for path, df in zip(paths, source_dfs):
        paths_by_schema[df.schema].append(path)
        report_rows += [
            (path, *difference) for difference in diff_schemas(df.schema, TRIP_COLUMNS)
        ]
    warehouse[DRIFT_REPORT].replace(
        create_literal_df(spark, report_rows, DRIFT_REPORT.columns)
    )
    scans = [
        spark.read.schema(schema).parquet(*group_paths)
        for schema, group_paths in paths_by_schema.items()
    ]
    conformed_dfs = [conform_to_schema(scan, TRIP_COLUMNS) for scan in scans] or [
        create_literal_df(spark, [], TRIP_COLUMNS)
    ]
    return warehouse[STANDARD_TRIPS].replace(union_all(conformed_dfs)).read()
