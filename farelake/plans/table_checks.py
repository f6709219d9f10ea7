"""Data quality checks for the layer tables, and persistence of their results."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation

from farelake.operators.checks import (
    RESULT_COLUMNS,
    Check,
    non_negative,
    not_null,
    run_checks,
    unique,
)
from farelake.storage.scratch import create_literal_df
from farelake.storage.tables import TableSpec, Warehouse


def trip_checks(stage: str, row_filter: Column | None = None) -> list[Check]:
    return [non_negative("distance_not_negative", stage, "trip_distance", row_filter)]


def zone_checks(stage: str) -> list[Check]:
    return [unique("zone_id_unique", stage, "location_id")]


def silver_checks(stage: str, row_filter: Column | None = None) -> list[Check]:
    return [
        not_null("pickup_borough", stage, row_filter),
        not_null("total_amount", stage, row_filter),
    ]


def results_table_spec(table: TableSpec) -> TableSpec:
    """Return the spec of the table that stores the latest check results for ``table``."""
    return TableSpec("checks", table.full_name, RESULT_COLUMNS)


def record_checks(
    warehouse: Warehouse, table: TableSpec, checks: Sequence[Check]
) -> DataFrame:
    """Run ``checks`` on the stored ``table``, then save and return the results. Failed checks do not raise."""
    return (
        warehouse[results_table_spec(table)]
        .replace(run_checks(warehouse[table].read(), checks))
        .read()
    )


def replace_and_check(
    warehouse: Warehouse, table: TableSpec, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Overwrite ``table``, then save and return the results of the row-level ``checks``.

    Unlike :func:`record_checks`, this collects the counts during the write to avoid a second scan.
    """
    observation = Observation()
    count_exprs = [
        (
            check.rows_checked.alias(f"{check.name} rows"),
            check.violations.alias(check.name),
        )
        for check in checks
    ]
    warehouse[table].replace(df.observe(observation, *chain.from_iterable(count_exprs)))
    metrics = observation.get
    result_rows = [
        (check.name, check.stage, metrics[f"{check.name} rows"], metrics[check.name])
        for check in checks
    ]
    results = create_literal_df(
        warehouse.spark, [(*row, not row[-1]) for row in result_rows], RESULT_COLUMNS
    )
    warehouse[results_table_spec(table)].replace(results)
    return results
