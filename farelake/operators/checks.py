"""Data quality checks. Any number of checks can be evaluated in a single pass over a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import timestamp_ntz_literal, seconds_between
from farelake.functions.numbers import nan_to_null
from farelake.operators.lookup import lookup_join
from farelake.operators.stats import percent_of_total
from farelake.storage.scratch import materialize

RESULT_COLUMNS = {
    "check_name": "string",
    "stage": "string",
    "rows_checked": "bigint",
    "violations": "bigint",
    "passed": "boolean",
}


class CheckFailedError(RuntimeError):
    """Raised when a check that downstream tables depend on finds violations."""


@dataclass(frozen=True)
class Check:
    """A named check for a pipeline stage, with aggregate expressions counting checked rows and violations."""

    name: str
    stage: str
    rows_checked: Column
    violations: Column


def row_check(
    name: str, stage: str, is_violation: Column, row_filter: Column | None = None
) -> Check:
    """Build a check that counts rows where ``is_violation`` is true, optionally restricted by ``row_filter``."""
    if row_filter is None:
        return Check(name, stage, F.count("*"), F.count_if(is_violation))
    return Check(
        name, stage, F.count_if(row_filter), F.count_if(row_filter & is_violation)
    )


def non_negative(
    name: str, stage: str, column: str, row_filter: Column | None = None
) -> Check:
    """Build a check that counts negative values. Nulls pass."""
    return row_check(name, stage, F.col(column) < 0, row_filter)


def not_null(column: str, stage: str, row_filter: Column | None = None) -> Check:
    return row_check(f"{column}_not_null", stage, F.isnull(column), row_filter)


def unique(name: str, stage: str, column: str) -> Check:
    """Build a check that counts non-null duplicates, excluding the first occurrence of each value."""
    return Check(name, stage, F.count("*"), F.count(column) - F.count_distinct(column))


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per check and ``by`` group. Also supports streaming DataFrames."""
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.stage).alias("stage"),
            check.rows_checked.alias("rows_checked"),
            check.violations.alias("violations"),
        )
        for check in checks
    ]
    totals = df.groupBy(*by).agg(F.array(*result_structs).alias("results"))
    return totals.select(*by, F.inline("results")).withColumn(
        "passed", F.expr("violations = 0")
    )


def require_passed(results: DataFrame) -> None:
    """Raise :class:`CheckFailedError` listing the failed checks in ``results``, if there are any."""
    failed = results.filter("NOT passed").collect()
    if failed:
        raise CheckFailedError(
            "; ".join(
                f"{row.check_name}: {row.violations} violations" for row in failed
            )
        )


def measure_freshness(
    df: DataFrame, timestamp_col: str, as_of: datetime, max_lag_seconds: int
) -> DataFrame:
    """Return one row with the ``latest`` timestamp up to ``as_of``, its lag and the count of future-dated rows."""
    now = timestamp_ntz_literal(as_of)
    timestamp = F.col(timestamp_col)
    summary = df.agg(
        F.max(F.when(timestamp <= now, timestamp)).alias("latest"),
        F.count_if(timestamp > now).alias("future_rows"),
    )
    lag = seconds_between("latest", now)
    return summary.select(
        "latest",
        lag.alias("lag_seconds"),
        "future_rows",
        F.coalesce(lag <= max_lag_seconds, F.lit(False)).alias("passed"),
    )


def find_duplicate_keys(lookup: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null ``key`` values that would fan out a join, with row counts in ``matches``."""
    return (
        lookup.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("matches"))
        .filter("matches > 1")
    )


def _histograms(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``by`` group, ``column_name`` and ``value``, treating NaN as null.

    Partial aggregation means each value is shuffled once per task rather than once per row.
    """
    values = F.array(*(nan_to_null(name) + 0.0 for name in columns))
    unpivoted = df.select(*by, F.posexplode(values).alias("position", "value"))
    counts = unpivoted.groupBy(*by, "position", "value").agg(F.count("*").alias("rows"))
    return counts.select(
        *by,
        F.lit(list(columns))[F.col("position")].alias("column_name"),
        "value",
        "rows",
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact counts, min and max per numeric column and ``by`` group. Null and NaN count as missing."""
    histograms = _histograms(df, columns, by)
    return histograms.groupBy(*by, "column_name").agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(if(value IS NULL, rows, 0)) AS missing_count"),
        F.expr("sum(if(value < 0, rows, 0)) AS negative_count"),
        F.expr("sum(if(value = 0, rows, 0)) AS zero_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )


def measure_distribution_drift(
    df: DataFrame, features: Sequence[str], batch: str
) -> DataFrame:
    """Measure drift in low-cardinality numeric ``features`` between each ``batch`` and the ``previous`` one.

    ``moved_percentage`` is the total variation distance: the share of rows that must change value for the
    distributions to match. ``most_grown_value`` is the value whose share rose most, by ``growth_points``.
    """
    counts = materialize(_histograms(df, features, [batch])).withColumnRenamed(
        "column_name", "feature"
    )
    shares = counts.withColumn(
        "share", percent_of_total("rows", [batch, "feature"])
    ).withColumnRenamed(batch, "side")
    batch_pairs = (
        counts.select(batch)
        .distinct()
        .withColumn("previous", F.lag(batch).over(Window.orderBy(batch)))
        .dropna()
    )
    signed_batches = batch_pairs.selectExpr(
        "*", f"stack(2, `{batch}`, 1, previous, -1) AS (side, sign)"
    )
    keys = [batch, "previous", "feature"]
    grouped = lookup_join(shares, signed_batches, "side", "inner").groupBy(
        *keys, "value"
    )
    return (
        grouped.agg(F.expr("sum(sign * share) AS change"))
        .groupBy(*keys)
        .agg(
            F.expr("sum(abs(change)) / 2 AS moved_percentage"),
            F.expr("max(struct(change, value)).value AS most_grown_value"),
            F.expr("max(change) AS growth_points"),
        )
    )
