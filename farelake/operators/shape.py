"""Helpers for schema alignment, unions and repartitioning small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.storage.files import input_within_limits

ROW_GROUP_BYTES = 128 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``schema``. Input names match case-insensitively; missing columns are null."""
    source_cols = {name.lower(): F.col(f"`{name}`") for name in df.columns}
    return df.select(
        *(
            source_cols.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which aggregates ignore, so fixed-shape reports return rows for empty input."""
    return union_all([df, df.sparkSession.range(1, numPartitions=1).select()])


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work, such as parsing.

    A Parquet row group is read by a single task, so an input with few row groups leaves cores idle.
    An input large enough to have a row group per core is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, unique_key)
        if input_within_limits(df, cores * ROW_GROUP_BYTES)
        else df
    )
