"""Flatten parallel arrays into rows, aligning their elements by position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = "list_idx"


def explode_to_child_table(
    parents: DataFrame, parent_id: str, array_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with ``parent_id``, zero-based ``list_idx`` and ``value``.

    Null elements are preserved; an empty or null array produces no rows.
    """
    elements = parents.select(
        parent_id, F.posexplode(array_col).alias(POSITION, "value")
    )
    return elements.withColumn(POSITION, F.col(POSITION).cast("bigint"))


def join_child_tables(parent_id: str, children: Mapping[str, DataFrame]) -> DataFrame:
    """Join child tables on parent id and position, renaming each ``value`` column to its key in ``children``.

    The other tables are left-joined to the first, so positions they lack become null.
    The composite join key is unique, so all joins share one evenly distributed shuffle key.
    """
    join_keys = [parent_id, POSITION]
    joined, *others = (
        child.select(*join_keys, F.col("value").alias(name))
        for name, child in children.items()
    )
    for other in others:
        # Force a sort-merge join: array data compresses so well that Spark would broadcast millions of rows.
        joined = joined.join(other.hint("merge"), join_keys, "left")
    return joined


def zip_lists(
    parents: DataFrame, keep_cols: Sequence[str], array_cols: Mapping[str, str]
) -> DataFrame:
    """Zip and explode arrays into one row per position without a join, padding shorter or null arrays with nulls.

    ``array_cols`` maps each output column to its source array column.
    """
    non_null_arrays = [
        F.coalesce(source, F.array()).alias(name) for name, source in array_cols.items()
    ]
    zipped = parents.select(*keep_cols, *non_null_arrays).select(
        *keep_cols, F.posexplode(F.arrays_zip(*array_cols)).alias(POSITION, "_entry")
    )
    return zipped.select(
        *keep_cols, F.col(POSITION).cast("bigint").alias(POSITION), "_entry.*"
    )
