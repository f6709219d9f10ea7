"""Deduplicate rows by key, and find rows that are not yet in a table.

Both use aggregations rather than windows or joins, so the rows of a key are never buffered together. When
deduplicating by key, partial aggregation reduces even a heavily skewed key to one row per task before the
shuffle. Full-row duplicates are rare, so full rows are first hash-partitioned to a fixed target size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.bloom import BloomFilter
from farelake.storage.scratch import materialize
from farelake.storage.tables import Table

# Column holding the hash of all other columns in tables written by :func:`append_unseen`.
ROW_HASH = "row_hash"

# Target number of rows per task when comparing full rows.
TASK_ROWS = 250_000


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each combination of ``keys``.

    Null keys form a group, strings compare by code point and nulls sort lowest. The remaining columns
    break ties, so the result is independent of input order. ``count_as`` adds a column with the group size.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    deduplicated = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_kept"), *count_exprs
    )
    return deduplicated.select("*", "_kept.*").select(
        *rows.columns, *([count_as] if count_as else [])
    )


def is_duplicate_candidate(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate matching all duplicates on ``columns``, with few false positives. Shuffles only hashes."""
    row_hash = F.xxhash64(*columns)
    duplicate_hashes = (
        rows.groupBy(row_hash.alias(ROW_HASH))
        .count()
        .filter("count > 1")
        .select(ROW_HASH)
    )
    return BloomFilter(duplicate_hashes).may_contain(row_hash)


def _repartition_by_hash(rows: DataFrame, count: int) -> DataFrame:
    """Repartition by ``ROW_HASH``, scaling the number of partitions with the approximate row ``count``."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(count // TASK_ROWS + 1, parallelism), ROW_HASH)


def find_new_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` not yet in ``table``, with their ``ROW_HASH``. The comparison is null-safe.

    Identical rows share a partition, so only the hashes of overlapping partitions are scanned at first. Full
    rows are read from partitions with a matching hash, and shuffled only if they pass the Bloom filter.
    """
    data_cols = [name for name in table.spec.columns if name != ROW_HASH]
    rows = rows.select(*data_cols, F.xxhash64(*data_cols).alias(ROW_HASH))
    overlapping_partitions = table.exists() and table.partitions().intersection(
        table.partitions_of(rows)
    )
    row_count = rows.count()
    if not overlapping_partitions:
        return _repartition_by_hash(rows, row_count).distinct()
    hashes = materialize(
        _repartition_by_hash(rows.select(ROW_HASH), row_count).distinct()
    )
    may_match = BloomFilter(hashes).may_contain(F.col(ROW_HASH))
    matches = (
        table.scan(overlapping_partitions)
        .filter(may_match)
        .join(hashes, ROW_HASH, "left_semi")
    )
    matched_partitions = (
        matches.selectExpr(f"string({table.spec.partitioning.column})")
        .distinct()
        .collect()
    )
    existing = table.read([partition for (partition,) in matched_partitions]).filter(
        may_match
    )
    combined = rows.withColumn("_seen", F.lit(False)).unionByName(
        existing.withColumn("_seen", F.lit(True))
    )
    grouped = _repartition_by_hash(combined, row_count).groupBy(*rows.columns)
    return grouped.agg(F.max("_seen").alias("_seen")).filter("NOT _seen").drop("_seen")


def append_unseen(table: Table, rows: DataFrame) -> None:
    """Idempotently append the distinct ``rows`` that are not yet in ``table``."""
    table.append(find_new_rows(table, rows))
