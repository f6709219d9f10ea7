"""Compact the small files produced by frequent loads into fewer, sorted files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.storage.tables import Table

MAX_FILE_ROWS = 1_000_000


def file_counts(table: Table) -> DataFrame:
    """Return the file count, row count and largest file's row count per ``partition`` (cast to string)."""
    partition = F.col(table.spec.partitioning.column).cast("string").alias("partition")
    rows_per_file = table.scan().groupBy(partition, "_metadata.file_path").count()
    return rows_per_file.groupBy("partition").agg(
        F.count("*").alias("files"),
        F.sum("count").alias("rows"),
        F.max("count").alias("largest"),
    )


def compact(table: Table, max_file_rows: int = MAX_FILE_ROWS) -> list[str | None]:
    """Rewrite partitions that have a file over ``max_file_rows`` or more than twice the target file count.

    Data is unchanged, each new file follows the table's sort order, and the swap is atomic for readers.
    Returns the rewritten partitions; a second run is a no-op.
    """
    target_files = F.ceil(F.col("rows") / max_file_rows)
    to_compact = file_counts(table).filter(
        (F.col("files") > 2 * target_files) | (F.col("largest") > max_file_rows)
    )
    row_counts = {row.partition: row.rows for row in to_compact.collect()}
    if not row_counts:
        return []

    # Hash each partition's rows into one bucket per target file. Oversized buckets roll over into
    # additional files, which at most doubles the file count.
    partition_col = table.spec.partitioning.column
    sort_cols = table.spec.order_by
    df = table.scan(row_counts)
    num_buckets = sum(math.ceil(n / max_file_rows) for n in row_counts.values())
    bucket_counts = [
        F.lit(item)
        for name, n in row_counts.items()
        for item in (name or "", math.ceil(n / max_file_rows))
    ]
    row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    bucket_id = F.pmod(
        row_hash,
        F.create_map(*bucket_counts)[F.expr(f"nvl(string({partition_col}), '')")],
    )
    repartitioned = (
        df.withColumn("_lane", bucket_id)
        .repartition(2 * num_buckets, partition_col, "_lane")
        .drop("_lane")
    )
    writer = repartitioned.sortWithinPartitions(
        partition_col, *sort_cols
    ).write.partitionBy(partition_col)
    table.exchange(row_counts, writer.option("maxRecordsPerFile", max_file_rows))
    table.remove_unused()
    return list(row_counts)
