"""Lookup joins that broadcast the smaller table only after checking its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.storage.files import input_within_limits
from farelake.storage.scratch import materialize

# Limit both bytes and rows: regular keys compress so well that a small file can hold a huge number of rows.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 1_000_000

STREAM_SALT_BUCKETS = 32


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the input files of ``lookup`` are within the limits.

    A lookup aggregated from a large table counts as large until it is materialized.
    """
    broadcast_enabled = not lookup.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and input_within_limits(
        lookup, BROADCAST_LIMIT_BYTES, BROADCAST_LIMIT_ROWS
    )


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if it is small enough, otherwise materialize it.

    A lookup with large input files is materialized and measured again. If it is still too large, it falls
    back to a shuffle join, where adaptive query execution (AQE) handles skew. This also requires
    materialization: AQE cannot split skewed partitions while the other side is partitioned by an aggregation.
    """
    if fits_broadcast(lookup):
        return F.broadcast(lookup)
    materialized = materialize(lookup)
    return F.broadcast(materialized) if fits_broadcast(materialized) else materialized


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df``, broadcasting a small lookup to avoid shuffling ``df``.

    Streaming queries have no AQE skew handling, so if the lookup is too large to broadcast, the stream is
    salted into ``STREAM_SALT_BUCKETS`` buckets and the lookup is replicated to each of them.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    prepared_lookup = prepare_lookup(lookup)
    if not df.isStreaming or fits_broadcast(prepared_lookup):
        return df.join(prepared_lookup, join_keys, how)
    salted_df = df.withColumn(
        "_lane", F.pmod(F.hash(*df.columns), F.lit(STREAM_SALT_BUCKETS))
    )
    replicated_lookup = prepared_lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_lane"], how).drop("_lane")
