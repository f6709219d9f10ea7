"""Count words or n-grams across a corpus and select the most frequent ones for broadcasting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from farelake.llm.text_arrays import (
    SMALL_SLICE_BYTES,
    counts_to_offsets,
    concat_ranges,
    slices,
)
from farelake.operators.lookup import lookup_join
from farelake.storage.scratch import materialize

# A task aggregates and flushes its buffers once they hold this many keys.
MAX_BUFFERED_KEYS = 6_000_000

# Above this many frequent-key candidates, count all keys instead of sending the candidates to every task.
_MAX_CANDIDATES = 1_000_000

# Maps a batch to its flattened 64-bit keys, the number of keys per row, and each row's group.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def iter_group_indices(
    counts: np.ndarray, groups: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct group with the indices of its keys, where row ``i`` has ``counts[i]`` keys."""
    starts = counts_to_offsets(counts)[:-1]
    for group in np.unique(groups).tolist():
        mask = groups == group
        yield group, concat_ranges(starts[mask], counts[mask])


def _count_keys_per_partition(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    key_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> GroupedData:
    """Return partial counts grouped by ``group`` and ``key``. Map-side aggregation avoids shuffling every occurrence.

    ``key_filter`` takes a group's buffered keys and their relative frequencies and returns a mask of the
    keys to emit. The rest are counted under a null key.
    """

    def flush_buffers(buffers: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        while buffers:
            group, chunks = buffers.popitem()
            keys, counts = np.unique(
                np.concatenate(chunks).view(np.int64), return_counts=True
            )
            if key_filter:
                mask = key_filter(keys, counts / counts.sum())
                keys = pa.concat_arrays([pa.array(keys[mask]), pa.nulls(1, pa.int64())])
                counts = np.append(counts[mask], counts[~mask].sum())
            yield pa.record_batch(
                {
                    "group": np.full(len(keys), group, np.int64),
                    "key": keys,
                    "count": counts,
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, num_buffered = defaultdict(list), 0
        for batch in slices(batches, SMALL_SLICE_BYTES):
            keys, counts, groups = extract_keys(batch)
            for group, indices in iter_group_indices(counts, groups):
                buffers[group].append(keys[indices])
            num_buffered += len(keys)
            if num_buffered >= MAX_BUFFERED_KEYS:
                yield from flush_buffers(buffers)
                num_buffered = 0
        yield from flush_buffers(buffers)

    return texts.mapInArrow(
        count_partition, "group bigint, key bigint, count bigint"
    ).groupBy("group", "key")


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count occurrences by ``group`` and ``key``."""
    return _count_keys_per_partition(texts, extract_keys).agg(
        F.sum("count").alias("count")
    )


def filter_by_min_share(counts: DataFrame, min_share: float) -> DataFrame:
    """Filter materialized ``counts`` to keys that account for at least ``min_share`` of their group's total."""
    totals = materialize(counts.groupBy("group").agg(F.sum("count").alias("total")))
    return lookup_join(counts.filter("key IS NOT NULL"), totals, "group").filter(
        F.col("count") >= F.col("total") * min_share
    )


def count_frequent_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    min_share: float,
    max_error: int,
    max_error_share: float,
) -> DataFrame:
    """Materialize counts like those of :func:`count_keys`, pooling rare keys under a null key to avoid shuffling them.

    Group totals are exact, as are the counts of keys that account for at least ``min_share`` of their group.
    Any other key is undercounted by at most ``max_error``, and by at most ``max_error_share`` of its group's total.
    """

    def run_count_pass(candidate_keys: np.ndarray, threshold: float) -> DataFrame:
        counts = _count_keys_per_partition(
            texts,
            extract_keys,
            lambda keys, shares: np.isin(keys, candidate_keys) | (shares >= threshold),
        )
        return materialize(
            counts.agg(F.sum("count").alias("count"), F.count("*").alias("lists"))
        )

    threshold = min(min_share / 2, max_error_share)
    approx_counts = run_count_pass(np.empty(0, np.int64), threshold)
    [total] = approx_counts.agg(F.expr("nvl(sum(count), 1)")).first()
    candidates = materialize(filter_by_min_share(approx_counts, min_share - threshold))
    # Every partial aggregate includes the null key, so a key that appears in as many of them has an exact count.
    unverified = candidates.join(
        approx_counts.filter("key IS NULL").select("group", "lists"),
        ["group", "lists"],
        "left_anti",
    )
    if total * threshold <= max_error and unverified.isEmpty():
        return approx_counts
    candidate_keys = (
        candidates.select("key").limit(_MAX_CANDIDATES + 1).toArrow()["key"].to_numpy()
    )
    return run_count_pass(
        candidate_keys,
        (
            min(max_error / total, threshold)
            if len(candidate_keys) <= _MAX_CANDIDATES
            else 0
        ),
    )


def find_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return the smallest power of two such that at most ``max_rows`` rows have a ``count`` at or above it."""
    histogram = (
        counts.groupBy(F.length(F.bin("count")).alias("digits"))
        .agg(F.count("*"))
        .collect()
    )
    cumulative_rows = 0
    for bit_length, num_rows in sorted(histogram, reverse=True):
        cumulative_rows += num_rows
        if cumulative_rows > max_rows:
            return 2**bit_length
    return 1
