"""Partition the trigrams of a corpus into *shards* by middle word, processing a subset of the words per pass.

A trigram's context and its trailing bigram both contain its middle word, so one shard can count all three.
To limit skew, hot words are salted into buckets (``lanes``) on several shards, each with partial bigram counts.
A context stays in one bucket unless its first word is also hot, as only then can it be too large for a bucket.
Nearly all word trigrams are unique, and together they are several times the size of the input text.
They are therefore shuffled as packed blocks over several passes (``waves``), with only one pass on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from farelake.llm.counting import KeyExtractor, find_count_threshold
from farelake.llm.kneser_ney import BOUNDARY_TOKEN
from farelake.llm.text_arrays import (
    SMALL_SLICE_BYTES,
    counts_to_offsets,
    lookup_sorted,
    splitmix64,
    mark_run_starts,
    slices,
    sort_hashes,
)
from farelake.llm.trigram_blocks import (
    BLOCK_SCHEMA,
    NUM_CODES,
    TEXT_DTYPE,
    Codebook,
    PackedColumns,
    build_block_batch,
)

SHARD_TOKENS = 600_000
# Each pass rescans the input, so use only enough to keep a pass below the input size, and none much smaller than WAVE_TOKENS.
MAX_PASSES = 6
WAVE_TOKENS = 6_000_000

_MAX_HOT_WORDS = 1_000_000
_BUFFERED_TRIGRAMS = 500_000
_RECORDS_PER_CHUNK = 40_000


def hot_word_threshold() -> int:
    """Return the minimum count at which a word is assigned to shards by frequency rather than by hash."""
    return SHARD_TOKENS // 3


def _word_keys(columns: np.ndarray) -> np.ndarray:
    return columns[2] ^ columns[0] >> 1 << 1


def _context_keys(columns: np.ndarray) -> np.ndarray:
    return splitmix64(_word_keys(columns) + 1) ^ columns[1]


def _bigram_keys(columns: np.ndarray) -> np.ndarray:
    return splitmix64(~_word_keys(columns)) ^ columns[3]


def _trigram_keys(columns: np.ndarray) -> np.ndarray:
    return splitmix64(_context_keys(columns)) ^ columns[3]


def _fast_mod(hashes: np.ndarray, divisor: int) -> np.ndarray:
    """Return the low 32 bits modulo ``divisor``. NumPy divides by a constant much faster than it computes a remainder."""
    low_bits = hashes.astype(np.uint32, copy=False)
    return low_bits - low_bits // divisor * divisor


def _extract_pass_trigrams(
    words: np.ndarray,
    counts: np.ndarray,
    groups: np.ndarray,
    texts: np.ndarray,
    pass_index: int,
    num_passes: int,
) -> np.ndarray:
    """Return the ``Trigrams`` columns for middle words that hash to this pass, plus the text index and a count of 1."""
    # Each text is enclosed in boundary tokens, and every token except the first and last is a middle word.
    tokens = np.insert(
        words, np.append([0, 0], counts_to_offsets(counts)[1:]), BOUNDARY_TOKEN
    )
    hashes = tokens[1:-1].astype(np.uint32) ^ np.repeat(
        (groups & -2).astype(np.uint32), counts + 1
    )
    selected = np.flatnonzero(_fast_mod(hashes, num_passes) == pass_index)
    trigrams_per_text = np.diff(
        np.searchsorted(selected, counts_to_offsets(counts + 1))
    )
    columns = np.empty((6, len(selected)), np.uint64)
    columns[0], columns[4], columns[5] = (
        np.repeat(groups, trigrams_per_text),
        np.repeat(texts, trigrams_per_text),
        1,
    )
    for offset in range(3):
        tokens[offset:].take(selected, out=columns[1 + offset], mode="clip")
    columns[1, columns[2] == BOUNDARY_TOKEN] = BOUNDARY_TOKEN
    return columns


class UniqueKeys:
    """The sorted distinct hashes (``keys``), an input index for each key (``at``), and the inverse indices (``of``)."""

    def __init__(self, hashes: np.ndarray) -> None:
        order, sorted_hashes = sort_hashes(hashes)
        is_run_start = mark_run_starts(sorted_hashes)
        run_starts = np.flatnonzero(is_run_start)
        self.keys = sorted_hashes.take(run_starts)
        self.at = order.take(run_starts)
        self.of = np.empty_like(order)
        self.of[order] = np.cumsum(is_run_start.astype(np.int64)) - 1


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning plan with an even number of passes (``waves``) and ``shards`` shards per pass.

    For each hot word in ``busy``, ``first`` holds its first shard and ``lanes`` its number of salt buckets.
    """

    waves: int
    shards: int
    busy: np.ndarray
    first: np.ndarray
    lanes: np.ndarray
    codebook: Codebook

    @classmethod
    def of(cls, word_counts_df: DataFrame) -> ShardLayout:
        """Build a layout from the output of :func:`count_frequent_keys`. It affects load balancing, not results."""
        [total_tokens] = word_counts_df.agg(F.expr("nvl(sum(count), 0)")).first()
        num_passes = min(2 * (total_tokens // (2 * WAVE_TOKENS) + 1), MAX_PASSES)
        by_word = word_counts_df.filter("key IS NOT NULL").groupBy(
            "key", F.expr("group & -2 AS pair")
        )
        candidates_df = by_word.agg(F.sum("count").alias("count")).filter(
            F.col("count") >= hot_word_threshold()
        )
        hot_words = candidates_df.filter(
            F.col("count") >= find_count_threshold(candidates_df, _MAX_HOT_WORDS)
        ).toArrow()
        codebook = Codebook.of(word_counts_df)
        keys = hot_words["key"].to_numpy() ^ codebook.numbers(
            hot_words["pair"].to_numpy()
        )
        keys, indices = np.unique(keys.view(np.uint64), return_index=True)
        num_buckets = (
            hot_words["count"].to_numpy()[indices].view(np.uint64)
            // (2 * hot_word_threshold())
            + 1
        )
        pass_order = np.argsort(keys.astype(np.uint32) % num_passes)
        first_shards = np.empty_like(num_buckets)
        first_shards[pass_order] = counts_to_offsets(num_buckets[pass_order])[:-1]
        return cls(
            num_passes,
            total_tokens // (num_passes * SHARD_TOKENS) + 1,
            keys,
            first_shards,
            num_buckets,
            codebook,
        )

    def lanes_of(self, columns: np.ndarray) -> np.ndarray:
        """Return the number of salt buckets for each trigram's middle word. The start-of-text token is always salted."""
        return np.where(
            columns[2] == BOUNDARY_TOKEN,
            2 * self.shards,
            lookup_sorted(self.busy, self.lanes, _word_keys(columns), 1),
        )

    def starts_busy(self, columns: np.ndarray) -> np.ndarray:
        """Return whether each trigram starts with a hot word or the start-of-text token."""
        is_hot = lookup_sorted(
            self.busy,
            np.ones(len(self.busy), bool),
            columns[1] ^ columns[0] >> 1 << 1,
            False,
        )
        return is_hot | (columns[1] == BOUNDARY_TOKEN)

    def _shards_at(self, buckets: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
        shard_ids = _fast_mod(buckets, self.shards) * self.waves + _fast_mod(
            word_keys, self.waves
        )
        return shard_ids.astype(np.min_scalar_type(self.shards * self.waves))

    def shards_of(self, columns: np.ndarray, salt_hashes: np.ndarray) -> np.ndarray:
        """Return each trigram's shard id, using ``salt_hashes`` to select one of its middle word's salt buckets."""
        word_keys = _word_keys(columns)
        first_shards = lookup_sorted(self.busy, self.first, word_keys, word_keys >> 32)
        return self._shards_at(
            first_shards + salt_hashes % self.lanes_of(columns), word_keys
        )

    def _packed(self, columns: np.ndarray, with_texts: bool) -> PackedColumns:
        """Assign shards and pack ``columns``. Duplicate records of hot words can be numerous, so they are pre-aggregated."""
        word_keys = _word_keys(columns)
        shard_ids = self._shards_at(word_keys >> 32, word_keys)
        # Prefilter on the low 16 bits of the hash so that most words skip the binary search.
        is_hot_code = np.zeros(NUM_CODES, bool)
        is_hot_code[self.busy.astype(np.uint16)] = True
        candidate_indices = np.flatnonzero(
            is_hot_code.take(word_keys.view(np.int64) & NUM_CODES - 1)
            | (columns[2] == BOUNDARY_TOKEN)
        )
        if len(candidate_indices):
            candidates = columns.take(candidate_indices, axis=1)
            context_hashes = splitmix64(_context_keys(candidates))
            trigram_hashes = context_hashes ^ candidates[3]
            shard_ids[candidate_indices] = self.shards_of(
                candidates,
                np.where(self.starts_busy(candidates), trigram_hashes, context_hashes),
            )
            order, sorted_hashes = sort_hashes(
                splitmix64(trigram_hashes + (candidates[0] * NUM_CODES + candidates[4]))
            )
            run_starts = np.flatnonzero(mark_run_starts(sorted_hashes))
            columns[5, candidate_indices] = 0
            columns[5, candidate_indices[order[run_starts]]] = np.diff(
                run_starts, append=len(order)
            )
        nonzero_indices = np.flatnonzero(columns[5] > 0)
        return self.codebook.pack(
            columns.take(nonzero_indices, axis=1),
            shard_ids.take(nonzero_indices),
            with_texts,
        )

    def parcels(
        self,
        batches: Iterator[pa.RecordBatch],
        extract_words: KeyExtractor,
        pass_index: int,
        num_passes: int,
        id_col: str | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of packed trigram blocks for one input partition. This is the map side of :meth:`deal`."""
        chunks = []
        num_buffered = 0
        buffered_texts = np.empty(0, TEXT_DTYPE)
        for batch in slices(batches, SMALL_SLICE_BYTES):
            if (
                num_buffered >= _BUFFERED_TRIGRAMS
                or len(buffered_texts) + len(batch) > NUM_CODES
            ):
                yield build_block_batch(chunks, buffered_texts)
                chunks = []
                num_buffered = 0
                buffered_texts = buffered_texts[:0]
            words, counts, groups = extract_words(batch)
            text_ids = []
            text_indices = np.zeros(len(batch), np.int64)
            if id_col:
                text_ids, text_indices = np.unique(
                    batch[id_col].to_numpy(), return_inverse=True
                )
            columns = _extract_pass_trigrams(
                words,
                counts,
                self.codebook.numbers(groups),
                text_indices,
                pass_index,
                num_passes,
            )
            if columns.size:
                texts = np.empty(len(text_ids), TEXT_DTYPE)
                if id_col:
                    texts["text"], texts["tokens"] = text_ids, np.bincount(
                        columns[4].view(np.int64), minlength=len(text_ids)
                    )
                    columns[4] += len(buffered_texts)
                chunks.append(self._packed(columns, bool(id_col)))
                num_buffered = num_buffered + columns.shape[1]
                buffered_texts = np.concatenate([buffered_texts, texts])
        if chunks:
            yield build_block_batch(chunks, buffered_texts)

    def deal(
        self,
        texts: DataFrame,
        extract_words: KeyExtractor,
        pass_index: int,
        num_passes: int,
        id_col: str | None = None,
    ) -> GroupedData:
        """Shuffle the trigrams of one pass and group them by shard. ``num_passes`` must divide ``self.waves``.

        If ``id_col`` is given, each trigram can be traced back to its source text.
        """
        blocks_df = texts.mapInArrow(
            lambda batches: self.parcels(
                batches, extract_words, pass_index, num_passes, id_col
            ),
            BLOCK_SCHEMA,
        )
        return self.by_shard(blocks_df, num_passes)

    def by_shard(self, df: DataFrame, num_passes: int) -> GroupedData:
        """Repartition and group the rows of one pass by shard, with about as many partitions as the pass has shards."""
        return df.repartition(
            self.shards * self.waves // num_passes + 1, "shard"
        ).groupBy("shard")


def split_into_chunks(records: np.ndarray) -> list[np.ndarray]:
    """Split a shard's record indices into chunks by middle word, as counting needs far more memory than the records."""
    num_chunks = records.shape[1] // _RECORDS_PER_CHUNK + 1
    chunk_ids = (((_word_keys(records) * 40_503 & 0xFFFF) * num_chunks) >> 16).astype(
        np.min_scalar_type(num_chunks)
    )
    chunks = np.split(
        np.argsort(chunk_ids, kind="stable"), np.cumsum(np.bincount(chunk_ids))
    )
    return [indices for indices in chunks if len(indices)]


def sum_by_group(counts: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Sum each row of ``counts`` by ``group_ids``."""
    sums = np.zeros((len(counts), group_ids.max() + 1), np.int64)
    for row_sums, row in zip(sums, counts.astype(np.int64, copy=False)):
        np.add.at(row_sums, group_ids, row)
    return sums


def count_stats_by_group(counts: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return, per fold and group, the sum of ``counts`` and how many of them are 1, 2 and 3 or more."""
    num_groups = group_ids.max() + 1
    bins = np.minimum(counts, 3)
    bins *= 2 * num_groups
    bins += group_ids
    bins[1] += num_groups
    stats = np.bincount(bins.ravel(), minlength=8 * num_groups).reshape(
        4, 2, num_groups
    )
    stats[0] = sum_by_group(counts, group_ids)
    return stats


class Shard:
    """The ``records`` of one shard chunk, their distinct ``trigrams``, and counts for each of a language's two folds.

    ``contexts``, ``bigrams`` and ``words`` are the first two, the last two and the middle tokens of the trigrams.
    Bigram and word counts are continuation counts: the number of distinct preceding tokens. The ``*_tallies`` arrays
    summarize the counts of the tokens following a context or word: their sum, and how many are 1, 2 and 3 or more.
    """

    def __init__(self, records: np.ndarray) -> None:
        self.records = records
        unique_trigrams = UniqueKeys(_trigram_keys(self.records))
        self.trigram_of, self.trigrams = unique_trigrams.of, self.records[:4].take(
            unique_trigrams.at, axis=1
        )
        self.contexts, self.bigrams, self.words = (
            UniqueKeys(key_fn(self.trigrams))
            for key_fn in (_context_keys, _bigram_keys, _word_keys)
        )
        self.halves, self.uses = (self.records[0] & 1).view(np.int64), self.records[
            -1
        ].view(np.int64)
        self.trigram_counts = sum_by_group(
            self.uses * (self.halves == [[0], [1]]), self.trigram_of
        )
        self.context_tallies = count_stats_by_group(
            self.trigram_counts, self.contexts.of
        )
        self.bigram_counts = sum_by_group(self.trigram_counts > 0, self.bigrams.of)
        self.word_tallies = count_stats_by_group(
            self.bigram_counts, self.words.of[self.bigrams.at]
        )
        self.word_counts = sum_by_group(
            self.context_tallies[0] > 0, self.words.of[self.contexts.at]
        )
