"""Trigram models with interpolated, modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Each text belongs to a *group*. Two groups whose IDs differ only in the lowest bit are the folds of a
*pair*, and each fold is scored by the model trained on the other. Spark computes the n-gram counts of
all orders, the discounts and the probability of every trigram. The most frequent trigrams are broadcast,
and the rest are looked up with a join.

Tokens are represented as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.counting import find_count_threshold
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
    TEXT_DTYPE,
    Codebook,
    build_block_batch,
)
from farelake.operators.lookup import lookup_join
from farelake.storage.scratch import ddl, materialize

NGRAM_ORDER = 3
TOKEN_COLUMNS = ("first", "second", "third")

# Used both as start-of-text padding and as the end-of-text token to predict.
BOUNDARY_TOKEN = 0

_FOLDS = (0, 1)
# A trigram's key is the XOR of its group and its tokens, with the tokens rotated left by these bit counts.
_HASH_ROTATIONS = (43, 22, 1)
# A task aggregates and flushes its buffer once it holds this many trigrams.
_MAX_BUFFERED_TRIGRAMS = 1_500_000


@dataclass(frozen=True)
class Trigrams:
    """A batch of trigrams stored as four ``columns`` (group and three tokens), with trigram ``counts`` per text."""

    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, token_counts: np.ndarray, groups: np.ndarray
    ) -> Trigrams:
        """Build one trigram ending at each token and one at each end of text, given the token count of each text."""
        columns = [
            np.insert(
                tokens.view(np.int64),
                counts_to_offsets(token_counts)[1:],
                BOUNDARY_TOKEN,
            )
        ]
        for _ in range(1, NGRAM_ORDER):
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][counts_to_offsets(token_counts + 1)[:-1]] = BOUNDARY_TOKEN
        return cls(
            np.stack([np.repeat(groups, token_counts + 1), *columns]), token_counts + 1
        )

    def common_costs(
        self, common_keys: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's total cost for trigrams in the sorted ``common_keys``, and its unmatched trigram keys."""
        keys = _hash_trigrams(self.columns)
        text_starts = counts_to_offsets(self.counts)[:-1]
        order, sorted_keys = sort_hashes(keys.view(np.uint64))
        run_starts = np.flatnonzero(mark_run_starts(sorted_keys))
        trigram_costs = np.empty(len(keys))
        run_costs = lookup_sorted(
            common_keys, costs, sorted_keys[run_starts].view(np.int64), np.nan
        )
        trigram_costs[order] = np.repeat(
            run_costs, np.diff(run_starts, append=len(keys))
        )
        is_rare = np.isnan(trigram_costs)
        rare_offsets = counts_to_offsets(
            np.add.reduceat(is_rare, text_starts, dtype=np.int64)
        ).astype(np.int32)
        return np.add.reduceat(
            np.where(is_rare, 0, trigram_costs), text_starts
        ), pa.ListArray.from_arrays(rare_offsets, keys[is_rare])


def _hash_trigrams(columns: np.ndarray) -> np.ndarray:
    keys, *tokens = columns.view(np.uint64)
    for token, bits in zip(tokens, _HASH_ROTATIONS):
        keys = keys ^ (token << bits | token >> 64 - bits)
    return keys.view(np.int64)


def _trigram_hash_column(group: Column) -> Column:
    """Build the Spark expression equivalent to :func:`_hash_trigrams` over ``group`` and ``TOKEN_COLUMNS``."""
    key = group
    for token, bits in zip(TOKEN_COLUMNS, _HASH_ROTATIONS):
        key = key.bitwiseXOR(
            F.shiftleft(token, bits).bitwiseOR(F.shiftrightunsigned(token, 64 - bits))
        )
    return key


def _group_equal_trigrams(
    columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order that groups equal trigrams into runs, and the start index and hash of each run."""
    order, hashes = sort_hashes(splitmix64(_hash_trigrams(columns).view(np.uint64)))
    run_starts = np.flatnonzero(mark_run_starts(hashes))
    return order, run_starts, hashes[run_starts]


def count_trigrams(
    texts_df: DataFrame,
    extract_trigrams: Callable[[pa.RecordBatch], Trigrams],
    codebook: Codebook,
    n_shards: int,
) -> DataFrame:
    """Count trigrams by ``group`` and ``TOKEN_COLUMNS``, merging packed partial counts in ``n_shards`` shards."""
    column_names = ["group", *TOKEN_COLUMNS, "count"]

    def flush_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.concatenate(buffer, axis=1)
        buffer.clear()
        order, run_starts, hashes = _group_equal_trigrams(columns)
        columns = columns.take(order[run_starts], axis=1)
        counts = np.diff(run_starts, append=len(order))
        shard_ids = (hashes % n_shards).astype(np.min_scalar_type(n_shards))
        partial_counts = [
            codebook.numbers(columns[0]),
            *columns[1:].view(np.uint64),
            None,
            counts,
        ]
        return build_block_batch(
            [codebook.pack(partial_counts, shard_ids, with_texts=False)],
            np.empty(0, TEXT_DTYPE),
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slices(batches, SMALL_SLICE_BYTES):
            buffer.append(extract_trigrams(batch).columns)
            if sum(chunk.shape[1] for chunk in buffer) >= _MAX_BUFFERED_TRIGRAMS:
                yield flush_buffer(buffer)
        if buffer:
            yield flush_buffer(buffer)

    def merge_counts(blocks: pa.Table) -> pa.Table:
        columns = codebook.unpack(blocks, with_texts=False).view(np.int64)
        columns[0] = codebook.pairs[columns[0] >> 1] + (columns[0] & 1)
        order, run_starts, _ = _group_equal_trigrams(columns[:4])
        return pa.table(
            [
                *columns[:4].take(order[run_starts], axis=1),
                np.add.reduceat(columns[5, order], run_starts),
            ],
            column_names,
        )

    blocks_by_shard = texts_df.mapInArrow(count_partition, BLOCK_SCHEMA).groupBy(
        "shard"
    )
    return blocks_by_shard.applyInArrow(
        merge_counts, ddl(dict.fromkeys(column_names, "bigint"))
    )


def build_fold_expressions(*templates: str) -> list[Column]:
    return [F.expr(template.format(fold)) for template in templates for fold in _FOLDS]


def _estimate_discount(fold: int, count: int, row_weight: Column) -> Column:
    """Estimate the discount for ``count``, falling back to ``count / 2`` if the counts of counts are too sparse."""
    counts_of_counts = {
        n: F.sum(F.when(F.col(f"count{fold}") == n, row_weight).otherwise(0))
        for n in range(1, 5)
    }
    ratio = F.try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    ) * F.try_divide(counts_of_counts[count + 1], counts_of_counts[count])
    estimate = count - (count + 1) * ratio
    return F.when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)


def discounts(row_weight: Column) -> list[Column]:
    """Build each fold's ``off`` aggregate of discounts for counts 0 to 3, with ``row_weight`` n-grams per row."""
    by_fold = {
        fold: [_estimate_discount(fold, count, row_weight) for count in (1, 2, 3)]
        for fold in _FOLDS
    }
    return [
        F.array(F.lit(0.0), *by_count).alias(f"off{fold}")
        for fold, by_count in by_fold.items()
    ]


def _interpolate_probabilities(
    ngrams_df: DataFrame, token_cols: tuple[str, ...], lower_order_df: DataFrame
) -> DataFrame:
    """Compute each fold's n-gram probabilities by interpolating discounted counts with the next lower order."""
    discounts_df = materialize(ngrams_df.groupBy("pair").agg(*discounts(F.lit(1))))
    discount_expr = "off{0}[int(least(count{0}, 3))]"
    context_keys = ["pair", *token_cols[:-1]]
    suffix_keys = ["pair", *token_cols[1:]]
    context_aggs = build_fold_expressions(
        "sum(count{0}) AS total{0}", "sum(" + discount_expr + ") AS spare{0}"
    )
    contexts_df = materialize(
        lookup_join(ngrams_df, discounts_df, "pair")
        .groupBy(context_keys)
        .agg(*context_aggs)
    )
    backoffs_df = materialize(
        lower_order_df.select(
            *suffix_keys, *build_fold_expressions("chance{0} AS shorter{0}")
        )
    )
    joined_df = lookup_join(
        lookup_join(
            lookup_join(ngrams_df, contexts_df, context_keys), backoffs_df, suffix_keys
        ),
        discounts_df,
        "pair",
    )
    probability_expr = (
        "nvl(try_divide(count{0} - "
        + discount_expr
        + " + spare{0} * shorter{0}, total{0}), shorter{0}) AS chance{0}"
    )
    return joined_df.select(
        "pair", *token_cols, *build_fold_expressions("count{0}", probability_expr)
    )


def compute_trigram_costs(
    counts_df: DataFrame, vocab_size: int | None = None
) -> DataFrame:
    """Return the ``key``, ``count`` and ``cost`` of each group's trigrams.

    ``cost`` is the negative log probability, in nats, under the model of the pair's other fold. ``vocab_size``
    defaults to the pair's number of distinct tokens plus one for unseen tokens. A group without counts gets a
    uniform model. Lower orders use continuation counts: the number of distinct tokens that precede the n-gram.
    """
    by_pair_and_trigram = counts_df.groupBy(
        F.shiftright("group", 1).alias("pair"), *TOKEN_COLUMNS
    )
    counts_by_order = [
        materialize(
            by_pair_and_trigram.agg(
                *build_fold_expressions(
                    "sum(if((group & 1) = {0}, count, 0)) AS count{0}"
                )
            )
        )
    ]
    for suffix_start in range(1, NGRAM_ORDER):
        by_suffix = counts_by_order[0].groupBy("pair", *TOKEN_COLUMNS[suffix_start:])
        counts_by_order.insert(
            0,
            materialize(
                by_suffix.agg(
                    *build_fold_expressions("count_if(count{0} > 0) AS count{0}")
                )
            ),
        )
    uniform_prob = 1 / (F.lit(vocab_size) if vocab_size else F.col("count") + 1)
    probs_df = (
        counts_by_order[0]
        .groupBy("pair")
        .count()
        .withColumns({f"chance{fold}": uniform_prob for fold in _FOLDS})
    )
    for order, ngrams_df in enumerate(counts_by_order, 1):
        probs_df = _interpolate_probabilities(
            ngrams_df, TOKEN_COLUMNS[-order:], probs_df
        )
    fold_structs = [
        F.struct(
            _trigram_hash_column(F.shiftleft("pair", 1) + fold).alias("key"),
            F.col(f"count{fold}").alias("count"),
            (-F.ln(f"chance{1 - fold}")).alias("cost"),
        )
        for fold in _FOLDS
    ]
    return probs_df.select(F.inline(F.array(*fold_structs))).filter("count > 0")


def split_costs_by_frequency(
    costs_df: DataFrame, max_ngrams: int
) -> tuple[Broadcast, DataFrame]:
    """Broadcast the sorted keys and costs of up to ``max_ngrams`` frequent trigrams; keep the rest as a DataFrame."""
    costs_df = materialize(costs_df)
    is_common = F.col("count") >= find_count_threshold(costs_df, max_ngrams)
    common_table = (
        costs_df.filter(is_common).select("key", "cost").toArrow().sort_by("key")
    )
    broadcast_costs = costs_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in common_table.columns]
    )
    # Arrow's memory pool would otherwise retain the memory of both table copies until the process exits.
    del common_table
    pa.default_memory_pool().release_unused()
    return broadcast_costs, costs_df.filter(~is_common).select("key", "cost")


def sum_rare_costs(df: DataFrame, keys_col: str, rare_costs_df: DataFrame) -> DataFrame:
    """Sum the costs of the trigrams in ``keys_col`` into ``rare_cost`` per ``row``, omitting rows without keys."""
    keys_df = df.select("row", F.explode(keys_col).alias("key"))
    # Force a sort-merge join: Spark estimates size from the rows before the explode and would broadcast too much.
    return (
        keys_df.join(rare_costs_df.hint("merge"), "key")
        .groupBy("row")
        .agg(F.sum("cost").alias("rare_cost"))
    )
