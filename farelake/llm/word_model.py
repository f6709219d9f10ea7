"""Full-vocabulary version of the :mod:`farelake.llm.kneser_ney` model that never materializes a trigram table.

Trigrams are shuffled to their shards twice. The first shuffle computes cross-shard statistics: the discounts,
the unigram probabilities and the counts for split words (words spread over several shards). In the second, each
shard scores its trigrams and returns per-text sums to each parcel (batch of texts). Rare n-grams are not pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.corpus import materialize_decisions
from farelake.llm.counting import KeyExtractor
from farelake.llm.kneser_ney import (
    BOUNDARY_TOKEN,
    NGRAM_ORDER,
    discounts,
    build_fold_expressions,
    split_costs_by_frequency,
)
from farelake.llm.text_arrays import (
    counts_to_offsets,
    lookup_sorted,
    splitmix64,
    mark_run_starts,
    sort_hashes,
)
from farelake.llm.trigram_blocks import (
    TEXT_DTYPE,
    Codebook,
    to_binary_array,
    from_binary_array,
)
from farelake.llm.trigram_shards import (
    UniqueKeys,
    ShardLayout,
    Shard,
    split_into_chunks,
    sum_by_group,
    count_stats_by_group,
)
from farelake.operators.lookup import lookup_join
from farelake.operators.shape import union_all
from farelake.storage.scratch import ddl, materialize

# A summary row whose kind is an n-gram order is a histogram bin: ``n`` n-grams have its counts. The other kinds are
# words seen in both folds, split words, and blocks of split-word contexts, split-word bigrams or end-of-text bigrams.
_WORD, _SPLIT_WORD, _CONTEXT, _BIGRAM, _END = range(NGRAM_ORDER + 1, NGRAM_ORDER + 6)

_COUNTS = ["count0", "count1"]
_COUNT_STAT_COLUMNS = [
    f"{name}{fold}" for name in ("total", "once", "twice", "more") for fold in (0, 1)
]
_STAT_COLUMNS = ["kind", "pair", "word", "n", *_COUNTS, *_COUNT_STAT_COLUMNS]
_SUMMARY_SCHEMA = ddl(
    dict.fromkeys([*_STAT_COLUMNS, "shard", "sender"], "bigint") | {"block": "binary"}
)
_COUNT_STAT_EXPRS = (
    "sum(n * count{0}) AS total{0}",
    "sum(if(count{0} = 1, n, 0)) AS once{0}",
    "sum(if(count{0} = 2, n, 0)) AS twice{0}",
    "sum(if(count{0} > 2, n, 0)) AS more{0}",
)
_SCORING_BATCH_SIZE = 50_000

# Record layouts for an n-gram's partial counts on one shard and its totals across all shards.
_PARTIAL_DTYPES = {
    kind: np.dtype(
        [("key", "<u8"), ("word", "<u8"), ("pair", "<u4"), ("values", *value_spec)]
    )
    for kind, value_spec in {
        _CONTEXT: ("<i8", 8),
        _BIGRAM: ("<u4", 2),
        _END: ("<u4", 2),
    }.items()
}
_TOTAL_DTYPES = {
    kind: np.dtype([("key", "<i8"), ("values", "<i8", dtype["values"].shape)])
    for kind, dtype in _PARTIAL_DTYPES.items()
}

_COST_SUM_DTYPE = np.dtype([("text", "<u2"), ("cost", "<f8")])
_RARE_TERM_DTYPE = np.dtype(
    [
        ("text", "<u2"),
        ("tokens", "<i8"),
        ("key", "<i8"),
        ("own", "<f8"),
        ("spare", "<f8"),
    ]
)
_BLOCK_SCORES_SCHEMA = (
    "parcel long, texts binary, tokens long, sums binary, rare binary"
)
_COSTS_SCHEMA = (
    "text long, cost double, tokens long, key long, own double, spare double"
)


def _build_stats(size: int, **values: np.ndarray | int) -> np.ndarray:
    columns = np.zeros((len(_STAT_COLUMNS), size), np.int64)
    for name, value in values.items():
        columns[_STAT_COLUMNS.index(name)] = value
    return columns


def _build_summary_table(
    stats: list[np.ndarray],
    sender: int,
    outgoing: dict[int, tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Build summary rows from ``stats``, plus one block of ``outgoing`` records per kind and target shard."""
    tables = [pa.table(list(np.hstack(stats)), _STAT_COLUMNS)]
    for kind, (shard_ids, records) in outgoing.items():
        sizes = np.bincount(shard_ids)
        target_shards = np.flatnonzero(sizes)
        blocks = to_binary_array(
            records.take(np.argsort(shard_ids, kind="stable")),
            counts_to_offsets(sizes[target_shards])[:-1],
        )
        kinds = np.full_like(target_shards, kind)
        senders = np.full_like(target_shards, sender)
        tables.append(
            pa.table(
                {
                    "kind": kinds,
                    "shard": target_shards,
                    "sender": senders,
                    "block": blocks,
                }
            )
        )
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _merge_stats(stats: np.ndarray) -> list[np.ndarray]:
    """Merge the histogram rows of ``stats`` into one row per bin, leaving the other rows unchanged."""
    is_bin = stats[0] <= NGRAM_ORDER
    size_index = _STAT_COLUMNS.index("n")
    bins = stats.compress(is_bin, axis=1)
    kind, pair, _, sizes, count0, count1, *_ = bins.view(np.uint64)
    unique_bins = UniqueKeys(
        splitmix64(splitmix64(splitmix64(splitmix64(kind) + pair) + count0) + count1)
    )
    merged = bins.take(unique_bins.at, axis=1)
    [merged[size_index]] = sum_by_group(sizes[None], unique_bins.of)
    return [merged, stats.compress(~is_bin, axis=1)]


def _summarize_blocks(blocks: pa.Table, layout: ShardLayout) -> pa.Table:
    records = layout.codebook.unpack(blocks, with_texts=False)
    stats, *partials = zip(
        *(
            _summarize_shard(Shard(records.take(indices, axis=1)), layout)
            for indices in split_into_chunks(records)
        )
    )
    outgoing = {
        kind: tuple(map(np.concatenate, zip(*chunks)))
        for kind, chunks in zip(_PARTIAL_DTYPES, partials)
    }
    return _build_summary_table(
        _merge_stats(np.hstack(stats)), blocks["shard"][0].as_py(), outgoing
    )


def _summarize_shard(shard: Shard, layout: ShardLayout) -> tuple:
    """Return shard-local statistics, then the target shards and partial counts for each kind in ``_PARTIAL_DTYPES``."""
    contexts = shard.contexts
    bigrams = shard.bigrams
    words = shard.words
    pairs = shard.trigrams[0].view(np.int64) & -2
    is_split = (layout.lanes_of(shard.trigrams.take(words.at, axis=1)) > 1)[words.of]

    def build_rows(kind: int, indices: np.ndarray, **values: np.ndarray) -> np.ndarray:
        return _build_stats(
            len(indices),
            **{"kind": kind, "pair": pairs[indices], "word": shard.trigrams[2, indices]}
            | values,
        )

    def build_histogram(
        order: int, indices: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        if order < NGRAM_ORDER:
            indices, counts = indices[~is_split[indices]], counts.compress(
                ~is_split[indices], axis=1
            )
        if not len(indices):
            return build_rows(order, indices)
        if order == 1:
            count0, count1 = counts.view(np.uint64)
            bin_ids = UniqueKeys(
                splitmix64(
                    splitmix64(splitmix64(pairs[indices].view(np.uint64)) + count0)
                    + count1
                )
            ).of
        else:
            # Higher orders are only used to estimate discounts, which treat all counts above four the same.
            counts = np.minimum(counts, 5)
            bin_ids = (pairs[indices] * 3 + counts[0]) * 6 + counts[1]
        sizes = np.bincount(bin_ids)
        representatives = np.empty_like(sizes)
        representatives[bin_ids] = np.arange(len(bin_ids))
        representatives = representatives[sizes > 0]
        return build_rows(
            order,
            indices[representatives],
            word=0,
            n=sizes[sizes > 0],
            count0=counts[0, representatives],
            count1=counts[1, representatives],
        )

    def build_word_rows(kind: int, mask: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return build_rows(
            kind, words.at[mask], **dict(zip(_COUNTS, counts.compress(mask, axis=1)))
        )

    def build_partials(
        kind: int, ngrams: UniqueKeys, mask: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(mask)
        keys = ngrams.keys[indices]
        columns = shard.trigrams.take(ngrams.at[indices], axis=1)
        records = np.empty(len(indices), _PARTIAL_DTYPES[kind])
        records["key"], records["word"] = keys, columns[3 if kind == _END else 2]
        records["pair"], records["values"] = (
            columns[0] >> 1 << 1,
            values.reshape(-1, len(mask))[:, indices].T,
        )
        return layout.shards_of(columns, keys), records

    is_split_context = is_split[contexts.at]
    is_split_context[is_split_context] = layout.starts_busy(
        shard.trigrams.take(contexts.at[is_split_context], axis=1)
    )
    local_context_counts = sum_by_group(
        (shard.context_tallies[0] > 0) & ~is_split_context, words.of[contexts.at]
    )
    stats = [
        build_histogram(1, words.at, shard.word_counts),
        build_histogram(2, bigrams.at, shard.bigram_counts),
        build_histogram(3, np.arange(len(pairs)), shard.trigram_counts),
        build_word_rows(
            _WORD,
            shard.word_counts.all(axis=0) & ~is_split[words.at],
            shard.word_counts,
        ),
        build_word_rows(_SPLIT_WORD, is_split[words.at], local_context_counts),
    ]
    return (
        np.hstack(stats),
        build_partials(_CONTEXT, contexts, is_split_context, shard.context_tallies),
        build_partials(_BIGRAM, bigrams, is_split[bigrams.at], shard.bigram_counts),
        build_partials(
            _END,
            bigrams,
            shard.trigrams[3, bigrams.at] == BOUNDARY_TOKEN,
            shard.bigram_counts,
        ),
    )


def _merge_partials(blocks: pa.Table) -> pa.Table:
    """Merge partial counts of one kind into per-word statistics and totals for the shards that need them.

    ``blocks`` must contain every partial count for the n-grams it covers.
    """
    kind = blocks["kind"][0].as_py()
    partials = from_binary_array(blocks["block"], _PARTIAL_DTYPES[kind])
    block_sizes = pc.binary_length(blocks["block"]).to_numpy()
    ngrams = UniqueKeys(partials["key"].copy())
    partial_counts = partials["values"].T
    sums = sum_by_group(partial_counts, ngrams.of)
    pair = partials["pair"][ngrams.at]
    word = partials["word"][ngrams.at]
    words = UniqueKeys(word ^ pair)
    if kind == _BIGRAM:
        word_stats = dict(
            zip(
                _COUNT_STAT_COLUMNS,
                count_stats_by_group(sums, words.of).reshape(
                    len(_COUNT_STAT_COLUMNS), -1
                ),
            )
        )
        histogram = np.zeros((pair.max() + 1, 6, 6), np.int64)
        np.add.at(
            histogram.ravel(),
            np.ravel_multi_index((pair, *np.minimum(sums, 5)), histogram.shape),
            1,
        )
        nonempty_bins = dict(zip(("pair", *_COUNTS), histogram.nonzero()))
        stats = [
            _build_stats(
                np.count_nonzero(histogram),
                kind=2,
                n=histogram[histogram > 0],
                **nonempty_bins,
            )
        ]
    else:
        # The boundary token's predecessors are the last words of texts, not the start-of-text padding.
        is_predecessor = (sums[:2] > 0) & ((word == BOUNDARY_TOKEN) == (kind == _END))
        word_stats = dict(zip(_COUNTS, sum_by_group(is_predecessor, words.of)))
        stats = []
    stats.append(
        _build_stats(
            len(words.at),
            kind=_SPLIT_WORD,
            pair=pair[words.at],
            word=word[words.at],
            **word_stats,
        )
    )

    # Each fold is scored with the other fold's counts, so a shard only needs totals when those counts are incomplete.
    needs_total = (partial_counts[:2] > 0) & (
        sums[:2].take(ngrams.of, axis=1) > partial_counts[:2]
    )[::-1]
    incomplete_indices = np.flatnonzero(needs_total.any(axis=0) & (kind != _END))
    totals = np.empty(len(incomplete_indices), _TOTAL_DTYPES[kind])
    totals["key"], totals["values"] = (
        partials["key"][incomplete_indices],
        sums.take(ngrams.of[incomplete_indices], axis=1).T,
    )
    senders = np.repeat(blocks["sender"].to_numpy(), block_sizes // partials.itemsize)
    return _build_summary_table(
        stats, blocks["shard"][0].as_py(), {kind: (senders[incomplete_indices], totals)}
    )


def _summarize_pass(
    texts: DataFrame, words_of: KeyExtractor, layout: ShardLayout, wave: int, waves: int
) -> DataFrame:
    """Summarize the shards of one pass and merge split words' partial counts for the shards that need the totals."""
    shards = layout.deal(texts, words_of, wave, waves)
    summary = materialize(
        shards.applyInArrow(
            lambda blocks: _summarize_blocks(blocks, layout), _SUMMARY_SCHEMA
        )
    )
    partials = summary.filter(f"kind >= {_CONTEXT}").select(
        "kind", "shard", "sender", "block"
    )
    return summary.filter(f"kind < {_CONTEXT}").union(
        partials.groupBy("kind", "shard").applyInArrow(_merge_partials, _SUMMARY_SCHEMA)
    )


def _to_matrix(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in columns])


def _replace_partials_with_totals(
    values: np.ndarray,
    ngrams: UniqueKeys,
    mask: np.ndarray,
    sorted_keys: np.ndarray,
    totals: np.ndarray,
) -> None:
    """Overwrite the ``values`` selected by ``mask`` with ``totals``, in place, where their key is in ``sorted_keys``."""
    indices = np.flatnonzero(mask)
    matches = lookup_sorted(
        sorted_keys,
        np.arange(len(sorted_keys)),
        ngrams.keys[indices].view(np.int64),
        -1,
    )
    values.reshape(len(totals), -1)[:, indices[matches >= 0]] = totals[
        :, matches[matches >= 0]
    ]


def _read_totals(blocks: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and values of the totals of one ``kind``, sorted by key."""
    totals = from_binary_array(
        blocks["block"].filter(pc.equal(blocks["kind"], kind)), _TOTAL_DTYPES[kind]
    )
    totals = totals.take(np.argsort(totals["key"]))
    return totals["key"].copy(), totals["values"].T


@dataclass(frozen=True)
class _LanguageModelParams:
    """Parameters per fold pair: discounts by order and count, unigram count statistics and the uniform probability.

    The last axis of ``discounts`` and ``tallies`` lists every pair for fold 0, then every pair for fold 1.
    """

    discounts: np.ndarray
    tallies: np.ndarray
    uniform: np.ndarray

    @classmethod
    def of(cls, order_stats: DataFrame) -> _LanguageModelParams:
        table = order_stats.toArrow().sort_by(
            [("kind", "ascending"), ("pair", "ascending")]
        )
        unigram_stats = table.slice(0, len(table) // NGRAM_ORDER)
        fold_discounts = [
            np.reshape(table[name].to_pylist(), (NGRAM_ORDER, len(unigram_stats), 4))
            for name in ("off0", "off1")
        ]
        discounts_by_count = np.hstack(fold_discounts).transpose(0, 2, 1)
        count_stats = _to_matrix(unigram_stats, _COUNT_STAT_COLUMNS).reshape(4, -1)
        return cls(discounts_by_count, count_stats, unigram_stats["uniform"].to_numpy())

    def _shares(
        self,
        order: int,
        model_ids: np.ndarray,
        counts: np.ndarray,
        count_stats: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each n-gram's discounted probability and the backoff weight of its context."""
        discounts_by_count = self.discounts[order - 1]
        total = np.maximum(count_stats[0], 1)
        discounted_counts = counts - discounts_by_count.take(
            np.minimum(counts, 3) * discounts_by_count.shape[1] + model_ids
        )
        backoff_mass = sum(
            discount.take(model_ids) * num_ngrams
            for discount, num_ngrams in zip(discounts_by_count[1:], count_stats[1:])
        )
        return discounted_counts / total, (backoff_mass + (count_stats[0] == 0)) / total

    def chances(self, shard: Shard) -> Iterator[np.ndarray]:
        """Yield each record's middle-word probability, discounted probability and backoff weight, in batches.

        A record's probability is ``discounted + backoff * P(last word)``.
        """
        pair = shard.trigrams[0, shard.words.at].view(np.int64) >> 1
        word_model_ids = np.array([pair, pair + len(self.uniform)])
        unigram_discounted, unigram_backoff = self._shares(
            1,
            word_model_ids,
            shard.word_counts,
            self.tallies.take(word_model_ids, axis=1),
        )
        _, bigram_backoff = self._shares(
            2, word_model_ids, np.zeros_like(word_model_ids), shard.word_tallies
        )
        middle_probs = unigram_discounted + unigram_backoff * self.uniform[pair]
        bigram_totals = np.maximum(shard.word_tallies[0], 1)

        def take_from_other_fold(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return values.reshape(*values.shape[:-2], -1).take(
                other_fold * values.shape[-1] + indices, axis=-1
            )

        for start in range(0, len(shard.uses), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            trigram_indices, other_fold = (
                shard.trigram_of[batch],
                1 - shard.halves[batch],
            )
            word_indices = other_fold * len(pair) + shard.words.of.take(trigram_indices)
            model_ids = word_model_ids.take(word_indices)
            context_stats = take_from_other_fold(
                shard.context_tallies, shard.contexts.of.take(trigram_indices)
            )
            trigram_discounted, trigram_backoff = self._shares(
                3,
                model_ids,
                take_from_other_fold(shard.trigram_counts, trigram_indices),
                context_stats,
            )
            bigram_counts = take_from_other_fold(
                shard.bigram_counts, shard.bigrams.of.take(trigram_indices)
            )
            discount = self.discounts[1].take(
                np.minimum(bigram_counts, 3) * 2 * len(self.uniform) + model_ids
            )
            bigram_discounted = (bigram_counts - discount) / bigram_totals.take(
                word_indices
            )
            yield np.array(
                [
                    middle_probs.take(word_indices),
                    trigram_discounted + trigram_backoff * bigram_discounted,
                    trigram_backoff * bigram_backoff.take(word_indices),
                ]
            )


def _compute_costs(
    shard: Shard,
    context_totals: tuple,
    bigram_totals: tuple,
    model_params: _LanguageModelParams,
    split_words: pa.Table,
    common_costs: list,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each record's cost, plus the indices and terms of records that need a word missing from ``common_costs``.

    Within a text, the trigrams' last words are also their middle words. Each trigram therefore uses the unigram
    probability of its middle word, which is available on its shard, instead of that of its last word. The last
    word's probability cancels out unless the bigram occurs in the other fold.
    """
    is_split = (
        lookup_sorted(
            *_to_matrix(split_words, ["key", "n"]), shard.words.keys.view(np.int64), 0
        )
        > 0
    )
    if is_split.any():
        has_split_word = is_split[shard.words.of]
        split_keys = split_words["key"].to_numpy()
        _replace_partials_with_totals(
            shard.context_tallies,
            shard.contexts,
            has_split_word[shard.contexts.at],
            *context_totals,
        )
        _replace_partials_with_totals(
            shard.bigram_counts,
            shard.bigrams,
            has_split_word[shard.bigrams.at],
            *bigram_totals,
        )
        _replace_partials_with_totals(
            shard.word_tallies,
            shard.words,
            is_split,
            split_keys,
            _to_matrix(split_words, _COUNT_STAT_COLUMNS),
        )
        _replace_partials_with_totals(
            shard.word_counts,
            shard.words,
            is_split,
            split_keys,
            _to_matrix(split_words, _COUNTS),
        )
    middle_probs, discounted_probs, backoff_weights = np.hstack(
        list(model_params.chances(shard))
    )

    group, _, _, last_word, text_indices, occurrences = shard.records.view(np.int64)
    seen_indices = np.flatnonzero(discounted_probs != 0)
    keys = last_word ^ group
    ratios = backoff_weights.copy()
    # Looking up keys in sorted order takes far fewer memory reads.
    seen_indices = seen_indices[sort_hashes(keys[seen_indices].view(np.uint64))[0]]
    ratios[seen_indices] += discounted_probs[seen_indices] * np.exp(
        lookup_sorted(*common_costs, keys[seen_indices], np.nan)
    )
    rare_indices = np.flatnonzero(np.isnan(ratios))
    ratios[rare_indices] = 1
    rare_terms = np.rec.fromarrays(
        [
            values[rare_indices]
            for values in (
                text_indices,
                occurrences,
                keys,
                discounted_probs,
                backoff_weights,
            )
        ],
        _RARE_TERM_DTYPE,
    )
    return -occurrences * np.log(middle_probs * ratios), rare_indices, rare_terms


def _score_blocks(
    blocks: pa.Table, codebook: Codebook, cost_fn: Callable[[Shard], tuple]
) -> pa.Table:
    """Return each block's ``tokens`` count, per-text ``sums`` of :func:`_compute_costs` and ``rare`` terms."""
    records = codebook.unpack(blocks, with_texts=True)
    costs = np.empty(records.shape[1])
    rare_chunks = []
    for indices in split_into_chunks(records):
        costs[indices], rare_indices, rare_terms = cost_fn(
            Shard(records.take(indices, axis=1))
        )
        rare_chunks.append((indices[rare_indices], rare_terms))
    rare_indices, rare_terms = map(np.concatenate, zip(*rare_chunks))
    sort_order = np.argsort(rare_indices)
    block_starts = (
        counts_to_offsets(pc.binary_length(blocks["records"]).to_numpy())[:-1]
        // codebook.record(with_texts=True).itemsize
    )
    is_run_start = mark_run_starts(records[4])
    is_run_start[block_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    cost_sums = np.rec.fromarrays(
        [records[4, run_starts], np.add.reduceat(costs, run_starts)], _COST_SUM_DTYPE
    )
    return pa.table(
        {
            "parcel": blocks["parcel"],
            "texts": blocks["texts"],
            "tokens": np.add.reduceat(records[5], block_starts).view(np.int64),
            "sums": to_binary_array(
                cost_sums, np.searchsorted(run_starts, block_starts)
            ),
            "rare": to_binary_array(
                rare_terms[sort_order],
                np.searchsorted(rare_indices[sort_order], block_starts),
            ),
        }
    )


def _aggregate_by_text(answers: pa.Table) -> pa.Table:
    """Aggregate a parcel's scores into one row per text and one per rare term. Identical parcels share a group."""
    texts = from_binary_array(answers["texts"], TEXT_DTYPE)
    cost_sums = from_binary_array(answers["sums"], _COST_SUM_DTYPE)
    rare_terms = from_binary_array(answers["rare"], _RARE_TERM_DTYPE)
    if texts["tokens"].sum() != answers["tokens"].to_numpy().sum():
        raise RuntimeError(
            "a repeated task read its documents in another order; store them before they are measured"
        )
    costs = np.bincount(cost_sums["text"], cost_sums["cost"], len(texts))
    text_rows = pa.table(
        {"text": texts["text"], "cost": costs, "tokens": texts["tokens"]}
    )
    rare_rows = pa.table(
        {name: rare_terms[name].copy() for name in _RARE_TERM_DTYPE.names}
        | {"text": texts["text"][rare_terms["text"]]}
    )
    return pa.concat_tables([text_rows, rare_rows], promote_options="default")


def compute_mean_costs(
    texts: DataFrame,
    hash_col: str,
    words_of: KeyExtractor,
    layout: ShardLayout,
    max_ngrams: int,
) -> DataFrame:
    """Compute each text's ``mean_cost``: the mean negative log-likelihood of its words and end token, in nats.

    Returns one row per ``hash_col``, a hash shared only by identical texts. Probabilities for at most
    ``max_ngrams`` words are broadcast, and the rest are looked up with a sort-merge join.
    """
    spark = texts.sparkSession
    # Trigrams take half the space without their text indices and costs, so summarizing needs half the passes.
    waves = layout.waves // 2
    summaries = [
        materialize_decisions(
            spark,
            partial(
                _summarize_pass, texts.drop(hash_col), words_of, layout, wave, waves
            ),
        )
        for wave in range(waves)
    ]
    summary = union_all(summaries)
    split_word_aggs = [
        F.lit(1).cast("bigint").alias("n"),
        *(F.sum(name).alias(name) for name in _COUNTS + _COUNT_STAT_COLUMNS),
    ]
    split_words = materialize(
        summary.filter(f"kind = {_SPLIT_WORD}")
        .groupBy("pair", "word")
        .agg(*split_word_aggs)
    )
    histograms = union_all(
        [
            summary.filter(f"kind <= {NGRAM_ORDER}"),
            split_words.withColumn("kind", F.lit(1)),
        ]
    )
    order_aggs = (
        *discounts(F.col("n")),
        *build_fold_expressions(*_COUNT_STAT_EXPRS),
        F.expr("1 / (sum(n) + 1) AS uniform"),
    )
    order_stats = materialize(histograms.groupBy("pair", "kind").agg(*order_aggs))

    words = union_all([summary.filter(f"kind = {_WORD}"), split_words]).select(
        "pair", "word", *_COUNTS
    )
    words = lookup_join(
        words.filter("count0 > 0 AND count1 > 0"),
        order_stats.filter("kind = 1"),
        "pair",
    )
    backoff_sql = "(off{0}[1] * once{0} + off{0}[2] * twice{0} + off{0}[3] * more{0})"
    probability_sql = (
        "(count{0} - off{0}[int(least(count{0}, 3))] + "
        + backoff_sql
        + " * uniform) / total{0}"
    )
    fold_exprs = build_fold_expressions(
        "struct(word ^ pair ^ (1 - {0}) AS key, count{0} AS count, -ln("
        + probability_sql
        + ") AS cost)"
    )
    common_costs, rare_costs = split_costs_by_frequency(
        words.select(F.inline(F.array(*fold_exprs))), max_ngrams
    )
    keyed_split_words = split_words.withColumn("key", F.expr("word ^ pair"))
    # Broadcast a plain dict, since this package's classes can only be unpickled where the package is installed.
    model_broadcast = spark.sparkContext.broadcast(
        (
            vars(_LanguageModelParams.of(order_stats)),
            keyed_split_words.toArrow().sort_by("key"),
        )
    )

    def score_shard(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        model_params, split_word_table = model_broadcast.value
        cost_args = (
            _read_totals(totals, _CONTEXT),
            _read_totals(totals, _BIGRAM),
            _LanguageModelParams(**model_params),
            split_word_table,
            common_costs.value,
        )
        return _score_blocks(
            blocks, layout.codebook, lambda shard: _compute_costs(shard, *cost_args)
        )

    def score_pass(wave: int) -> DataFrame:
        totals = summaries[wave % waves].filter(
            f"kind >= {_CONTEXT} AND shard % {layout.waves} = {wave}"
        )
        shards = layout.deal(texts, words_of, wave, layout.waves, hash_col).cogroup(
            layout.by_shard(totals.select("shard", "kind", "block"), layout.waves)
        )
        block_scores = shards.applyInArrow(score_shard, _BLOCK_SCORES_SCHEMA)
        return materialize(
            block_scores.groupBy("parcel").applyInArrow(
                _aggregate_by_text, _COSTS_SCHEMA
            )
        )

    scored = union_all(map(score_pass, range(layout.waves)))
    common_costs.destroy()
    model_broadcast.destroy()
    rare_terms = scored.drop("cost").join(rare_costs.hint("merge"), "key")
    rare_term_costs = rare_terms.selectExpr(
        "text", "-tokens * ln(spare + own * exp(cost)) AS cost"
    )
    by_text = union_all([scored.filter("key IS NULL"), rare_term_costs]).groupBy(
        F.col("text").alias(hash_col)
    )
    return by_text.agg(F.expr("sum(cost) / sum(tokens) AS mean_cost"))
