from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import trigram_shards
from farelake.llm.corpus import read_table
from farelake.llm.kneser_ney import (
    Trigrams,
    split_costs_by_frequency,
    compute_trigram_costs,
)
from farelake.llm.quality_rules import (
    QualityRules,
    _extract_word_hashes,
    apply_quality_rules,
    compute_quality_metrics,
    perplexity_rules,
)
from farelake.llm.text_arrays import splitmix64
from farelake.storage.scratch import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    get_valid_id_text_pairs,
    make_document_rows,
    prose,
    read_sample_rows,
    split_on_whitespace,
    with_edge_case_rows,
)
from tests.shuffles import measure_peak_shuffle_bytes

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
TOKENS = 40


def counts_by_brute_force(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def reference_probability(trigrams, ngram, vocab_size=TOKENS):
    counts = {3: trigrams}
    for order in (2, 1):
        counts[order] = Counter(higher_ngram[1:] for higher_ngram in counts[order + 1])
    probability = 1 / vocab_size
    for order in (1, 2, 3):
        n = Counter(counts[order].values())
        estimates = {
            k: n[k] and k - (k + 1) * n[1] / (n[1] + 2 * n[2] or 1) * n[k + 1] / n[k]
            for k in (1, 2, 3)
        }
        discount = {0: 0} | {
            k: value if 0 < value < k else k / 2 for k, value in estimates.items()
        }
        next_counts = {
            key[-1]: count
            for key, count in counts[order].items()
            if key[:-1] == ngram[3 - order : 2]
        }
        if next_counts:
            ngram_count = next_counts.get(ngram[2], 0)
            backoff_mass = sum(
                discount[min(count, 3)] for count in next_counts.values()
            )
            probability = (
                ngram_count - discount[min(ngram_count, 3)] + backoff_mass * probability
            ) / sum(next_counts.values())
    return probability


def hash_ngrams(group, ngrams):
    return [
        (group, *tokens)
        for tokens in splitmix64(np.array(list(ngrams), np.uint64))
        .view(np.int64)
        .tolist()
    ]


def test_kneser_ney_probabilities_sum_to_one_and_match_reference(spark):
    tokens = Random(1).choices(
        range(1, 36), [1 / rank**1.5 for rank in range(1, 36)], k=1500
    )
    trigrams = Counter(zip([0, 0, *tokens], [0, *tokens], [*tokens, 0]))
    extracted = Trigrams.of(
        splitmix64(np.array(tokens, np.uint64)), np.array([1500]), np.array([7])
    )
    assert Counter(map(tuple, extracted.columns.T.tolist())) == Counter(
        hash_ngrams(7, trigrams.elements())
    )
    ngrams = [
        (*context, token)
        for context in ((1, 1), (2, 5), (0, 0), (39, 1), (39, 39))
        for token in range(TOKENS)
    ]
    rows = [
        (*row, count) for row, count in zip(hash_ngrams(7, trigrams), trigrams.values())
    ]
    rows += [(*row, 1) for row in hash_ngrams(6, ngrams) + hash_ngrams(8, [(0, 0, 5)])]
    counts_df = create_literal_df(
        spark,
        rows,
        dict.fromkeys(("group", "first", "second", "third", "count"), "bigint"),
    )
    broadcast_costs, _ = split_costs_by_frequency(
        compute_trigram_costs(counts_df, TOKENS), 10_000
    )
    costs, _ = Trigrams(
        np.array(hash_ngrams(6, ngrams)).T, np.ones(len(ngrams), int)
    ).common_costs(*broadcast_costs.value)
    assert np.exp(-costs).reshape(-1, TOKENS).sum(axis=1) == pytest.approx(1)
    assert np.exp(-costs).tolist() == pytest.approx(
        [reference_probability(trigrams, ngram) for ngram in ngrams]
    )


def test_perplexity_is_independent_of_ngram_broadcast_limit(spark):
    rare_language_rows = [
        (1000 + seed, prose(seed), "xx", "src0") for seed in range(25)
    ]
    docs_df = documents(
        spark,
        make_document_rows([prose(seed) for seed in range(150)]) + rare_language_rows,
    )
    assert_same_rows(
        apply_quality_rules(docs_df, QualityRules(max_ngrams=150)),
        apply_quality_rules(docs_df),
    )


def test_word_perplexity_matches_reference_across_waves_shards_and_lanes(
    spark, monkeypatch
):
    monkeypatch.setattr(trigram_shards, "SHARD_TOKENS", 40)
    monkeypatch.setattr(trigram_shards, "WAVE_TOKENS", 200)
    rng = Random(4)
    words = [f"w{rank}" for rank in range(1, 90)]
    texts = [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 90)], k=length))
        for length in range(36)
    ]
    texts += [texts[9], ""]
    *_, folds = _extract_word_hashes(
        pa.record_batch({"text": texts, "language": [0] * len(texts)})
    )
    trigrams = [
        list(zip([0, 0, *tokens], [0, *tokens], [*tokens, 0]))
        for tokens in map(str.split, texts)
    ]
    train_counts = [
        Counter(
            ngram
            for ngrams, fold in zip(trigrams, folds)
            if fold != held_out
            for ngram in ngrams
        )
        for held_out in (0, 1)
    ]
    vocab_size = len(set(" ".join(texts).split())) + 2
    expected = [
        np.exp(
            -np.log(
                [
                    reference_probability(train_counts[fold], ngram, vocab_size)
                    for ngram in ngrams
                ]
            ).mean()
        )
        for ngrams, fold in zip(trigrams, folds)
    ]
    docs_df = documents(
        spark, make_document_rows(texts) + [(100, texts[30], None, "src0")]
    )
    actual = sorted(
        compute_quality_metrics(docs_df, QualityRules(max_ngrams=10))
        .filter("doc_id < 100")
        .collect()
    )
    assert [row.word_perplexity for row in actual] == pytest.approx(expected, rel=1e-9)


def test_peak_shuffle_size_stays_below_input_size(spark, monkeypatch):
    monkeypatch.setattr(trigram_shards, "WAVE_TOKENS", 1000)
    texts = [prose(seed, 1000) for seed in range(1000)]
    docs_df = documents(spark, make_document_rows(texts))
    assert (
        0
        < measure_peak_shuffle_bytes(spark, lambda: compute_quality_metrics(docs_df))
        < len("".join(texts).encode())
    )


def test_edge_case_counts_match_brute_force_and_small_corpus_has_no_perplexity_bounds(
    spark,
):
    distinct_words = [f"w{i}" for i in range(75)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words[:50],
        distinct_words + distinct_words[:25],
        distinct_words[:74] + distinct_words[:26],
    ]
    rows = with_edge_case_rows(
        [*map(" ".join, boundary_cases), "a #b* $%&|<> A b c a b c\na\na"]
    )
    result_df = apply_quality_rules(documents(spark, rows))
    assert_same_rows(
        result_df.select(*BASE_COLUMNS),
        [counts_by_brute_force(*row) for row in get_valid_id_text_pairs(rows)],
    )
    assert result_df.filter(
        "kept = base_failed OR min_perplexity IS NOT NULL OR NOT perplexity >= 1"
    ).isEmpty()


def test_perplexity_bounds_reject_gibberish_and_tables_but_keep_duplicate_prose(spark):
    # The tables and gibberish are synthetic test data.
    rng = Random(2)
    tables = [
        " | ".join(f"item{table_id}{cell:03}" for cell in range(60))
        for table_id in range(10, 30)
    ]
    gibberish = " ".join(
        rng.choice("Q7(") + "z" * rng.randrange(30) + rng.choice("!,")
        for _ in range(100)
    )
    texts = [gibberish, *tables, *map(prose, range(150)), *[prose(0)] * 60]
    other_language_rows = [
        (1000 + i, text, "xx", "src0") for i, text in enumerate(tables)
    ]
    rows = sorted(
        apply_quality_rules(
            documents(spark, make_document_rows(texts) + other_language_rows)
        ).collect()
    )
    assert not any(row.base_failed for row in rows)
    assert rows[0].perplexity > rows[0].max_perplexity
    assert all(row.perplexity < row.min_perplexity for row in rows[1:21])
    assert [row.kept for row in rows] == [False] * 21 + [True] * 230


def test_rejects_random_letters_with_prose_like_word_shapes(spark):
    # Synthetic gibberish: prose with all but the most common words replaced by random letters.
    rng = Random(3)
    texts = [prose(seed) for seed in range(2000)]
    common_words = dict(Counter(" ".join(texts).split()).most_common(4))

    def randomize_letters(word):
        return "".join(
            rng.choices(ascii_lowercase, k=len(word.rstrip(".")))
        ) + "." * word.endswith(".")

    gibberish = [
        " ".join(
            word if word in common_words else randomize_letters(word)
            for word in text.split()
        )
        for text in texts[:5]
    ]
    rows = sorted(
        apply_quality_rules(
            documents(spark, make_document_rows(gibberish + texts))
        ).collect()
    )
    assert [row.kept for row in rows] == [False] * 5 + [True] * 2000
    assert all(row.word_perplexity > row.max_word_perplexity for row in rows[:5])


def test_sample_corpus_matches_brute_force_counts_and_quality_labels(spark, sample_dir):
    result_df = perplexity_rules(spark, sample_dir)
    expected = [
        counts_by_brute_force(*row)
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(result_df.select(*BASE_COLUMNS), expected)
    labelled_df = result_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
