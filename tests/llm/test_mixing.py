from collections import Counter
from dataclasses import replace

import pytest

from farelake.llm.mixing import (
    Recipe,
    mix_sources,
    select_mixture_documents,
    source_mixture,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    get_valid_id_text_pairs,
    prose,
    split_on_whitespace,
    with_edge_case_rows,
)


def create_corpus_df(spark, **doc_counts):
    """Create the given number of ten-token documents for each ``<lang>_<source>`` keyword."""
    lang_source_pairs = [
        key.split("_") for key, count in doc_counts.items() for _ in range(count)
    ]
    return documents(
        spark,
        [(doc_id, "word " * 9, *pair) for doc_id, pair in enumerate(lang_source_pairs)],
    )


def sum_tokens_by(mixture, *keys):
    return {
        "_".join(row[:-1]): row[-1]
        for row in mixture.groupBy(*keys).sum("used_tokens").collect()
    }


def test_token_shortfall_is_redistributed_to_siblings_before_higher_levels(spark):
    docs = create_corpus_df(spark, en_a=2, en_b=100, de_a=3, de_b=2, en_c=93)
    recipe = Recipe({"web": ["a", "b"], "books": ["c"]}, budget=0.4, max_epochs=1)
    # Each domain gets 400 tokens. English covers the German shortfall, and within English, source b covers source a's.
    expected = {"en_a": 20, "en_b": 330, "de_a": 30, "de_b": 20, "en_c": 400}
    assert sum_tokens_by(mix_sources(docs, recipe), "lang", "source") == expected


def test_upsamples_small_source_evenly_up_to_max_epochs_and_excludes_zero_weight(spark):
    recipe = Recipe(
        weights={"source": {"a": 5, "b": 0.5, "c": 0.5, "d": 0}}, max_epochs=3
    )
    mixture = mix_sources(
        create_corpus_df(spark, en_a=4, en_b=20, en_c=70, en_d=7), recipe
    )
    assert sum_tokens_by(mixture, "source") == {"a": 120, "b": 445, "c": 445}
    repeat_counts = Counter(
        row.doc_id for row in mixture.filter("source = 'b'").collect()
    )
    assert Counter(repeat_counts.values()) == {2: 15, 3: 5}


def test_partial_epoch_selects_prefix_of_seeded_order(spark):
    rows = [(doc_id, prose(doc_id, doc_id % 17), "en", "a") for doc_id in range(500)]
    docs = documents(spark, rows)
    recipe = Recipe(budget=1.37, seed=5)
    token_counts = {doc_id: doc_id % 17 + 1 for doc_id, *_ in rows}
    remaining_tokens, expected = (
        round(1.37 * sum(token_counts.values())) - sum(token_counts.values()),
        [],
    )
    for _, doc_id in sorted(
        docs.selectExpr(
            "shiftrightunsigned(xxhash64(5, 1L, doc_id), 24)", "doc_id"
        ).collect()
    ):
        expected += [(doc_id, min(remaining_tokens, token_counts[doc_id]))] * (
            remaining_tokens > 0
        )
        remaining_tokens -= token_counts[doc_id]
    assert_same_rows(
        mix_sources(docs, recipe).filter("epoch = 1").select("doc_id", "used_tokens"),
        expected,
    )
    reseeded = mix_sources(docs, replace(recipe, seed=6)).filter("epoch = 1").collect()
    assert {row.doc_id for row in reseeded} != {doc_id for doc_id, _ in expected}


def test_edge_case_rows_are_counted_once_when_budget_exceeds_corpus(spark):
    rows = with_edge_case_rows([prose(1)])
    docs = documents(spark, rows)
    recipe = Recipe(budget=5, max_epochs=1)
    expected = {
        (doc_id, len(split_on_whitespace(text)) + 1)
        for doc_id, text in get_valid_id_text_pairs(rows)
    }
    assert_same_rows(
        mix_sources(docs, recipe).select("doc_id", "used_tokens"), expected
    )
    assert_same_rows(
        select_mixture_documents(docs, recipe),
        docs.filter("doc_id IS NOT NULL").distinct(),
    )


def test_sample_corpus_mixture_matches_default_weights(spark, sample_dir):
    tokens = sum_tokens_by(source_mixture(spark, sample_dir), "domain")
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx(
        {"web": 0.45, "books": 0.3, "science": 0.25}, abs=1e-4
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": {"lang": {"en": -1}}}, {"weights": {"topic": {}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_recipe(settings):
    with pytest.raises(ValueError):
        Recipe(**settings)
