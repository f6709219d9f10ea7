from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import minhash
from farelake.llm.minhash import MinHash, SignatureSimilarity
from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    get_valid_id_text_pairs,
    make_document_rows,
    prose,
    replace_words,
    read_sample_rows,
    split_on_whitespace,
    with_edge_case_rows,
)

SCHEME = MinHash(shingle_words=3, threshold=0.85)


def groups_by_brute_force(id_text_pairs, shingle_size=3, threshold_pct=85):
    shingle_sets = {}
    for doc_id, text in id_text_pairs:
        words = split_on_whitespace(ascii_lower(text))
        shingle_sets[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_near_duplicate(left, right):
        overlap = 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ) and len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    edges = [
        pair
        for pair in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[pair[0]], shingle_sets[pair[1]])
    ]
    component_ids = {
        node: component for node, component, _ in brute_force.components(edges)
    }
    return [
        (
            key,
            len(shingles),
            component_ids.get(key, key),
            component_ids.get(key, key) == key,
        )
        for key, shingles in shingle_sets.items()
    ]


def test_edge_cases_transitive_chains_and_threshold_pairs_match_brute_force(spark):
    words = [f"w{i}" for i in range(400)]
    # The first pair has Jaccard similarity 17/20, exactly at the threshold. The second has 16/19, just below it.
    borderline = [words[:22], words[:19], words[30:51], words[30:48]]
    chain = [words[100 + shift : 200 + shift] for shift in (42, 0, 21, 35, 7, 28, 14)]
    texts = [
        *map(" ".join, borderline + chain),
        replace_words(prose(999, 60_000), range(0, 60_000, 100)),
        None,
        "",
    ]
    rows = with_edge_case_rows(texts)
    assert_same_rows(
        minhash.find_near_duplicates(documents(spark, rows), SCHEME),
        groups_by_brute_force(get_valid_id_text_pairs(rows)),
    )


def test_tiling_large_near_duplicate_cluster_loses_no_matches(spark):
    rng, original = Random(1), prose(1, 140)
    variants = [
        replace_words(original, rng.sample(range(140), rng.randrange(9)), tag)
        for tag in range(90)
    ]
    derived_variants = [
        replace_words(text, rng.sample(range(140), rng.randrange(5)), "again")
        for text in variants
    ]
    rows = make_document_rows(rng.sample(variants + derived_variants, 180))
    expected = groups_by_brute_force(get_valid_id_text_pairs(rows))
    assert_same_rows(
        minhash.find_near_duplicates(documents(spark, rows), SCHEME, block_rows=16),
        expected,
    )
    assert 20 < sum(is_kept for *_, is_kept in expected) < 100


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = groups_by_brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(minhash.minhash_dedup(spark, sample_dir), expected)


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(
        spark, with_edge_case_rows([prose(1), replace_words(prose(1), [60]), prose(2)])
    )
    expected = docs.filter("doc_id <> 1 AND text IS DISTINCT FROM 'one two'").distinct()
    assert_same_rows(minhash.drop_near_duplicates(docs), expected)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 170])
def test_jaccard_estimate_corrects_for_random_bit_collisions(bits, shared):
    scheme = MinHash(bits=bits)
    unique_per_set = (200 - shared) // 2
    unions = np.random.default_rng(bits).integers(0, 2**63, (200, 200), np.uint64)
    similarity = SignatureSimilarity(scheme)
    signatures = [
        scheme.signatures(scheme.minima(list(sets)))
        for sets in (unions[:, unique_per_set:], unions[:, : 200 - unique_per_set])
    ]
    estimates = similarity.estimate(
        *(similarity.unpack(pa.array(side)) for side in signatures)
    )
    assert len(signatures[0][0]) == 32 * bits
    assert (
        estimates.mean() == pytest.approx(shared / 200, abs=0.015)
        and estimates.std() < 0.075
    )
