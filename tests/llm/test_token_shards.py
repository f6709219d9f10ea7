import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import tokenizing
from farelake.llm.token_shards import (
    STANDARD_FORMAT,
    ShardFormat,
    wavelet_token_shards,
    write_token_shards,
)
from farelake.llm.wavelet import WaveletMatrix
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    get_valid_id_text_pairs,
    make_document_rows,
    prose,
    read_sample_rows,
    with_edge_case_rows,
)


def encode_texts(texts, layout):
    encode = Tokenizer.from_str(layout.definition()).encode
    return [
        (doc_id, [*encode(text, add_special_tokens=False).ids, layout.end_id])
        for doc_id, text in sorted(texts)
    ]


def manifest_by_brute_force(texts, layout=STANDARD_FORMAT):
    encoded_docs = encode_texts(texts, layout)
    offsets = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    return [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(encoded_docs, offsets)
    ]


@pytest.mark.parametrize(
    ("length", "distinct"),
    [(1, 1), (511, 2), (512, 3), (1024, 256), (5000, 257), (200_000, 90_000)],
)
def test_wavelet_matrix_queries_match_source_sequence(length, distinct):
    ids = 7 * np.random.default_rng(length).integers(0, distinct, length)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix(original.alphabet, original.packed, length)
    positions = np.arange(length + 1)[::-1][:3000]
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions[1:]), ids[positions[1:]])
    for token in (ids[0], ids[-1], original.alphabet[-1]):
        token_positions = np.flatnonzero(ids == token)
        assert np.array_equal(
            matrix.rank(token, positions), np.searchsorted(token_positions, positions)
        )
        assert np.array_equal(
            matrix.select(token, np.arange(len(token_positions))), token_positions
        )
    assert not matrix.rank(3, positions).any()


@pytest.fixture(scope="module")
def encoders():
    return [
        encoder_cls(STANDARD_FORMAT.definition())
        for encoder_cls in (tokenizing.WordEncoder, tokenizing.TextEncoder)
    ]


TEXT_FRAGMENTS = st.one_of(
    st.text(max_size=5),
    st.text(
        st.characters(max_codepoint=255, categories=["L"], include_characters=" .,")
    ),
    st.sampled_from([" ", "\n", "\xa0", "́", "'s", "Σ", "<|endoftext|>", "12"]),
)


@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
def test_word_encoder_matches_text_encoder(encoders, texts):
    word_encoded, text_encoded = (
        encoder.encode(pa.array(texts)) for encoder in encoders
    )
    assert all(map(np.array_equal, word_encoded, text_encoded))


def test_word_encoder_respects_added_tokens():
    tokenizer = Tokenizer.from_str(STANDARD_FORMAT.definition())
    tokenizer.add_tokens(["tane"])
    encoders = (
        encoder_cls(tokenizer.to_str())
        for encoder_cls in (tokenizing.WordEncoder, tokenizing.TextEncoder)
    )
    assert all(
        map(
            np.array_equal,
            *(encoder.encode(pa.array(["ritanela tane."])) for encoder in encoders),
        )
    )


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED", 100)
    for seed in range(4):
        assert all(
            map(
                np.array_equal,
                *(encoder.encode(pa.array([prose(seed)])) for encoder in encoders),
            )
        )


@pytest.mark.parametrize(
    "layout", [STANDARD_FORMAT, ShardFormat("byte_bpe_50k.json", end_id=50256)]
)
def test_edge_case_rows_round_trip_through_small_shards(spark, tmp_path, layout):
    rows = with_edge_case_rows([prose(seed) for seed in range(60)])
    rows += [(-(2**62), "first", None, None), (5, "twin", None, None)]
    shards = write_token_shards(
        documents(spark, rows), f"{tmp_path}/shards", replace(layout, shard_tokens=500)
    )
    assert_same_rows(
        shards.manifest(),
        manifest_by_brute_force(get_valid_id_text_pairs(rows), layout),
    )
    assert len(list((tmp_path / "shards").glob("*.zstd.parquet"))) > 12


def test_shards_support_range_search_and_count_queries_and_reject_overwrite(
    spark, tmp_path
):
    rows = make_document_rows([prose(seed) for seed in range(40)])
    path = f"{tmp_path}/shards"
    shards = write_token_shards(
        documents(spark, rows), path, replace(STANDARD_FORMAT, shard_tokens=500)
    )
    doc_tokens = [
        (doc_id, token)
        for doc_id, ids in encode_texts(get_valid_id_text_pairs(rows), STANDARD_FORMAT)
        for token in ids
    ]
    sequence = [(position, *entry) for position, entry in enumerate(doc_tokens)]
    query_token = doc_tokens[5][1]
    occurrences = [
        (position, doc_id)
        for position, doc_id, token in sequence
        if token == query_token
    ]
    assert_same_rows(shards.tokens_between(450, 3000), sequence[450:3000])
    assert_same_rows(shards.occurrences(query_token), occurrences)
    assert_same_rows(
        shards.counts([1, query_token, 49_000]),
        [(1, 40), (query_token, len(occurrences)), (49_000, 0)],
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(documents(spark, rows), path)


def test_sample_corpus_manifest_matches_full_text_encoding(spark, sample_dir):
    expected = manifest_by_brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(wavelet_token_shards(spark, sample_dir), expected)
