import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import trigram_shards
from farelake.llm.counting import count_keys
from farelake.llm.quality_rules import _extract_word_hashes
from farelake.llm.text_arrays import splitmix64
from farelake.llm.trigram_blocks import (
    NUM_CODES,
    TEXT_DTYPE,
    Codebook,
    from_binary_array,
    build_block_batch,
)
from farelake.llm.trigram_shards import ShardLayout
from farelake.storage.scratch import materialize
from tests.llm.corpora import documents, make_document_rows, prose


@pytest.mark.parametrize("n_pairs", [1, 8, 9, 3000])
def test_blocks_round_trip_trigrams_including_words_missing_from_codebook(n_pairs):
    rng = np.random.default_rng(1)
    words = splitmix64(np.arange(3000, dtype=np.uint64))
    groups, text_ids, shard_ids = (
        rng.integers(0, high, 5000, np.uint64) for high in (2 * n_pairs, NUM_CODES, 7)
    )
    columns = np.array(
        [
            groups,
            *rng.choice(words, (3, 5000)),
            text_ids,
            rng.choice(np.uint64([1, 2, 10**6]), 5000),
        ]
    )
    codebook = Codebook.of_words(np.arange(n_pairs) * 2, words[:1500])
    packed = codebook.pack(columns, shard_ids.astype(np.uint8), with_texts=True)
    blocks = pa.table(build_block_batch([packed, packed], np.empty(0, TEXT_DTYPE)))
    for shard_id in range(7):
        unpacked = codebook.unpack(blocks.slice(shard_id, 1), with_texts=True)
        assert np.array_equal(unpacked, np.tile(columns[:, shard_ids == shard_id], 2))


def test_texts_per_batch_do_not_exceed_code_range():
    n_texts = 2 * NUM_CODES
    empty = np.empty(0, np.uint64)
    batch = pa.record_batch(
        {"text": [""] * n_texts, "language": [0] * n_texts, "name": np.arange(n_texts)}
    )
    layout = ShardLayout(
        2, 3, empty, empty, empty, Codebook.of_words(np.array([0]), empty)
    )
    texts_by_batch = [
        from_binary_array(blocks["texts"], TEXT_DTYPE)
        for blocks in layout.parcels([batch], _extract_word_hashes, 0, 1, "name")
    ]
    assert max(map(len, texts_by_batch)) <= NUM_CODES
    assert np.concatenate(texts_by_batch).tolist() == [
        (text_id, 1) for text_id in range(n_texts)
    ]


def test_packed_trigram_size_is_stable_as_shard_count_grows(spark, monkeypatch):
    docs_df = documents(
        spark, make_document_rows([prose(seed, 500) for seed in range(1000)])
    ).coalesce(1)
    texts_df = docs_df.selectExpr("text", "0L AS language", "xxhash64(text) AS name")
    word_counts_df = materialize(count_keys(texts_df, _extract_word_hashes))

    def measure_packed_bytes(shard_tokens):
        monkeypatch.setattr(trigram_shards, "SHARD_TOKENS", shard_tokens)
        return (
            ShardLayout.of(word_counts_df)
            .deal(texts_df, _extract_word_hashes, 0, 1, "name")
            .toArrow()
            .nbytes
        )

    monkeypatch.setattr(ShardLayout, "by_shard", lambda layout, blocks, waves: blocks)
    assert measure_packed_bytes(1000) < 1.1 * measure_packed_bytes(500_000)
