"""Test that quality rule tasks use bounded memory and do not need farelake installed on executors."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark import SparkContext

from farelake.llm import quality_rules
from farelake.llm.counting import count_frequent_keys
from farelake.llm.quality_rules import _extract_word_hashes, compute_quality_metrics
from farelake.llm.text_arrays import splitmix64, slices
from farelake.llm.trigram_blocks import TEXT_DTYPE, Codebook, build_block_batch
from farelake.llm.trigram_shards import SHARD_TOKENS, ShardLayout
from farelake.llm.word_model import _summarize_blocks
from tests.llm.corpora import documents, make_document_rows, prose


def test_counting_full_shard_uses_under_100_bytes_per_trigram():
    empty = np.empty(0, np.uint64)
    columns = np.ones((6, SHARD_TOKENS), np.uint64)
    columns[1:4] = splitmix64(
        np.random.default_rng(1).integers(1, 20_000, (3, SHARD_TOKENS), np.uint64)
    )
    layout = ShardLayout(
        2, 1, empty, empty, empty, Codebook.of_words(np.array([0]), empty)
    )
    packed = layout.codebook.pack(
        columns, np.zeros(SHARD_TOKENS, np.uint8), with_texts=False
    )
    blocks = pa.table(build_block_batch([packed], np.empty(0, TEXT_DTYPE)))
    tracemalloc.start()
    try:
        summary = _summarize_blocks(blocks, layout)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * SHARD_TOKENS
    assert (
        sum(row["n"] * row["count1"] for row in summary.to_pylist() if row["kind"] == 3)
        == SHARD_TOKENS
    )


def test_batches_are_bounded_and_broadcasts_do_not_reference_package(
    spark, monkeypatch
):
    def size_checked_slices(batches):
        for batch in batches:
            if batch.nbytes > 5_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from slices([batch])

    broadcast_values = []
    original_broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda sc, value: broadcast_values.append(value)
        or original_broadcast(sc, value),
    )
    monkeypatch.setattr(quality_rules, "slices", size_checked_slices)
    docs = documents(
        spark, make_document_rows([prose(seed) + " " * 100_000 for seed in range(100)])
    ).coalesce(1)
    assert compute_quality_metrics(docs).count() == 100
    assert b"farelake" not in pickle.dumps(
        [value for value in broadcast_values if not isinstance(value, bytes)]
    )


def test_model_broadcasts_are_destroyed_after_computing_metrics(spark, monkeypatch):
    model_broadcasts = []
    original_broadcast = SparkContext.broadcast

    def record_broadcast(sc, value):
        broadcast = original_broadcast(sc, value)
        if not isinstance(value, bytes):
            model_broadcasts.append(broadcast._jbroadcast)
        return broadcast

    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast)
    metrics = compute_quality_metrics(
        documents(spark, make_document_rows([prose(seed) for seed in range(10)]))
    )
    assert model_broadcasts and not any(
        broadcast.isValid() for broadcast in model_broadcasts
    )
    assert metrics.filter("perplexity > 1 AND word_perplexity > 1").count() == 10


def test_frequent_word_count_includes_partitions_where_it_is_rare(spark):
    partition_dfs = [
        documents(spark, make_document_rows([text])).coalesce(1)
        for text in ("a " * 100, "a " + "b " * 99)
    ]
    texts = (
        partition_dfs[0]
        .rdd.union(partition_dfs[1].rdd)
        .toDF(partition_dfs[0].schema)
        .selectExpr("text", "0L AS language")
    )

    def extract_single_group_keys(batch):
        return *_extract_word_hashes(batch)[:2], batch["language"].to_numpy()

    counts = count_frequent_keys(
        texts, extract_single_group_keys, 0.4, 1000, 0.1
    ).filter("key IS NOT NULL")
    assert sorted(row["count"] for row in counts.collect()) == [99, 101]
