"""Tests for the data exchanged between shards when a hot word is split across them."""

import numpy as np
import pyarrow as pa

from farelake.llm.text_arrays import splitmix64
from farelake.llm.trigram_blocks import TEXT_DTYPE, Codebook, build_block_batch
from farelake.llm.trigram_shards import ShardLayout
from farelake.llm.word_model import _summarize_blocks

LANES, USES = 8, 100_000
HOT_WORDS = np.sort(splitmix64(np.uint64([1, 2])))
LAYOUT = ShardLayout(
    2,
    LANES,
    HOT_WORDS,
    np.uint64([0, 0]),
    np.uint64([LANES, 1]),
    Codebook.of_words(np.array([0]), HOT_WORDS),
)


def hot_word_lanes(preceding_words):
    rng = np.random.default_rng(1)
    columns = np.ones((6, USES), np.uint64)
    columns[0], columns[4] = rng.integers(0, 2, USES), 0
    columns[1], columns[2] = rng.choice(preceding_words, USES), HOT_WORDS[0]
    columns[3] = splitmix64(rng.integers(3, 20_000, USES, np.uint64))
    blocks = pa.table(
        build_block_batch(
            [LAYOUT._packed(columns, with_texts=False)], np.empty(0, TEXT_DTYPE)
        )
    )
    return [blocks.slice(lane, 1) for lane in range(len(blocks))]


def test_hot_word_summary_avoids_one_row_per_neighbour():
    lanes = hot_word_lanes(splitmix64(np.arange(3, 20_000, dtype=np.uint64)))
    rows = [
        row for lane in lanes for row in _summarize_blocks(lane, LAYOUT).to_pylist()
    ]
    assert len(rows) < 30 * LANES
    assert (
        sum(
            row["n"] * (row["count0"] + row["count1"])
            for row in rows
            if row["kind"] == 3
        )
        == USES
    )


def test_each_hot_word_context_maps_to_one_lane():
    lanes = hot_word_lanes(splitmix64(np.arange(3, 1003, dtype=np.uint64)))
    assert len(lanes) == LANES
    assert (
        sum(
            len(np.unique(LAYOUT.codebook.unpack(lane, with_texts=False)[1]))
            for lane in lanes
        )
        == 1000
    )


def test_hot_word_bigram_is_distributed_evenly_across_lanes():
    lane_counts = [
        LAYOUT.codebook.unpack(lane, with_texts=False)[5].sum()
        for lane in hot_word_lanes(HOT_WORDS[1:])
    ]
    assert sum(lane_counts) == USES and max(lane_counts) < 1.2 * USES / LANES
