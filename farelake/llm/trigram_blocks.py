"""Serialize trigrams for a shuffle, at a size per trigram that is independent of the number of shards.

A task emits the trigrams of a few thousand texts as one batch (``parcel``), with one *block* per shard. Frequent
words are dictionary-encoded as the low 16 bits of their hash, and texts as their index in the batch. The encoding
is lossless: all other words keep their full hash, and one block in each batch lists the batch's texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.text_arrays import splitmix64
from farelake.storage.scratch import ddl

NUM_CODES = 2**16
TEXT_DTYPE = np.dtype([("text", "<i8"), ("tokens", "<i8")])

_WORD_COLUMNS = ("first", "middle", "last")
_HASH_DTYPE = np.dtype([("low", "<u2"), ("high", "V6")])
# Layout of ``marks``: bits 0-2 flag words missing from the codebook, bit 3 flags a count above one, and the rest hold the group.
_REPEATED_BIT, _GROUP_BIT = 3, 4

BLOCK_SCHEMA = ddl(
    {"shard": "bigint", "parcel": "bigint"}
    | dict.fromkeys(("texts", *_WORD_COLUMNS, "uses", "records"), "binary")
)

# Maps each block column to (shard id of each value, values).
PackedColumns = dict[str, tuple[np.ndarray, np.ndarray]]


def to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` and return the raw bytes of each slice as an Arrow binary array."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, values.view(np.uint8)))],
    )


def from_binary_array(array: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode the output of :func:`to_binary_array` into a flat array of ``dtype``."""
    flat = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    [joined] = pc.binary_join(
        pa.ListArray.from_arrays([0, len(flat)], flat), pa.scalar(b"", flat.type)
    )
    return np.frombuffer(joined.as_buffer(), dtype)


def build_block_batch(chunks: list[PackedColumns], texts: np.ndarray) -> pa.RecordBatch:
    """Merge ``chunks`` into one block per shard. The batch id is a hash of ``texts``, so it is stable across task retries."""
    shards = np.flatnonzero(
        np.bincount(np.concatenate([chunk["records"][0] for chunk in chunks]))
    )
    columns = {}
    for key in chunks[0]:
        shard_ids = np.concatenate([chunk[key][0] for chunk in chunks])
        order = np.argsort(shard_ids, kind="stable")
        starts = np.searchsorted(shard_ids.take(order), shards.astype(shard_ids.dtype))
        columns[key] = to_binary_array(
            np.concatenate([chunk[key][1] for chunk in chunks]).take(order), starts
        )
    key = (
        splitmix64(
            splitmix64(texts["text"].view(np.uint64))
            + np.arange(len(texts), dtype=np.uint64)
        )
        .view(np.int64)
        .sum()
    )
    texts_in_last_block = to_binary_array(texts, np.zeros(len(shards), np.int64))
    return pa.record_batch(
        {
            "shard": shards,
            "parcel": np.full(len(shards), key),
            "texts": texts_in_last_block,
        }
        | columns
    )


@dataclass(frozen=True)
class Codebook:
    """Encoding dictionaries: the sorted group ``pairs``, and in ``words`` the most frequent hash for each low-16-bit code."""

    pairs: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, word_counts_df: DataFrame) -> Codebook:
        pairs = (
            word_counts_df.selectExpr("group & -2 AS pair")
            .distinct()
            .toArrow()["pair"]
            .to_numpy()
        )
        totals_df = (
            word_counts_df.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        top_words_df = totals_df.groupBy(F.col("key").bitwiseAND(NUM_CODES - 1)).agg(
            F.max_by("key", "count").alias("word")
        )
        return cls.of_words(
            np.sort(pairs),
            top_words_df.select("word").toArrow()["word"].to_numpy().view(np.uint64),
        )

    @classmethod
    def of_words(cls, pairs: np.ndarray, frequent_words: np.ndarray) -> Codebook:
        words = np.zeros(NUM_CODES, np.uint64)
        words[frequent_words.astype(np.uint16)] = frequent_words
        return cls(pairs, words)

    def numbers(self, groups: np.ndarray) -> np.ndarray:
        """Map ``groups`` to zero-based indices, preserving the lowest bit."""
        return np.searchsorted(self.pairs, groups & -2) * 2 + (groups & 1)

    def record(self, with_texts: bool) -> np.dtype:
        flags_dtype = np.min_scalar_type((2 * len(self.pairs) << _GROUP_BIT) - 1)
        return np.dtype(
            [
                *((name, "<u2") for name in _WORD_COLUMNS + ("text",) * with_texts),
                ("marks", flags_dtype),
            ]
        )

    def pack(
        self, columns: Sequence[np.ndarray], shard_ids: np.ndarray, with_texts: bool
    ) -> PackedColumns:
        """Encode trigrams given as six ``columns``: group index, three word hashes, text index and occurrence count."""
        (groups, *trigrams, text_indices, counts), packed = columns, {}
        records = np.empty(len(shard_ids), self.record(with_texts))
        flags = groups.astype(records.dtype["marks"]) << _GROUP_BIT
        for bit, (name, words) in enumerate(zip(_WORD_COLUMNS, trigrams)):
            records[name] = words
            is_miss = self.words.take(words.view(np.int64) & NUM_CODES - 1) != words
            flags += is_miss * np.uint8(1 << bit)
            misses = np.flatnonzero(is_miss)
            packed[name] = (
                shard_ids.take(misses),
                words.take(misses).view(_HASH_DTYPE)["high"],
            )
        repeated = np.flatnonzero(counts > 1)
        flags[repeated] += 1 << _REPEATED_BIT
        records["marks"] = flags
        if with_texts:
            records["text"] = text_indices
        raw_records = records.view(f"V{records.itemsize}")
        return packed | {
            "uses": (shard_ids[repeated], counts[repeated].astype(np.uint32)),
            "records": (shard_ids, raw_records),
        }

    def unpack(self, blocks: pa.Table, with_texts: bool) -> np.ndarray:
        """Decode ``blocks`` into the columns passed to :meth:`pack`, concatenated in block order."""
        records = from_binary_array(blocks["records"], self.record(with_texts))
        columns = np.empty((6, len(records)), np.uint64)
        flags = records["marks"].copy()
        columns[0], columns[4], columns[5] = (
            flags >> _GROUP_BIT,
            records["text"] if with_texts else 0,
            1,
        )
        for bit, (name, words) in enumerate(zip(_WORD_COLUMNS, columns[1:])):
            self.words.take(records[name], out=words, mode="clip")
            misses = np.flatnonzero(flags & 1 << bit > 0)
            hashes = np.empty(len(misses), _HASH_DTYPE)
            hashes["low"], hashes["high"] = records[name][misses], from_binary_array(
                blocks[name], _HASH_DTYPE["high"]
            )
            words[misses] = hashes.view(np.uint64)
        columns[5, np.flatnonzero(flags & 1 << _REPEATED_BIT > 0)] = from_binary_array(
            blocks["uses"], np.uint32
        )
        return columns
