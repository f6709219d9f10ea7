"""A bounded-size Bloom filter for pruning rows before a shuffle, usable with sets of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.storage.scratch import materialize

# The filter is sent to every task, so cap it at this many 64-bit words (64 MB). The false positive rate is
# under 1% with up to four hashes per word. It rises beyond that, but there are never false negatives.
MAX_WORDS = 8 * 1024 * 1024
HASHES_PER_WORD = 4

_WORDS_PER_CHUNK = 4096


def _three_bit_mask(hash_col: Column) -> Column:
    first, second, third = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (46, 52, 58)
    )
    return first.bitwiseOR(second).bitwiseOR(third)


class BloomFilter:
    """A Bloom filter built from ``hashes``, a single-column DataFrame of 64-bit hashes."""

    def __init__(self, hashes: DataFrame) -> None:
        hashes = materialize(hashes).toDF("hash")
        num_chunks = (
            min(hashes.count() // HASHES_PER_WORD, MAX_WORDS - 1) // _WORDS_PER_CHUNK
            + 1
        )
        self._size = num_chunks * _WORDS_PER_CHUNK
        masks = hashes.select(
            self._place(F.col("hash")).alias("id"),
            _three_bit_mask(F.col("hash")).alias("bits"),
        )
        zero_words = hashes.sparkSession.range(
            self._size, numPartitions=num_chunks // 64 + 1
        ).withColumn("bits", F.lit(0))
        words = (
            masks.union(zero_words).groupBy("id").agg(F.bit_or("bits").alias("bits"))
        )
        ordered_bits = F.expr("sort_array(collect_list(struct(id, bits))).bits")
        chunks = words.groupBy(F.expr(f"id DIV {_WORDS_PER_CHUNK} AS chunk")).agg(
            ordered_bits.alias("bits")
        )
        self._words = materialize(
            chunks.withColumnRenamed("chunk", "id").agg(
                F.flatten(ordered_bits).alias("words")
            )
        )

    def may_contain(self, hash_col: Column) -> Column:
        mask = _three_bit_mask(hash_col)
        return (
            F.get(self._words.scalar(), self._place(hash_col)).bitwiseAND(mask) == mask
        )

    def _place(self, hash_col: Column) -> Column:
        return F.pmod(hash_col, F.lit(self._size)).cast("int")
