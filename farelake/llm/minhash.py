"""Cluster near-duplicate documents with b-bit MinHash (Li and König, 2010).

1. Compute MinHash values for each document's set of word shingles. Bands of these values define its LSH
   buckets, and their packed low bits form its signature. Identical sets are reduced to one representative.
2. Compare signatures bitwise within each bucket. Pairs whose estimated similarity could reach the
   threshold are connected into *candidate clusters*.
3. Recompute shingles only for members of those clusters, and verify matches by exact Jaccard similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    drop_documents,
    keep_documents,
    deduplicate_by_id,
    read_table,
    materialize_decisions,
    select_texts,
)
from farelake.llm.linking import BLOCK_ROWS, find_spanning_edges
from farelake.llm.text_arrays import TextBuffer, splitmix64, slices
from farelake.llm.worker_memory import releasing_memory
from farelake.operators.graph import connected_components
from farelake.operators.lookup import lookup_join
from farelake.storage.scratch import materialize

# Maximum shingles per matrix, to bound memory use on very long texts.
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme that matches documents with a Jaccard similarity of at least ``threshold``.

    Each shingle has ``shingle_words`` words. Bands use as many rows as possible while a pair exactly at
    the threshold shares no band with probability at most ``miss_rate``. A candidate's estimated
    similarity may be up to ``margin`` standard errors below the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    margin: float = 5.5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.permutations % 64
            or min(self.shingle_words, self.bits) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the permutations be a multiple of 64"
            )

    def band_rows(self) -> int:
        def false_negative_rate(rows: int) -> float:
            return (1 - self.threshold**rows) ** (self.permutations // rows)

        return max(
            (
                rows
                for rows in range(1, self.permutations + 1)
                if false_negative_rate(rows) <= self.miss_rate
            ),
            default=1,
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. If it has too few words, they form one shingle."""
        words = TextBuffer(texts, lower=True).words()
        shingle_hashes = words.window_hashes(words.hashes(), self.shingle_words)
        sizes = np.maximum(words.counts() - self.shingle_words + 1, words.counts() > 0)
        sorted_hashes = (
            np.sort(shingle_hashes[start : start + size])
            for start, size in zip(words.bounds, sizes)
        )
        return [
            np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
            for hashes in sorted_hashes
        ]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum hash per set and permutation, rehashed so that its low bits are well distributed."""
        seeds = splitmix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        min_hashes = np.full(
            (len(shingle_sets), self.permutations), 2**32 - 1, np.uint32
        )
        for row, hashes in zip(min_hashes, shingle_sets):
            values = hashes.astype(np.uint32) | 1
            for start in range(0, len(values), _CHUNK_SIZE):
                np.minimum(
                    row,
                    (values[start : start + _CHUNK_SIZE, None] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        return splitmix64(min_hashes + seeds)

    def buckets(self, min_hashes: np.ndarray) -> np.ndarray:
        rows = self.band_rows()
        return (
            min_hashes[:, : self.permutations // rows * rows]
            .reshape(len(min_hashes), -1, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, min_hashes: np.ndarray) -> list[bytes]:
        """Pack the low bits of the MinHash values into bit planes, least significant plane first."""
        bit_planes = np.concatenate(
            [(min_hashes >> bit).astype(np.uint8) & 1 for bit in range(self.bits)],
            axis=1,
        )
        return [packed.tobytes() for packed in np.packbits(bit_planes, axis=1)]


@dataclass(frozen=True)
class SignatureSimilarity:
    """Check whether two signatures are similar enough to be a candidate match."""

    scheme: MinHash

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        packed = np.frombuffer(b"".join(signatures.to_pylist()), np.uint64)
        return packed.reshape(-1, self.scheme.bits, self.scheme.permutations // 64).T

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of equal MinHash values, corrected for low-bit collisions."""
        mismatches = (
            np.bitwise_or.reduce(left_bits ^ right_bits)
            for left_bits, right_bits in zip(left, right)
        )
        mismatch_rate = (
            sum(np.bitwise_count(word).astype(np.int32) for word in mismatches)
            / self.scheme.permutations
        )
        return 1 - mismatch_rate / (1 - 0.5**self.scheme.bits)

    def cutoff(self) -> float:
        no_collision_prob = 1 - 0.5**self.scheme.bits
        mismatch_prob = (1 - self.scheme.threshold) * no_collision_prob
        std_error = (
            mismatch_prob * (1 - mismatch_prob) / self.scheme.permutations
        ) ** 0.5 / no_collision_prob
        return self.scheme.threshold - self.scheme.margin * std_error

    def paired(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return self.estimate(self.unpack(left), self.unpack(right)) >= self.cutoff()

    def among(
        self, features: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        bit_planes = self.unpack(features)
        rows, columns = (
            np.ascontiguousarray(bit_planes[:, :, indices]) for indices in (left, right)
        )
        return (
            self.estimate(rows[:, :, :, None], columns[:, :, None, :]) >= self.cutoff()
        )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Check whether the exact Jaccard similarity of two sets meets the threshold, using integer arithmetic."""

    threshold: float

    def paired(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        pairs = list(zip(self._sets(left), self._sets(right)))
        intersection_sizes = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], np.int64
        )
        return self._reached(
            intersection_sizes,
            np.array(
                [len(left_set) + len(right_set) for left_set, right_set in pairs],
                np.int64,
            ),
        )

    def among(
        self, features: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare all pairs at once by multiplying indicator matrices of the shingles that occur more than once."""
        shingle_sets = self._sets(features)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        hashes = np.concatenate(shingle_sets)
        set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
        order = np.argsort(hashes)
        counts = np.unique(hashes, return_counts=True)[1]
        set_indices = set_indices[order][np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        columns = np.repeat(np.arange(len(counts)), counts)
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, len(counts), _CHUNK_SIZE):
            chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK_SIZE]))
            indicators = np.zeros((len(shingle_sets), _CHUNK_SIZE), np.float32)
            indicators[set_indices[chunk], columns[chunk] - start] = 1
            intersection_sizes += (indicators[left] @ indicators[right].T).astype(
                np.int64
            )
        return self._reached(intersection_sizes, sizes[left, None] + sizes[right])

    def _reached(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_sizes * threshold.denominator
            >= (size_sums - intersection_sizes) * threshold.numerator
        )

    @staticmethod
    def _sets(features: pa.Array) -> list[np.ndarray]:
        return [np.frombuffer(packed, np.uint64) for packed in features.to_pylist()]


def compute_signatures(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Compute the shingle set ``fingerprint`` and size, LSH ``buckets`` and ``signature`` for each ``doc_id``."""

    @releasing_memory
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingle_sets = scheme.shingle_sets(batch["text"])
            min_hashes = scheme.minima(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": [
                        hashlib.md5(hashes, usedforsecurity=False).digest()
                        for hashes in shingle_sets
                    ],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "buckets": list(scheme.buckets(min_hashes)),
                    "signature": scheme.signatures(min_hashes),
                }
            )

    signatures = texts.mapInArrow(
        compute_batch_signatures,
        "doc_id bigint, fingerprint binary, n_shingles bigint, buckets array<bigint>, signature binary",
    )
    largest = F.max(
        F.struct("n_shingles", "fingerprint", "buckets", "signature")
    ).alias("largest")
    return signatures.groupBy("doc_id").agg(largest).select("doc_id", "largest.*")


def _find_lsh_candidates(signatures: DataFrame) -> DataFrame:
    """Return documents that share an LSH bucket, with the shared ``buckets`` and their total size as ``centrality``."""
    doc_buckets = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = lookup_join(
        doc_buckets,
        materialize(doc_buckets.groupBy("bucket").count().filter("count > 1")),
        "bucket",
        "inner",
    )
    candidates = shared_buckets.groupBy("doc_id").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    return candidates.join(signatures.drop("buckets"), "doc_id")


def _with_shingle_sets(
    members: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    @F.arrow_udf("binary")
    def pack_shingles(text: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": text})])
        shingle_sets = (
            hashes for batch in batches for hashes in scheme.shingle_sets(batch["text"])
        )
        return pa.array([hashes.tobytes() for hashes in shingle_sets], pa.binary())

    shingled = lookup_join(texts, members, "doc_id", "inner").withColumn(
        "features", pack_shingles("text")
    )
    # When several texts share a doc_id, use the one its signature was computed from.
    matches_fingerprint = F.unhex(F.md5("features")) == F.col("fingerprint")
    return shingled.groupBy("doc_id", "group", "centrality").agg(
        F.max_by("features", matches_fingerprint).alias("features")
    )


def find_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster near duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest ID in the connected component, and ``kept`` flags the document with that ID.

    Words are split on ASCII whitespace, with A to Z lowercased. A text that is null or has no words
    has an empty shingle set and never matches, even against other empty sets. For duplicate ``doc_id``
    values, the row with the largest set is used.
    """
    texts = select_texts(docs)
    signatures = materialize(compute_signatures(texts, scheme))
    representatives = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    candidates = materialize(
        _find_lsh_candidates(
            keep_documents(
                signatures, representatives.withColumnRenamed("node", "doc_id")
            )
        )
    )

    bucket_members = candidates.selectExpr(
        "explode(buckets) AS group", "doc_id", "centrality", "signature AS features"
    )
    candidate_clusters = connected_components(
        materialize(
            find_spanning_edges(bucket_members, SignatureSimilarity(scheme), block_rows)
        )
    )
    cluster_members = candidate_clusters.selectExpr(
        "node AS doc_id", "component AS group"
    ).join(candidates, "doc_id")
    member_shingles = materialize(
        _with_shingle_sets(cluster_members.drop("buckets", "signature"), texts, scheme)
    )
    edges = find_spanning_edges(
        member_shingles, JaccardSimilarity(scheme.threshold), block_rows
    )
    components = connected_components(materialize(edges))

    labelled = lookup_join(
        signatures, lookup_join(representatives, components, "node"), "fingerprint"
    )
    clustered = labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "node", "doc_id").alias("component_id"),
    )
    return clustered.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each near-duplicate cluster.

    Rows are first deduplicated by ``doc_id``, keeping the longest text.
    """
    unique_docs = deduplicate_by_id(docs)
    duplicate_ids = materialize_decisions(
        docs.sparkSession,
        lambda: find_near_duplicates(unique_docs, scheme)
        .filter("NOT kept")
        .select("doc_id"),
    )
    return drop_documents(unique_docs, duplicate_ids)


def minhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents at 0.85 Jaccard similarity of three-word shingles, flagging each cluster's first as kept."""
    return find_near_duplicates(
        read_table(spark, source_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )
