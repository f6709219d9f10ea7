"""Store a tokenized corpus as compressed shard files that can be queried without decoding.

Each shard is a single-row Parquet file holding a wavelet matrix of its token ids, plus its document ids
and lengths. Files are committed by Spark's own writer, so any file system works and task retries
leave no duplicates. Read in order, the shards form one sequence of token ids.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.corpus import read_table, limit_arrow_batch_size, select_texts
from farelake.llm.text_arrays import counts_to_offsets, slices
from farelake.llm.tokenizing import TextEncoder, WordEncoder
from farelake.llm.wavelet import WaveletMatrix
from farelake.llm.worker_memory import releasing_memory
from farelake.operators.lookup import lookup_join
from farelake.storage.scratch import ddl, materialize, new_folder_path

# Each task writes one partition (``part``) as consecutive shards. ``offset`` is a shard's token offset within it.
_SHARD_COLUMNS = {
    "part": "bigint",
    "offset": "bigint",
    "n_tokens": "bigint",
    "doc_ids": "array<bigint>",
    "doc_lengths": "array<bigint>",
    "alphabet": "array<int>",
    "planes": "binary",
}
_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
}
_POSITIONS_PER_BATCH = 65_536
# Encoding needs many times the input size in memory, so limit the text encoded per call.
_ENCODED_BYTES = 1024 * 1024


@dataclass(frozen=True)
class ShardFormat:
    """Tokenization and sharding settings.

    ``tokenizer`` is a file path, resolved against ``TOKENIZER_DIR`` unless absolute. ``by_word`` is
    many times faster, but must be disabled if tokens can contain whitespace. ``end_id`` is appended
    to each document. A shard is closed at a document boundary once it reaches ``shard_tokens``, and
    each task processes about ``part_bytes`` of text.
    """

    tokenizer: str
    end_id: int
    by_word: bool = False
    shard_tokens: int = 2_000_000
    part_bytes: int = 256 * 1024 * 1024

    def definition(self) -> str:
        return Path(os.environ.get("TOKENIZER_DIR", ""), self.tokenizer).read_text(
            encoding="utf-8"
        )


STANDARD_FORMAT = ShardFormat("word_bpe_49k.json", end_id=1, by_word=True)


def _iter_shard_contents(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder | WordEncoder,
    shard_format: ShardFormat,
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, document lengths and token ids of each shard."""
    buffer, buffered_tokens = [], 0
    for batch in slices(batches, shard_format.shard_tokens * 2):
        for chunk in slices([batch], _ENCODED_BYTES):
            token_ids, counts = encoder.encode(chunk["text"])
            buffer.append(
                (
                    chunk["doc_id"].to_numpy(),
                    counts + 1,
                    np.insert(token_ids, np.cumsum(counts), shard_format.end_id),
                )
            )
            buffered_tokens += len(token_ids) + len(counts)
        if buffered_tokens >= shard_format.shard_tokens:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, buffered_tokens = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def write_token_shards(
    docs_df: DataFrame, path: str, shard_format: ShardFormat = STANDARD_FORMAT
) -> TokenShards:
    """Tokenize ``docs_df`` in ascending ``doc_id`` order and write the shards to the new directory ``path``.

    A null or empty text is encoded as just the end id. Rows with a duplicate ``doc_id`` are all
    written, ordered by text.
    """
    sc = docs_df.sparkSession.sparkContext
    texts_df = select_texts(docs_df)
    tokenizer_broadcast = sc.broadcast(shard_format.definition())

    @releasing_memory
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = (WordEncoder if shard_format.by_word else TextEncoder)(
            tokenizer_broadcast.value
        )
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, lengths, token_ids in _iter_shard_contents(
            batches, encoder, shard_format
        ):
            matrix = WaveletMatrix.build(token_ids)
            shard = (
                partition_id,
                offset,
                len(token_ids),
                doc_ids,
                lengths,
                matrix.alphabet,
                matrix.packed,
            )
            yield pa.record_batch(
                [[value] for value in shard], names=list(_SHARD_COLUMNS)
            )
            offset += len(token_ids)

    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(text_bytes / shard_format.part_bytes), sc.defaultParallelism
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    with limit_arrow_batch_size(docs_df.sparkSession):
        sorted_df.mapInArrow(encode_partition, ddl(_SHARD_COLUMNS)).write.options(
            **_WRITE_OPTIONS
        ).parquet(path)
    return TokenShards(docs_df.sparkSession, path)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: np.ndarray
    bounds: np.ndarray
    matrix: WaveletMatrix

    def places(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return {"position": self.start + positions, "doc_id": self.doc_ids[doc_indices]}

    def count(self, token: int) -> int:
        return int(self.matrix.rank(token, self.bounds[-1:])[0])


class TokenShards:
    """Reader for the shards in ``path``. ``position`` and ``start`` are zero-based token offsets across all shards."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        shards_df = spark.read.schema(ddl(_SHARD_COLUMNS)).parquet(path)
        sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        starts_df = sizes_df.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"),
        )
        self._shards = lookup_join(
            shards_df, materialize(starts_df), "part"
        ).withColumn("start", F.expr("start + offset"))

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            buffers = [
                (4 * shard.bounds).astype(np.int32),
                shard.matrix.decode().astype("<u4"),
            ]
            token_ids = pa.Array.from_buffers(
                pa.binary(), len(shard.doc_ids), [None, *map(pa.py_buffer, buffers)]
            )
            starts = shard.start + shard.bounds[:-1]
            lengths = np.diff(shard.bounds)
            yield {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": token_ids,
            }

        return _query_shards(
            self._shards,
            decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` and ``doc_id`` at each ``position`` in ``[start, end)``."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            for positions in _iter_position_batches(
                max(start - shard.start, 0), min(end - shard.start, shard.matrix.length)
            ):
                yield shard.places(positions) | {
                    "token": shard.matrix.access(positions)
                }

        overlapping_df = self._shards.filter(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        )
        return _query_shards(
            overlapping_df, read_tokens, "position bigint, doc_id bigint, token int"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each token in ``tokens``."""
        unique_tokens = np.unique(np.array(tokens, np.int32))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            yield {
                "token": unique_tokens,
                "count": np.array(
                    [shard.count(token) for token in unique_tokens], np.int64
                ),
            }

        return (
            _query_shards(self._shards, count_tokens, "token int, count bigint")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position`` and ``doc_id`` of every occurrence of ``token``."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            for ranks in _iter_position_batches(0, shard.count(token)):
                yield shard.places(shard.matrix.select(token, ranks))

        return _query_shards(
            self._shards, find_occurrences, "position bigint, doc_id bigint"
        )

    def manifest(self) -> DataFrame:
        """Return the documents read back from the shards, with a CRC-32 checksum in place of their token ids."""
        return self.documents().select(
            "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
        )


def _iter_position_batches(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, _POSITIONS_PER_BATCH):
        yield np.arange(batch_start, min(batch_start + _POSITIONS_PER_BATCH, end))


def _query_shards(
    shards_df: DataFrame, query_fn: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    @releasing_memory
    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids, lengths = (
                row[name].values.to_numpy() for name in ("doc_ids", "doc_lengths")
            )
            matrix = WaveletMatrix(
                row["alphabet"].values.to_numpy(),
                row["planes"].as_py(),
                row["n_tokens"].as_py(),
            )
            yield from map(
                pa.record_batch,
                query_fn(
                    _Shard(
                        row["start"].as_py(),
                        doc_ids,
                        counts_to_offsets(lengths),
                        matrix,
                    )
                ),
            )

    return shards_df.mapInArrow(query_partition, schema)


def wavelet_token_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token shards and read back a manifest of their offsets, token counts and checksums."""
    return write_token_shards(
        read_table(spark, source_dir, "documents"), new_folder_path(spark)
    ).manifest()
