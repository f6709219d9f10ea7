"""Build the two feature views used to train the document quality classifier.

The *content* view covers character frequencies, word frequencies and repetition. The *metadata* view
covers the document's origin, size and layout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.corpus import select_texts
from farelake.llm.text_arrays import (
    TextBuffer,
    mark_duplicates,
    slices,
    count_repeated_ngram_words,
)

_BYTE_BUCKETS = 128
_WORD_BUCKETS = 256
FEATURE_DIMENSIONS = {"content": _BYTE_BUCKETS + _WORD_BUCKETS + 2, "metadata": 256}

_METADATA_EXPRESSIONS = (
    "source",
    "lang",
    "try_parse_url(url, 'HOST')",
    "regexp_count(url, '/')",
    "floor(log2(n_bytes))",
    "floor(log2(n_lines))",
    "floor(2 * log2(n_bytes / n_lines))",
    "floor(2 * log2(longest_line + 1))",
    "struct(lang, floor(8 * log2(n_bytes / (n_words + 1))))",
)


def _shares(bucket_ids: np.ndarray, counts: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return a normalized bucket histogram per text, where ``counts`` gives the number of items in each text."""
    flat_indices = np.repeat(np.arange(len(counts)) * n_buckets, counts) + bucket_ids
    return (
        np.bincount(flat_indices, minlength=len(counts) * n_buckets).reshape(
            -1, n_buckets
        )
        / np.maximum(counts, 1)[:, None]
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = TextBuffer(batch["text"])
        words = texts.words()
        lines = texts.lines()
        byte_counts = np.diff(texts.bounds)
        hashes = words.hashes()
        repeat_counts = np.column_stack(
            [
                count_repeated_ngram_words(words, hashes),
                words.total(mark_duplicates(hashes, words.owners())[1]),
            ]
        )
        frequencies = [
            _shares(
                np.minimum(texts.data, _BYTE_BUCKETS - 1), byte_counts, _BYTE_BUCKETS
            ),
            _shares(
                (hashes % _WORD_BUCKETS).view(np.int64), words.counts(), _WORD_BUCKETS
            ),
            (repeat_counts / np.maximum(words.counts(), 1)[:, None]) ** 2,
        ]
        # Take square roots so frequent buckets do not dominate rare ones, then quantize to one byte each.
        content = np.rint(255 * np.sqrt(np.hstack(frequencies))).astype(np.uint8)
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "source", "lang", "url")}
            | {
                "content": [row.tobytes() for row in content],
                "n_bytes": byte_counts,
                "n_words": words.counts(),
            }
            | {
                "n_lines": lines.counts(),
                "longest_line": np.maximum.reduceat(lines.lengths, lines.bounds[:-1]),
            }
        )


def build_feature_views(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and both feature views per row, using ``source``, ``lang`` and ``url`` if present."""
    features = select_texts(docs, "source", "lang", "url").mapInArrow(
        _extract_features,
        "doc_id bigint, source string, lang string, url string, content binary,"
        " n_bytes bigint, n_words bigint, n_lines bigint, longest_line bigint",
    )
    hashed_metadata = (
        F.expr(f"pmod(hash({i}, {expr}), {FEATURE_DIMENSIONS['metadata']})")
        for i, expr in enumerate(_METADATA_EXPRESSIONS)
    )
    return features.select(
        "doc_id", "content", F.array(*hashed_metadata).alias("metadata")
    )


def feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Convert one view of ``rows`` from :func:`build_feature_views` to a dense matrix with values in [0, 1]."""
    if view == "content":
        return np.frombuffer(b"".join(rows[view].to_pylist()), np.uint8).reshape(
            -1, FEATURE_DIMENSIONS[view]
        ) / np.float32(255)
    matrix = np.zeros((len(rows), FEATURE_DIMENSIONS[view]), np.float32)
    np.put_along_axis(
        matrix,
        pc.list_flatten(rows[view]).to_numpy().reshape(-1, len(_METADATA_EXPRESSIONS)),
        1,
        axis=1,
    )
    return matrix
