"""Vectorized word and line splitting and hashing for batches of texts, without a Python object per word.

Hashes are 64-bit, and collisions are ignored: equal hashes are treated as equal strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024
# Small enough that the intermediate arrays fit in the CPU cache and their memory is reused for the next slice.
SMALL_SLICE_BYTES = 384 * 1024

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each, to bound a task's working memory."""
    for batch in batches:
        row_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 64
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_bytes) - row_bytes) // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    mixed = values >> 30
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``hashes``, and the sorted hashes.

    The high bits almost always determine the order, so indices are packed into the low bits. This is faster than ``argsort``.
    """
    index_bits = len(hashes).bit_length()
    order = hashes >> index_bits
    order <<= index_bits
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= 2**index_bits - 1
    order = order.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return order, sorted_hashes
    tiebreak_order = np.argsort(sorted_hashes, kind="stable")
    return order[tiebreak_order], sorted_hashes[tiebreak_order]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal ``values``."""
    return np.append(True, values[1:] != values[:-1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def reduce_groups(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type
) -> np.ndarray:
    """Reduce each group of ``values`` between consecutive ``offsets`` with ``ufunc``. Empty groups give 0."""
    result = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    result[non_empty] = ufunc.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return result


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their ``values``, or ``default`` where missing."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges of ``data``. Spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return, for each span, the number of spans left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer ``values`` by text."""
        return reduce_groups(np.add, values, self.bounds, np.int64)

    def hashes(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(self.lengths, mode="clip")
        )

        def hash_chunks(span_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            masks = _LOW_BYTE_MASKS.take(
                self.lengths.take(span_indices) - offsets, mode="clip"
            )
            return splitmix64(
                (uint64_view[self.starts.take(span_indices) + offsets] & masks)
                + offsets.view(np.uint64) * _GOLDEN_GAMMA
            )

        # Nearly all words fit in two 8-byte chunks, so only longer ones need a sum over the remaining chunks.
        long_spans = np.flatnonzero(self.lengths > 8)
        hashes[long_spans] += hash_chunks(long_spans, np.array([8]))
        long_spans = long_spans[self.lengths.take(long_spans) > 16]
        tail_counts = (self.lengths.take(long_spans) - 9) >> 3
        tail_hashes = hash_chunks(
            np.repeat(long_spans, tail_counts),
            concat_ranges(np.full_like(long_spans, 2), tail_counts) << 3,
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        hashes += self.lengths.view(np.uint64)
        return splitmix64(hashes)

    def window_hashes(self, hashes: np.ndarray, window_size: int) -> np.ndarray:
        """Hash the window of ``window_size`` spans starting at each span, truncated at the end of its text."""
        windows = hashes
        for step in range(1, window_size):
            windows = windows * _GOLDEN_GAMMA
            tail_indices = (self.bounds[1:, None] - np.arange(1, step + 1)).ravel()
            tail_indices = tail_indices[tail_indices >= 0]
            truncated = windows[tail_indices]
            windows[:-step] += hashes[step:]
            windows[tail_indices] = truncated
        return splitmix64(windows)


class TextBuffer:
    """Texts concatenated into one UTF-8 buffer, each terminated by ``END``."""

    END = b" \n"

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        texts = (pc.ascii_lower(texts) if lower else texts).cast(pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar(self.END, texts.type), pa.scalar(b"", texts.type)
        )
        self.bounds = np.frombuffer(terminated.buffers()[1], np.int64, len(texts) + 1)
        # The padding lets any span be read eight bytes at a time.
        self._padded = np.append(
            np.frombuffer(terminated.buffers()[2], np.uint8, self.bounds[-1]),
            np.zeros(8, np.uint8),
        )
        self.data = self._padded[:-8]
        self.is_space = (self.data == 32) | (self.data - np.uint8(9) < 5)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the sorted byte ``positions`` fall within each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        edges = np.flatnonzero(np.diff(self.is_space, prepend=True))
        return self._spans(edges[::2].copy(), edges[1::2])

    def lines(self) -> Spans:
        """Split the texts on line feeds, keeping empty lines."""
        ends = np.flatnonzero(self.data == 10)
        starts = np.append(0, ends[:-1] + 1)
        ends[np.searchsorted(ends, self.bounds[1:] - 1)] -= len(self.END) - 1
        return self._spans(starts, ends)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(
            self._padded, starts, ends - starts, np.searchsorted(starts, self.bounds)
        )


def mark_duplicates(
    hashes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of the hashes duplicated within a group: all occurrences, and all but one of each hash."""
    keys = hashes + group_ids.view(np.uint64) * _GOLDEN_GAMMA
    order, sorted_keys = sort_hashes(keys)
    match_indices = np.flatnonzero(np.diff(sorted_keys) == 0)
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[match_indices + 1]] = True
    is_repeated = is_redundant.copy()
    is_repeated[order[match_indices]] = True
    return is_repeated, is_redundant


def count_repeated_ngram_words(
    words: Spans, hashes: np.ndarray, ngram_size: int = 3
) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngram_starts = np.flatnonzero(words.remaining() >= ngram_size)
    is_repeated, _ = mark_duplicates(
        words.window_hashes(hashes, ngram_size)[ngram_starts],
        words.owners()[ngram_starts],
    )
    is_covered = np.zeros(len(hashes), bool)
    is_covered[ngram_starts[is_repeated, None] + np.arange(ngram_size)] = True
    return words.total(is_covered)
