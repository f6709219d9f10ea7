"""Encode batches of texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from farelake.llm.text_arrays import (
    Spans,
    TextBuffer,
    counts_to_offsets,
    lookup_sorted,
    concat_ranges,
)

# A task clears its word cache once the cached words and token ids together exceed this many entries.
MAX_REMEMBERED = 20_000_000

_STRINGS_PER_CALL = 2048

# Most words consist of ASCII and Latin-1 letters with at most one trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")


class TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        ids, counts = [np.empty(0, np.int32)], []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            id_lists = self._id_lists(
                texts.slice(start, _STRINGS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            counts += map(len, id_lists)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _id_lists(self, strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]


class _PlainWordEncoder(TextEncoder):
    """Skips normalization and pre-tokenization for plain words, as they cost three times as much as the model itself.

    Their output is precomputed per letter. Falls back to the full pipeline if the tokenizer is incompatible with this.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        tokenizer = self._tokenizer
        self._split = tokenizer.model.tokenize
        self._spelling = str.maketrans(
            {letter: self._prepared(letter) for letter in _LETTERS}
        )
        self._mark_ids = {
            "": [],
            **dict(zip(_PUNCTUATION, super()._id_lists(list(_PUNCTUATION)))),
        }
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe_words = list(
            filter(
                _PLAIN_WORD.fullmatch,
                [*added_tokens, *(_LETTERS + suffix for suffix in self._mark_ids)],
            )
        )
        self._fits = list(map(self._plain_ids, probe_words)) == super()._id_lists(
            probe_words
        )

    def _prepared(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )

    def _plain_ids(self, word: str) -> list[int] | None:
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return None
        return [
            token.id for token in self._split(match[1].translate(self._spelling))
        ] + self._mark_ids[match[2]]

    def _id_lists(self, strings: list[str]) -> list[list[int]]:
        if not self._fits:
            return super()._id_lists(strings)
        id_lists = list(map(self._plain_ids, strings))
        fallback_ids = iter(
            super()._id_lists(
                [word for word, ids in zip(strings, id_lists) if ids is None]
            )
        )
        return [next(fallback_ids) if ids is None else ids for ids in id_lists]


class WordEncoder:
    """Caches the token ids of each distinct word. Equivalent to :class:`TextEncoder` for tokenizers that drop whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self._encoder = _PlainWordEncoder(tokenizer_json)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) + len(self._hashes) > MAX_REMEMBERED:
            self._forget()
        words = TextBuffer(texts).words()
        cache_indices = self._number(words)
        counts = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        return self._ids[
            concat_ranges(self._bounds[cache_indices], counts)
        ], words.total(counts)

    def _forget(self) -> None:
        self._hashes, self._numbers = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids, self._bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _number(self, words: Spans) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any new words."""
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        cache_indices = lookup_sorted(self._hashes, self._numbers, hashes, -1)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._hashes) + np.arange(len(misses))
        insert_positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
        self._numbers = np.insert(
            self._numbers, insert_positions, cache_indices[misses]
        )

        span_indices = np.empty(len(hashes), np.int64)
        span_indices[inverse] = np.arange(len(inverse))
        starts = words.starts[span_indices[misses]]
        lengths = words.lengths[span_indices[misses]]
        buffers = map(
            pa.py_buffer,
            (counts_to_offsets(lengths), words.data[concat_ranges(starts, lengths)]),
        )
        ids, counts = self._encoder.encode(
            pa.LargeStringArray.from_buffers(len(misses), *buffers)
        )
        self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(counts))
        self._ids = np.append(self._ids, ids)
        return cache_indices[inverse]
