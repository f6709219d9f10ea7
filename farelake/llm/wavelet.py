"""Wavelet matrix: a sequence of token IDs stored as queryable bit planes.

The first plane holds the most significant bit of every code. The codes are then stably partitioned by that
bit, zeros first, and the next plane holds their next bit. A rank query maps a position from one plane to
the next, which is the basis of the access, rank and select operations on tokens.
"""

from __future__ import annotations

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BITS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


class BitPlane:
    """Bit vector that supports rank and select by storing one cumulative count per 512 bits."""

    def __init__(self, blocks: np.ndarray, length: int) -> None:
        self._blocks = blocks
        self._ones_before = np.append(
            0, np.bitwise_count(blocks).sum(axis=1, dtype=np.int64).cumsum()
        )
        self.length = length
        self.zeros = length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self._blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks.reshape(-1)[positions >> 6]
            >> (positions & 63).astype(np.uint64)
            & 1
        ).astype(bool)

    def rank(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each of ``positions``."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BITS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        ones = self._ones_before[block_indices] + np.bitwise_count(
            self._blocks[block_indices] & masks
        ).sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of ``bit`` for each k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next plane, within the range of codes that have ``bit`` in this plane."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """Sequence of ``length`` IDs encoded as indices into ``alphabet``. ``packed`` holds the concatenated planes."""

    def __init__(self, alphabet: np.ndarray, packed: bytes, length: int) -> None:
        self.alphabet = alphabet
        self.packed = packed
        self.length = length
        blocks = np.frombuffer(packed, "<u8").reshape(
            -1, length // _BLOCK_BITS + 1, _BLOCK_WORDS
        )
        self._planes = [BitPlane(plane, length) for plane in blocks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Encode ``ids``. Frequent IDs get small codes, so the upper planes are mostly zero and compress well."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(np.int32)
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = codes & (1 << shift) != 0
            plane = np.packbits(bits, bitorder="little").tobytes()
            planes.append(
                plane.ljust((len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
            )
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, b"".join(planes), len(ids))

    def decode(self) -> np.ndarray:
        """Decode all IDs by reversing the partitioning from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            restored_codes = np.empty_like(codes)
            restored_codes[np.flatnonzero(~bits)] = codes[: plane.zeros]
            restored_codes[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << shift)
            codes = restored_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the IDs at ``positions``."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each of ``positions``."""
        if token not in self.alphabet:
            return np.zeros_like(positions)
        bounds = self._descend(token, np.append(0, positions))
        return bounds[1:] - bounds[0]

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of ``token`` at the given zero-based ``ranks``, all of which must exist."""
        positions = self._descend(token, np.zeros(1, np.int64)) + ranks
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        code = int(np.flatnonzero(self.alphabet == token)[0])
        return [
            (plane, bool(code >> (len(self._planes) - level) & 1))
            for level, plane in enumerate(self._planes, 1)
        ]

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token):
            positions = plane.descend(bit, positions)
        return positions
