"""Find the longest common subsequence (LCS) of two lists of line hashes in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _compute_lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_values == value))
        )
    return row


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _align(left: list[int], right: list[int], indices: list[int]) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    matched = indices[:prefix_len] + indices[len(indices) - suffix_len :]
    left, right, indices = (
        items[prefix_len : len(items) - suffix_len] for items in (left, right, indices)
    )
    if len(left) <= 1 or not right:
        return matched + [i for i, value in zip(indices, left) if value in right]
    mid = len(left) // 2
    split = int(
        np.argmax(
            _compute_lcs_lengths(left[:mid], right)
            + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    return (
        matched
        + _align(left[:mid], right[:split], indices[:mid])
        + _align(left[mid:], right[split:], indices[mid:])
    )


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in ``left`` of an LCS. Values found in only one input are filtered out first for speed."""
    common = set(left).intersection(right)
    indices = [i for i, value in enumerate(left) if value in common]
    return set(
        _align(
            [left[i] for i in indices],
            [value for value in right if value in common],
            indices,
        )
    )
