"""Longest common subsequence (LCS) of two strings, compared by code point."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# LCS traceback stores one bit per pair of characters; this limit corresponds to 16 MB.
TRACE_BITS = 1 << 27

# Pairs are vectorized using the smallest of these machine word sizes that fits both strings.
_WORD_BITS = (8, 16, 32, 64)


def common_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the LCS length for each pair of strings, or null if either is null."""
    is_null = pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)
    left = left.fill_null("")
    right = right.fill_null("")
    max_lengths = np.maximum(
        pc.utf8_length(left).to_numpy(), pc.utf8_length(right).to_numpy()
    )
    size_classes = np.searchsorted(_WORD_BITS, max_lengths)
    lengths = np.zeros(len(left), np.int32)
    for size_class in np.unique(size_classes):
        rows = np.flatnonzero(size_classes == size_class)
        inputs = left.take(rows), right.take(rows)
        if size_class < len(_WORD_BITS):
            lengths[rows] = _batch_lcs_lengths(_WORD_BITS[size_class], *inputs)
        else:
            lengths[rows] = _map_pairs(common_length, *inputs)
    return pa.array(lengths, mask=is_null)


def _batch_lcs_lengths(bits: int, left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute LCS lengths with a vectorized ``_bit_rows``. The two padding values never match."""
    left_chars = _to_padded_code_points(left, bits, -1)
    right_chars = _to_padded_code_points(right, bits, -2)
    dtype = f"<u{bits // 8}"
    rows = ~np.zeros(len(left), dtype)
    for chars in left_chars.T:
        match_masks = np.packbits(
            right_chars == chars[:, None], bitorder="little"
        ).view(dtype)
        matches = rows & match_masks
        rows = (rows + matches) | (rows - matches)
    return np.bitwise_count(~rows)


def _to_padded_code_points(texts: pa.Array, width: int, padding: int) -> np.ndarray:
    """Return a matrix with one row of code points per string, padded to ``width``."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    matrix = np.full((len(texts), width), padding, np.int32)
    is_filled = np.arange(width) < pc.utf8_length(texts).to_numpy()[:, None]
    matrix[is_filled] = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    return matrix


def common_subsequences(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return an LCS for each pair of strings, or null if either is null."""
    return pa.array(_map_pairs(common_subsequence, left, right), pa.string())


def _map_pairs(func: Callable, left: pa.Array, right: pa.Array) -> list:
    pairs = zip(left.to_pylist(), right.to_pylist())
    return [None if None in pair else func(*pair) for pair in pairs]


def common_length(left: str, right: str) -> int:
    """Return the length of a longest common subsequence."""
    return len(right) - _last_row(left, right).bit_count()


def common_subsequence(left: str, right: str, trace_bits: int = TRACE_BITS) -> str:
    """Return an LCS. Long inputs are split recursively to bound memory (Hirschberg, 1975)."""
    if len(left) > 1 and len(left) * len(right) > trace_bits:
        head = left[: len(left) // 2]
        tail = left[len(left) // 2 :]
        totals = (
            _prefix_lcs_lengths(head, right)
            + _prefix_lcs_lengths(tail[::-1], right[::-1])[::-1]
        )
        split_idx = int(totals.argmax())
        halves = ((head, right[:split_idx]), (tail, right[split_idx:]))
        return "".join(common_subsequence(*half, trace_bits) for half in halves)

    rows = list(_bit_rows(left, right))
    lcs_chars = []
    row, column = len(left), len(right)
    while row and column:
        if left[row - 1] == right[column - 1]:
            row, column = row - 1, column - 1
            lcs_chars.append(left[row])
        elif rows[row] >> (column - 1) & 1:
            column -= 1
        else:
            row -= 1
    return "".join(reversed(lcs_chars))


def _bit_rows(left: str, right: str) -> Iterator[int]:
    """Yield the rows of the LCS table as bit vectors (Crochemore et al., 2001).

    Bit j is clear where the LCS length increases at ``right[j]``.
    """
    match_masks: dict[str, int] = {}
    for position, character in enumerate(right):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    row = all_ones = (1 << len(right)) - 1
    yield row
    for character in left:
        matches = row & match_masks.get(character, 0)
        row = ((row + matches) | (row - matches)) & all_ones
        yield row


def _last_row(left: str, right: str) -> int:
    return deque(_bit_rows(left, right), maxlen=1)[0]


def _prefix_lcs_lengths(left: str, right: str) -> np.ndarray:
    """Return the LCS length of ``left`` and ``right[:j]`` for every j."""
    packed = np.frombuffer(
        _last_row(left, right).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    increments = np.unpackbits(packed, count=len(right), bitorder="little") == 0
    return np.concatenate(([0], increments.cumsum()))
