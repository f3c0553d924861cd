"""Blocking signatures: a catalog token and a word that match share at least one signature.

They match if their longest common subsequence (LCS) exceeds a percentage of the longer length.

- If both are short, a signature is a subsequence of the minimum matching length, taken from the
  whole string. Only matching pairs share one.
- Otherwise the token is split into chunks. There are too few characters outside the LCS to exceed
  every chunk's edit budget, so at least one chunk retains several characters that are also close
  together in the word. These characters and the token's length class form the signature.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each length below this has its own class; longer lengths are bucketed by powers of two.
EXACT_LENGTHS = 32

_MAX_SUBSEQUENCES = 1200
_MAX_KEPT_PER_CHUNK = 7
_CHARS_PER_BATCH = 20_000


def length_class(length: int) -> int:
    """Return the bit index (below 64) that represents ``length`` in a bitmask of lengths."""
    return min(length, EXACT_LENGTHS - 1 + (length // EXACT_LENGTHS).bit_length())


class Signatures:
    """Generate signatures for tokens, or for words if ``token_lengths`` is given.

    ``token_lengths`` is a bitmask of ``length_class`` bits. Word signatures are limited to those
    that tokens of these lengths can share.
    """

    def __init__(self, threshold_pct: int, token_lengths: int | None = None):
        self._percent = threshold_pct
        self._token_lengths = token_lengths
        self._longest_whole = 1
        while self._is_whole(self._longest_whole + 1):
            self._longest_whole += 1
        self._positions = cache(
            self._of_token if token_lengths is None else self._of_word
        )

    def of(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the signatures of each text in bounded batches."""
        lengths = pc.utf8_length(texts).to_numpy()
        batch_ids = lengths.cumsum() // _CHARS_PER_BATCH
        for rows in np.split(
            np.arange(len(texts)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            signatures = {}
            for length in np.unique(lengths[rows]).tolist():
                same_length_rows = rows[lengths[rows] == length]
                joined = "".join(texts.take(same_length_rows).to_pylist()).encode(
                    "utf-32-le"
                )
                code_points = np.frombuffer(joined, "<u4").reshape(
                    len(same_length_rows), length
                )
                signatures.update(
                    zip(same_length_rows.tolist(), self._hashes(code_points))
                )
            yield pa.array(
                [signatures[row] for row in rows.tolist()], pa.list_(pa.int64())
            )

    def _hashes(self, code_points: np.ndarray) -> np.ndarray:
        parts = [np.zeros((len(code_points), 0), np.int64)]
        for class_id, positions in self._positions(code_points.shape[1]):
            hashes = np.full((len(code_points), len(positions)), class_id + 1, np.int64)
            for column in positions.T:
                hashes = hashes * 0x100000001B3 + code_points[:, column]
            parts.append(hashes)
        return np.hstack(parts)

    def _of_token(self, length: int) -> list[tuple[int, np.ndarray]]:
        patterns = self._subsequences(length, self._partners(length))
        width, budgets = self._chunks(length)
        start = 0
        for budget in budgets:
            chunk = range(start, start + width + budget)
            patterns.append(
                (length_class(length), np.array(list(combinations(chunk, width))))
            )
            start = chunk.stop
        return patterns

    def _of_word(self, length: int) -> list[tuple[int, np.ndarray]]:
        mask = self._token_lengths
        candidate_lengths = [
            size for size in self._partners(length) if mask >> length_class(size) & 1
        ]
        patterns = self._subsequences(length, candidate_lengths)
        gaps = defaultdict(int)
        for size in candidate_lengths:
            if max(size, length) > self._longest_whole:
                width, budgets = self._chunks(size)
                gaps[length_class(size), width] = max(
                    gaps[length_class(size), width], *budgets
                )
        for (class_id, width), gap in gaps.items():
            offsets = np.array(
                [(0, *rest) for rest in combinations(range(1, width + gap), width - 1)]
            )
            positions = (np.arange(length)[:, None, None] + offsets).reshape(-1, width)
            patterns.append((class_id, positions[positions[:, -1] < length]))
        return patterns

    def _subsequences(
        self, length: int, candidate_lengths
    ) -> list[tuple[int, np.ndarray]]:
        max_lengths = {max(size, length) for size in candidate_lengths}
        sizes = {
            self._common(size) for size in max_lengths if size <= self._longest_whole
        }
        return [
            (0, np.array(list(combinations(range(length), size)))) for size in sizes
        ]

    def _chunks(self, length: int) -> tuple[int, list[int]]:
        """Return the number of characters per signature and the edit budget of each token chunk.

        Exceeding every budget takes one more edit than any matching word can have.
        """
        pairs = [(size, max(size, length)) for size in self._partners(length)]
        edit_bounds = [
            length + size - 2 * self._common(max_length) + 1
            for size, max_length in pairs
            if max_length > self._longest_whole
        ]
        if not edit_bounds:
            return 0, []
        edit_bound = max(edit_bounds)
        for width in range(_MAX_KEPT_PER_CHUNK, 1, -1):
            num_chunks = min((length - edit_bound) // (width - 1), edit_bound)
            budgets = [(edit_bound + i) // num_chunks - 1 for i in range(num_chunks)]
            if budgets and math.comb(width + max(budgets), width) <= _MAX_SUBSEQUENCES:
                return width, budgets
        return 1, [length - 1]

    def _common(self, max_length: int) -> int:
        """Return the minimum LCS length for a match, given the length of the longer string."""
        return max_length * self._percent // 100 + 1

    def _partners(self, length: int) -> range:
        return range(self._common(length), (length * 100 - 1) // self._percent + 1)

    def _is_whole(self, length: int) -> bool:
        return math.comb(length, self._common(length)) <= _MAX_SUBSEQUENCES
