"""Vectorized logistic regression inference on hashed term features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = 42


def predict_probabilities(
    terms: pa.Array, weights: np.ndarray, intercept: float
) -> pa.Array:
    """Return the predicted probability for each list of terms. Null terms are ignored.

    Each distinct term in the batch is hashed once. Features are deduplicated per row and weights
    are summed in feature order, so rows with the same features get exactly the same score.
    """
    flat = pc.list_flatten(terms)
    rows = (
        pc.list_parent_indices(terms)
        .filter(flat.is_valid())
        .to_numpy()
        .astype(np.int64)
    )
    encoded = flat.drop_null().dictionary_encode()
    features = (_hashes(encoded.dictionary) % len(weights))[encoded.indices.to_numpy()]
    keys = np.sort(rows * len(weights) + features)
    rows, features = np.divmod(keys[np.diff(keys, prepend=-1) != 0], len(weights))
    margins = np.bincount(rows, weights[features], len(terms)) + intercept
    with np.errstate(over="ignore"):
        return pa.array(1 - 1 / (1 + np.exp(margins)))


def _hashes(terms: pa.Array) -> np.ndarray:
    """Compute the 32-bit MurmurHash3 of each term, used to derive its feature index."""
    lengths = pc.binary_length(terms).to_numpy()
    starts = lengths.cumsum() - lengths
    data = np.frombuffer(
        "".join(terms.to_numpy(zero_copy_only=False)).encode() + bytes(4), "u1"
    )

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (32 - bits)

    def mix_block(offsets: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        block = data[offsets[:, None] + np.arange(4)] * (np.arange(4) < sizes)
        return rotate_left(block.view("<u4").ravel() * 0xCC9E2D51, 15) * 0x1B873593

    hashes = np.full(len(terms), _SEED, np.uint32)
    active_idx = np.arange(len(terms))
    for offset in range(0, lengths.max(initial=0) - 3, 4):
        active_idx = active_idx[lengths[active_idx] >= offset + 4]
        combined = hashes[active_idx] ^ mix_block(starts[active_idx] + offset, 4)
        hashes[active_idx] = rotate_left(combined, 13) * 5 + 0xE6546B64
    hashes ^= mix_block(
        starts + lengths // 4 * 4, lengths[:, None] % 4
    ) ^ lengths.astype(np.uint32)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        hashes = (hashes ^ hashes >> shift) * factor
    return hashes.view(np.int32)
