"""Character n-gram operations on batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def fragment_hashes(texts: pa.Array, min_width: int, max_width: int) -> pa.Array:
    """Hash each text's n-grams in the inclusive width range, ordered by position, then width."""
    texts = texts.fill_null("")
    widths = np.arange(min_width, max_width + 1)
    lengths = pc.utf8_length(texts).to_numpy()
    joined = "".join(texts.to_numpy(zero_copy_only=False)) + " " * max_width
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    remaining = np.repeat(lengths.cumsum(), lengths) - np.arange(lengths.sum())
    hashes = [np.ones(len(remaining), np.int64)]
    for offset in range(max_width):
        hashes.append(
            hashes[-1] * 0x100000001B3 + code_points[offset : offset + len(remaining)]
        )
    counts = np.maximum(lengths[:, None] - widths + 1, 0).sum(axis=1)
    offsets = pa.array(np.append(0, counts.cumsum()), pa.int32())
    valid_hashes = np.column_stack(hashes[min_width:])[remaining[:, None] >= widths]
    return pa.ListArray.from_arrays(offsets, valid_hashes)


def fragment_bitmasks(texts: pa.Array, width: int) -> pa.Array:
    """Build a 128-bit mask per text, split into ``low`` and ``high``. Each n-gram sets one bit."""
    hashes = fragment_hashes(texts, width, width)
    bits = np.zeros((len(texts), 128), bool)
    bit_indices = hashes.values.to_numpy().view(np.uint64) * 0x9E3779B97F4A7C15 >> 57
    bits[pc.list_parent_indices(hashes).to_numpy(), bit_indices] = True
    halves = np.packbits(bits, axis=1).view(np.int64).T.copy()
    return pa.StructArray.from_arrays(list(halves), ["low", "high"])


def fragment_containments(needles: pa.Array, texts: pa.Array, width: int) -> pa.Array:
    """Return the fraction of each needle's distinct n-grams that occur in the paired text."""

    def compute_containment(needle: str, text: str) -> float:
        ngrams = {
            needle[start : start + width] for start in range(len(needle) - width + 1)
        }
        return sum([ngram in text for ngram in ngrams]) / len(ngrams)

    columns = (column.to_numpy(zero_copy_only=False) for column in (needles, texts))
    return pa.array(list(map(compute_containment, *columns)), pa.float64())
