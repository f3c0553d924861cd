"""Represent a batch of texts as one flat array for fast, vectorised NumPy processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target slice size. Batches are split because intermediate arrays use tens of bytes per text byte.
_SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 16

# Lookup table by byte value: true for all but space, tab, LF, VT, FF and CR.
IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])


def make_text_udf(
    make_kernel: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for non-null texts. Each task builds one kernel and calls it per slice."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for row_slice in batch_slices(texts):
                yield kernel(texts[row_slice])

    return arrow_udf(process_batches, return_type)


def batch_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``target_bytes`` each, without splitting a text."""
    return batch_slices_by_size(np.diff(flatten_bytes(texts)[1]), target_bytes)


def batch_slices_by_size(
    row_bytes: np.ndarray, target_bytes: int = _SLICE_BYTES
) -> list[slice]:
    """Return consecutive row slices of about ``target_bytes`` each, given the row sizes."""
    row_offsets = lengths_to_offsets(row_bytes + _ROW_BYTES)[:-1]
    slice_starts = np.flatnonzero(
        np.diff(row_offsets // target_bytes, prepend=-1)
    ).tolist()
    return [
        slice(start, stop) for start, stop in pairwise([*slice_starts, len(row_bytes)])
    ]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and the offsets of each start and of the final end."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_runs(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of one non-zero class within each text."""
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def between(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte strings between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: np.ndarray = IS_WORD_BYTE) -> Words:
        """Tokenize texts, treating each run of bytes of one non-zero class as a word."""
        data, offsets = flatten_bytes(texts)
        starts, ends = find_runs(byte_classes[data], offsets)
        words_and_separators = between(
            data, np.append(np.column_stack([starts, ends]), len(data))
        )
        words = words_and_separators.take(
            2 * np.arange(len(starts))
        ).dictionary_encode()
        ids = words.indices.to_numpy().astype(np.int64)
        return cls(ids, words.dictionary, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def chain_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with its next value, using the SplitMix64 constants."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + next_values
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in order of first appearance, and the inverse indices."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))]
    encoded = pa.Array.from_buffers(row_type, len(matrix), buffers).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return unique_indices, inverse


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a flat array delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the non-zero elements of ``mask`` between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
