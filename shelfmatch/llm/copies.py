"""Downweight large groups of exact and near duplicates.

MinHash LSH bands generate candidate groups. A text joins a group only if its full signature is also
similar to a group representative's, so texts that merely share a passage keep their full weight.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    octet_length,
    posexplode,
    substring,
    xxhash64,
)

from shelfmatch.llm import batches
from shelfmatch.llm.corpus import text_or_empty
from shelfmatch.sources.workspace import materialize_with_metrics

# Fixed-point scale for weights. Integer weights make sums order-independent.
FULL_WEIGHT = 4096

# Bands per signature and bytes per band. Each band holds four 32-bit MinHash values.
_BANDS, _BAND_BYTES = 16, 16
_SIGNATURE_LENGTH = 4 * _BANDS

# Minimum fraction of equal MinHash values (estimated Jaccard similarity) for near duplicates.
_MIN_SIMILARITY = 0.6

# Multiplying by an odd number permutes the 32-bit hashes.
_HASH_MULTIPLIERS = (
    batches.chain_hash(np.arange(_SIGNATURE_LENGTH, dtype=np.uint64), 1).astype(
        np.uint32
    )
    | 1
)

_NO_GROUP = -1


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures from shingle hashes and per-text ``counts``; zeros if none."""
    hashes = shingles.astype(np.uint32)
    starts = batches.lengths_to_offsets(counts[counts > 0])[:-1]
    minhashes = np.zeros((len(counts), _SIGNATURE_LENGTH), np.uint32)
    minhashes[counts > 0] = np.column_stack(
        [np.minimum.reduceat(hashes * n, starts) for n in _HASH_MULTIPLIERS]
    )
    return minhashes


def fit_duplicate_weights(
    docs: DataFrame,
    compute_signatures: Callable[[pa.Array], np.ndarray],
    max_fraction: float,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps signatures from ``compute_signatures`` to weights.

    A duplicate group is capped at ``max_fraction`` of all bytes, but counts as at least one text.
    """

    def pack_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in compute_signatures(texts)], pa.binary()
        )

    text, size = text_or_empty(), col("size")
    signature = batches.make_text_udf(lambda: pack_signatures, "binary")(text)
    doc_signatures, metrics = materialize_with_metrics(
        docs.select(octet_length(text).alias("size"), signature.alias("signature")),
        size=coalesce(F.sum(size), lit(0)),
    )
    max_group_bytes = max_fraction * metrics.size
    representatives = _examples(doc_signatures, max_group_bytes)
    groups = _DuplicateGroups(representatives)

    def assign_group_ids(packed_signatures: pa.Array) -> pa.Array:
        return pa.array(
            groups.of(
                _unpack_signatures(
                    batches.flatten_bytes(packed_signatures)[0].tobytes()
                )
            )
        )

    weights = np.full(len(representatives) + 1, FULL_WEIGHT)
    if representatives:
        group_col = batches.make_text_udf(lambda: assign_group_ids, "long")(
            col("signature")
        )
        weight = ceil(FULL_WEIGHT * greatest(max_group_bytes / size, 1 / col("copies")))
        oversized_groups = (
            doc_signatures.select(group_col.alias("group"), size)
            .groupBy("group")
            .agg(count("*").alias("copies"), F.sum(size).alias("size"))
            .filter(size > max_group_bytes)
        )
        for group_id, capped_weight in oversized_groups.select(
            "group", weight
        ).collect():
            if group_id != _NO_GROUP:
                weights[group_id] = capped_weight
    return lambda minhashes: weights[groups.of(minhashes)]


def _examples(doc_signatures: DataFrame, max_group_bytes: float) -> list[Row]:
    """Collect one signature per LSH bucket whose multiple texts total over ``max_group_bytes``.

    The result has at most ``_BANDS`` rows for every ``max_group_bytes`` of the corpus.
    """
    starts = range(1, _BANDS * _BAND_BYTES, _BAND_BYTES)
    keys = array(
        [xxhash64(substring("signature", start, _BAND_BYTES)) for start in starts]
    )
    banded = doc_signatures.filter(
        col("signature") != lit(bytes(_BANDS * _BAND_BYTES))
    ).select("size", "signature", posexplode(keys).alias("band", "key"))
    oversized_buckets = (
        banded.groupBy("band", "key")
        .agg(count("*").alias("texts"), F.sum("size").alias("size"))
        .filter((col("size") > max_group_bytes) & (col("texts") > 1))
    )
    representatives = (
        banded.join(broadcast(oversized_buckets), ["band", "key"], "left_semi")
        .groupBy("band", "key")
        .agg(min_by("signature", xxhash64("signature")).alias("signature"))
    )
    return sorted(representatives.collect())


class _DuplicateGroups:
    """Representatives indexed by band key. A near duplicate of an earlier one shares its group."""

    def __init__(self, representatives: list[Row]):
        minhashes = _unpack_signatures(
            b"".join(row.signature for row in representatives)
        )
        bands = np.array([row.band for row in representatives], int)
        keys = _band_keys(minhashes)[np.arange(len(minhashes)), bands]
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._examples = minhashes[order]
        self._groups = np.arange(len(minhashes))
        for i, signature in enumerate(self._examples):
            self._groups[i] = self._groups[
                _are_near_duplicates(self._examples[: i + 1], signature).argmax()
            ]

    def of(self, minhashes: np.ndarray) -> np.ndarray:
        """Return each signature's group ID, or ``_NO_GROUP``."""
        keys = _band_keys(minhashes)
        row_idx, band_idx = np.nonzero(np.isin(keys, self._keys))
        representative_idx = np.searchsorted(self._keys, keys[row_idx, band_idx])
        is_duplicate = _are_near_duplicates(
            minhashes[row_idx], self._examples[representative_idx]
        )
        group_ids = np.full(len(minhashes), _NO_GROUP)
        np.maximum.at(
            group_ids,
            row_idx[is_duplicate],
            self._groups[representative_idx[is_duplicate]],
        )
        return group_ids


def _unpack_signatures(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint32).reshape(-1, _SIGNATURE_LENGTH)


def _band_keys(minhashes: np.ndarray) -> np.ndarray:
    hash_pairs = minhashes.view(np.uint64)
    return batches.chain_hash(hash_pairs[:, ::2], hash_pairs[:, 1::2])


def _are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.count_nonzero(left == right, axis=1) >= _MIN_SIMILARITY * _SIGNATURE_LENGTH
    )
