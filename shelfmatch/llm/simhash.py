"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one
segment is equal and the next differs in at most two. Some word lies within one bit of both such
segments, so decoding each segment and its one-bit neighbours with the perfect (23, 12) Golay code
yields a shared codeword; a segment maps to at most six codewords. A join key combines one exact
segment with one codeword of the next. Fingerprints that share a key are joined and verified.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    explode_outer,
    first,
    lit,
    min_by,
    shiftleft,
    struct,
    xxhash64,
)

from shelfmatch.llm import batches
from shelfmatch.llm.corpus import KEY, with_document_key
from shelfmatch.operators.components import connected_components
from shelfmatch.operators.skew import salted_join
from shelfmatch.sources.workspace import materialize

_SEED = 42

# The bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Golay code length, check bits and generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_CODE_BITS = 23
_CHECK_BITS = 11
_GENERATOR_POLYNOMIAL = 0b110001110101


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text, as a signed long.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates; a tie leaves it clear. A text
    shorter than a shingle counts as one shingle, and a text without words has fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(votes > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast("binary").to_pylist()))
        return pa.array(np.frombuffer(packed, "<i8"))

    return batches.make_text_udf(lambda: hash_batch, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0 and are linked
    like any other. ``component_id`` is null only if every id in the component is null.
    """
    members, canonical = _groups(docs, shingle_words, max_distance)
    # Spark splits a skewed join partition only if neither side comes directly from an aggregation.
    return salted_join(members, materialize(canonical), ["root"]).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the input row with the smallest id in each group, breaking ties by text hash."""
    _, canonical = _groups(docs, shingle_words, max_distance)
    # Among rows with the same id and text, keep the one whose other columns have the smallest hash.
    row_hash = xxhash64(col("row").dropFields("text").cast("string"))
    deduped = (
        with_document_key(docs).groupBy(*KEY).agg(min_by("row", row_hash).alias("row"))
    )
    return deduped.join(canonical.select("leader.*"), list(KEY), "semi").select("row.*")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 32
) -> DataFrame:
    """Return ``left``/``right`` edges with the same connected components as all close pairs.

    Only buckets with at most ``max_bucket_size`` fingerprints are self-joined. Members of larger
    buckets are linked exactly by ``_links_through_midpoints``, without enumerating pairs.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("the keys find every pair only up to a distance of 2 bits")
    keys = arrow_udf(_golay_keys, "array<long>")("fingerprint")
    distinct = fingerprints.select("fingerprint").distinct()
    entries = distinct.select("fingerprint", explode_outer(keys).alias("key"))
    size = col("row_count")
    buckets = materialize(
        entries.groupBy("key").count().toDF("key", "row_count").filter(size > 1)
    )
    candidates = materialize(salted_join(entries, buckets, ["key"], key_counts=buckets))

    small = candidates.filter(size <= max_bucket_size).select("key", "fingerprint")
    pairs = (
        small.toDF("key", "left")
        .join(small.toDF("key", "right"), "key")
        .filter("left < right")
    )
    oversized = (
        candidates.filter(size > max_bucket_size).select("fingerprint").distinct()
    )
    return (
        pairs.select("left", "right")
        .union(_links_through_midpoints(oversized))
        .filter(
            bit_count(col("left").bitwiseXOR(col("right"))).between(1, max_distance)
        )
        .distinct()
    )


def _groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return documents with their component ``root``, and each root's canonical ``leader``."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    hashed = materialize(with_document_key(docs).select("doc_id", *KEY, fingerprint))
    roots = connected_components(link_similar_fingerprints(hashed, max_distance))
    members = salted_join(
        hashed, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY)
    return members, members.groupBy("root").agg(F.min(sort_key).alias("leader"))


def _links_through_midpoints(fingerprints: DataFrame) -> DataFrame:
    """Connect the fingerprints (at most 65) that lie within one bit of the same 64-bit word.

    They are all within two bits of each other, so a star graph is sufficient. Its centre is the
    word itself if that is a fingerprint, and otherwise the smallest fingerprint.
    """
    masks = array(lit(0), *[shiftleft(lit(1).cast("long"), bit) for bit in range(64)])
    midpoint = col("fingerprint").bitwiseXOR(col("flip"))
    window = Window.partitionBy(midpoint).orderBy(col("flip") != 0, "fingerprint")
    return fingerprints.select("fingerprint", explode(masks).alias("flip")).select(
        first("fingerprint").over(window).alias("left"),
        col("fingerprint").alias("right"),
    )


def _golay_keys(fingerprints: pa.Array) -> pa.Array:
    """Build join keys from each segment's index, its bits and a codeword near the next segment."""
    values = fingerprints.to_numpy()
    segments = [(values >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS]
    keys = []
    for index, segment in enumerate(segments):
        prefix = (index << _CODE_BITS | segment) << (_CODE_BITS - _CHECK_BITS)
        keys.append(
            prefix[:, None] | nearby_codewords(segments[(index + 1) % len(segments)])
        )
    keys = np.sort(np.hstack(keys), axis=1)
    is_first = np.diff(keys, axis=1, prepend=-1) != 0
    return batches.list_array(
        batches.lengths_to_offsets(is_first.sum(axis=1)), keys[is_first]
    )


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Decode each 23-bit word and its 23 one-bit neighbours to 12-bit codeword indices."""
    bits = [1 << position for position in range(_CODE_BITS)]
    errors = np.array(
        [sum(error_bits) for n in range(4) for error_bits in combinations(bits, n)]
    )
    error_by_syndrome = errors[np.argsort(_syndromes(errors))]
    masks = np.array([0, *bits])
    corrections = error_by_syndrome[_syndromes(words)[:, None] ^ _syndromes(masks)]
    return (words[:, None] ^ masks ^ corrections) >> _CHECK_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder after polynomial division by the generator."""
    for bit in range(_CODE_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words
