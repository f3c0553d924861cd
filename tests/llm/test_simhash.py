import random

import numpy as np
import pytest

from shelfmatch.llm import queries
from shelfmatch.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    nearby_codewords,
)
from tests.llm import plain
from tests.llm.corpora import to_multiset, create_documents_df, generate_text


def expected_clusters(docs):
    """Yield each document's ``doc_id``, fingerprint and the smallest ID in its cluster."""
    fingerprints = [plain.fingerprint(text) for _, text in docs]
    components = plain.connected_components(
        fingerprints, plain.find_hamming_pairs(fingerprints, 2)
    )
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        member_ids = {
            other_id
            for (other_id, _), other in zip(docs, fingerprints)
            if components[other] == components[fingerprint]
        } - {None}
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def test_clusters_match_brute_force(spark, corpus, docs):
    assert to_multiset(
        queries.simhash_near_dedup(spark, corpus).collect()
    ) == to_multiset(expected_clusters(docs))


def test_words_two_bits_apart_share_one_of_at_most_six_codewords():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 5000)
    flipped_words = (
        words ^ (1 << rng.integers(0, 23, 5000)) ^ (1 << rng.integers(0, 23, 5000))
    )
    for codewords, other_codewords in zip(
        map(set, nearby_codewords(words)), map(set, nearby_codewords(flipped_words))
    ):
        assert (
            codewords & other_codewords
            and len(codewords) in (1, 6)
            and max(codewords) < 4096
        )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 10**6), (2, 3), (1, 3), (0, 32)]
)
def test_connected_components_match_brute_force(spark, distance, max_bucket):
    rng = random.Random(7)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(900):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        fingerprints.append(
            rng.choice([fingerprints[2], *rng.sample(fingerprints, 2)]) ^ flip_mask
        )
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_similar_fingerprints(fingerprints_df, distance, max_bucket).collect()
    expected = plain.connected_components(
        fingerprints, plain.find_hamming_pairs(fingerprints, distance)
    )
    assert plain.connected_components(fingerprints, edges) == expected


def test_keeps_one_row_per_cluster_with_skewed_data(spark, as_if_large):
    docs = [(n, generate_text(n)) for n in range(100)] + [
        (500 - n, generate_text("hot")) for n in range(100)
    ]
    docs += [
        (600 + n, f"{generate_text('near', 3000)} ending {n}") for n in range(20)
    ] + docs[:5]
    canonical_ids = {canonical_id for _, _, canonical_id in expected_clusters(docs)}
    assert len(canonical_ids) < 110
    deduplicated_rows = drop_near_duplicates(create_documents_df(spark, docs)).collect()
    assert to_multiset(deduplicated_rows) == to_multiset(
        {doc for doc in docs if doc[0] in canonical_ids}
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="2 bits"):
        link_similar_fingerprints(spark.range(1).toDF("fingerprint"), 3)
