import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from shelfmatch.functions import distance
from shelfmatch.functions.containment import containment, token_rule
from shelfmatch.kernels.containment import containments
from shelfmatch.kernels.subsequence import (
    common_length,
    common_lengths,
    common_subsequence,
)
from shelfmatch.plans.text.queries import lcs_gated
from shelfmatch.rules import AS_WRITTEN_RULES, DEFAULT_RULES, MatchRules
from shelfmatch.sources.tables import Tables
from tests import brute_force
from tests.support import evaluate_column

PAIR_SCHEMA = "a string, b string"

texts = st.text("abcé😀 ", max_size=80)
phrases = st.none() | st.lists(st.text("ab1Й", min_size=1, max_size=7), max_size=5)


@given(texts, texts)
def test_lcs_length_matches_reference(left, right):
    assert common_length(left, right) == brute_force.common_length(left, right)


@settings(deadline=None)
@given(st.lists(st.tuples(st.none() | texts, st.none() | texts), max_size=6))
def test_batched_lcs_lengths_match_reference_at_every_bit_width(pairs):
    pairs += [
        ("a" * size, ("ab" * size)[:size]) for size in (8, 9, 16, 17, 32, 33, 64, 65)
    ]
    actual = common_lengths(
        *(pa.array(side, pa.string()) for side in zip(*pairs))
    ).to_pylist()
    assert actual == [
        None if None in pair else brute_force.common_length(*pair) for pair in pairs
    ]


@given(texts, texts, st.sampled_from([1, 50, 10_000]))
def test_lcs_is_correct_at_any_split_depth(left, right, trace_bits):
    lcs = common_subsequence(left, right, trace_bits)
    assert len(lcs) == brute_force.common_length(left, right)
    assert brute_force.is_subsequence(lcs, left) and brute_force.is_subsequence(
        lcs, right
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(phrases, phrases, phrases), min_size=1, max_size=8),
    st.sampled_from([DEFAULT_RULES, AS_WRITTEN_RULES, MatchRules(token_percent=50)]),
)
def test_containment_scores_match_reference(rows, rules):
    haystack, first, second = (
        pa.array(
            [None if tokens is None else " ".join(tokens) for tokens in column],
            pa.string(),
        )
        for column in zip(*rows)
    )
    needles = {"alone": ["first"], "both": ["first", "second"]}
    actual = containments(
        haystack, {"first": first, "second": second}, needles, token_rule(rules)
    )

    def expected(tokens, *fields):
        if None in (tokens, *fields):
            return None
        return brute_force.containment_score(sum(fields, []), tokens, rules)

    assert actual.to_pylist() == [
        {"alone": expected(tokens, a), "both": expected(tokens, a, b)}
        for tokens, a, b in rows
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (DEFAULT_RULES, [1.0, 1.0, 0.0, 1.0, 0.5, 0.0, 0.0, None]),
        (AS_WRITTEN_RULES, [0.0, 1.0, 0.0, 0.0, 0.5, 0.0, 0.0, None]),
    ],
)
def test_containment_under_each_token_rule(spark, rules, expected):
    rows = [
        ("acme", "acme"),
        ("acme", "acme optics ltd"),
        ("qx750", "qx760"),
        ("dscw310", "dscw320"),
        ("orbit pro", "orbit 12"),
        ("acme optics", "acme"),
        ("", "acme"),
        (None, "acme"),
    ]
    assert (
        evaluate_column(spark, containment("a", "b", rules), PAIR_SCHEMA, rows)
        == expected
    )


def test_relative_and_bounded_distance(spark):
    rows = [
        ("kitten", "sitting"),
        ("xyz", "abcdefghij"),
        ("a😀", "ab"),
        ("", ""),
        (None, "a"),
    ]
    distances = array(
        distance.relative_distance("a", "b"), distance.bounded_distance("a", "b")
    )
    expected = [[3 / 7, 3 / 7], [1.0, 0.7], [1 / 3, 1 / 3], [None, None], [None, None]]
    assert evaluate_column(spark, distances, PAIR_SCHEMA, rows) == expected


def test_fuzzy_equal_uses_stricter_threshold(spark):
    rows = [
        ("aaaa", "aab", 0.5, 0.9),
        ("aaaa", "aab", 0.5, 0.4),
        ("aaaa", "aab", math.nan, 0.5),
        ("aaaa", "aaaa", None, None),
        ("", "", 1.0, 1.0),
    ]
    is_equal = distance.fuzzy_equal("a", "b", distance.min_threshold("s", "t"))
    actual = evaluate_column(
        spark, is_equal, f"{PAIR_SCHEMA}, s double, t double", rows
    )
    assert actual == [True, False, True, False, False]


def test_lcs_gated_nulls_gated_columns_above_length_threshold(spark, odd_dir):
    rows = (
        lcs_gated(spark, odd_dir)
        .join(Tables(spark, odd_dir).text_pairs, "pair_id")
        .collect()
    )
    assert {row.gated_text is None for row in rows} == {True, False}
    for row in rows:
        pair = (row.left_text, row.right_text)
        if None in pair:
            assert (row.gated_length, row.gated_text, row.ungated_text) == (
                None,
                None,
                None,
            )
            continue
        lcs_length = brute_force.common_length(*pair)
        assert len(row.ungated_text) == lcs_length
        assert all(brute_force.is_subsequence(row.ungated_text, text) for text in pair)
        within_threshold = 5 * lcs_length <= len(row.left_text) + 1
        expected = (lcs_length, row.ungated_text) if within_threshold else (None, None)
        assert (row.gated_length, row.gated_text) == expected
