"""Tests that indexed joins return the same results as brute-force pairwise comparison."""

import random
from itertools import combinations, product

import pytest

from shelfmatch.operators.edit_join import (
    EditTolerance,
    fuzzy_join,
    fuzzy_lookup,
    fuzzy_self_join,
)
from shelfmatch.operators.near_duplicates import find_near_duplicates
from shelfmatch.operators.token_index import TokenIndex, enclosing_words, similar_words
from shelfmatch.rules import MatchRules
from shelfmatch.settings import DIRECT_GROUP_SIZE
from tests import brute_force

ALPHABET = "abcé光"


def generate_typo_variants(
    seed, lengths=(1, 2, 4, 5, 6, 8, 9, 10, 11, 13, 16, 21, 33, 66)
):
    """Generate typo variants of fixed base strings, so many pairs fall near any match threshold."""
    base_rng = random.Random(0)
    typo_rng = random.Random(seed)
    base_texts = ["".join(base_rng.choices(ALPHABET, k=length)) for length in lengths]
    variants = {
        brute_force.add_typos(
            typo_rng, text, typo_rng.randrange(len(text) // 3 + 2), ALPHABET
        )
        for text in base_texts * 6
    }
    return sorted(variants - {""})


def create_texts_df(spark, texts, col_name):
    return spark.createDataFrame(
        [("g", text) for text in texts], f"kind string, {col_name} string"
    )


def is_within_edit_distance(left, right, tolerance):
    max_edits = tolerance.fraction * max(len(left), len(right))
    max_edits = min(max_edits, tolerance.most_edits or max_edits)
    return (
        abs(len(left) - len(right)) <= max_edits
        and brute_force.edits(left, right) <= max_edits
    )


@pytest.mark.parametrize("percent", [50, 70, 80, 90])
def test_similar_words(spark, percent):
    words = generate_typo_variants(1)
    tokens = generate_typo_variants(2)
    rules = MatchRules(token_percent=percent)
    input_dfs = create_texts_df(spark, words, "word"), create_texts_df(
        spark, tokens, "token"
    )
    actual = similar_words(*input_dfs, rules, by=["kind"]).collect()
    expected = [
        pair
        for pair in product(tokens, words)
        if brute_force.tokens_match(*pair, rules)
    ]
    assert sorted((row.token, row.word) for row in actual) == expected


@pytest.mark.parametrize("percent", [60, 80])
def test_candidates_include_threshold_boundary_pairs_at_every_length(spark, percent):
    rng, pairs = random.Random(percent), set()

    def pad_randomly(text, length):
        chars = list(text)
        while len(chars) < length:
            chars.insert(rng.randint(0, len(chars)), chr(rng.randrange(0x4E00, 0x9000)))
        return "".join(chars)

    for long_len in [*range(1, 45), 63, 64, 70]:
        subsequence = pad_randomly("", long_len * percent // 100 + 1)
        for short_len in {
            len(subsequence),
            rng.randint(len(subsequence), long_len),
            long_len,
        }:
            pair = pad_randomly(subsequence, long_len), pad_randomly(
                subsequence, short_len
            )
            pairs |= {pair, pair[::-1]}
    tokens, words = (sorted(set(side)) for side in zip(*pairs))
    index = TokenIndex(
        create_texts_df(spark, tokens, "token"),
        MatchRules(token_percent=percent),
        ["kind"],
    )
    candidates_df = (
        index.candidates(create_texts_df(spark, words, "word"))
        .select("token", "word")
        .distinct()
    )
    assert pairs <= set(map(tuple, candidates_df.collect()))


@pytest.mark.parametrize(
    ("opening", "rest", "most_pairs"),
    [("", 7, 400), ("powershotx", 8, 700), ("", 32, 1_000), ("", 64, 3_000)],
)
def test_long_tokens_and_shared_prefixes_yield_few_candidates(
    spark, opening, rest, most_pairs
):
    rng = random.Random(rest)
    texts = [
        opening + "".join(rng.choices("0123456789abcdef", k=rest)) for _ in range(300)
    ]
    index = TokenIndex(create_texts_df(spark, texts, "token"), MatchRules(), ["kind"])
    candidate_count = (
        index.candidates(create_texts_df(spark, texts, "word")).distinct().count()
    )
    assert len(texts) <= candidate_count <= most_pairs


def test_enclosing_words(spark):
    words = generate_typo_variants(1)
    tokens = sorted({word[1:-1] for word in words} - {""})
    input_dfs = create_texts_df(spark, words, "word"), create_texts_df(
        spark, tokens, "token"
    )
    actual = enclosing_words(*input_dfs, by=["kind"]).collect()
    expected = {
        (token, word) for token, word in product(tokens, words) if token in word
    }
    assert {(row.token, row.word) for row in actual} == expected


@pytest.mark.parametrize("ratio", [0.2, 0.4, 0.5])
def test_fuzzy_join(spark, ratio):
    left = generate_typo_variants(1)
    right = generate_typo_variants(2)
    tolerance = EditTolerance(ratio)
    input_dfs = create_texts_df(spark, left, "a"), create_texts_df(spark, right, "b")
    actual = fuzzy_join(*input_dfs, ("a", "b"), tolerance, ["kind"]).collect()
    expected = [
        pair
        for pair in product(left, right)
        if is_within_edit_distance(*pair, tolerance)
    ]
    assert sorted((row.a, row.b) for row in actual) == expected
    assert all(row.edits == brute_force.edits(row.a, row.b) for row in actual)


@pytest.mark.parametrize("direct_size", [5, 500])
def test_fuzzy_lookup_preserves_duplicate_fact_rows(spark, configure, direct_size):
    configure(DIRECT_GROUP_SIZE, direct_size)
    facts = generate_typo_variants(1) * 2
    keys = generate_typo_variants(2)
    tolerance = EditTolerance(0.25)
    input_dfs = create_texts_df(spark, facts, "a"), create_texts_df(spark, keys, "b")
    actual = fuzzy_lookup(*input_dfs, ("a", "b"), tolerance, ["kind"]).collect()
    expected = [
        pair
        for pair in product(facts, keys)
        if is_within_edit_distance(*pair, tolerance)
    ]
    assert sorted((row.a, row.b) for row in actual) == sorted(expected)


def test_fuzzy_self_join(spark):
    keys = generate_typo_variants(3)
    tolerance = EditTolerance(0.2, most_edits=2)
    actual = fuzzy_self_join(
        create_texts_df(spark, keys, "key"), "key", tolerance
    ).collect()
    expected = [
        list(pair)
        for pair in combinations(keys, 2)
        if is_within_edit_distance(*pair, tolerance)
    ]
    assert sorted(sorted([row.left, row.right]) for row in actual) == expected


@pytest.mark.parametrize("direct_size", [5, 500])
def test_find_near_duplicates(spark, configure, direct_size):
    configure(DIRECT_GROUP_SIZE, direct_size)
    texts = generate_typo_variants(4, [3, 9, 10, 11, 20, 29, 40, 60, 130] * 2)
    tolerance = EditTolerance(0.1)
    texts_df = create_texts_df(spark, texts, "text").selectExpr("*", "text AS id")
    actual = find_near_duplicates(texts_df, ["kind"], tolerance).collect()
    expected = [
        list(pair)
        for pair in combinations(texts, 2)
        if is_within_edit_distance(*pair, tolerance)
    ]
    assert expected and sorted(map(sorted, actual)) == expected
