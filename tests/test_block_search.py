"""Test searching a manufacturer's products within a single task. All words are synthetic."""

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from shelfmatch.functions.containment import token_rule
from shelfmatch.kernels import containment
from shelfmatch.rules import DEFAULT_RULES

RULE = token_rule(DEFAULT_RULES)


def generate_words(rng, count, alphabet, lengths):
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


def brute_force_pairs(words, as_tokens, as_substrings):
    """Return every matching (token, word) pair by comparing all pairs."""
    pairs = [(token, word) for token in set(words) for word in set(words)]
    tokens, texts = map(pa.array, zip(*pairs))
    scores = containment.containments(
        texts, {"token": tokens}, {"share": ["token"]}, RULE
    )
    return {
        (token, word)
        for (token, word), score in zip(pairs, scores.field("share").to_pylist())
        if (as_tokens and score == 1) or (as_substrings and token in word)
    }


@pytest.mark.parametrize("word_count", [20, 200])
@pytest.mark.parametrize(
    "as_tokens, as_substrings", [(True, False), (False, True), (True, True)]
)
def test_find_contained_needles_matches_brute_force(
    monkeypatch, word_count, as_tokens, as_substrings
):
    monkeypatch.setattr(containment, "_COMPARISONS_AT_ONCE", 300)
    rng = random.Random(word_count)
    words = generate_words(rng, word_count, "abcdé7", [1, 3, 5, 6, 7, 9, 12, 25, 70])
    words += [word + "x" for word in words]
    texts = [rng.choices(words, k=rng.randrange(12)) for _ in range(120)]

    def make_needle():
        return rng.choice(texts)[: rng.randrange(7)] + rng.choices(
            words, k=rng.randrange(3)
        )

    entries = [[make_needle() for _ in range(rng.randrange(1, 4))] for _ in range(150)]
    matching_pairs = brute_force_pairs(words, as_tokens, as_substrings)

    def contains_needle(text, tokens):
        match_count = sum(
            any((token, word) in matching_pairs for word in text) for token in tokens
        )
        return 5 * match_count >= 4 * len(tokens)

    actual = containment.find_contained_needles(
        pa.array(map(" ".join, texts)),
        pa.array([list(map(" ".join, needles)) for needles in entries]),
        0.8,
        RULE if as_tokens else None,
        as_substrings,
        DEFAULT_RULES.token_percent,
    )
    assert actual.to_pylist() == [
        [
            index
            for index, needles in enumerate(entries)
            if any(contains_needle(text, needle) for needle in needles)
        ]
        for text in texts
    ]


def test_search_avoids_all_pairs_comparison():
    codes = generate_words(
        random.Random(0), 3000, "abcdefghijklmnopqrstuvwxyz0123456789", [8]
    )
    rule_spy = Mock(wraps=RULE)
    needles = pa.array([[code] for code in codes])
    actual = containment.find_contained_needles(
        pa.array(codes), needles, 0.8, rule_spy, False, 80
    )
    assert actual.to_pylist() == [[index] for index in range(len(codes))]
    assert sum(
        getattr(call.args[0], "size", 1) for call in rule_spy.call_args_list
    ) < 3 * len(codes)
