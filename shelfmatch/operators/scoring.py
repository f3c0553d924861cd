"""Cheap score and similarity score for listing-product pairs.

Both read the columns added by ``prepare_listings`` and ``prepare_products``, so text is normalised
once per record rather than once per pair. Expressions are cached because building them takes many
JVM calls.
"""

from __future__ import annotations

from functools import cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, contains, isnotnull, length, lit, when

from shelfmatch.functions.columns import evaluate_once
from shelfmatch.functions.containment import containment, phrase_containments
from shelfmatch.rules import DEFAULT_RULES, MatchRules

# Substring checks: (column to search, column to search for, weight on a match).
CHEAP_TESTS = {
    "maker_in_maker": ("listing_maker_text", "maker_text", 2.0),
    "maker_in_title": ("title_text", "maker_text", 0.5),
    "model_in_title": ("title_text", "model_text", 0.5),
    "family_in_title": ("title_text", "family_text", 0.5),
}

# Phrases: (fields that must appear consecutively in the title, weight on a match).
PHRASES = {
    "maker_family": (("maker", "family"), 2.0),
    "maker_family_model": (("maker", "family", "model"), 5.0),
    "family_model": (("family", "model"), 3.0),
    "maker_model": (("maker", "model"), 3.0),
}

# Fields: (weight if present in the title, weight if absent).
FIELDS = {"maker": (1.0, 0.0), "family": (1.0, -1.0), "model": (0.5, 0.0)}
MIN_PRESENCE_SHARE = 0.8
MAKER_PENALTY = -1.0

# The tokenised column for each field.
FIELD_WORD_COLUMNS = {
    "maker": "product_maker",
    "family": "family_words",
    "model": "model_words",
}

# Upper bounds derived from the weights above. A cut-off at or above a bound excludes those pairs.
MAX_CHEAP_SCORE_WITHOUT_MAKER = 1.5
MAX_CHEAP_SCORE_MAKER_ONLY = 2.5
MAX_SIMILARITY_WITHOUT_MODEL = 4.0
MAX_SIMILARITY_WITHOUT_FAMILY = 4.5


@cache
def cheap_test(name: str) -> Column:
    """Return the named substring check from ``CHEAP_TESTS``. A null family evaluates to false."""
    text_col, substring_col, _ = CHEAP_TESTS[name]
    return coalesce(contains(text_col, substring_col), lit(False))


@cache
def cheap_score() -> Column:
    """Return the weighted sum of the substring checks, from 0 to 3.5."""
    return reduce(
        add,
        [_score_if(cheap_test(name), test[-1]) for name, test in CHEAP_TESTS.items()],
    )


def title_contains_model_or_family() -> Column:
    """Check whether the title contains the model or family, which distinguish a maker's products."""
    return cheap_test("family_in_title") | cheap_test("model_in_title")


def block_score(rules: MatchRules = DEFAULT_RULES) -> Column:
    """Return the containment of the catalog's maker key in the listing's, from 0 to 1."""
    return containment("product_maker", "listing_maker", rules)


@cache
def may_name_model(token_percent: int) -> Column:
    """Return false only if the title cannot contain the model under the documented rule.

    Short words require an exact match, so a substring check can exclude them.
    """
    allows_fuzzy_match = length("needed_model_word") > token_percent // (
        100 - token_percent
    )
    return allows_fuzzy_match | contains("title_text", "needed_model_word")


def with_similarity(pairs: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Add ``title_containment_scores`` as ``shares``, and the columns from ``similarity_parts``."""
    return evaluate_once(pairs, shares=title_containment_scores(rules)).withColumns(
        similarity_parts()
    )


def title_containment_scores(rules: MatchRules = DEFAULT_RULES) -> Column:
    """Return a struct with the title containment score for each of the ``PHRASES`` and ``FIELDS``."""
    search_terms = {name: fields for name, (fields, _) in PHRASES.items()}
    search_terms |= {field: (field,) for field in FIELDS}
    return phrase_containments("title_words", FIELD_WORD_COLUMNS, search_terms, rules)


@cache
def evidence(scores_col: str = "shares") -> dict[str, Column]:
    """Derive a flag for each phrase, field and ``penalty`` from a ``title_containment_scores`` column."""
    flags = {name: col(scores_col)[name] == 1 for name in PHRASES}
    for field, words_col in FIELD_WORD_COLUMNS.items():
        flags[field] = (col(words_col) == "") | (
            col(scores_col)[field] >= MIN_PRESENCE_SHARE
        )
    flags["penalty"] = ~contains("listing_maker_text", "maker_lower")
    return {name: coalesce(flag, lit(False)) for name, flag in flags.items()}


@cache
def similarity_parts(scores_col: str = "shares") -> dict[str, Column]:
    """Return ``combination``, ``presence``, ``penalty`` and their sum, ``similarity`` (-2 to 15.5)."""
    flags = evidence(scores_col)
    phrase_scores = [
        _score_if(flags[name], weight) for name, (_, weight) in PHRASES.items()
    ]
    field_scores = [
        when(flags[field], present).otherwise(
            _score_if(isnotnull(FIELD_WORD_COLUMNS[field]), absent)
        )
        for field, (present, absent) in FIELDS.items()
    ]
    components = {
        "combination": reduce(add, phrase_scores),
        "presence": reduce(add, field_scores),
        "penalty": _score_if(flags["penalty"], MAKER_PENALTY),
    }
    return components | {"similarity": reduce(add, components.values())}


def similarity(scores_col: str) -> Column:
    """Compute the similarity score from a ``title_containment_scores`` column."""
    return similarity_parts(scores_col)["similarity"]


def _score_if(condition: Column, weight: float) -> Column:
    return when(condition, weight).otherwise(0.0)
