"""Blocking: find the catalog manufacturers that a listing's manufacturer may refer to.

Blocks are computed over distinct manufacturers rather than records, using an index instead of a
cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, isnotnull

from shelfmatch.functions.columns import evaluate_once
from shelfmatch.functions.text import split_words
from shelfmatch.operators import token_index
from shelfmatch.operators.records import with_normalized_maker, with_title_forms
from shelfmatch.operators.scoring import (
    MAX_CHEAP_SCORE_WITHOUT_MAKER,
    FIELD_WORD_COLUMNS,
    block_score,
)
from shelfmatch.operators.skew import Lookup
from shelfmatch.rules import DEFAULT_RULES, DOCUMENTED, MatchRules


def count_spellings(listings: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return each raw ``manufacturer`` with its ``row_count`` and its two normalized forms.

    Reads a single column and normalizes each distinct manufacturer once. If precomputed ``counts``
    are provided, the listings are not read at all.
    """
    if counts is None:
        non_null = listings.filter(isnotnull("manufacturer"))
        counts = non_null.groupBy("manufacturer").agg(count("*").alias("row_count"))
    return with_normalized_maker(counts)


class ManufacturerIndex:
    """Distinct ``product_maker`` keys, indexed by the signatures of their rarest words."""

    def __init__(self, product_makers: DataFrame, rules: MatchRules = DEFAULT_RULES):
        if rules.token_rule != DOCUMENTED:
            raise ValueError(
                "under this token rule nearly all makers pair; use substring_blocks"
            )
        self._rules = rules
        anchors = token_index.select_anchor_tokens(
            product_makers,
            split_words("product_maker"),
            product_makers.columns,
            rules.block_cutoff,
        )
        self._index = token_index.TokenIndex(anchors, rules)

    def blocks(self, listing_makers: DataFrame) -> DataFrame:
        """Pair each distinct ``listing_maker`` row with the catalog manufacturers it contains.

        Returns the columns of both sides and ``block_score``, for scores above the block cutoff.
        """
        words = listing_makers.withColumn("word", explode(split_words("listing_maker")))
        if self._index.filed.is_small:
            candidates = self._look_up(words)
        else:
            # A large index requires shuffling signatures, so compute them once per distinct word.
            word_matches = self._look_up(words.select("word").distinct()).distinct()
            candidates = Lookup(word_matches).join(words, ["word"])
        return _filter_by_block_cutoff(candidates.drop("word"), self._rules)

    def _look_up(self, words: DataFrame) -> DataFrame:
        return self._index.candidates(words).drop("token")


def substring_blocks(
    listings: DataFrame,
    product_makers: DataFrame,
    catalog: DataFrame,
    rules: MatchRules,
) -> DataFrame:
    """Return the blocks in which at least one pair can pass the substring-based ``cheap_cutoff``.

    Use this for token rules that would otherwise pair a manufacturer with many others: the
    as-written rule, and loose settings of the documented rule.
    """
    spellings = count_spellings(listings)
    candidates = token_index.enclosing_words(
        spellings.withColumn("word", col("listing_maker")),
        product_makers.withColumn("token", col("product_maker")),
    ).drop("word", "token")
    if rules.cheap_cutoff < MAX_CHEAP_SCORE_WITHOUT_MAKER:
        linked = _link_manufacturers_by_title(listings, catalog).join(
            spellings, "manufacturer"
        )
        candidates = candidates.unionByName(
            linked.join(product_makers, "product_maker")
        )
    return _filter_by_block_cutoff(candidates, rules)


def _link_manufacturers_by_title(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair listing and catalog manufacturers where a listing title may contain a product field."""
    fields = explode(array(*FIELD_WORD_COLUMNS.values())).alias("needle")
    patterns = catalog.select("product_maker", fields).distinct()
    words = with_title_forms(listings).select(
        "manufacturer", token_index.explode_lookup_words("title_words")
    )
    index = token_index.build_index(
        words, patterns, [token_index.enclosing_words], least_share=1.0
    )
    return Lookup(index).join(words.distinct(), ["word"]).drop("word").distinct()


def _filter_by_block_cutoff(candidates: DataFrame, rules: MatchRules) -> DataFrame:
    scored = evaluate_once(candidates.distinct(), block_score=block_score(rules))
    return scored.filter(col("block_score") > rules.block_cutoff)
