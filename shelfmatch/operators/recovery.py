"""Fallback matching for listings that a ``Matcher`` leaves unmatched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, negative, struct

from shelfmatch.functions.text import remove_spaces, to_words, explode_word_ngrams
from shelfmatch.operators.edit_join import EditTolerance, fuzzy_lookup
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.records import with_title_forms
from shelfmatch.operators.scoring import with_similarity
from shelfmatch.operators.search import build_top_pairs_search
from shelfmatch.sources.workspace import materialize

MODEL_TOLERANCE = EditTolerance(0.2)


def top_candidates(matcher: Matcher, count: int = 3) -> DataFrame:
    """Return the most similar products for each unmatched listing, for manual review."""
    blocked = _unmatched_in_blocks(matcher).select(
        "listing_id", "title", "listing_maker_text", "product_maker", "entry_count"
    )
    pairs = matcher.pairs(
        blocked,
        build_top_pairs_search(count),
        scores_all=True,
        prepare=with_title_forms,
    )
    ranked = matcher.rank_products(with_similarity(pairs, matcher.rules), count)
    return ranked.withColumnRenamed("rank", "candidate_rank")


def match_by_title_maker(matcher: Matcher) -> DataFrame:
    """Match listings with a missing or unknown manufacturer, using the title as the manufacturer."""
    unblocked = matcher.blocks.join(matcher.listings, ["manufacturer"], "left_anti")
    fallback_listings = unblocked.select(
        "listing_id", "title", col("title").alias("manufacturer")
    )
    return Matcher(
        materialize(fallback_listings), matcher.catalog, matcher.rules
    ).best()


def nearest_model(
    matcher: Matcher, tolerance: EditTolerance = MODEL_TOLERANCE
) -> DataFrame:
    """Fuzzy-match each unmatched listing's title to the closest model code in its block.

    Handles split, concatenated and mistyped codes. Prefers the smallest ``relative_distance``,
    then the longest code, then the smallest product id.
    """
    model_codes = (
        matcher.catalog.products.groupBy(
            to_words("manufacturer").alias("product_maker"),
            remove_spaces(to_words("model")).alias("code"),
        )
        .agg(F.min("product_id").alias("product_id"))
        .filter(col("code") != "")
    )
    ngrams = explode_word_ngrams(_unmatched_in_blocks(matcher), to_words("title"))
    ngrams = ngrams.select("listing_id", "product_maker", "run")
    sort_key = struct("relative_distance", negative(length("code")), "product_id")
    return (
        fuzzy_lookup(ngrams, model_codes, ("run", "code"), tolerance, ["product_maker"])
        .groupBy("listing_id")
        .agg(F.min(sort_key).alias("nearest"))
        .select("listing_id", "nearest.product_id", "nearest.relative_distance")
    )


def _unmatched_in_blocks(matcher: Matcher) -> DataFrame:
    unmatched = matcher.unmatched().select("listing_id", "title", "manufacturer")
    return materialize(matcher.in_blocks(unmatched))
