"""Run the matching stages on the ``listings`` and ``products`` tables with the default rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions.columns import evaluate_once
from shelfmatch.operators import grouping, scoring
from shelfmatch.operators.ranking import with_global_row_number, with_min_rank
from shelfmatch.operators.records import PAIR_KEYS, deduplicate_listings
from shelfmatch.operators.reviews import join_pair_records
from shelfmatch.plans.inputs import read_matcher
from shelfmatch.rules import AS_WRITTEN_RULES
from shelfmatch.sources.json_lines import LISTING_FIELDS
from shelfmatch.sources.tables import Tables


def cheap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs above the cheap-score cutoff with their four substring test flags."""
    pairs = read_matcher(spark, data_dir, merge_copies=False).cheap_pairs()
    test_columns = [
        scoring.cheap_test(name).alias(name) for name in scoring.CHEAP_TESTS
    ]
    return pairs.select(*PAIR_KEYS, *test_columns, "cheap_score")


def full_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity and its three components for each pair above the cheap-score cutoff."""
    pairs = read_matcher(spark, data_dir, merge_copies=False).cheap_pairs()
    return scoring.with_similarity(pairs).select(
        *PAIR_KEYS, *scoring.similarity_parts()
    )


def best_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching product for each listing that has a candidate above the cutoffs."""
    return read_matcher(spark, data_dir).best()


def score_given_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all scores for the pairs in ``match_reviews``, without blocking or cutoffs."""
    tables = Tables(spark, data_dir)
    reviewed_pairs = tables.match_reviews.select(*PAIR_KEYS).distinct()
    pairs = evaluate_once(
        join_pair_records(reviewed_pairs, tables.listings, tables.products),
        block_score=scoring.block_score(),
        documented=scoring.title_containment_scores(),
        as_written=scoring.title_containment_scores(AS_WRITTEN_RULES),
    )
    return pairs.select(
        *PAIR_KEYS,
        "block_score",
        scoring.cheap_score().alias("cheap_score"),
        scoring.similarity("documented").alias("similarity"),
        scoring.similarity("as_written").alias("similarity_as_written"),
    )


def product_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per matched product with all its listings nested by descending similarity."""
    matches = read_matcher(spark, data_dir).best(*LISTING_FIELDS)
    return grouping.nest_by_product(matches, LISTING_FIELDS)


def product_result_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each product's listings by descending similarity to keep row sizes bounded."""
    matches = read_matcher(spark, data_dir).best(*LISTING_FIELDS)
    paged = grouping.with_pages(matches, page_size)
    page_keys = "group_size", "page"
    return grouping.nest_by_product(
        paged, LISTING_FIELDS, *page_keys, largest_group=page_size
    )


def matches_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all matches by descending similarity, both globally and within each product."""
    return grouping.rank_matches(best_product(spark, data_dir).drop("product_name"))


def listings_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listings by manufacturer and title. Ties share the same ``sort_rank``."""
    sort_keys = ["manufacturer", "title"]
    listings = deduplicate_listings(Tables(spark, data_dir).listings).select(
        "listing_id", *sort_keys
    )
    numbered = with_global_row_number(
        listings, [*sort_keys, "listing_id"], "sort_position"
    )
    ranked = with_min_rank(numbered, sort_keys, "sort_position", "sort_rank")
    return ranked.select(*listings.columns, "sort_rank", "sort_position")
