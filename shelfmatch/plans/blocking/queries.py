"""Queries for listing and product maker keys, their blocks and the resulting candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.operators import makers
from shelfmatch.operators.records import PAIR_KEYS
from shelfmatch.plans.inputs import read_matcher
from shelfmatch.sources.tables import Tables


def products_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog product IDs and number of spelling variants for each maker key."""
    return makers.group_products_by_maker(Tables(spark, data_dir).products)


def listings_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and a summary of seller spellings for each maker key."""
    return makers.group_listings_by_maker(Tables(spark, data_dir).listings)


def maker_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maker key pairs whose records are compared, with their block scores."""
    tables = Tables(spark, data_dir)
    return makers.build_maker_blocks(tables.listings, tables.products)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listing-product pairs in each block. Matching itself never materializes these."""
    matcher = read_matcher(spark, data_dir, merge_copies=False)
    return matcher.pairs(matcher.in_blocks(matcher.listings)).select(
        *PAIR_KEYS, "block_score"
    )


def maker_fuzzy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maker key pairs with a normalized edit distance of at most 0.2."""
    tables = Tables(spark, data_dir)
    return makers.fuzzy_join_makers(tables.listings, tables.products)


def unknown_maker_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest catalog maker, if close enough, for each listing maker with no block."""
    tables = Tables(spark, data_dir)
    return makers.suggest_makers(tables.listings, tables.products)
