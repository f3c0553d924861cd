"""Aggregations and fuzzy matching on maker keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    negative,
    size,
    struct,
)

from shelfmatch.functions.text import maker_key
from shelfmatch.operators.blocking import ManufacturerIndex
from shelfmatch.operators.edit_join import EditTolerance, fuzzy_join
from shelfmatch.operators.pages import SortedGroups
from shelfmatch.operators.records import count_makers, deduplicate_listings
from shelfmatch.rules import DEFAULT_RULES, MatchRules
from shelfmatch.sources.workspace import materialize

MAKER_MATCH_TOLERANCE = EditTolerance(0.2)
MAKER_SUGGESTION_TOLERANCE = EditTolerance(0.4)

_MAKER_COLUMNS = ("listing_maker", "product_maker")


def group_products_by_maker(products: DataFrame) -> DataFrame:
    """Return the product ids and number of distinct spellings for each maker key.

    Raises ``GroupTooLargeError`` if a maker has too many products for one row.
    """
    with_maker = products.filter(isnotnull("manufacturer")).withColumns(
        {"maker_key": maker_key("manufacturer"), "item": col("product_id")}
    )
    spelling_counts = with_maker.groupBy("maker_key").agg(
        count_distinct("manufacturer").alias("spellings")
    )
    return spelling_counts.join(
        SortedGroups(with_maker, ["maker_key"]).lists(), "maker_key"
    ).select(
        "maker_key",
        size("items").cast("bigint").alias("product_count"),
        "spellings",
        col("items").alias("product_ids"),
    )


def group_listings_by_maker(listings: DataFrame) -> DataFrame:
    """Return the listing count, spelling count and most frequent spelling for each maker key."""
    top_spelling = F.min(struct(negative("count"), "manufacturer"))["manufacturer"]
    return (
        deduplicate_listings(listings.filter(isnotnull("manufacturer")))
        .groupBy("manufacturer")
        .count()
        .groupBy(maker_key("manufacturer").alias("maker_key"))
        .agg(
            F.sum("count").alias("listing_count"),
            count("*").alias("spellings"),
            top_spelling.alias("top_spelling"),
        )
    )


def build_maker_blocks(
    listings: DataFrame, products: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return the pairs of maker keys whose records are compared, with their block score."""
    listing_makers, product_makers = _maker_keys(listings, products)
    return (
        ManufacturerIndex(product_makers, rules)
        .blocks(listing_makers)
        .select(*_MAKER_COLUMNS, "block_score")
    )


def fuzzy_join_makers(
    listings: DataFrame,
    products: DataFrame,
    tolerance: EditTolerance = MAKER_MATCH_TOLERANCE,
) -> DataFrame:
    """Return the pairs of maker keys whose relative edit distance is within ``tolerance``."""
    matches = fuzzy_join(*_maker_keys(listings, products), _MAKER_COLUMNS, tolerance)
    return matches.select(*_MAKER_COLUMNS, "edits", "relative_distance")


def suggest_makers(
    listings: DataFrame,
    products: DataFrame,
    tolerance: EditTolerance = MAKER_SUGGESTION_TOLERANCE,
) -> DataFrame:
    """Suggest the nearest catalog maker within ``tolerance`` for listing makers without a block.

    A higher tolerance compares far more pairs, so the first pass uses half the ratio and only
    makers that remain unmatched are retried at the full tolerance.
    """
    listing_makers, product_makers = map(
        materialize, _maker_keys(deduplicate_listings(listings), products)
    )
    blocks = ManufacturerIndex(product_makers).blocks(listing_makers)
    unmatched = materialize(listing_makers.join(blocks, "listing_maker", "left_anti"))

    def find_nearest(makers: DataFrame, search_tolerance: EditTolerance) -> DataFrame:
        return (
            fuzzy_join(
                makers.select("listing_maker"),
                product_makers,
                _MAKER_COLUMNS,
                search_tolerance,
            )
            .groupBy("listing_maker")
            .agg(F.min(struct("relative_distance", "product_maker")).alias("nearest"))
        )

    close_matches = materialize(
        find_nearest(unmatched, replace(tolerance, ratio=tolerance.ratio / 2))
    )
    remaining = unmatched.join(close_matches, "listing_maker", "left_anti")
    suggestions = close_matches.union(find_nearest(remaining, tolerance))
    return unmatched.join(suggestions, "listing_maker", "left").select(
        "listing_maker",
        "listing_count",
        col("nearest.product_maker").alias("suggested_maker"),
        "nearest.relative_distance",
    )


def _maker_keys(
    listings: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        count_makers(listings, "listing_maker", "listing_count"),
        count_makers(products, "product_maker", "product_count").drop("product_count"),
    )
