"""Sample- and sketch-based estimates whose cost does not grow with the largest group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from shelfmatch.operators.prices import filter_valid_prices
from shelfmatch.operators.title_search import find_trigram_candidates
from shelfmatch.plans.inputs import read_matcher
from shelfmatch.reports import estimates
from shelfmatch.sources.tables import Tables


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the listing match rate from a random sample, without the cost of a full run."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_coverage(tables.listings, tables.products)


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct titles per manufacturer, i.e. the scoring workload after deduplication."""
    return estimates.estimate_distinct_titles(Tables(spark, data_dir).listings)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per currency for matched and unmatched listings."""
    matcher = read_matcher(spark, data_dir)
    priced_listings = filter_valid_prices(
        matcher.listings, Tables(spark, data_dir).currencies
    )
    offers = priced_listings.join(matcher.best(), "listing_id", "left")
    is_matched = isnotnull("similarity").alias("is_matched")
    return estimates.estimate_price_quantiles(offers, ["currency", is_matched])


def approx_unmatched_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens in at least 1% of unmatched titles to expose gaps in the catalog and rules."""
    return estimates.find_frequent_tokens(read_matcher(spark, data_dir).unmatched())


def approx_title_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate products by title trigram overlap alone. A few candidates may be missed."""
    tables = Tables(spark, data_dir)
    return find_trigram_candidates(tables.listings, tables.products)
