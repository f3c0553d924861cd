"""Queries for deduplicated offers and per-product price statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmatch.operators import prices
from shelfmatch.plans.inputs import read_matcher
from shelfmatch.sources.tables import Tables

# Currencies are never converted or mixed.
_PRICE_GROUP_KEYS = ("product_id", "currency")


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid offers, ignoring differences in price formatting."""
    tables = Tables(spark, data_dir)
    return prices.deduplicate_offers(tables.listings, tables.currencies)


def product_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the prices of matched listings by product and currency."""
    summary = prices.summarize_prices(
        _read_matched_offers(spark, data_dir), _PRICE_GROUP_KEYS
    )
    return summary.withColumn("median_amount", col("median_amount").cast("double"))


def price_outlier_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches priced far from their product's median, likely accessories or typos."""
    outliers = prices.find_price_outliers(
        _read_matched_offers(spark, data_dir), _PRICE_GROUP_KEYS
    )
    median = col("median_amount").cast("double")
    return outliers.select("listing_id", *_PRICE_GROUP_KEYS, "amount", median, "side")


def _read_matched_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = read_matcher(spark, data_dir).best("currency", "price")
    offers = prices.filter_valid_prices(matches, Tables(spark, data_dir).currencies)
    return offers.filter(col("amount") > 0).select(
        "listing_id", *_PRICE_GROUP_KEYS, "amount"
    )
