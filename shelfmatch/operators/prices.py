"""Listing price parsing, validation and exact statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, isnotnull, min_by, when

from shelfmatch.functions.columns import evaluate_once
from shelfmatch.functions.money import fits_currency_scale, parse_amount
from shelfmatch.operators.ranking import with_group_row_number
from shelfmatch.operators.records import deduplicate_listings, is_usable_listing
from shelfmatch.operators.skew import Lookup
from shelfmatch.sources.workspace import materialize

# Deduplication key: listings with equal values in these columns are the same offer.
OFFER_COLUMNS = ("title", "manufacturer", "currency", "amount")


def with_parsed_amount(listings: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add ``decimals`` (null for an unknown currency) and ``amount`` (null for an invalid price)."""
    # Safe to broadcast: one row per three-letter code means at most 26**3 rows.
    scales = broadcast(currencies.select("currency", "decimals"))
    with_scale = listings.join(scales, "currency", "left")
    return evaluate_once(with_scale, amount=parse_amount("price")).withColumn(
        "amount", when(fits_currency_scale("amount", "decimals"), col("amount"))
    )


def filter_valid_prices(listings: DataFrame, currencies: DataFrame) -> DataFrame:
    """Keep listings whose price is an exact amount in a known currency."""
    return with_parsed_amount(listings, currencies).filter(isnotnull("amount"))


def filter_valid_offers(listings: DataFrame, currencies: DataFrame) -> DataFrame:
    """Keep listings whose ``OFFER_COLUMNS`` are all non-null and valid."""
    return filter_valid_prices(listings.filter(is_usable_listing()), currencies)


def deduplicate_offers(listings: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return one row per valid offer, regardless of reposts or price formatting."""
    return (
        filter_valid_offers(deduplicate_listings(listings), currencies)
        .groupBy(*OFFER_COLUMNS)
        .agg(F.min("listing_id").alias("first_listing_id"), count("*").alias("copies"))
    )


def summarize_prices(offers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, min, max, exact median and cheapest listing for each group of offers.

    The median uses a distributed sort because the built-in holds an entire group in one task.
    """
    ranked = with_group_row_number(
        offers.select(*by, "amount", "listing_id"),
        by,
        ["amount", "listing_id"],
        "place",
    )
    is_median_row = F.abs(col("place") * 2 - col("group_size") - 1) <= 1
    return ranked.groupBy(*by).agg(
        count("*").alias("offer_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        avg(when(is_median_row, col("amount"))).alias("median_amount"),
        min_by("listing_id", "place").alias("cheapest_listing_id"),
    )


def find_price_outliers(
    offers: DataFrame, by: Sequence[str], factor: int = 4, min_offers: int = 5
) -> DataFrame:
    """Return offers that differ from their group's ``median_amount`` by a ratio above ``factor``.

    The ``side`` column marks each outlier as low or high.
    """
    offers = materialize(offers)
    group_stats = summarize_prices(offers, by).filter(col("offer_count") >= min_offers)
    amount = col("amount")
    median = col("median_amount")
    side = when(amount * factor < median, "low").when(amount > median * factor, "high")
    flagged = (
        Lookup(group_stats.select(*by, median))
        .join(offers, by)
        .withColumn("side", side)
    )
    return flagged.filter(isnotnull("side"))
