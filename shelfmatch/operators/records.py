"""Normalisation of listings and products for matching.

Each compared field has two forms: ``<field>_text``, the normalised text used for substring checks,
and ``<field>_words``, its tokens joined by single spaces for token comparison. The tokenised
manufacturer is the *maker key*: ``listing_maker`` and ``product_maker``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower, struct, substring_index, when

from shelfmatch.functions.columns import evaluate_once
from shelfmatch.functions.text import maker_key, normalize, tidy_spaces
from shelfmatch.operators.skew import repartition_if_small

# Score ties between products are broken by these fields in ascending order (null family first).
TIE_BREAK_ORDER = ("product_name", "model", "family", "manufacturer", "product_id")

# Products with equal values in these fields get the same scores against every listing.
SCORED_FIELDS = ("manufacturer", "family", "model")

PAIR_KEYS = ("listing_id", "product_id")


@cache
def is_usable_listing() -> Column:
    """Check that a listing has a non-null title and manufacturer. Empty strings are allowed."""
    return isnotnull("title") & isnotnull("manufacturer")


@cache
def is_usable_product() -> Column:
    """Check that a product has a non-null name, manufacturer and model. Empty strings are allowed."""
    return isnotnull("product_name") & isnotnull("manufacturer") & isnotnull("model")


def catalog_entry_key() -> Column:
    """Build a join key from the ``SCORED_FIELDS`` of ``product`` that also matches a null family."""
    return struct(*[f"product.{field}" for field in SCORED_FIELDS])


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Return one row per ``listing_id``. Rows that share an id are assumed to be identical."""
    return repartition_if_small(listings, "listing_id").dropDuplicates(["listing_id"])


def count_makers(records: DataFrame, key: str, count: str) -> DataFrame:
    """Count rows per non-empty maker key. ``key`` and ``count`` name the output columns."""
    manufacturer_counts = records.groupBy("manufacturer").count()
    return (
        evaluate_once(manufacturer_counts, **{key: maker_key("manufacturer")})
        .filter(col(key) != "")
        .groupBy(key)
        .agg(F.sum("count").alias(count))
    )


def with_title_forms(listings: DataFrame) -> DataFrame:
    """Add ``title_text`` and ``title_words``."""
    normalized = listings.withColumn("title_text", normalize("title"))
    return evaluate_once(normalized, title_words=tidy_spaces("title_text"))


def with_normalized_maker(listings: DataFrame) -> DataFrame:
    """Add ``listing_maker_text`` and ``listing_maker``."""
    normalized = listings.withColumn("listing_maker_text", normalize("manufacturer"))
    return evaluate_once(normalized, listing_maker=tidy_spaces("listing_maker_text"))


def prepare_listings(listings: DataFrame) -> DataFrame:
    """Keep usable listings and add their normalised and tokenised title and manufacturer."""
    return with_title_forms(with_normalized_maker(listings.filter(is_usable_listing())))


def prepare_products(products: DataFrame, *extra_cols: str) -> DataFrame:
    """Return usable products with normalised and tokenised maker, family and model, plus ``extra_cols``.

    The raw fields are nested in the ``product`` struct, which sorts in ``TIE_BREAK_ORDER``.
    """
    normalized = products.filter(is_usable_product()).select(
        "product_id",
        *extra_cols,
        struct(*TIE_BREAK_ORDER).alias("product"),
        lower("manufacturer").alias("maker_lower"),
        normalize("manufacturer").alias("maker_text"),
        normalize("family").alias("family_text"),
        normalize("model").alias("model_text"),
    )
    # A model with fewer than five words counts as present only if every word matches.
    requires_all_words = substring_index("model_words", " ", 4) == col("model_words")
    required_word = when(
        requires_all_words, substring_index("model_words", " ", -1)
    ).otherwise("")
    return evaluate_once(
        normalized,
        product_maker=tidy_spaces("maker_text"),
        family_words=tidy_spaces("family_text"),
        model_words=tidy_spaces("model_text"),
    ).withColumn("needed_model_word", required_word)
