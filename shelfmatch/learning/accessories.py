"""Detect listings that mention a product but sell an accessory for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    floor,
    isnotnull,
    lit,
    log2,
    regexp_replace,
    replace,
    split,
)

from shelfmatch.functions.money import parse_amount
from shelfmatch.learning import classifier
from shelfmatch.learning.classifier import term
from shelfmatch.operators.records import with_normalized_maker, with_title_forms


def listing_terms() -> Column:
    """Build term features from a listing's title words, seller and price bucket.

    Numbers are masked because a model number does not indicate whether the item is an accessory.
    """
    words = split(regexp_replace("title_words", r"\d+", "0"), " ")
    seller_terms = term("seller", replace("listing_maker", lit(" "), lit(" seller=")))
    price_bucket = concat("currency", floor(log2(parse_amount("price"))).cast("string"))
    title_contains_seller = contains("title_text", "listing_maker_text")
    return concat(
        words,
        coalesce(split(seller_terms, " "), array()),
        array(term("price", price_bucket), term("names_seller", title_contains_seller)),
    )


def train_accessory_filter(labelled_listings: DataFrame, model_path: str) -> None:
    """Fit on listings with a non-null title and ``is_accessory`` label, and save the model."""
    examples = labelled_listings.filter(isnotnull("is_accessory"))
    classifier.train(_with_terms(examples), "is_accessory", model_path)


def score_accessories(listings: DataFrame, model_path: str) -> DataFrame:
    """Add the ``probability`` that each listing is an accessory, dropping rows with null titles."""
    return classifier.predict(_with_terms(listings), model_path).select(
        *listings.columns, "probability"
    )


def _with_terms(listings: DataFrame) -> DataFrame:
    normalized = with_title_forms(
        with_normalized_maker(listings.filter(isnotnull("title")))
    )
    return normalized.withColumn("terms", listing_terms())
