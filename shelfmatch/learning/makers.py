"""Predict a listing's manufacturer from its title.

There is one class per manufacturer, far too many for a dense weight matrix. The model is instead
a lookup table from unigrams and bigrams to manufacturers; prediction is a join and a weighted vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat_ws,
    explode,
    get,
    log,
    struct,
    transform,
)

from shelfmatch.functions.columns import evaluate_once
from shelfmatch.functions.text import tokenize
from shelfmatch.operators.skew import Lookup

# Keep a term only if at least this fraction of the titles containing it share one manufacturer.
MIN_PURITY = 0.3


def learn_manufacturer_terms(examples: DataFrame) -> DataFrame:
    """Learn a ``maker`` and ``weight`` per predictive ``term`` from ``title`` and ``known_maker``.

    The weight is the negative log of the term's smoothed error rate, scaled by 1000 and rounded.
    Integer sums are order-independent, so identical titles get identical votes.
    """
    term_counts = (
        _title_terms(examples, "known_maker").groupBy("term", "known_maker").count()
    )
    term_stats = term_counts.groupBy("term").agg(
        F.sum("count").alias("total"),
        F.max(struct("count", "known_maker")).alias("top"),
    )
    error_rate = (col("total") - col("top.count") + 1) / (col("total") + 2)
    return term_stats.filter(col("top.count") >= col("total") * MIN_PURITY).select(
        "term",
        col("top.known_maker").alias("maker"),
        F.round(log(error_rate) * -1000).cast("bigint").alias("weight"),
    )


def predict_manufacturers(listings: DataFrame, maker_terms: DataFrame) -> DataFrame:
    """Add ``predicted_maker``, null if the title has no known term. Listing IDs must be unique."""
    votes = (
        Lookup(maker_terms)
        .join(_title_terms(listings, "listing_id"), ["term"])
        .groupBy("listing_id", "maker")
        .agg(F.sum("weight").alias("votes"))
    )
    top_maker = F.max(struct("votes", "maker"))["maker"].alias("predicted_maker")
    return listings.join(
        votes.groupBy("listing_id").agg(top_maker), "listing_id", "left"
    )


def _title_terms(listings: DataFrame, key: str) -> DataFrame:
    bigrams = transform(
        "tokens", lambda token, i: concat_ws(" ", token, get("tokens", i + 1))
    )
    terms = explode(array_union("tokens", bigrams)).alias("term")
    return evaluate_once(listings, tokens=tokenize("title")).select(key, terms)
