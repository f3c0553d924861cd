"""Labels derived from manual reviews, joined to their listing and product records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide, when

from shelfmatch.operators.records import (
    PAIR_KEYS,
    deduplicate_listings,
    prepare_listings,
    prepare_products,
)
from shelfmatch.operators.skew import Lookup, fan_out


def _majority_vote(verdict: str) -> Column:
    """Return whether ``verdict`` has a majority of the votes, or null on a tie."""
    margin = count_if(col("verdict") == verdict) * 2 - count("verdict")
    return when(margin != 0, margin > 0)


def compute_pair_consensus(reviews: DataFrame) -> DataFrame:
    """Count the votes for each listing-product pair, with the majority vote in ``is_match``."""
    return (
        reviews.filter(isnotnull("verdict"))
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("votes"),
            count_if(col("verdict") == "match").alias("match_votes"),
            _majority_vote("match").alias("is_match"),
        )
    )


def verdict_agreement(reviews: DataFrame) -> DataFrame:
    """Compute comparable votes, agreeing votes and the agreement rate for each ``reviewer``.

    Each vote for or against a match is compared with the other reviewers' majority vote on the
    same pair, if there is one. This helps identify reviewers whose labels are less reliable.
    """
    is_match = col("verdict") == "match"
    reviewer_votes = (
        reviews.filter(isnotnull("verdict"))
        .groupBy(*PAIR_KEYS, "reviewer")
        .agg(count_if(is_match).alias("yes"), count_if(~is_match).alias("no"))
    )
    margin = col("yes") - col("no")
    totals = reviewer_votes.groupBy(*PAIR_KEYS).agg(
        F.sum(margin).alias("lead"), count("*").alias("people")
    )
    peer_margin = col("lead") - margin
    votes = col("yes") + col("no")
    agreeing_votes = when(peer_margin > 0, col("yes")).when(peer_margin < 0, col("no"))
    return (
        Lookup(totals.filter(col("people") > 1))
        .join(reviewer_votes, PAIR_KEYS, "left")
        .groupBy("reviewer")
        .agg(
            F.sum(votes).alias("votes"),
            F.sum(when(peer_margin != 0, votes).otherwise(0)).alias("compared_votes"),
            F.sum(agreeing_votes.otherwise(0)).alias("agreeing_votes"),
        )
        .withColumn("agreement", try_divide("agreeing_votes", "compared_votes"))
    )


def compute_accessory_consensus(reviews: DataFrame) -> DataFrame:
    """Compute ``is_accessory`` for each reviewed listing by majority vote across all its pairs."""
    return reviews.groupBy("listing_id").agg(
        _majority_vote("accessory").alias("is_accessory")
    )


def join_pair_records(
    pairs: DataFrame, listings: DataFrame, products: DataFrame
) -> DataFrame:
    """Join id pairs to their prepared records for scoring, dropping pairs without two usable records."""
    referenced = listings.join(
        pairs.select("listing_id").distinct(), "listing_id", "left_semi"
    )
    repartitioned = fan_out(pairs)
    with_listing = Lookup(prepare_listings(deduplicate_listings(referenced))).join(
        repartitioned, ["listing_id"]
    )
    return Lookup(prepare_products(products)).join(with_listing, ["product_id"])


def build_labelled_pairs(
    reviews: DataFrame, listings: DataFrame, products: DataFrame
) -> DataFrame:
    """Return pairs with a non-null ``is_match`` label and usable records, ready for scoring."""
    labels = compute_pair_consensus(reviews).filter(isnotnull("is_match"))
    pairs = labels.select(*PAIR_KEYS, "is_match")
    return join_pair_records(pairs, listings, products)
