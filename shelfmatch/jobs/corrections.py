"""Correct automatic matches using manual review verdicts.

Usable listings with an identical title and manufacturer form one *offer* and share verdicts, so
reposts need no further review. Each verdict on a usable listing and product counts as one vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    negative,
    nvl2,
    struct,
    when,
)

from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.records import PAIR_KEYS, is_usable_listing
from shelfmatch.operators.skew import Lookup
from shelfmatch.rules import DEFAULT_RULES, MatchRules
from shelfmatch.sources.tables import publish_tables
from shelfmatch.sources.workspace import materialize

CONFIRMED = "confirmed"
ACCESSORY = "accessory"
SCORED = "scored"

_OFFER_KEY = ["title", "manufacturer"]


def publish_corrections(corrected_matches: DataFrame, path: str) -> DataFrame:
    """Publish the output of ``apply_corrections`` and return the stored rows.

    Matched listings are written to the ``matches`` table and the rest to ``withdrawn``.
    """
    df = materialize(corrected_matches)
    is_matched = isnotnull("product_id")
    tables = publish_tables(
        df.sparkSession,
        path,
        matches=df.filter(is_matched),
        withdrawn=df.filter(~is_matched),
    )
    return tables["matches"].unionByName(tables["withdrawn"])


def apply_corrections(
    listings: DataFrame,
    catalog: Catalog,
    reviews: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each ``listing_id`` with a final ``product_id`` or the matcher's ``auto_product_id``.

    ``basis`` is the first rule that applies to the listing's offer:

    - ``confirmed``: over half the votes on some product are ``match``. Among such products, the
      one with the most ``match`` votes is assigned regardless of score. Ties go to the smallest id.
    - ``accessory``: over half of all the offer's votes are ``accessory``. No product is assigned.
    - ``scored``: the best-scoring product is assigned, excluding any for which under half the
      votes are ``match``.
    """
    offers = listings.filter(is_usable_listing()).select("listing_id", *_OFFER_KEY)
    matcher = Matcher(offers, catalog, rules)
    overrides = _resolve_overrides(
        materialize(_count_votes(reviews, offers, catalog)), matcher
    )
    listing_overrides = (
        Lookup(overrides).join(offers, _OFFER_KEY).drop(*_OFFER_KEY).distinct()
    )
    auto_matches = matcher.best().select(
        "listing_id", col("product_id").alias("auto_product_id")
    )
    return (
        auto_matches.join(listing_overrides, "listing_id", "full")
        .select(
            "listing_id",
            nvl2("basis", "product_id", "auto_product_id").alias("product_id"),
            "auto_product_id",
            coalesce("basis", lit(SCORED)).alias("basis"),
        )
        .dropna("all", subset=["product_id", "auto_product_id"])
    )


def _count_votes(reviews: DataFrame, offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Count votes per offer and product, keeping one representative ``listing_id``."""
    count_exprs = {
        "votes": count("*"),
        "match_votes": count_if(col("verdict") == "match"),
        "accessory_votes": count_if(col("verdict") == "accessory"),
    }
    votes = reviews.filter(isnotnull("verdict"))
    pair_counts = votes.groupBy(*PAIR_KEYS).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    valid_counts = Lookup(catalog.products.select("product_id")).join(
        pair_counts, ["product_id"], "left_semi"
    )
    reviewed_offers = offers.join(
        votes.select("listing_id").distinct(), "listing_id", "left_semi"
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    return (
        Lookup(reviewed_offers.distinct())
        .join(valid_counts, ["listing_id"])
        .groupBy(*_OFFER_KEY, "product_id")
        .agg(F.min("listing_id").alias("listing_id"), *sum_exprs)
    )


def _resolve_overrides(vote_counts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``basis`` and ``product_id`` for each offer whose votes may override the matcher.

    Offers with rejected products are rescored using one representative listing.
    """
    vote_margin = col("match_votes") * 2 - col("votes")
    best_confirmed = F.min(
        when(vote_margin > 0, struct(negative("match_votes"), "product_id"))
    )
    basis = (
        when(best_confirmed.isNotNull(), CONFIRMED)
        .when(F.sum("accessory_votes") * 2 > F.sum("votes"), ACCESSORY)
        .when(bool_or(vote_margin < 0), SCORED)
    )
    offers = materialize(
        vote_counts.groupBy(_OFFER_KEY)
        .agg(
            F.min("listing_id").alias("listing_id"),
            best_confirmed["product_id"].alias("product_id"),
            basis.alias("basis"),
        )
        .filter(isnotnull("basis"))
    )
    offers_to_rescore = offers.filter(col("basis") == SCORED).select(
        "listing_id", *_OFFER_KEY
    )
    rejected_pairs = Lookup(offers_to_rescore).join(
        vote_counts.filter(vote_margin < 0).drop("listing_id"), _OFFER_KEY
    )
    rescored = matcher.narrowed(offers_to_rescore).best_except(
        rejected_pairs.select(*PAIR_KEYS)
    )
    return offers.join(
        rescored.select("listing_id", col("product_id").alias("next_best")),
        "listing_id",
        "left",
    ).select(
        *_OFFER_KEY, "basis", coalesce("product_id", "next_best").alias("product_id")
    )
