"""Queries that apply the text functions to listings, products and ``text_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    inline,
    isnotnull,
    length,
    levenshtein,
    lit,
    lower,
    posexplode,
    struct,
)

from shelfmatch.functions import distance, subsequence
from shelfmatch.functions.columns import evaluate_once
from shelfmatch.functions.containment import containment
from shelfmatch.functions.text import normalize, to_words, tokenize
from shelfmatch.operators.records import deduplicate_listings
from shelfmatch.operators.scoring import PHRASES
from shelfmatch.operators.skew import repartition_if_small
from shelfmatch.rules import AS_WRITTEN_RULES, DEFAULT_RULES
from shelfmatch.sources.tables import Tables


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings and normalize their title and manufacturer for matching."""
    return deduplicate_listings(Tables(spark, data_dir).listings).select(
        "listing_id",
        normalize("title").alias("title_norm"),
        normalize("manufacturer").alias("manufacturer_norm"),
        "currency",
        "price",
    )


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the product fields used for matching. The product name is only lowercased."""
    return Tables(spark, data_dir).products.select(
        "product_id",
        lower("product_name").alias("name_lower"),
        *[
            normalize(field).alias(f"{field}_norm")
            for field in ("manufacturer", "model", "family")
        ],
        "announced_date",
    )


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title into one row per token, with 1-based positions."""
    return (
        deduplicate_listings(Tables(spark, data_dir).listings)
        .select("listing_id", posexplode(tokenize("title")).alias("place", "token"))
        .select("listing_id", (col("place") + 1).alias("token_no"), "token")
    )


def product_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the phrases to search for in titles. A null family yields only ``maker_model``."""
    products = evaluate_once(
        Tables(spark, data_dir).products.filter(
            isnotnull("manufacturer") & isnotnull("model")
        ),
        maker_tokens=tokenize("manufacturer"),
        family_tokens=tokenize("family"),
        model_tokens=tokenize("model"),
    )
    phrases = [
        struct(lit(kind), concat(*[f"{field}_tokens" for field in fields]))
        for kind, (fields, _) in PHRASES.items()
    ]
    return (
        products.select("product_id", inline(array(*phrases)).alias("kind", "tokens"))
        .filter(isnotnull("tokens"))
        .select(
            "product_id",
            "kind",
            array_join("tokens", " ").alias("phrase"),
            array_size("tokens").alias("token_count"),
            (array_size("tokens") == 0).alias("is_empty"),
        )
    )


def window_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score token containment of the left text in the right text under both token rules."""
    pairs = _read_text_pairs(spark, data_dir)
    tokenized = evaluate_once(
        pairs, needle=to_words("left_text"), haystack=to_words("right_text")
    )
    return tokenized.select(
        "pair_id",
        containment("needle", "haystack", DEFAULT_RULES).alias("documented_score"),
        containment("needle", "haystack", AS_WRITTEN_RULES).alias("as_written_score"),
    )


def lcs_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longest common subsequence (LCS) length of the raw texts."""
    common_length = subsequence.lcs_length("left_text", "right_text").alias(
        "common_length"
    )
    return _read_text_pairs(spark, data_dir).select("pair_id", common_length)


def lcs_gated(
    spark: SparkSession,
    data_dir: str,
    max_length_ratio: float = subsequence.DEFAULT_MAX_LENGTH_RATIO,
) -> DataFrame:
    """Return an LCS of the raw texts, with and without the length ratio filter."""
    filtered_lcs = subsequence.filter_subsequence_by_length(
        col("ungated_text"), "left_text", max_length_ratio
    )
    return (
        _read_text_pairs(spark, data_dir)
        .withColumn("ungated_text", subsequence.lcs_text("left_text", "right_text"))
        .select(
            "pair_id",
            length(filtered_lcs).alias("gated_length"),
            filtered_lcs.alias("gated_text"),
            "ungated_text",
        )
    )


def edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw texts' Levenshtein distance, absolute and relative to the longer text."""
    return _read_text_pairs(spark, data_dir).select(
        "pair_id",
        levenshtein("left_text", "right_text").alias("edits"),
        distance.relative_distance("left_text", "right_text").alias(
            "relative_distance"
        ),
    )


def bounded_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative edit distance, or its lower bound when the lengths differ widely."""
    gap = distance.length_gap("left_text", "right_text")
    return _read_text_pairs(spark, data_dir).select(
        "pair_id",
        distance.bounded_distance("left_text", "right_text").alias("distance"),
        (gap > distance.LENGTH_GAP_LIMIT).alias("is_bound"),
    )


def fuzzy_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the texts match within the stricter of their two distance thresholds."""
    threshold = distance.min_threshold("left_threshold", "right_threshold")
    return _read_text_pairs(spark, data_dir).select(
        "pair_id",
        threshold.alias("threshold"),
        distance.fuzzy_equal("left_text", "right_text", threshold).alias("is_equal"),
    )


def _read_text_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(Tables(spark, data_dir).text_pairs, "pair_id")
