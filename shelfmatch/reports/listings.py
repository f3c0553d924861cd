"""Data quality checks on listings that require no manual labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from shelfmatch.functions.text import remove_spaces, to_words, explode_word_ngrams
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.prices import with_parsed_amount
from shelfmatch.operators.records import PAIR_KEYS, deduplicate_listings
from shelfmatch.operators.skew import Lookup
from shelfmatch.sources.workspace import materialize

# Require a letter, a digit and 4+ characters to avoid accidental matches: "5 MP", "30x zoom".
_DISTINCTIVE_CODE_PATTERN = r"\A(?=.*\p{L})(?=.*\d).{4}"


def multi_model_matches(matcher: Matcher, min_models: int = 3) -> DataFrame:
    """Find matches whose title contains at least ``min_models`` distinct models from its blocks.

    A title that lists several models indicates a compatible accessory, not one of those products.
    """
    codes = (
        matcher.catalog.entries.gathered()
        .select("product_maker", remove_spaces("model_words").alias("run"))
        .filter(col("run").rlike(_DISTINCTIVE_CODE_PATTERN))
    )
    matches = matcher.in_blocks(materialize(matcher.best("title", "manufacturer")))
    ngrams = explode_word_ngrams(
        matches.select(*PAIR_KEYS, "product_maker", "title"), to_words("title")
    )
    return (
        Lookup(codes.distinct())
        .join(ngrams, ["product_maker", "run"])
        .groupBy(*PAIR_KEYS)
        .agg(count_distinct("run").alias("model_count"))
        .filter(col("model_count") >= min_models)
    )


def count_faults_by_day(listings: DataFrame, currencies: DataFrame) -> DataFrame:
    """Count listings failing each check per arrival date. A spike indicates a broken collector.

    A listing can fail several checks, but its price is validated only if the currency is known.
    """
    fault_conditions = {
        "no_title": coalesce(to_words("title"), lit("")) == "",
        "no_maker": coalesce(to_words("manufacturer"), lit("")) == "",
        "bad_currency": isnull("decimals"),
        "bad_price": isnotnull("decimals") & isnull("amount"),
        "bad_time": isnull("seen_at") | (col("seen_at") > col("received_at")),
    }
    counts = [
        count_if(condition).alias(name) for name, condition in fault_conditions.items()
    ]
    return (
        with_parsed_amount(deduplicate_listings(listings), currencies)
        .groupBy(col("received_at").cast("date").alias("received_day"))
        .agg(count("*").alias("listing_count"), *counts)
    )
