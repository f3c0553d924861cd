"""Catalog quality reports: missing models and models that matching cannot distinguish."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
)

from shelfmatch.functions.columns import evaluate_once
from shelfmatch.functions.containment import containment
from shelfmatch.functions.text import compact_code, maker_key, to_words, tokenize
from shelfmatch.operators.blocking import ManufacturerIndex, count_spellings
from shelfmatch.operators.records import count_makers
from shelfmatch.operators.skew import Lookup
from shelfmatch.operators.token_index import (
    build_index,
    similar_words,
    explode_lookup_words,
)
from shelfmatch.rules import DEFAULT_RULES, MatchRules
from shelfmatch.sources.workspace import materialize

# A title token counts as a model code if it starts with a letter and contains a digit.
_MODEL_CODE_PATTERN = r"(?<![^ ])[a-z][^ 0-9]*+[0-9][^ ]*"


def find_catalog_gaps(
    unmatched: DataFrame, products: DataFrame, min_listings: int = 3
) -> DataFrame:
    """Find model codes missing from a maker's catalog that recur in distinct unmatched listings."""
    codes = array_distinct(
        regexp_extract_all(to_words("title"), lit(_MODEL_CODE_PATTERN), 0)
    )
    code_counts = materialize(
        unmatched.withColumn("code", explode(codes))
        .groupBy("manufacturer", "code")
        .agg(count("*").alias("listings"), F.min("listing_id").alias("first"))
    )
    # Unlike matching, this includes makers that have no usable products.
    maker_index = ManufacturerIndex(
        count_makers(products, "product_maker", "product_count")
    )
    catalog_codes = products.select(
        maker_key("manufacturer").alias("product_maker"),
        explode(array_append(tokenize("model"), compact_code("model"))).alias("code"),
    )
    return (
        Lookup(maker_index.blocks(count_spellings(code_counts)))
        .join(code_counts, ["manufacturer"])
        .groupBy("product_maker", "code")
        .agg(
            F.sum("listings").alias("listing_count"),
            F.min("first").alias("first_listing_id"),
        )
        .filter(col("listing_count") >= min_listings)
        .join(catalog_codes.distinct(), ["product_maker", "code"], "left_anti")
    )


def find_confusable_models(
    products: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find same-maker product pairs whose model codes differ but match under the token rule.

    Distinct models are compared through the token index, then joined back to their products.
    """
    fields = {name: to_words(name) for name in ("manufacturer", "model", "family")}
    products = materialize(products.select("product_id", *fields).withColumns(fields))
    products = products.filter("manufacturer != '' AND model != ''")
    other_products = products.toDF(
        "other_product_id", "manufacturer", "other_model", "other_family"
    )

    models = products.select("manufacturer", "model").distinct()
    words = models.select(
        "manufacturer", col("model").alias("other_model"), explode_lookup_words("model")
    )
    search_phrases = models.withColumn("needle", col("model"))
    word_matchers = [partial(similar_words, rules=rules)]
    index = build_index(
        words, search_phrases, word_matchers, least_share=1.0, by=["manufacturer"]
    )
    candidates = words.join(index, ["manufacturer", "word"]).filter(
        "model != other_model"
    )
    scored_pairs = evaluate_once(
        candidates.drop("word").distinct(),
        share=containment("model", "other_model", rules),
    )

    model_matches = scored_pairs.filter("share = 1").join(
        other_products, ["manufacturer", "other_model"]
    )
    same_family = col("family").eqNullSafe(col("other_family")).alias("same_family")
    pairs = Lookup(model_matches).join(products, ["manufacturer", "model"])
    return pairs.select("product_id", "other_product_id", same_family)
