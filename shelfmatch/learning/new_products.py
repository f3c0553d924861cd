"""Propose catalog entries for listed products that are missing from the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    contains,
    count,
    count_distinct,
    explode,
    initcap,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    negative,
    nullif,
    posexplode,
    sort_array,
    struct,
    trim,
    when,
)

from shelfmatch.functions.columns import evaluate_once
from shelfmatch.functions.money import parse_amount
from shelfmatch.functions.text import (
    compact_code,
    maker_key,
    normalize,
    remove_spaces,
    split_words,
    to_words,
)
from shelfmatch.learning import accessories, makers, model_codes
from shelfmatch.learning.classifier import DECISION_THRESHOLD
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.scoring import FIELD_WORD_COLUMNS
from shelfmatch.operators.skew import Lookup
from shelfmatch.sources.workspace import materialize

# A family word must occur with more than this fraction of a group's distinct prices.
MIN_FAMILY_SUPPORT = 0.5

_GROUP_KEY = ["maker", "code"]


def propose_products(
    matcher: Matcher,
    confirmed_pairs: DataFrame,
    accessory_model_path: str,
    code_model_path: str,
    min_distinct_prices: int = 3,
) -> DataFrame:
    """Return unmatched listings of uncatalogued products, each with a proposed catalog entry.

    Accessories are filtered out. The remaining listings are grouped by manufacturer and extracted
    model code, excluding combinations already in the catalog. Reposts keep their price, so a group
    needs ``min_distinct_prices`` distinct prices to rule out a single seller's typo.

    ``confirmed_pairs`` holds prepared pairs that are true matches. Returns ``listing_id``, the
    group's ``proposal_id`` and ``listing_count``, and the most frequent spellings of
    ``manufacturer``, ``family`` and ``model``.
    """
    scored = accessories.score_accessories(matcher.unmatched(), accessory_model_path)
    offers = _with_manufacturer_key(
        scored.filter(col("probability") < DECISION_THRESHOLD), matcher
    )
    offers_with_codes = offers.join(
        model_codes.extract_model_codes(offers, code_model_path), "listing_id"
    )
    catalog_keys = matcher.catalog.products.select(
        maker_key("manufacturer"), compact_code("model")
    )
    uncatalogued = materialize(
        Lookup(catalog_keys.toDF(*_GROUP_KEY).distinct()).join(
            evaluate_once(offers_with_codes, code=compact_code("model")),
            _GROUP_KEY,
            "left_anti",
        )
    )

    groups = materialize(
        uncatalogued.groupBy(_GROUP_KEY)
        .agg(
            F.min("listing_id").alias("proposal_id"),
            count("*").alias("listing_count"),
            count_distinct("currency", "amount").alias("prices"),
        )
        .filter(col("prices") >= min_distinct_prices)
    )
    maker_spelling = when(
        maker_key("manufacturer") == col("maker"), trim("manufacturer")
    )
    proposals = (
        groups.join(
            _most_frequent_value(uncatalogued, _GROUP_KEY, col("model"), "model"),
            _GROUP_KEY,
        )
        .join(
            _most_frequent_value(
                uncatalogued, _GROUP_KEY, maker_spelling, "manufacturer"
            ),
            _GROUP_KEY,
            "left",
        )
        .join(
            _infer_families(uncatalogued, groups, confirmed_pairs), _GROUP_KEY, "left"
        )
        .withColumn("manufacturer", coalesce("manufacturer", initcap("maker")))
    )
    return (
        Lookup(proposals)
        .join(uncatalogued.select("listing_id", *_GROUP_KEY), _GROUP_KEY)
        .select(
            "listing_id",
            "proposal_id",
            "listing_count",
            "manufacturer",
            "family",
            "model",
        )
    )


def _most_frequent_value(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Return each group's most frequent non-null value. ``mode`` would buffer all its values."""
    counts = df.groupBy(*keys, value.alias(name)).count().dropna(subset=name)
    return counts.groupBy(*keys).agg(
        F.min(struct(negative("count"), name))[name].alias(name)
    )


def _with_manufacturer_key(listings: DataFrame, matcher: Matcher) -> DataFrame:
    """Return materialised listings with a ``maker`` key, dropping those where it is unresolved.

    The key is the closest catalog manufacturer by edit distance among the listing's blocks. It
    falls back to the listing's own manufacturer if that appears in the title. For resellers and
    blank values, it is predicted from the title.
    """
    distance = levenshtein("listing_maker", "product_maker")
    closest_maker = F.min(struct(distance, "product_maker"))["product_maker"].alias(
        "block_maker"
    )
    block_makers = Lookup(
        matcher.blocks.gathered().groupBy("manufacturer").agg(closest_maker)
    )
    listing_maker = nullif(maker_key("manufacturer"), lit(""))
    known_maker = coalesce(
        "block_maker", when(contains(to_words("title"), listing_maker), listing_maker)
    )
    offers = materialize(
        block_makers.join(listings, ["manufacturer"], "left").select(
            "listing_id",
            "title",
            "manufacturer",
            "currency",
            parse_amount("price").alias("amount"),
            known_maker.alias("known_maker"),
        )
    )

    labelled = offers.filter(isnotnull("known_maker"))
    unlabelled = offers.filter(isnull("known_maker")).drop("known_maker")
    predictions = makers.predict_manufacturers(
        unlabelled, makers.learn_manufacturer_terms(labelled)
    )
    imputed = materialize(predictions.withColumnRenamed("predicted_maker", "maker"))
    combined = labelled.withColumnRenamed("known_maker", "maker").unionByName(imputed)
    return combined.filter(isnotnull("maker"))


def _infer_families(
    listings: DataFrame, groups: DataFrame, confirmed_pairs: DataFrame
) -> DataFrame:
    """Infer each group's ``family`` from the words common to most of its titles.

    Manufacturer words, model words and generic title words are excluded.
    """
    raw_words = posexplode(model_codes.extract_raw_words("title")).alias(
        "place", "spelling"
    )
    maker_model_words = split_words(concat_ws(" ", "maker", to_words("model")))
    exploded = evaluate_once(listings, explained=maker_model_words).select(
        "*", raw_words
    )
    words = evaluate_once(
        exploded.filter(~col("spelling").rlike(r"\d")), word=normalize("spelling")
    )
    words = words.filter(~array_contains("explained", col("word")))
    word_key = [*_GROUP_KEY, "word"]
    frequent_words = (
        words.groupBy(word_key)
        .agg(
            count_distinct("currency", "amount").alias("uses"),
            avg("place").alias("place"),
        )
        .join(groups, _GROUP_KEY)
        .filter(col("uses") > col("prices") * MIN_FAMILY_SUPPORT)
        .join(
            _most_frequent_value(words, word_key, col("spelling"), "spelling"), word_key
        )
    )
    sorted_words = sort_array(collect_list(struct("place", "spelling")))
    family = array_join(sorted_words["spelling"], " ")
    family_words = Lookup(_find_generic_words(confirmed_pairs)).join(
        frequent_words, ["word"], "left_anti"
    )
    return family_words.groupBy(_GROUP_KEY).agg(family.alias("family"))


def _find_generic_words(confirmed_pairs: DataFrame) -> DataFrame:
    """Find words in several products' titles but not their catalog fields: "camera", "black"."""
    product_words = split_words(concat_ws(" ", *FIELD_WORD_COLUMNS.values()))
    extra_word = explode(array_except(split_words("title_words"), product_words)).alias(
        "word"
    )
    # A mislabelled pair would make another product's family look like a generic word.
    has_model = contains(remove_spaces("title_words"), remove_spaces("model_words"))
    return (
        confirmed_pairs.filter(has_model & contains("title_words", "family_words"))
        .select("product_id", extra_word)
        .groupBy("word")
        .agg((F.min("product_id") != F.max("product_id")).alias("is_stock"))
        .filter("is_stock")
    )
