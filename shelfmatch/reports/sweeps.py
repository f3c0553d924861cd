"""Parameter sweeps that show how cut-offs and token rules affect match results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfmatch.functions.columns import evaluate_once, aggregate_to_rows
from shelfmatch.operators import scoring
from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.matching import (
    Matcher,
    encode_sort_key,
    decode_similarity,
    decode_tie_rank,
)
from shelfmatch.rules import AS_WRITTEN_RULES, DEFAULT_RULES, MatchRules


def cutoff_sweep(
    listings: DataFrame,
    catalog: Catalog,
    cheap_cutoffs: Sequence[float] = (2.0, 2.5, 3.0),
    similarity_cutoffs: Sequence[float] = (3.0, 4.0, 5.0, 6.0, 9.0, 12.0),
) -> DataFrame:
    """Count matched listings and products for each pair of cut-offs in a single scoring pass.

    A similarity cut-off can filter out a listing's best match but never changes which one it is,
    so the best match is computed only once per cheap-score cut-off.
    """
    loosest_rules = MatchRules(min(cheap_cutoffs), min(similarity_cutoffs))
    match_input = listings.select("listing_id", "title", "manufacturer")
    pairs = Matcher(match_input, catalog, loosest_rules).contenders()

    def select_best_match(cutoff: float) -> Column:
        best_sort_key = F.min(when(col("cheap_score") > cutoff, encode_sort_key()))
        return struct(lit(cutoff).alias("cheap_cutoff"), best_sort_key.alias("best"))

    cheap_cutoff = explode(lit(list(cheap_cutoffs))).alias("cheap_cutoff")
    similarity_cutoff = explode(lit(list(similarity_cutoffs))).alias(
        "similarity_cutoff"
    )
    grid_keys = ["cheap_cutoff", "similarity_cutoff"]
    counts = (
        pairs.groupBy("listing_id")
        .agg(
            array(*map(select_best_match, dict.fromkeys(cheap_cutoffs))).alias(
                "winners"
            )
        )
        .select(inline("winners"))
        .select("*", similarity_cutoff)
        .filter(decode_similarity(col("best")) > col("similarity_cutoff"))
        .groupBy(grid_keys)
        .agg(
            count("*").alias("matched_listings"),
            count_distinct(decode_tie_rank(col("best"))).alias("matched_products"),
        )
    )
    grid = (
        listings.sparkSession.range(1, numPartitions=1)
        .select(cheap_cutoff)
        .select("*", similarity_cutoff)
    )
    return grid.join(counts, grid_keys, "left").fillna(0)


def token_threshold_sweep(
    listings: DataFrame, catalog: Catalog, percents: Sequence[int] = (70, 80, 90)
) -> DataFrame:
    """Count matches gained, lost and reassigned at each token threshold, relative to the default.

    A stricter threshold never raises a score, so only the loosest rule's pairs are rescored.
    """
    default_percent = DEFAULT_RULES.token_percent
    rules = {
        percent: MatchRules(token_percent=percent)
        for percent in {*percents, default_percent}
    }
    loosest_matcher = Matcher(listings, catalog, rules[min(rules)], every_block=False)
    pairs = evaluate_once(
        loosest_matcher.qualifying_pairs(repeats=True),
        **{
            f"block_{percent}": scoring.block_score(rule)
            for percent, rule in rules.items()
        },
        **{
            f"shares_{percent}": scoring.title_containment_scores(rule)
            for percent, rule in rules.items()
        },
    )

    def select_best_match(percent: int) -> Column:
        similarity = scoring.similarity(f"shares_{percent}")
        in_block = col(f"block_{percent}") > DEFAULT_RULES.block_cutoff
        qualifies = in_block & (similarity > DEFAULT_RULES.similarity_cutoff)
        best_sort_key = F.min(when(qualifies, encode_sort_key(similarity)))
        return decode_tie_rank(best_sort_key).alias(f"winner_{percent}")

    def compare_to_baseline(percent: int) -> Column:
        variant = col(f"winner_{percent}")
        baseline = col(f"winner_{default_percent}")
        return struct(
            lit(percent).alias("token_percent"),
            count(variant).alias("matched_listings"),
            count_if(variant.isNotNull() & baseline.isNull()).alias("gained"),
            count_if(variant.isNull() & baseline.isNotNull()).alias("lost"),
            count_if(variant != baseline).alias("moved"),
        )

    best_matches = pairs.groupBy("listing_id").agg(*map(select_best_match, rules))
    return aggregate_to_rows(best_matches, map(compare_to_baseline, percents))


def compare_token_rules(listings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the listings whose match differs between the two token rules."""
    documented, as_written = (
        Matcher(listings, catalog, rules)
        .best()
        .select("listing_id", col("product_id").alias(f"{rules.token_rule}_product_id"))
        for rules in (DEFAULT_RULES, AS_WRITTEN_RULES)
    )
    difference = (
        when(isnull("as_written_product_id"), "documented_only")
        .when(isnull("documented_product_id"), "as_written_only")
        .when(
            col("documented_product_id") != col("as_written_product_id"),
            "other_product",
        )
    )
    return (
        documented.join(as_written, "listing_id", "full")
        .withColumn("difference", difference)
        .filter(isnotnull("difference"))
    )
