"""Precision and recall against human labels, and sampling of matches for manual review.

``labelled_pairs`` is always the output of ``build_labelled_pairs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfmatch.functions.columns import evaluate_once, union_by_name, aggregate_to_rows
from shelfmatch.operators import scoring
from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.counting import cheap_groups
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.records import PAIR_KEYS, is_usable_listing
from shelfmatch.operators.recovery import match_by_title_maker, nearest_model
from shelfmatch.operators.sampling import DEFAULT_SEED, stratified_sample
from shelfmatch.rules import AS_WRITTEN_RULES, DEFAULT_RULES, MatchRules
from shelfmatch.sources.workspace import materialize

_SIMILARITY_CUTOFFS = tuple(step / 2 for step in range(31))


def evaluate_match_quality(labelled_pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each token rule on labelled pairs."""
    labels = _labels(labelled_pairs)
    predicted = isnotnull("similarity")
    actual = col("is_match")
    true_positives = count_if(predicted & actual)
    documented, as_written = (
        _with_predictions(labels, catalog, rules).agg(
            lit(rules.token_rule).alias("token_rule"),
            true_positives.alias("true_positives"),
            count_if(predicted & ~actual).alias("false_positives"),
            count_if(~predicted & actual).alias("false_negatives"),
            count_if(~predicted & ~actual).alias("true_negatives"),
            try_divide(true_positives, count_if(predicted)).alias("match_precision"),
            try_divide(true_positives, count_if(actual)).alias("match_recall"),
        )
        for rules in (DEFAULT_RULES, AS_WRITTEN_RULES)
    )
    return documented.union(as_written)


def precision_recall_by_cutoff(
    labelled_pairs: DataFrame,
    catalog: Catalog,
    cutoffs: Sequence[float] = _SIMILARITY_CUTOFFS,
) -> DataFrame:
    """Compute precision and recall per similarity cut-off, matching once at the lowest cut-off."""
    cutoff = explode(lit(list(cutoffs))).alias("similarity_cutoff")
    is_predicted = col("similarity") > col("similarity_cutoff")
    counts = (
        _with_predictions(
            _labels(labelled_pairs), catalog, MatchRules(similarity_cutoff=min(cutoffs))
        )
        .groupBy("similarity")
        .agg(count("*").alias("pairs"), count_if("is_match").alias("matches"))
        .select("*", cutoff)
        .groupBy("similarity_cutoff")
        .agg(
            F.sum(when(is_predicted, col("pairs"))).alias("predicted"),
            F.sum(when(is_predicted, col("matches"))).alias("true_positives"),
            F.sum("matches").alias("matches"),
        )
    )
    return (
        labelled_pairs.sparkSession.range(1, numPartitions=1)
        .select(cutoff)
        .join(counts, "similarity_cutoff", "left")
        .fillna(0)
        .withColumn("match_precision", try_divide("true_positives", "predicted"))
        .withColumn("match_recall", try_divide("true_positives", "matches"))
        .drop("matches")
    )


def evaluate_quality_by_pass(labelled_pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute precision and incremental recall for the main pass and each recovery pass.

    Each listing is matched by at most one pass, so the recall values are additive.
    """
    labels = _labels(labelled_pairs)
    matcher = Matcher(labels.select("listing_id", "title", "manufacturer"), catalog)
    passes = {
        "main": matcher.best(),
        "title_maker": match_by_title_maker(matcher),
        "nearest_model": nearest_model(matcher),
    }
    predictions = [
        matches.select(*PAIR_KEYS, lit(name).alias("pass"))
        for name, matches in passes.items()
    ]

    def build_metrics(pass_name: str) -> Column:
        predicted = col("pass") == pass_name
        true_positives = count_if(predicted & col("is_match"))
        return struct(
            lit(pass_name).alias("match_pass"),
            count_if(predicted).alias("predicted"),
            true_positives.alias("true_positives"),
            try_divide(true_positives, count_if(predicted)).alias("match_precision"),
            try_divide(true_positives, count_if("is_match")).alias("match_recall"),
        )

    outcomes = labels.join(union_by_name(*predictions), list(PAIR_KEYS), "left")
    return aggregate_to_rows(outcomes, map(build_metrics, passes))


def _labels(labelled_pairs: DataFrame) -> DataFrame:
    return materialize(
        labelled_pairs.select(*PAIR_KEYS, "is_match", "title", "manufacturer")
    )


def _with_predictions(
    labels: DataFrame, catalog: Catalog, rules: MatchRules
) -> DataFrame:
    """Join predictions to labels; ``similarity`` is null unless the pair is a predicted match.

    Listings are matched independently of each other, so only labelled ones need to be matched.
    """
    matches = Matcher(
        labels.select("listing_id", "title", "manufacturer"), catalog, rules
    ).best()
    return labels.select(*PAIR_KEYS, "is_match").join(matches, list(PAIR_KEYS), "left")


def evaluate_blocking_quality(labelled_pairs: DataFrame, matcher: Matcher) -> DataFrame:
    """Compare three blocking schemes by candidate pair count and true matches retained."""
    same_maker = (col("listing_maker") == col("product_maker")) & (
        col("product_maker") != ""
    )
    in_block = col("block_score") > matcher.rules.block_cutoff
    scheme_filters = {
        "equal_maker": same_maker,
        "fuzzy_maker": in_block,
        "cheap_score": in_block & (scoring.cheap_score() > matcher.rules.cheap_cutoff),
    }
    true_pairs = evaluate_once(
        labelled_pairs.filter("is_match"), block_score=scoring.block_score()
    )
    # Each DataFrame supplies some of the columns, so a single aggregation computes all the totals.
    metric_inputs = [
        matcher.listings.filter(is_usable_listing()).select(lit(1.0).alias("listings")),
        matcher.catalog.entries.rows.select(col("copies").alias("products")),
        matcher.in_blocks(matcher.listings).select(
            when(same_maker, col("product_count")).alias("equal_maker"),
            col("product_count").alias("fuzzy_maker"),
        ),
        cheap_groups(matcher).select(col("copies").alias("cheap_score")),
        true_pairs.select(
            [
                condition.alias(f"{scheme}_keeps")
                for scheme, condition in scheme_filters.items()
            ]
        ),
    ]

    def build_metrics(scheme: str) -> Column:
        pair_count = zeroifnull(F.sum(scheme))
        retained_count = count_if(f"{scheme}_keeps")
        return struct(
            lit(scheme).alias("scheme"),
            pair_count.alias("pair_count"),
            try_divide(pair_count, F.sum("listings") * F.sum("products")).alias(
                "pair_share"
            ),
            retained_count.alias("true_pairs_kept"),
            try_divide(retained_count, count(f"{scheme}_keeps")).alias("completeness"),
        )

    return aggregate_to_rows(
        union_by_name(*metric_inputs), map(build_metrics, scheme_filters)
    )


def sample_unreviewed_matches(
    matches: DataFrame,
    reviews: DataFrame,
    sample_size: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a random sample of unreviewed matches, stratified by similarity score."""
    reviewed = reviews.select(*PAIR_KEYS).distinct()
    unreviewed = materialize(
        matches.select(*PAIR_KEYS, "similarity").join(reviewed, list(PAIR_KEYS), "anti")
    )
    strata = unreviewed.groupBy("similarity").agg(count("*").alias("stratum_size"))
    return (
        stratified_sample(unreviewed, ["similarity"], PAIR_KEYS, sample_size, seed)
        .join(strata, "similarity")
        .select("similarity", col("rank").alias("draw_no"), *PAIR_KEYS, "stratum_size")
    )
