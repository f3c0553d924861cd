"""Learn the scoring weights that the hand-tuned values approximate.

The features are a few boolean flags, so any number of pairs yields at most a few hundred distinct
patterns. Spark counts the patterns in one pass, and the models are fitted on those counts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from shelfmatch.operators import scoring
from shelfmatch.operators.counting import named_groups
from shelfmatch.operators.matching import Matcher
from shelfmatch.sources.local import create_local_df
from shelfmatch.sources.workspace import materialize

_EPSILON = 1e-6
_MAX_NEWTON_STEPS = 100


def estimate_test_weights(matcher: Matcher, iterations: int = 20) -> DataFrame:
    """Estimate each cheap test's pass rate among matches and non-matches, without labels.

    This is the mixture model of Fellegi and Sunter (1969), fitted by expectation-maximisation
    over all candidate pairs in the blocks.
    """
    pattern_counts = _count_test_patterns(matcher)
    rows = []
    if pattern_counts:
        patterns = np.array(list(pattern_counts), bool)
        counts = np.array(list(pattern_counts.values()), float)
        m_probs, u_probs, match_prior = _fit_mixture(patterns, counts, iterations)
        rows = [
            (*row, match_prior) for row in zip(scoring.CHEAP_TESTS, m_probs, u_probs)
        ]
    return create_local_df(
        matcher.listings.sparkSession,
        rows,
        "test_name string, match_probability double, non_match_probability double, "
        "match_share double",
    )


def _count_test_patterns(matcher: Matcher) -> dict[tuple[bool, ...], int]:
    """Count the pairs for each of the 16 outcomes without enumerating any block's pairs."""
    totals = named_groups(matcher).groupBy("outcome", "wider_outcome").sum("copies")
    counts = Counter()
    for outcome, wider_outcome, pair_count in totals.collect():
        counts[tuple(outcome)] += pair_count
        if wider_outcome:
            counts[tuple(wider_outcome)] -= pair_count
    return dict(sorted((+counts).items()))


def _fit_mixture(
    patterns: np.ndarray, counts: np.ndarray, iterations: int
) -> tuple[list[float], list[float], float]:
    match_prior = 0.1
    rates = np.repeat([[0.9], [0.1]], patterns.shape[1], axis=1)
    for _ in range(iterations):
        likelihood = np.where(patterns, rates[:, None], 1 - rates[:, None]).prod(axis=2)
        joint = likelihood * [[match_prior], [1 - match_prior]]
        expected = counts * joint / joint.sum(axis=0)
        match_prior = np.clip(expected[0].sum() / counts.sum(), _EPSILON, 1 - _EPSILON)
        rates = np.clip(
            expected @ patterns / expected.sum(axis=1, keepdims=True),
            _EPSILON,
            1 - _EPSILON,
        )
    return rates[0].tolist(), rates[1].tolist(), float(match_prior)


def learn_score_weights(
    labelled_pairs: DataFrame, reg_param: float = 0.005
) -> DataFrame:
    """Learn the match odds ratio of each similarity feature.

    The logistic model minimises the mean log loss plus ``reg_param`` times the squared weights,
    excluding the intercept. The result is empty unless both classes are present.
    """
    features = scoring.evidence()
    pattern_counts = (
        scoring.with_similarity(labelled_pairs)
        .groupBy(*features.values(), "is_match")
        .count()
    )
    table = np.array(sorted(pattern_counts.collect()), float).reshape(
        -1, len(features) + 2
    )
    flags = table[:, :-2]
    labels = table[:, -2]
    counts = table[:, -1]
    rows = []
    if len(set(labels)) == 2:
        weights = _fit_logistic(flags, labels, counts / counts.sum(), reg_param)
        rows = list(zip([*features, "intercept"], np.exp(weights).tolist()))
    return create_local_df(
        labelled_pairs.sparkSession, rows, "feature string, odds_factor double"
    )


def _fit_logistic(
    flags: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, reg_param: float
) -> np.ndarray:
    """Fit with Newton's method, damped to avoid overshooting. The last weight is the intercept."""
    design = np.column_stack([flags, np.ones(len(flags))])
    penalty_hessian = np.diag([2 * reg_param] * flags.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (sample_weights * (predicted - labels))
            + penalty_hessian @ weights
        )
        hessian = (
            design.T * sample_weights * predicted * (1 - predicted)
        ) @ design + penalty_hessian
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-12:
            break
    return weights


def calibrate_similarity(labelled_pairs: DataFrame) -> DataFrame:
    """Map each ``similarity`` to a non-decreasing match ``probability`` by isotonic regression."""
    match_rates = materialize(
        scoring.with_similarity(labelled_pairs)
        .groupBy("similarity")
        .agg(count("*").alias("pair_count"), count_if("is_match").alias("match_count"))
        .withColumn("match_rate", col("match_count") / col("pair_count"))
    )
    isotonic = IsotonicRegression(
        featuresCol="similarity",
        labelCol="match_rate",
        weightCol="pair_count",
        predictionCol="probability",
    )
    return isotonic.fit(match_rates).transform(match_rates).drop("match_rate")
