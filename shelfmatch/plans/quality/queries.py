"""Evaluate precision and recall against ``match_reviews`` and sample matches for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.operators import reviews
from shelfmatch.operators.catalog import Catalog
from shelfmatch.plans.inputs import read_labelled_pairs, read_matcher
from shelfmatch.reports import quality
from shelfmatch.sources.tables import Tables


def review_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing-product pair by majority vote of its reviews."""
    return reviews.compute_pair_consensus(Tables(spark, data_dir).match_reviews)


def verdict_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reviewer's agreement rate with other reviewers of the same pairs."""
    return reviews.verdict_agreement(Tables(spark, data_dir).match_reviews)


def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token rule's confusion matrix, precision and recall on the labelled pairs."""
    catalog = Catalog(Tables(spark, data_dir).products)
    return quality.evaluate_match_quality(read_labelled_pairs(spark, data_dir), catalog)


def match_quality_by_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall gain and precision of each second pass, to help decide which to run."""
    catalog = Catalog(Tables(spark, data_dir).products)
    return quality.evaluate_quality_by_pass(
        read_labelled_pairs(spark, data_dir), catalog
    )


def precision_recall_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each similarity cutoff from 0 to 15, for threshold tuning."""
    catalog = Catalog(Tables(spark, data_dir).products)
    return quality.precision_recall_by_cutoff(
        read_labelled_pairs(spark, data_dir), catalog
    )


def blocking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three blocking strategies by candidate pair count and true matches retained."""
    matcher = read_matcher(spark, data_dir)
    return quality.evaluate_blocking_quality(
        read_labelled_pairs(spark, data_dir), matcher
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of unreviewed matches, stratified by score."""
    matches = read_matcher(spark, data_dir).best()
    return quality.sample_unreviewed_matches(
        matches, Tables(spark, data_dir).match_reviews
    )
