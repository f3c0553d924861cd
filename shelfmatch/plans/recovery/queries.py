"""Fallback matching queries for unmatched listings, and catalog quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.operators import recovery
from shelfmatch.operators.title_search import match_by_idf_cosine
from shelfmatch.plans.inputs import read_matcher
from shelfmatch.reports import catalog
from shelfmatch.sources.tables import Tables


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most similar products per unmatched listing for manual review."""
    return recovery.top_candidates(read_matcher(spark, data_dir))


def match_by_title_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings with a missing or unknown manufacturer, using the title as a fallback."""
    return recovery.match_by_title_maker(read_matcher(spark, data_dir)).drop(
        "product_name"
    )


def nearest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unmatched listings within their block, allowing split, joined or mistyped codes."""
    return recovery.nearest_model(read_matcher(spark, data_dir))


def weighted_token_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match by IDF-weighted cosine similarity, ignoring token order and listing manufacturer."""
    tables = Tables(spark, data_dir)
    return match_by_idf_cosine(tables.listings, tables.products)


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model codes that recur in unmatched listings but are not in the maker's catalog."""
    unmatched = read_matcher(spark, data_dir).unmatched()
    return catalog.find_catalog_gaps(unmatched, Tables(spark, data_dir).products)


def confusable_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-maker product pairs whose model codes differ but match under the token rule."""
    return catalog.find_confusable_models(Tables(spark, data_dir).products)
