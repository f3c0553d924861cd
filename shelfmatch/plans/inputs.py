"""Input readers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.reviews import build_labelled_pairs
from shelfmatch.sources.tables import Tables


def read_matcher(
    spark: SparkSession, data_dir: str, merge_copies: bool = True
) -> Matcher:
    """Build a matcher with the default rules for the listings and products in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return Matcher(tables.listings, Catalog(tables.products, merge_copies))


def read_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing-product pairs in ``data_dir`` that have a clear reviewer consensus."""
    tables = Tables(spark, data_dir)
    return build_labelled_pairs(tables.match_reviews, tables.listings, tables.products)
