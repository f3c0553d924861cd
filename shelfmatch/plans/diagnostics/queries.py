"""Queries that show where records drop out of matching and how settings affect the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.operators.catalog import Catalog
from shelfmatch.plans.inputs import read_matcher
from shelfmatch.reports import listings, sweeps
from shelfmatch.sources.tables import Tables


def multi_model_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose title lists three or more models, which is typical of accessories."""
    return listings.multi_model_matches(read_matcher(spark, data_dir))


def listing_faults_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with a missing title, missing maker or invalid value by arrival date."""
    tables = Tables(spark, data_dir)
    return listings.count_faults_by_day(tables.listings, tables.currencies)


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matched listings and products for each pair of cutoffs in a parameter grid."""
    tables = Tables(spark, data_dir)
    return sweeps.cutoff_sweep(tables.listings, Catalog(tables.products))


def token_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches gained, lost or reassigned per token similarity threshold versus the default."""
    tables = Tables(spark, data_dir)
    return sweeps.token_threshold_sweep(tables.listings, Catalog(tables.products))


def match_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose matched product differs between the two token rules."""
    tables = Tables(spark, data_dir)
    return sweeps.compare_token_rules(tables.listings, Catalog(tables.products))
