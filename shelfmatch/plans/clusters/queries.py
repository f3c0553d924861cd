"""Queries for duplicate clustering within a table and record linkage between two catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.operators import linking
from shelfmatch.operators.records import is_usable_product
from shelfmatch.sources.json_lines import validate_product_lines, is_valid
from shelfmatch.sources.tables import Tables


def maker_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar maker keys and map each key to its cluster's canonical spelling."""
    tables = Tables(spark, data_dir)
    return linking.cluster_makers(tables.listings, tables.products)


def product_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a cluster of duplicate records."""
    return linking.cluster_products(Tables(spark, data_dir).products)


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offers that sellers repost with minor title edits."""
    tables = Tables(spark, data_dir)
    return linking.cluster_reposts(tables.listings, tables.currencies)


def catalog_link_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each valid record from a second source's catalog to at most one existing product."""
    tables = Tables(spark, data_dir)
    valid_lines = validate_product_lines(tables.product_lines).filter(is_valid())
    products = tables.products.filter(is_usable_product())
    return linking.link_catalogs(valid_lines, products, ("line_id", "product_id"))
