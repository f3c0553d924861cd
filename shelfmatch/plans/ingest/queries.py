"""Parse archived JSON lines into typed records, quarantined lines and normalized exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from shelfmatch.functions.instants import format_timestamp
from shelfmatch.jobs.ingest import export_json_lines, ingest_delivery
from shelfmatch.sources import json_lines
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.workspace import materialize, new_unique_path


def product_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid catalog line into a typed product record."""
    return _valid_products(Tables(spark, data_dir)).select(
        "line_id", *json_lines.PRODUCT_COLUMNS
    )


def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid listing line into a typed record with an exact decimal amount."""
    return _valid_listings(Tables(spark, data_dir)).select(
        "line_id", *json_lines.LISTING_COLUMNS
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid lines separately, and return the invalid ones with their reasons."""
    tables = Tables(spark, data_dir)
    path = f"{new_unique_path(spark, 'ingest')}/tables"
    return ingest_delivery(
        tables.product_lines, tables.listing_lines, tables.currencies, path
    )


def product_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid products as JSON lines with a fixed set of keys and UTC timestamps."""
    records = _valid_products(Tables(spark, data_dir)).select(
        "line_id",
        format_timestamp("announced").alias("announced_text"),
        isnotnull("family").alias("has_family"),
        json_lines.product_to_json().alias("json_text"),
    )
    return _export_records(records, "products")


def listing_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid listings as JSON lines with fixed keys and prices at the currency's scale."""
    records = _valid_listings(Tables(spark, data_dir)).select(
        "line_id", "price", json_lines.listing_to_json().alias("json_text")
    )
    return _export_records(records, "listings")


def _valid_products(tables: Tables) -> DataFrame:
    return json_lines.validate_product_lines(tables.product_lines).filter(
        json_lines.is_valid()
    )


def _valid_listings(tables: Tables) -> DataFrame:
    validated_lines = json_lines.validate_listing_lines(
        tables.listing_lines, tables.currencies
    )
    return validated_lines.filter(json_lines.is_valid())


def _export_records(records: DataFrame, name: str) -> DataFrame:
    records = materialize(records)
    export_json_lines(
        records, f"{new_unique_path(records.sparkSession, 'export')}/{name}"
    )
    return records
