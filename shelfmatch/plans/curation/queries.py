"""Curation jobs that publish tables to ``output``, which defaults to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions.instants import parse_timestamp
from shelfmatch.jobs.backfill import publish_backfill
from shelfmatch.jobs.corrections import apply_corrections, publish_corrections
from shelfmatch.jobs.master import publish_master_catalog
from shelfmatch.operators.catalog import Catalog
from shelfmatch.sources.files import require_disjoint_paths
from shelfmatch.sources.json_lines import validate_product_lines, is_valid
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.workspace import new_unique_path


def master_catalog_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each existing product and valid second-source record to its merged master record."""
    tables = Tables(spark, data_dir)
    output_dir = _folder(spark, data_dir, output)
    existing = tables.products.withColumn(
        "announced", parse_timestamp("announced_date")
    )
    incoming = validate_product_lines(tables.product_lines).filter(is_valid())
    sources = {
        "products": existing.withColumnRenamed("product_id", "record_id"),
        "product_lines": incoming.withColumnRenamed("line_id", "record_id"),
    }
    return publish_master_catalog(sources, output_dir)


def reviewed_match_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply manual reviews and return each listing's final product alongside its automatic match."""
    tables = Tables(spark, data_dir)
    output_dir = _folder(spark, data_dir, output)
    corrected = apply_corrections(
        tables.listings, Catalog(tables.products), tables.match_reviews
    )
    return publish_corrections(corrected, output_dir)


def point_in_time_match_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each listing to its best product in the catalog as of the time the offer was seen."""
    tables = Tables(spark, data_dir)
    output_dir = _folder(spark, data_dir, output)
    return publish_backfill(
        tables.listings, tables.products, tables.product_changes, output_dir
    )


def _folder(spark: SparkSession, data_dir: str, output: str | None) -> str:
    if output is None:
        return new_unique_path(spark, "curated")
    require_disjoint_paths(spark, output, [data_dir])
    return output
