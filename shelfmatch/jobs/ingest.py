"""Ingest JSON Lines into typed tables, quarantine invalid records and export normalised files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmatch.jobs.match import validate_inputs
from shelfmatch.sources.files import publishing
from shelfmatch.sources.json_lines import (
    LISTING_COLUMNS,
    PRODUCT_COLUMNS,
    bad_lines,
    is_valid,
)
from shelfmatch.sources.tables import publish_tables


def ingest_delivery(
    product_lines: DataFrame, listing_lines: DataFrame, currencies: DataFrame, path: str
) -> DataFrame:
    """Validate numbered lines and split them into ``products``, ``listings`` and ``quarantine``.

    The three tables are published together under ``path``, so a rerun overwrites them without
    creating duplicates. Returns the stored quarantine table.
    """
    products, listings = validate_inputs(product_lines, listing_lines, currencies)
    return publish_tables(
        product_lines.sparkSession,
        path,
        products=products.filter(is_valid()).select("line_id", *PRODUCT_COLUMNS),
        listings=listings.filter(is_valid()).select("line_id", *LISTING_COLUMNS),
        quarantine=bad_lines(products, listings, ["line_id", "file_name", "line_text"]),
    )["quarantine"]


def export_json_lines(records: DataFrame, path: str) -> None:
    """Publish the ``json_text`` column as a directory of UTF-8 text files."""
    with publishing(records.sparkSession, path) as staging_dir:
        records.select("json_text").write.text(staging_dir)
