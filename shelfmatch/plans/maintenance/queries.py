"""Run the table jobs from scratch, replaying archived listings and changes in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.jobs.catalog import CatalogTable, apply_changes
from shelfmatch.jobs.offers import OfferTable
from shelfmatch.jobs.rematch import MatchTable, classify_differences
from shelfmatch.operators.catalog import Catalog
from shelfmatch.sources.archive import (
    DEFAULT_LOADS,
    arrival_epoch_seconds,
    build_load_filters,
)
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.workspace import new_unique_path


def catalog_merge(
    spark: SparkSession, data_dir: str, num_loads: int = DEFAULT_LOADS
) -> DataFrame:
    """Merge product changes into the catalog in incremental loads and return the final table."""
    tables = Tables(spark, data_dir)
    changes = tables.product_changes
    catalog = CatalogTable(spark, new_unique_path(spark, "catalog"))
    catalog.initialize(tables.products)
    for load_id, load_filter in enumerate(
        build_load_filters(changes, arrival_epoch_seconds(), num_loads), start=1
    ):
        catalog.merge_changes(load_id, changes.filter(load_filter))
    return catalog.read()


def rematch_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose stored match was gained, lost, moved or rescored by catalog changes."""
    tables = Tables(spark, data_dir)
    matches = MatchTable(spark, new_unique_path(spark, "matches"))
    matches.add(0, tables.listings, Catalog(tables.products))
    catalog = Catalog(apply_changes(tables.products, tables.product_changes))
    differences = matches.update(1, tables.listings, catalog, tables.product_changes)
    return classify_differences(differences)


def incremental_match_merge(
    spark: SparkSession, data_dir: str, num_loads: int = DEFAULT_LOADS
) -> DataFrame:
    """Upsert listings in incremental loads and return the table of distinct matched offers."""
    tables = Tables(spark, data_dir)
    load_filters = build_load_filters(
        tables.listings, arrival_epoch_seconds(), num_loads
    )
    batches = [tables.listings.filter(load_filter) for load_filter in load_filters]
    offers = OfferTable(spark, new_unique_path(spark, "offers"))
    offers.catch_up(batches, Catalog(tables.products), tables.currencies)
    return offers.read()
