"""Maintain the stored catalog from a change data capture (CDC) feed of upserts and deletes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shelfmatch.operators.ranking import with_next_value
from shelfmatch.sources.store import UpsertTable
from shelfmatch.sources.tables import SCHEMAS

_PRODUCT_COLUMNS = ("product_name", "manufacturer", "model", "family", "announced_date")
_VERSION_SCHEMA = f"{SCHEMAS['products']}, last_change_id bigint, changed_at timestamp_ntz, is_removed boolean"


class CatalogTable:
    """A catalog table that keeps each product's latest change, regardless of arrival order.

    Load 0 is the initial snapshot. Deleted products are kept as timestamped tombstones, so an
    older, late-arriving upsert cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _VERSION_SCHEMA, _get_latest_versions)

    def initialize(self, products: DataFrame) -> None:
        """Write the initial snapshot unless it already exists."""
        self._table.upsert(0, _initial_versions(products))

    def merge_changes(self, load_id: int, changes: DataFrame) -> None:
        """Merge a load of changes. Load ids start at 1."""
        self._table.upsert(load_id, _changes_to_versions(changes))

    def changed_products(self, load_id: int) -> DataFrame:
        """Return the ``product_id`` of every product with a change in the given load."""
        return self._table.read_load(load_id).select("product_id")

    def read(self, before: float = math.inf) -> DataFrame:
        """Return active products with their ``last_change_id``, now or before a given load."""
        return _get_active_products(self._table.read(before))


def apply_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes as ``CatalogTable`` would, without persisting the result."""
    versions = _initial_versions(products).unionByName(_changes_to_versions(changes))
    return _get_active_products(_get_latest_versions(versions))


def catalog_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per product version, with its fields and ``change_id``.

    A version is valid over ``[valid_from, valid_until)``; a null bound is open-ended. Only the
    last change per product and timestamp applies. A delete closes a version without adding one.
    """
    deduplicated_changes = _get_latest_versions(
        _changes_to_versions(changes), "changed_at"
    )
    versions = _initial_versions(products).unionByName(deduplicated_changes)
    return (
        with_next_value(versions, ["product_id"], "changed_at", "valid_until")
        .filter(~col("is_removed"))
        .withColumnsRenamed({"last_change_id": "change_id", "changed_at": "valid_from"})
        .select(
            "product_id", *_PRODUCT_COLUMNS, "change_id", "valid_from", "valid_until"
        )
    )


def _initial_versions(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        *_PRODUCT_COLUMNS,
        lit(None).cast("bigint").alias("last_change_id"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(False).alias("is_removed"),
    )


def _changes_to_versions(changes: DataFrame) -> DataFrame:
    return changes.filter(col("change_type").isin("upsert", "delete")).select(
        "product_id",
        *_PRODUCT_COLUMNS,
        col("change_id").alias("last_change_id"),
        "changed_at",
        (col("change_type") == "delete").alias("is_removed"),
    )


def _get_latest_versions(versions: DataFrame, *by: str) -> DataFrame:
    latest = F.max(
        struct("changed_at", "last_change_id", "is_removed", *_PRODUCT_COLUMNS)
    ).alias("latest")
    return (
        versions.groupBy("product_id", *by).agg(latest).select("product_id", "latest.*")
    )


def _get_active_products(versions: DataFrame) -> DataFrame:
    return versions.filter(~col("is_removed")).select(
        "product_id", *_PRODUCT_COLUMNS, "last_change_id"
    )
