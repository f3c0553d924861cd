"""Read Parquet input tables with fixed schemas and publish job output tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.sources.files import publishing

_PRODUCT_RECORD_SCHEMA = "product_name string, manufacturer string, model string, family string, announced_date string"
_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

SCHEMAS = {
    "listings": (
        "listing_id bigint, title string, manufacturer string, currency string, price string, "
        "seen_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "products": f"product_id bigint, {_PRODUCT_RECORD_SCHEMA}",
    "product_lines": _LINES_SCHEMA,
    "listing_lines": _LINES_SCHEMA,
    "product_changes": (
        f"change_id bigint, product_id bigint, change_type string, {_PRODUCT_RECORD_SCHEMA}, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "match_reviews": (
        "review_id bigint, listing_id bigint, product_id bigint, verdict string, reviewer string, "
        "reviewed_at timestamp_ntz"
    ),
    "text_pairs": (
        "pair_id bigint, left_text string, right_text string, left_threshold double, "
        "right_threshold double"
    ),
    "currencies": "currency string, decimals int",
}


class Tables:
    """Raw input tables at ``<input_dir>/<name>.parquet``, neither validated nor deduplicated."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self._spark = spark
        self._folder = input_dir

    @cached_property
    def listings(self) -> DataFrame:
        """Marketplace offers. Rows with the same ``listing_id`` are duplicates."""
        return self._scan("listings")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalog, one row per ``product_id``."""
        return self._scan("products")

    @cached_property
    def product_lines(self) -> DataFrame:
        """Archived raw lines from catalog source files."""
        return self._scan("product_lines")

    @cached_property
    def listing_lines(self) -> DataFrame:
        """Archived raw lines from listing source files."""
        return self._scan("listing_lines")

    @cached_property
    def product_changes(self) -> DataFrame:
        """Upserts and deletes since the ``products`` snapshot."""
        return self._scan("product_changes")

    @cached_property
    def match_reviews(self) -> DataFrame:
        """Manual review verdicts for listing-product pairs."""
        return self._scan("match_reviews")

    @cached_property
    def text_pairs(self) -> DataFrame:
        """Raw string pairs submitted for comparison."""
        return self._scan("text_pairs")

    @cached_property
    def currencies(self) -> DataFrame:
        """Supported three-letter currency codes and their number of decimal places."""
        return self._scan("currencies")

    def _scan(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )


def publish_tables(
    spark: SparkSession, path: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Replace ``path`` with the given tables and return DataFrames over the published files."""
    with publishing(spark, path) as staging_dir:
        for name, table in tables.items():
            table.write.parquet(f"{staging_dir}/{name}")
    return {
        name: spark.read.schema(table.schema).parquet(f"{path}/{name}")
        for name, table in tables.items()
    }
