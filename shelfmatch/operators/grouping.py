"""Group and rank matches by product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, ceil, col, desc, size, struct

from shelfmatch.operators.pages import SortedGroups
from shelfmatch.operators.ranking import with_group_row_number, with_global_row_number


def listings_by_product(
    matches: DataFrame, listing: Column, *by: str, largest_group: int | None = None
) -> SortedGroups:
    """Group listings by product and ``by``, sorted by descending similarity, then ``listing``."""
    item = struct((0 - col("similarity")).alias("shortfall"), listing.alias("listing"))
    group_cols = ["product_id", "product_name", *by]
    return SortedGroups(matches.withColumn("item", item), group_cols, largest_group)


def nest_by_product(
    matches: DataFrame,
    fields: Sequence[str],
    *by: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Nest listing ids and ``fields`` into one row per product and ``by``, best match first.

    Raises ``GroupTooLargeError`` if a product has too many listings for one row. To avoid this,
    paginate with ``with_pages`` and nest by ``page``.
    """
    listing = struct("listing_id", *fields)
    groups = listings_by_product(matches, listing, *by, largest_group=largest_group)
    summary_cols = {
        "listing_count": size("items").cast("bigint"),
        "best_similarity": 0 - col("items")[0]["shortfall"],
        "listings": col("items.listing"),
    }
    return groups.lists().withColumns(summary_cols).drop("items")


def with_pages(matches: DataFrame, page_size: int) -> DataFrame:
    """Add ``group_size`` (the product's match count) and each match's 1-based ``page`` number."""
    numbered = with_group_row_number(
        matches, ["product_id"], _match_rank_order(), "page"
    )
    return numbered.withColumn("page", ceil(col("page") / page_size))


def rank_matches(matches: DataFrame) -> DataFrame:
    """Add ``overall_rank`` and ``product_rank``, ordered by descending similarity."""
    globally_ranked = with_global_row_number(
        matches, _match_rank_order(), "overall_rank"
    )
    ranked = with_group_row_number(
        globally_ranked, ["product_id"], ["overall_rank"], "product_rank"
    )
    return ranked.select(*matches.columns, "overall_rank", "product_rank")


def _match_rank_order() -> list[Column]:
    return [desc("similarity"), asc("listing_id")]
