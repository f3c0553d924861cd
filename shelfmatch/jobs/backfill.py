"""Point-in-time matching of listings against the catalog as of when each listing was seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, struct

from shelfmatch.jobs.catalog import catalog_history
from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.matching import Matcher, standing
from shelfmatch.operators.periods import point_in_time_join
from shelfmatch.operators.records import (
    TIE_BREAK_ORDER,
    catalog_entry_key,
    is_usable_product,
)
from shelfmatch.rules import DEFAULT_RULES, MatchRules
from shelfmatch.sources.tables import publish_tables
from shelfmatch.sources.workspace import materialize


def publish_backfill(
    listings: DataFrame,
    products: DataFrame,
    changes: DataFrame,
    path: str,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the catalog ``history`` and point-in-time ``matches``, and return the matches."""
    history = catalog_history(products, changes)
    matches = match_as_of(listings, history, rules)
    return publish_tables(
        listings.sparkSession, path, history=history, matches=matches
    )["matches"]


def match_as_of(
    listings: DataFrame, history: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Match each listing to the best ``catalog_history`` version valid at its event time.

    Event time is ``seen_at``, falling back to ``received_at``. Returns ``listing_id``,
    ``product_id``, ``similarity`` and the version's ``product_name``, ``change_id`` and
    ``valid_until``.

    Scores are time-independent, so each listing is scored once against every manufacturer, family
    and model combination in the history. Only qualifying pairs enter the point-in-time join.
    """
    usable_history = history.filter(is_usable_product())
    versions = materialize(
        usable_history.withColumn("version_id", monotonically_increasing_id())
    )
    catalog = Catalog(versions.withColumn("product_id", col("version_id")))
    timestamped_listings = listings.select(
        "listing_id",
        "title",
        "manufacturer",
        coalesce("seen_at", "received_at").alias("moment"),
    )
    entry_key = catalog_entry_key().alias("entry")
    pairs = Matcher(timestamped_listings, catalog, rules).qualifying_pairs(repeats=True)
    pairs = pairs.select("listing_id", "moment", "similarity", entry_key)
    product = struct(*TIE_BREAK_ORDER, "change_id", "valid_until").alias("product")
    validity_periods = versions.select(product, "valid_from", "valid_until").select(
        "*", entry_key
    )
    version_cols = "best.product_name", "best.change_id", "best.valid_until"
    return (
        point_in_time_join(pairs, validity_periods, "entry", "product")
        .groupBy("listing_id")
        .agg(
            F.min(standing())["product"].alias("best"),
            F.max("similarity").alias("similarity"),
        )
        .select("listing_id", "best.product_id", "similarity", *version_cols)
    )
