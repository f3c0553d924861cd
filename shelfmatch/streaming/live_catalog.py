"""Incremental matching over streams of listings and catalog changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, struct

from shelfmatch.jobs.catalog import CatalogTable
from shelfmatch.jobs.rematch import DEFAULT_BUCKETS, MatchTable, manufacturer_bucket
from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.records import is_usable_listing
from shelfmatch.operators.skew import Lookup
from shelfmatch.rules import DEFAULT_RULES, DOCUMENTED, MatchRules
from shelfmatch.sources.store import AppendTable, UpsertTable
from shelfmatch.sources.workspace import materialize
from shelfmatch.streaming.base import MicroBatchJob

_LISTING_SCHEMA = "listing_id bigint, title string, manufacturer string"
_MANUFACTURER_COUNT_SCHEMA = "manufacturer string, row_count bigint"


def union_listings_and_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Union both streams for ``LiveMatches``; each row holds a ``listing`` or a ``change``.

    This lets a single query write all tables, avoiding concurrent writes to a listing's match.
    """
    listing = struct("listing_id", "title", "manufacturer").alias("listing")
    return (
        listings.filter(is_usable_listing())
        .select(listing)
        .unionByName(
            changes.select(struct("*").alias("change")), allowMissingColumns=True
        )
    )


class LiveMatches(MicroBatchJob):
    """Keeps stored matches equal to a full recompute on the current catalog after every batch.

    Each batch matches only its own listings and the earlier ones affected by its catalog changes.
    A redelivered listing produces the same match again, so no streaming state is needed.

    Listings and matches are bucketed by manufacturer, and a change reads only the buckets for its
    manufacturer's spelling variants. Choose ``buckets`` for the eventual table size; it cannot
    be changed later.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        products: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, path)
        self.catalog = CatalogTable(spark, f"{path}/catalog")
        self.catalog.initialize(products)
        self._rules, self._prepared = rules, None
        self._listings = AppendTable(
            spark, f"{path}/listings", _LISTING_SCHEMA, manufacturer_bucket(buckets)
        )
        self._spellings = UpsertTable(
            spark,
            f"{path}/spellings",
            _MANUFACTURER_COUNT_SCHEMA,
            _sum_manufacturer_counts,
        )
        self._matches = MatchTable(spark, f"{path}/matches", rules, buckets)

    def apply_batch(self, load_id: int, batch_df: DataFrame) -> None:
        listings, changes = (
            batch_df.filter(isnotnull(kind)).select(f"{kind}.*")
            for kind in ("listing", "change")
        )
        catalog_load_id = load_id + 1
        self.catalog.merge_changes(catalog_load_id, changes)
        self._listings.append(load_id, listings)
        self._spellings.upsert(
            load_id, listings.select("manufacturer", lit(1).alias("row_count"))
        )

        changed = Lookup(self.catalog.changed_products(catalog_load_id))
        has_changes = changed.measured.row_count > 0
        if has_changes or self._prepared is None:
            self._prepared = Catalog(materialize(self.catalog.read()))
        catalog = self._prepared
        counts = self._spellings.read_load(load_id)
        # Each batch uses two match table loads: updates to earlier listings, then new listings.
        if has_changes and load_id > 0:
            old_products = changed.join(
                self.catalog.read(catalog_load_id), ["product_id"], "left_semi"
            )
            new_products = changed.join(catalog.products, ["product_id"], "left_semi")
            spellings = self._spellings_of(old_products.union(new_products), load_id)
            buckets = self._listings.buckets_of(spellings.gathered())
            stored = self._listings.read(load_id, buckets)
            affected = spellings.join(
                stored, ["manufacturer"], "left_semi", spellings.rows
            )
            counts = _sum_manufacturer_counts(counts.union(spellings.rows))
            matcher = Matcher(
                listings.unionByName(affected), catalog, self._rules, counts=counts
            )
            self._matches.update(
                2 * load_id, affected, catalog, changed.gathered(), buckets, matcher
            )
        else:
            matcher = Matcher(listings, catalog, self._rules, counts=counts)
        self._matches.add(2 * load_id + 1, listings, catalog, matcher)

    def _spellings_of(self, products: DataFrame, before_load_id: int) -> Lookup:
        """Return previously seen ``manufacturer`` values whose listings could match the products.

        The stored ``row_count`` identifies hot keys without scanning those listings.
        """
        spellings = self._spellings.read(before_load_id)
        if self._rules.token_rule == DOCUMENTED:
            spellings = Catalog(products).blocks(
                spellings, self._rules, counts=spellings
            )
        return Lookup(spellings.select("manufacturer", "row_count").distinct())

    def read(self) -> DataFrame:
        return self._matches.read()


def _sum_manufacturer_counts(spellings: DataFrame) -> DataFrame:
    """Sum ``row_count`` per ``manufacturer``. A spelling stored without a count counts as one."""
    total = F.sum(coalesce("row_count", lit(1))).alias("row_count")
    return spellings.groupBy("manufacturer").agg(total)
