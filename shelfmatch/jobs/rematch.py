"""Incrementally update stored matches as listings arrive and the catalog changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)

from shelfmatch.functions.text import maker_key
from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.skew import Lookup, fan_out
from shelfmatch.rules import DEFAULT_RULES, MatchRules
from shelfmatch.sources.store import UpsertTable
from shelfmatch.sources.workspace import materialize

DEFAULT_BUCKETS = 16

_COMPARISON_COLUMNS = ["listing_id", "title", "manufacturer"]
_LISTING_KEY = ["listing_id", "manufacturer"]
_MATCH_COLUMNS = ["product_id", "product_name", "similarity"]

# A version with a null product is a tombstone: the listing lost its match in that load.
_VERSION_SCHEMA = (
    "listing_id bigint, manufacturer string, product_id bigint, product_name string, "
    "similarity double, load bigint"
)


def manufacturer_bucket(buckets: int) -> Column:
    """Hash ``manufacturer`` into ``[0, buckets)``. Most spelling variants share a bucket."""
    return pmod(xxhash64(substring_index(maker_key("manufacturer"), " ", 1)), buckets)


class MatchTable:
    """The current product of every matched listing, bucketed by manufacturer.

    Loads against the same catalog can reuse the blocks of a ``shared_matcher`` built over all
    their listings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: MatchRules = DEFAULT_RULES,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self._table = UpsertTable(
            spark,
            path,
            _VERSION_SCHEMA,
            _get_latest_versions,
            manufacturer_bucket(buckets),
        )
        self._rules = rules

    def read(self) -> DataFrame:
        """Return one row per matched ``listing_id``."""
        return (
            self._table.read()
            .filter(isnotnull("product_id"))
            .select("listing_id", *_MATCH_COLUMNS)
        )

    def add(
        self,
        load_id: int,
        listings: DataFrame,
        catalog: Catalog,
        shared_matcher: Matcher | None = None,
    ) -> None:
        """Match listings and store the results. The listings must have no stale stored match."""
        self._store(
            load_id,
            self._matcher(listings, catalog, shared_matcher).best("manufacturer"),
        )

    def update(
        self,
        load_id: int,
        listings: DataFrame,
        catalog: Catalog,
        changed_products: DataFrame,
        buckets: Sequence[int] | None = None,
        shared_matcher: Matcher | None = None,
    ) -> DataFrame:
        """Rematch the ``listings`` affected by ``changed_products`` and upsert the differences.

        A listing is rematched only if it was matched to a changed product or now qualifies for
        one; for all others, the best match and competing candidates are unchanged. If all listings
        fall in known ``buckets``, pass them to skip reading the rest. Returns the ``old`` and
        ``new`` match wherever they differ.
        """
        listings = listings.select(_COMPARISON_COLUMNS)
        matcher = self._matcher(listings, catalog, shared_matcher)
        stored = materialize(
            self._table.read(load_id, buckets).filter(isnotnull("product_id"))
        )

        changed_ids = Lookup(changed_products.select("product_id").distinct())
        stale = changed_ids.join(stored, ["product_id"])
        changed_catalog = Catalog(changed_ids.join(catalog.products, ["product_id"]))
        candidates = matcher.narrowed(listings, changed_catalog).contenders()
        affected_ids = (
            stale.select("listing_id").union(candidates.select("listing_id")).distinct()
        )
        to_rematch = Lookup(
            _filter_by_listing_ids(listings, Lookup(affected_ids)).distinct()
        )

        old = _filter_by_listing_ids(stored, to_rematch)
        new = matcher.narrowed(fan_out(to_rematch.rows, "listing_id")).best(
            "manufacturer"
        )
        differences = materialize(
            old.select(*_LISTING_KEY, struct(*_MATCH_COLUMNS).alias("old"))
            .join(
                new.select(*_LISTING_KEY, struct(*_MATCH_COLUMNS).alias("new")),
                _LISTING_KEY,
                "full",
            )
            .filter(~col("old").eqNullSafe(col("new")))
        )
        self._store(load_id, differences.select(*_LISTING_KEY, "new.*"))
        return differences

    def _matcher(
        self, listings: DataFrame, catalog: Catalog, shared_matcher: Matcher | None
    ) -> Matcher:
        return (
            shared_matcher.narrowed(listings)
            if shared_matcher
            else Matcher(listings, catalog, self._rules)
        )

    def _store(self, load_id: int, matches: DataFrame) -> None:
        self._table.upsert(load_id, matches.withColumn("load", lit(load_id)))


def _filter_by_listing_ids(df: DataFrame, listings: Lookup) -> DataFrame:
    """Semi-join ``df`` to ``listings`` by ID in a single pass; a salted join would take two."""
    if listings.is_small:
        return listings.join(df, ["listing_id"], "left_semi")
    return df.join(listings.rows.hint("merge"), "listing_id", "left_semi")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(struct("load", *_MATCH_COLUMNS)).alias("newest")
    return versions.groupBy(_LISTING_KEY).agg(latest).select(*_LISTING_KEY, "newest.*")


def classify_differences(differences: DataFrame) -> DataFrame:
    """Label each product or score change with an ``outcome``, dropping name-only changes."""
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "gained")
        .when(new.isNull(), "lost")
        .when(old["product_id"] != new["product_id"], "moved")
        .when(old["similarity"] != new["similarity"], "rescored")
    )
    flattened_columns = [
        col(side)[field].alias(f"{side}_{field}")
        for side in ("old", "new")
        for field in ("product_id", "similarity")
    ]
    classified = differences.select(
        "listing_id", *flattened_columns, outcome.alias("outcome")
    )
    return classified.filter(isnotnull("outcome"))
