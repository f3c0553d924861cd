"""Persistent table of distinct matched offers, loaded incrementally."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, unix_date

from shelfmatch.functions.money import AMOUNT_TYPE
from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.prices import OFFER_COLUMNS, filter_valid_prices
from shelfmatch.rules import DEFAULT_RULES, MatchRules
from shelfmatch.sources.store import AppendTable, UpsertTable
from shelfmatch.sources.workspace import materialize

_OFFER_SCHEMA = (
    f"title string, manufacturer string, currency string, amount {AMOUNT_TYPE}, "
    "product_id bigint, similarity double, sightings bigint, "
    "first_seen_at timestamp_ntz, last_seen_at timestamp_ntz"
)
_COUNTED_LISTINGS_SCHEMA = "listing_id bigint, received_at timestamp_ntz"

# Days share a bucket only if they are more than eleven years apart.
_DAY_BUCKETS = 4096


class OfferTable:
    """Distinct offers with their product, observation count and first and last seen timestamps.

    Counted listing IDs are also stored, so a row redelivered in a later load is not counted
    twice. Duplicates have the same ``received_at``, so each load only reads the IDs for the dates
    it contains.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: MatchRules = DEFAULT_RULES
    ):
        self._offers = UpsertTable(
            spark, f"{path}/offers", _OFFER_SCHEMA, _merge_offers
        )
        day_bucket = pmod(unix_date(col("received_at").cast("date")), _DAY_BUCKETS)
        self._counted = AppendTable(
            spark, f"{path}/counted_listings", _COUNTED_LISTINGS_SCHEMA, day_bucket
        )
        self._rules = rules

    def read(self) -> DataFrame:
        """Return one row per distinct title, manufacturer, currency and amount."""
        return self._offers.read()

    def catch_up(
        self, loads: Iterable[DataFrame], catalog: Catalog, currencies: DataFrame
    ) -> None:
        """Apply the loads in order, skipping those completed by an earlier run."""
        for load_id, listings in enumerate(loads):
            if not self._offers.has_load(load_id):
                self.merge_load(load_id, listings, catalog, currencies)

    def merge_load(
        self, load_id: int, listings: DataFrame, catalog: Catalog, currencies: DataFrame
    ) -> None:
        """Match one load of listings and upsert its offers."""
        columns = "title", "manufacturer", "currency", "price", "seen_at", "received_at"
        matches = Matcher(listings, catalog, self._rules).best(*columns)
        new_matches = self._counted.unseen(matches, ["listing_id"], before=load_id)
        observations = materialize(filter_valid_prices(new_matches, currencies))
        self._counted.append(load_id, observations)
        seen_at = col("seen_at")
        initial_stats = {
            "sightings": lit(1),
            "first_seen_at": seen_at,
            "last_seen_at": seen_at,
        }
        self._offers.upsert(load_id, observations.withColumns(initial_stats))


def _merge_offers(offers: DataFrame) -> DataFrame:
    """Sum observation counts per offer. If the catalog changed, keep the last seen product."""
    return (
        offers.groupBy(*OFFER_COLUMNS)
        .agg(
            F.max(struct("last_seen_at", "product_id", "similarity")).alias("latest"),
            F.sum("sightings").alias("sightings"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        .select("*", "latest.*")
    )
