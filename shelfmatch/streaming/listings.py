"""Streaming jobs that process listings against a static catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    make_dt_interval,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from shelfmatch.functions.columns import union_by_name
from shelfmatch.functions.money import AMOUNT_TYPE
from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.prices import (
    OFFER_COLUMNS,
    filter_valid_offers,
    filter_valid_prices,
)
from shelfmatch.rules import DEFAULT_RULES, MatchRules
from shelfmatch.sources.store import AppendTable, UpsertTable
from shelfmatch.sources.tables import SCHEMAS
from shelfmatch.streaming.base import MicroBatchJob, deduplicate_stream, start_query

LATENESS_THRESHOLD_HOURS = 48


class DistinctOffers:
    """Deduplicates valid offers and appends the first occurrence to a Parquet directory."""

    _SCHEMA = (
        f"title string, manufacturer string, currency string, amount {AMOUNT_TYPE}, "
        "listing_id bigint"
    )

    def __init__(self, spark: SparkSession, path: str, currencies: DataFrame):
        self.spark = spark
        self.path = path
        self._currencies = currencies

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. State stores a 32-byte digest per offer, not the full text."""
        digest = unhex(sha2(to_json(struct(*OFFER_COLUMNS)), 256)).alias("digest")
        offers = filter_valid_offers(stream, self._currencies).select(
            *OFFER_COLUMNS, "listing_id", digest
        )
        deduplicated = deduplicate_stream(offers, "digest").drop("digest")
        writer = deduplicated.writeStream.format("parquet").option(
            "path", f"{self.path}/offers"
        )
        return start_query(self.spark, writer, self.path, interval)

    def read(self) -> DataFrame:
        """Return the stored offers, each with the ``listing_id`` of its first occurrence."""
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.path}/offers")


class StaticCatalogJob(MicroBatchJob):
    """Base class for jobs that prepare a catalog once and match every micro-batch against it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        products: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
    ):
        super().__init__(spark, path)
        self._catalog = Catalog(products)
        self._rules = rules

    def match(self, listings: DataFrame, *columns: str) -> DataFrame:
        """Return the best-matching product for each listing; see ``Matcher.best``."""
        return Matcher(listings, self._catalog, self._rules).best(*columns)


class ListingRouter(StaticCatalogJob):
    """Deduplicates listings and appends each to either the ``matched`` or ``unmatched`` table."""

    @property
    def matched(self) -> AppendTable:
        schema = "listing_id bigint, product_id bigint, similarity double"
        return AppendTable(self.spark, f"{self.path}/matched", schema)

    @property
    def unmatched(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/unmatched", SCHEMAS["listings"])

    def select_rows(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "listing_id")

    def apply_batch(self, load_id: int, batch_df: DataFrame) -> None:
        self.matched.append(load_id, self.match(batch_df))
        unmatched = batch_df.join(
            self.matched.read_load(load_id), "listing_id", "left_anti"
        )
        self.unmatched.append(load_id, unmatched)

    def read(self) -> DataFrame:
        matched = self.matched.read().withColumn("route", lit("matched"))
        unmatched = self.unmatched.read().select(
            "listing_id", lit("unmatched").alias("route")
        )
        return matched.unionByName(unmatched, allowMissingColumns=True)


class DailyCoverage(StaticCatalogJob):
    """Tracks the listing match rate per event date, counting late arrivals separately.

    Lateness is computed from each row's ``seen_at`` and ``received_at``. A watermark would make it
    depend on micro-batch boundaries, and would drop late rows without counting them.
    """

    _COUNTS = ("listing_count", "matched_listings", "late_listings")

    @property
    def days(self) -> UpsertTable:
        schema = ", ".join(
            ["seen_day date", *(f"{name} bigint" for name in self._COUNTS)]
        )
        return UpsertTable(self.spark, f"{self.path}/days", schema, self._add_up)

    def select_rows(self, stream: DataFrame) -> DataFrame:
        deadline = col("seen_at") + make_dt_interval(
            hours=lit(LATENESS_THRESHOLD_HOURS)
        )
        events = stream.filter(isnotnull("seen_at")).select(
            "listing_id",
            "title",
            "manufacturer",
            col("seen_at").cast("date").alias("seen_day"),
            (col("received_at") > deadline).alias("is_late"),
        )
        return deduplicate_stream(events, "listing_id")

    def apply_batch(self, load_id: int, batch_df: DataFrame) -> None:
        arrival_counts = batch_df.groupBy("seen_day").agg(
            count_if(~col("is_late")).alias("listing_count"),
            count_if("is_late").alias("late_listings"),
        )
        match_counts = (
            self.match(batch_df.filter(~col("is_late")), "seen_day")
            .groupBy("seen_day")
            .agg(count("*").alias("matched_listings"))
        )
        self.days.upsert(load_id, union_by_name(arrival_counts, match_counts))

    def read(self) -> DataFrame:
        coverage = try_divide("matched_listings", "listing_count")
        return self.days.read().withColumn("listing_coverage", coverage)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        totals = [zeroifnull(F.sum(name)).alias(name) for name in self._COUNTS]
        return counts.groupBy("seen_day").agg(*totals)


class LatestOffers(StaticCatalogJob):
    """Tracks the latest price by event time and the lowest price per product and currency.

    Max and min are unaffected by row order and duplicates, so no streaming state is needed.
    """

    _KEYS = ("product_id", "currency")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        products: DataFrame,
        currencies: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
    ):
        super().__init__(spark, path, products, rules)
        self._currencies = currencies

    @property
    def offers(self) -> UpsertTable:
        schema = (
            "product_id bigint, currency string, listing_id bigint, seen_at timestamp_ntz, "
            f"amount {AMOUNT_TYPE}, lowest_amount {AMOUNT_TYPE}"
        )
        return UpsertTable(self.spark, f"{self.path}/offers", schema, self._keep_latest)

    def select_rows(self, stream: DataFrame) -> DataFrame:
        priced = filter_valid_prices(
            stream.filter(isnotnull("seen_at")), self._currencies
        )
        return priced.filter(col("amount") > 0).select(
            "listing_id", *OFFER_COLUMNS, "seen_at"
        )

    def apply_batch(self, load_id: int, batch_df: DataFrame) -> None:
        matched = self.match(batch_df, "currency", "seen_at", "amount")
        offers = matched.withColumn("lowest_amount", col("amount"))
        self.offers.upsert(load_id, offers)

    def read(self) -> DataFrame:
        return self.offers.read()

    def _keep_latest(self, offers: DataFrame) -> DataFrame:
        return (
            offers.groupBy(*self._KEYS)
            .agg(
                F.max(struct("seen_at", "listing_id", "amount")).alias("latest"),
                F.min("lowest_amount").alias("lowest_amount"),
            )
            .select(*self._KEYS, "latest.*", "lowest_amount")
        )
