"""End-to-end matching job: read JSON Lines inputs and write one JSON line per matched product."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    negative,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.matching import Matcher
from shelfmatch.rules import DEFAULT_RULES, MatchRules
from shelfmatch.sources import json_lines
from shelfmatch.sources.currencies import load_iso_currencies
from shelfmatch.sources.files import publishing, require_disjoint_paths
from shelfmatch.sources.json_lines import LISTING_FIELDS, is_bad, is_valid
from shelfmatch.sources.results import write_results
from shelfmatch.sources.workspace import materialize

logger = logging.getLogger(__name__)

PREVIEW_PRODUCTS = 20

# Input files have no IDs, so all product fields form a composite key, listed in tie-break order.
PRODUCT_IDENTITY = ("product_name", "model", "family", "manufacturer", "announced")


class BadInputError(ValueError):
    """Raised in strict mode when an input line fails validation."""


@dataclass(frozen=True)
class MatchReport:
    """Summary metrics for a run. Input counts include duplicate lines; matched counts do not."""

    product_count: int
    listing_count: int
    matched_products: int
    matched_listings: int
    product_coverage: float | None
    listing_coverage: float | None
    bad_lines: int
    largest_group: int

    def __str__(self) -> str:
        return (
            f"matched {self.matched_products} of {self.product_count} products "
            f"({self.product_coverage or 0:.1%}) and {self.matched_listings} of "
            f"{self.listing_count} listings ({self.listing_coverage or 0:.1%}); "
            f"{self.bad_lines} lines were quarantined"
        )


@dataclass(frozen=True)
class MatchRun:
    """The report and scored matches of a completed run."""

    report: MatchReport
    matches: DataFrame


def run_match_job(
    spark: SparkSession,
    products_path: str,
    listings_path: str,
    output_path: str,
    *,
    cheap_cutoff: float = DEFAULT_RULES.cheap_cutoff,
    similarity_cutoff: float = DEFAULT_RULES.similarity_cutoff,
    token_rule: str = DEFAULT_RULES.token_rule,
    strict: bool = False,
    quarantine_path: str | None = None,
    currencies: DataFrame | None = None,
) -> MatchRun:
    """Match the listing files to the catalog files and publish the result at ``output_path``.

    Invalid lines are written to ``quarantine_path``, by default ``<output_path>-quarantine``. In
    ``strict`` mode they raise ``BadInputError`` instead, before anything is written.
    ``currencies`` defaults to ISO 4217.
    """
    rules = MatchRules(cheap_cutoff, similarity_cutoff, token_rule=token_rule)
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}-quarantine"
    require_disjoint_paths(
        spark, output_path, [products_path, listings_path, quarantine_path]
    )
    require_disjoint_paths(spark, quarantine_path, [products_path, listings_path])
    currencies = load_iso_currencies(spark) if currencies is None else currencies

    products, listings = validate_inputs(
        json_lines.read_lines(spark, products_path),
        json_lines.read_lines(spark, listings_path),
        currencies,
    )
    invalid_lines = json_lines.bad_lines(products, listings, ["file_name", "line_text"])
    if strict and (error := invalid_lines.first()):
        raise BadInputError(f"{error.reason} in {error.file_name}: {error.line_text}")

    matches = materialize(
        match_records(listings, build_record_catalog(products), rules)
    )
    report = MatchReport(**coverage(products, listings, matches).first().asDict())
    if not strict:
        with publishing(spark, quarantine_path) as staging_path:
            invalid_lines.write.json(staging_path)
    write_results(matches, output_path, report.largest_group)
    logger.info("%s", report)
    return MatchRun(report, matches)


def validate_inputs(
    product_lines: DataFrame, listing_lines: DataFrame, currencies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate and materialize both inputs. Only invalid lines keep their text and file name."""
    lineage = {name: when(is_bad(), col(name)) for name in ("file_name", "line_text")}
    products = json_lines.validate_product_lines(product_lines)
    listings = json_lines.validate_listing_lines(listing_lines, currencies)
    return materialize(products.withColumns(lineage)), materialize(
        listings.withColumns(lineage)
    )


def build_record_catalog(products: DataFrame) -> Catalog:
    """Build a catalog from valid product lines, using the full record as ``product_id``."""
    return Catalog(
        products.filter(is_valid()).withColumn("product_id", struct(*PRODUCT_IDENTITY))
    )


def match_records(
    listings: DataFrame, catalog: Catalog, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Match valid listing lines. Using the full record as ``listing_id`` deduplicates them."""
    records = listings.filter(is_valid()).withColumn(
        "listing_id", struct(*LISTING_FIELDS)
    )
    return Matcher(records, catalog, rules).best()


def coverage(products: DataFrame, listings: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the ``MatchReport`` metrics as a single-row DataFrame."""
    lines = json_lines.union_sources(products, listings, [])
    group_sizes = (
        matches.groupBy("product_id").agg(count("*").alias("size")).select("size")
    )
    return (
        lines.unionByName(group_sizes, allowMissingColumns=True)
        .agg(
            count_if(is_valid() & (col("source") == "products")).alias("product_count"),
            count_if(is_valid() & (col("source") == "listings")).alias("listing_count"),
            count("size").alias("matched_products"),
            zeroifnull(F.sum("size")).alias("matched_listings"),
            count_if(is_bad()).alias("bad_lines"),
            zeroifnull(F.max("size")).alias("largest_group"),
        )
        .withColumns(
            {
                "product_coverage": try_divide("matched_products", "product_count"),
                "listing_coverage": try_divide("matched_listings", "listing_count"),
            }
        )
    )


def preview(matches: DataFrame, product_limit: int = PREVIEW_PRODUCTS) -> DataFrame:
    """Return all listings and scores for the top products, ranked by maximum similarity."""
    top_products = (
        matches.groupBy("product_id")
        .agg(negative(F.max("similarity")).alias("descending"))
        .orderBy("descending", "product_id")
        .limit(product_limit)
        .agg(
            sort_array(collect_list(struct("descending", "product_id"))).alias("shown")
        )
        .select(posexplode("shown.product_id").alias("place", "product_id"))
    )
    return matches.join(broadcast(top_products), "product_id").select(
        (col("place") + 1).alias("product_rank"),
        "product_name",
        "listing_id.*",
        "similarity",
    )
