"""Run the matching job on the archived ``product_lines`` and ``listing_lines`` tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shelfmatch.jobs import match
from shelfmatch.operators.skew import Lookup
from shelfmatch.rules import AS_WRITTEN
from shelfmatch.sources import json_lines
from shelfmatch.sources.archive import unpack_lines
from shelfmatch.sources.json_lines import is_bad, is_valid
from shelfmatch.sources.results import read_results
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.workspace import materialize, new_unique_path

logger = logging.getLogger(__name__)


def match_job(spark: SparkSession, data_dir: str, **settings: float | str) -> DataFrame:
    """Run the job with ``settings`` and return its output, one row per matched listing."""
    tables = Tables(spark, data_dir)
    return _run_match_job(
        tables.product_lines, tables.listing_lines, tables.currencies, **settings
    )


def match_job_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with the legacy token rule and return its output."""
    return match_job(spark, data_dir, token_rule=AS_WRITTEN)


def match_job_custom_cutoffs(
    spark: SparkSession,
    data_dir: str,
    cheap_cutoff: float = 1.0,
    similarity_cutoff: float = 4.0,
    output_path: str | None = None,
) -> DataFrame:
    """Run the job with lower cutoffs, trading precision for coverage, and return its output."""
    return match_job(
        spark,
        data_dir,
        cheap_cutoff=cheap_cutoff,
        similarity_cutoff=similarity_cutoff,
        output_path=output_path or new_unique_path(spark, "loose-result"),
    )


def strict_input_check(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return line counts and validation status for each input file.

    Runs the job in strict mode and, if validation fails, retries with only the accepted files.
    Both runs publish to ``output_path``; a failed run leaves any existing output unchanged.
    """
    tables = Tables(spark, data_dir)
    lines = json_lines.union_sources(
        json_lines.validate_product_lines(tables.product_lines),
        json_lines.validate_listing_lines(tables.listing_lines, tables.currencies),
        ["file_name", "line_id"],
    )
    file_stats = materialize(
        lines.groupBy("source", "file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_valid()).alias("valid_lines"),
            count_if(is_bad()).alias("bad_lines"),
            F.min(when(is_bad(), col("line_id"))).alias("first_bad_line_id"),
        )
        .withColumn("accepted", col("bad_lines") == 0)
    )

    def filter_to_accepted_files(source: str, raw_lines: DataFrame) -> DataFrame:
        files = file_stats.filter(col("accepted") & (col("source") == source)).select(
            "file_name"
        )
        return Lookup(files).join(raw_lines, ["file_name"])

    result_path = output_path or new_unique_path(spark, "strict-result")
    try:
        _run_match_job(
            tables.product_lines,
            tables.listing_lines,
            tables.currencies,
            result_path,
            strict=True,
        )
    except match.BadInputError as error:
        logger.info("going on with the accepted files only, after %s", error)
        products = filter_to_accepted_files("products", tables.product_lines)
        listings = filter_to_accepted_files("listings", tables.listing_lines)
        _run_match_job(products, listings, tables.currencies, result_path, strict=True)
    return file_stats


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the job's input counts and its product and listing match rates."""
    return match.coverage(*_dry_run(Tables(spark, data_dir))).drop(
        "bad_lines", "largest_group"
    )


def match_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by best similarity, with all their listings and scores."""
    _, _, matches = _dry_run(Tables(spark, data_dir))
    return match.preview(materialize(matches))


def _run_match_job(
    product_lines: DataFrame,
    listing_lines: DataFrame,
    currencies: DataFrame,
    output_path: str | None = None,
    **settings: float | str,
) -> DataFrame:
    """Unpack the lines into files, run the job on them, and read back its output."""
    spark = product_lines.sparkSession
    work_dir = new_unique_path(spark, "match-job")
    products_path = unpack_lines(product_lines, f"{work_dir}/products")
    listings_path = unpack_lines(listing_lines, f"{work_dir}/listings")
    output_path = output_path or f"{work_dir}/result"
    match.run_match_job(
        spark,
        products_path,
        listings_path,
        output_path,
        currencies=currencies,
        **settings,
    )
    return read_results(spark, output_path)


def _dry_run(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return validated products, validated listings and matches without writing the job's files."""
    products, listings = match.validate_inputs(
        tables.product_lines, tables.listing_lines, tables.currencies
    )
    return (
        products,
        listings,
        match.match_records(listings, match.build_record_catalog(products)),
    )
