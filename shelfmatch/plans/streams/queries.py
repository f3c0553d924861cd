"""Backfills of the streaming jobs.

Archived input is written to a job's input directory in batches, in arrival order. After each batch
the job starts, processes all available data and stops, as it would on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmatch.operators.skew import Lookup
from shelfmatch.sources.archive import (
    arrival_epoch_seconds,
    append_parquet,
    build_load_filters,
    unpack_lines,
)
from shelfmatch.sources.json_lines import stream_lines
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.workspace import new_unique_path
from shelfmatch.streaming.base import MicroBatchJob, read_table_stream
from shelfmatch.streaming.listings import (
    DailyCoverage,
    DistinctOffers,
    LatestOffers,
    ListingRouter,
)
from shelfmatch.streaming.live_catalog import LiveMatches, union_listings_and_changes
from shelfmatch.streaming.match import MatchStream


def stream_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing files in batches and return the matching job's result."""
    tables = Tables(spark, data_dir)
    job_dir = new_unique_path(spark, "match-stream")
    products_path = unpack_lines(tables.product_lines, f"{job_dir}/catalog")
    job = MatchStream(spark, job_dir, products_path, tables.currencies)

    lines = tables.listing_lines
    files = Lookup(
        lines.groupBy("file_name").agg(F.min("line_id").alias("first_line_id"))
    )
    for load_filter in build_load_filters(files.rows, col("first_line_id")):
        input_dir = unpack_lines(
            files.join(lines, ["file_name"]).filter(load_filter), f"{job_dir}/inbox"
        )
        job.start(stream_lines(spark, input_dir)).awaitTermination()
    return job.read()


def stream_match_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing to a product, or route it to the unmatched listings table."""
    tables = Tables(spark, data_dir)
    return _replay(
        tables, ListingRouter(spark, new_unique_path(spark, "routes"), tables.products)
    )


def stream_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid offers in a stream containing reposts and redelivered records."""
    tables = Tables(spark, data_dir)
    return _replay(
        tables,
        DistinctOffers(spark, new_unique_path(spark, "offers"), tables.currencies),
    )


def stream_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing match rate per event date, counting late arrivals separately."""
    tables = Tables(spark, data_dir)
    return _replay(
        tables,
        DailyCoverage(spark, new_unique_path(spark, "coverage"), tables.products),
    )


def stream_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and lowest matched prices for each product and currency."""
    tables = Tables(spark, data_dir)
    job = LatestOffers(
        spark, new_unique_path(spark, "prices"), tables.products, tables.currencies
    )
    return _replay(tables, job)


def stream_match_live_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay listings and catalog changes together and return the resulting matches."""
    tables = Tables(spark, data_dir)
    job = LiveMatches(spark, new_unique_path(spark, "live-matches"), tables.products)
    sources = {"listings": tables.listings, "product_changes": tables.product_changes}
    stream = union_listings_and_changes(
        *[
            read_table_stream(spark, f"{job.path}/inbox/{name}", name)
            for name in sources
        ]
    )
    for load_filter in build_load_filters(tables.listings, arrival_epoch_seconds()):
        for name, df in sources.items():
            append_parquet(df.filter(load_filter), f"{job.path}/inbox/{name}")
        job.start(stream).awaitTermination()
    return job.read()


def _replay(tables: Tables, job: MicroBatchJob | DistinctOffers) -> DataFrame:
    input_dir = f"{job.path}/inbox"
    stream = read_table_stream(job.spark, input_dir, "listings")
    for load_filter in build_load_filters(tables.listings, arrival_epoch_seconds()):
        append_parquet(tables.listings.filter(load_filter), input_dir)
        job.start(stream).awaitTermination()
    return job.read()
