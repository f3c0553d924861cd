"""Read and write match results: one JSON line per product, with listings sorted best first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    inline,
    length,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring,
    to_json,
    when,
)

from shelfmatch.operators.grouping import listings_by_product
from shelfmatch.sources.files import publishing
from shelfmatch.sources.json_lines import LISTING_JSON_SCHEMA

RESULT_SCHEMA = (
    f"product_name string, listings array<{LISTING_JSON_SCHEMA.simpleString()}>"
)


def write_results(
    matches: DataFrame, path: str, max_group_size: int | None = None
) -> None:
    """Publish matches to ``path``. The ``listing_id`` column must hold the full listing record.

    Each product is written as one line, regardless of its listing count. Passing the known
    ``max_group_size`` avoids counting listings when all groups are small.
    """
    groups = listings_by_product(
        matches, col("listing_id"), largest_group=max_group_size
    )
    lines = groups.whole.select("product_name", col("items.listing").alias("listings"))
    with publishing(matches.sparkSession, path) as staging_dir:
        lines.write.json(staging_dir, encoding="UTF-8")
        if groups.has_large:
            _append_long_lines(groups.pages(), staging_dir)


def _append_long_lines(pages: DataFrame, output_dir: str) -> None:
    """Write each product's pages as one JSON line without holding the whole line in memory.

    The text writer requires a row separator, so each page's closing brace is used as ``lineSep``.
    Newlines are inserted only between products, so these files have no trailing newline.
    """
    listings_json = to_json(col("items.listing"))
    serialised = pages.withColumn(
        "items", substring(listings_json, 2, length(listings_json) - 3)
    )
    sorted_pages = serialised.repartition("product_id").sortWithinPartitions(
        "product_id", "page"
    )

    # The lower 33 bits of this ID are the row number within the partition.
    line_feed = when(monotonically_increasing_id() % 2**33 > 0, "\n").otherwise("")
    json_prefix = regexp_replace(
        to_json(struct("product_name")), r"\}\z", ',"listings":['
    )
    fragment = concat(
        when(col("page") == 1, concat("line_feed", json_prefix)).otherwise(","),
        "items",
        when(col("is_last"), "}]").otherwise(""),
    )
    fragments = sorted_pages.withColumn("line_feed", line_feed).select(fragment)
    fragments.write.mode("append").option("maxRecordsPerFile", 0).text(
        output_dir, lineSep="}"
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read result files as one row per listing, with its product's ``group_size``.

    Spark reads each line in full, so lines are limited to 2 GB. A run's ``matches`` are not.
    """
    lines = spark.read.json(path, schema=RESULT_SCHEMA, mode="FAILFAST")
    with_group_size = lines.withColumn(
        "group_size", array_size("listings").cast("bigint")
    )
    return with_group_size.select("product_name", inline("listings"), "group_size")
