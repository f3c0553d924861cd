"""Read, validate and serialise catalog and listing records as UTF-8 JSON Lines.

Spark's JSON reader coerces numbers and objects to strings and accepts single quotes. Lines are
therefore read as text and validated against a fixed schema using ``VARIANT``, which preserves
JSON types. Each line gets a ``status``: ``valid``, ``blank``, or the first applicable error
among ``malformed``, ``bad_field``, ``bad_date``, ``bad_currency`` and ``bad_price``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    is_valid_utf8,
    isnull,
    length,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfmatch.functions.columns import evaluate_once
from shelfmatch.functions.instants import format_timestamp, parse_timestamp
from shelfmatch.functions.money import format_amount
from shelfmatch.operators.prices import with_parsed_amount
from shelfmatch.operators.skew import repartition_if_small

VALID = "valid"
BLANK = "blank"

PRODUCT_JSON_SCHEMA = StructType(
    [
        StructField("product_name", StringType(), nullable=False),
        StructField("manufacturer", StringType(), nullable=False),
        StructField("model", StringType(), nullable=False),
        StructField("family", StringType(), nullable=True),
        StructField("announced-date", StringType(), nullable=False),
    ]
)
LISTING_FIELDS = ("title", "manufacturer", "currency", "price")
LISTING_JSON_SCHEMA = StructType(
    [StructField(name, StringType(), False) for name in LISTING_FIELDS]
)

# Typed columns parsed from valid lines.
PRODUCT_COLUMNS = ("product_name", "manufacturer", "model", "family", "announced")
LISTING_COLUMNS = ("title", "manufacturer", "currency", "amount")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a file, directory or glob pattern as ``file_name`` and ``line_text``."""
    return _with_file_name(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, input_dir: str, **options: str | int
) -> DataFrame:
    """Streaming version of ``read_lines``. ``options`` are passed to the file source."""
    reader = spark.readStream.options(**options)
    return _with_file_name(reader.text(input_dir, recursiveFileLookup=True))


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )


def validate_product_lines(lines: DataFrame) -> DataFrame:
    """Validate catalog lines, adding ``status`` and the ``PRODUCT_COLUMNS``."""
    parsed = evaluate_once(
        _parse_json_lines(lines, PRODUCT_JSON_SCHEMA),
        announced=parse_timestamp("`announced-date`"),
    )
    status = coalesce("status", when(isnull("announced"), "bad_date").otherwise(VALID))
    return parsed.select(*lines.columns, *PRODUCT_COLUMNS, status.alias("status"))


def validate_listing_lines(lines: DataFrame, currencies: DataFrame) -> DataFrame:
    """Validate listing lines, adding ``status``, ``LISTING_COLUMNS`` and a formatted ``price``."""
    price_status = (
        when(isnull("decimals"), "bad_currency")
        .when(isnull("amount"), "bad_price")
        .otherwise(VALID)
    )
    return with_parsed_amount(
        _parse_json_lines(repartition_if_small(lines), LISTING_JSON_SCHEMA), currencies
    ).select(
        *lines.columns,
        *LISTING_COLUMNS,
        format_amount("amount", "decimals").alias("price"),
        coalesce("status", price_status).alias("status"),
    )


def _parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the schema's fields and add a ``status``, which is null for lines that conform."""
    is_object = col("line_text").rlike(r"\A\s*\{") & is_valid_utf8("line_text")
    parsed = evaluate_once(lines, document=when(is_object, try_parse_json("line_text")))
    decoded = evaluate_once(parsed, **_parsed_columns(schema))
    return decoded.select(*lines.columns, "status", "record.*")


@cache
def _parsed_columns(schema: StructType) -> dict[str, Column]:
    def has_expected_type(field: StructField) -> Column:
        value = try_variant_get("document", f'$["{field.name}"]', "variant")
        actual_type = coalesce(schema_of_variant(value), lit("VOID"))
        return (
            actual_type.isin("STRING", "VOID")
            if field.nullable
            else actual_type == "STRING"
        )

    status = (
        when(col("line_text").rlike(r"\A[ \t\r\n]*\z"), BLANK)
        .when(isnull("document"), "malformed")
        .when(~reduce(and_, map(has_expected_type, schema)), "bad_field")
    )
    # VARIANT decodes strings with the JVM's default charset, so reparse non-ASCII lines.
    line = col("line_text")
    document = col("document")
    is_ascii = (octet_length(line) == length(line)) & ~line.contains("\\u")
    reparsed = when(document.isNotNull(), from_json(line, schema))
    record = when(is_ascii, document.try_cast(schema.toNullable())).otherwise(reparsed)
    return {"status": status, "record": record}


@cache
def is_valid() -> Column:
    """Return a predicate for lines that contain a valid record."""
    return col("status") == VALID


@cache
def is_bad() -> Column:
    """Return a predicate for lines that failed validation. Blank lines are not errors."""
    return ~col("status").isin(VALID, BLANK)


def union_sources(
    products: DataFrame, listings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union ``columns`` and ``status`` from both validated inputs, tagged with their ``source``."""
    return products.select(lit("products").alias("source"), *columns, "status").union(
        listings.select(lit("listings"), *columns, "status")
    )


def bad_lines(
    products: DataFrame, listings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``source``, ``columns`` and ``reason`` for the invalid lines of both inputs."""
    invalid_lines = union_sources(products, listings, columns).filter(is_bad())
    return invalid_lines.withColumnRenamed("status", "reason")


def product_to_json() -> Column:
    """Serialise a valid product as a JSON object, omitting ``family`` when it is null."""
    announced_date = format_timestamp("announced").alias("announced-date")
    record = struct("product_name", "manufacturer", "model", "family", announced_date)
    return to_json(record, {"ignoreNullFields": "true"})


def listing_to_json() -> Column:
    """Serialise a valid listing as a JSON object."""
    return to_json(struct(*LISTING_FIELDS))
