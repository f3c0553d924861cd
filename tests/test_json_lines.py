"""Tests for reading and writing JSON Lines. The invalid records are synthetic."""

import json
from decimal import Decimal

from shelfmatch.functions.instants import format_timestamp, parse_timestamp
from shelfmatch.functions.money import parse_amount
from shelfmatch.jobs.ingest import export_json_lines, ingest_delivery
from shelfmatch.plans.ingest import queries
from shelfmatch.sources import json_lines
from shelfmatch.sources.tables import Tables
from tests.support import assert_same_records, evaluate_column, collect_records

LISTING = {"title": "Acme X5", "manufacturer": "", "currency": "USD", "price": "35.9"}


def test_parse_amount_returns_exact_decimal_or_null(spark):
    valid = {
        "35.9": "35.9",
        " +1.2E2 ": "120",
        ".5": "0.5",
        "7.2500000": "7.25",
        "-0": "0",
    }
    valid |= {"999999999999999.999": "999999999999999.999", "0e99999999999": "0"}
    invalid = [
        "1,299.00",
        "7.2555",
        "1e15",
        "1e-4",
        "NaN",
        "",
        ".",
        "1e",
        "٣",
        "5d",
        "1\n",
        None,
    ]
    rows = [(price,) for price in [*valid, *invalid]]
    amounts = evaluate_column(spark, parse_amount("price"), "price string", rows)
    assert amounts == [*map(Decimal, valid.values()), *[None] * len(invalid)]


def test_timestamps_normalize_to_utc_or_null(spark):
    equivalent = ["2020-01-31T19:00:00.000-05:00", "2020-02-01T05:30:00.000+0530"]
    equivalent += ["2020-02-01T00:00:00.000Z"]
    invalid = [
        "2020-02-30T00:00:00.000Z",
        "2020-02-01T24:00:00.000Z",
        "2020-02-01T00:00:00Z",
    ]
    invalid += ["2020-02-01T00:00:00.000", "2020-02-01T00:00:00.000+05", "", None]
    rows = [(date,) for date in equivalent + invalid]
    actual = evaluate_column(
        spark, format_timestamp(parse_timestamp("date")), "date string", rows
    )
    assert actual == ["2020-02-01T00:00:00.000+0000"] * len(equivalent) + [None] * len(
        invalid
    )


def test_validation_reports_first_error_per_line(spark, odd_dir):
    def make_line(**overrides):
        return json.dumps(LISTING | overrides)

    expected = {
        make_line(extra=[1]): ("valid", "35.90"),
        make_line(currency="JPY", price="1.2E2"): ("valid", "120"),
        make_line(currency="KWD", price="-.5"): ("valid", "-0.500"),
        " \t": ("blank", None),
        make_line()[:-3]: ("malformed", None),
        make_line().replace('"', "'"): ("malformed", None),
        f"[{make_line()}]": ("malformed", None),
        make_line(price=35.9): ("bad_field", None),
        make_line(title=None, currency="?"): ("bad_field", None),
        make_line().replace("title", "Title"): ("bad_field", None),
        make_line(currency="usd", price="x"): ("bad_currency", None),
        make_line(price="7.255"): ("bad_price", None),
    }
    lines_df = spark.createDataFrame([(text,) for text in expected], "line_text string")
    validated_rows = json_lines.validate_listing_lines(
        lines_df, Tables(spark, odd_dir).currencies
    ).collect()
    assert expected == {
        row.line_text: (row.status, row.price if row.status == "valid" else None)
        for row in validated_rows
    }


def test_product_export_round_trip(spark, odd_dir, tmp_path):
    exported_df = queries.product_json_export(spark, odd_dir)
    export_json_lines(exported_df, str(tmp_path / "out"))
    parsed_df = json_lines.validate_product_lines(
        json_lines.read_lines(spark, str(tmp_path / "out"))
    )
    original_df = queries.product_scan(spark, odd_dir).drop("line_id")
    assert_same_records(
        collect_records(parsed_df.select(original_df.columns)),
        collect_records(original_df),
    )

    for row in exported_df.collect():
        fields = json.loads(row.json_text)
        keys = [
            key
            for key in json_lines.PRODUCT_JSON_SCHEMA.names
            if row.has_family or key != "family"
        ]
        assert list(fields) == keys and fields["announced-date"] == row.announced_text


def test_listing_export_round_trip(spark, odd_dir):
    exported_df = queries.listing_json_export(spark, odd_dir)
    lines_df = exported_df.selectExpr("line_id", "json_text AS line_text")
    parsed_df = json_lines.validate_listing_lines(
        lines_df, Tables(spark, odd_dir).currencies
    )
    original_df = queries.listing_scan(spark, odd_dir)
    assert_same_records(
        collect_records(parsed_df.select(original_df.columns)),
        collect_records(original_df),
    )
    assert all(
        json.loads(row.json_text)["price"] == row.price for row in exported_df.collect()
    )


def test_ingestion_is_idempotent(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    path = str(tmp_path / "tables")
    for _ in range(2):
        ingest_delivery(
            tables.product_lines, tables.listing_lines, tables.currencies, path
        )
    table_names = ("products", "listings", "quarantine")
    stored_count = sum(
        spark.read.parquet(f"{path}/{name}").count() for name in table_names
    )
    input_rows = tables.product_lines.union(tables.listing_lines).collect()
    assert stored_count == sum(bool(row.line_text.strip()) for row in input_rows)
