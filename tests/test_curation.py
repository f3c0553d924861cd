"""Tests for the master catalog, reviewed matches and backfills, using synthetic data."""

import random
from datetime import datetime, timedelta

import pytest

from shelfmatch.operators.periods import point_in_time_join
from shelfmatch.operators.ranking import with_next_value
from shelfmatch.plans.curation import queries
from shelfmatch.settings import DIRECT_GROUP_SIZE, ROWS_PER_TASK
from tests import sample_tables

TITLE = "Acme Orbit QX-750"
CAMERA = ("Acme", "QX-750", "Orbit", sample_tables.DATE)


def day(offset):
    return None if offset is None else datetime(2024, 3, 8) + timedelta(days=offset)


def listing(listing_id, title=TITLE, seen=0, received=0):
    return listing_id, title, "Acme", "USD", "1", day(seen), day(received)


def change(change_id, product_id, name, changed_day):
    payload = ("upsert", name, *CAMERA) if name else ("delete", *[None] * 5)
    return change_id, product_id, *payload, day(changed_day), day(99)


def collect_row_set(df, *columns):
    return {tuple(row) for row in df.select(*columns or "*").collect()}


def test_master_record_uses_most_frequent_value_per_field(
    spark, tmp_path_factory, tmp_path
):
    line = (
        '{"product_name": "b", "manufacturer": "Acme", "model": "QX 750", "family": "Orbit", '
        '"announced-date": "2001-01-01T00:00:00.000Z"}'
    )
    rows = {
        "products": [
            (8, "z", "ACME", "QX-750", "--", "1999-02-30T00:00:00.000Z"),
            (9, "a", "Acme", "QX750", "--", sample_tables.DATE),
            (10, None, None, None, None, None),
        ],
        "product_lines": [(8, "f", line), (1, "f", line[:-1])],
    }
    data_dir = sample_tables.write(tmp_path_factory.mktemp("tables"), rows)
    result_df = queries.master_catalog_job(spark, data_dir, f"{tmp_path}/out")

    assert collect_row_set(
        result_df, "source", "record_id", "master_source", "master_record_id"
    ) == {
        ("products", 8, "products", 8),
        ("products", 9, "products", 8),
        ("product_lines", 8, "products", 8),
        ("products", 10, "products", 10),
    }
    masters_df = spark.read.parquet(f"{tmp_path}/out/masters")
    assert collect_row_set(
        masters_df.selectExpr("* EXCEPT (announced)", "unix_seconds(announced)")
    ) == {
        ("products", 8, 3, "z", "Acme", "QX-750", "Orbit", 978_307_200),
        ("products", 10, 1, None, None, None, None, None),
    }


def test_review_verdicts_apply_to_duplicate_listings(spark, tmp_path_factory, tmp_path):
    titles = {1: "camera", 2: "camera", 3: "Camera", 4: f"Case for {TITLE}"}
    titles |= {listing_id: f"{TITLE} offer {listing_id}" for listing_id in (5, 6, 7, 8)}
    reviews = [
        *[(1, 11, "match"), (1, 12, "match"), (2, 12, "match")],
        *[(4, 11, "accessory"), (4, 12, "accessory"), (4, 13, "other")],
        *[(5, 11, "other"), (5, 12, "Match")],
        *[(6, product_id, "other") for product_id in (11, 12, 13)],
        *[(7, 11, "match"), (7, 11, "other"), (7, 11, None), (7, 404, "match")],
        (8, 12, "other"),
    ]
    rows = {
        "products": [(11, "a", *CAMERA), (12, "b", *CAMERA), (13, "c", *CAMERA)],
        "listings": [listing(*item) for item in titles.items()] * 2
        + [listing(9, titles[5])],
        "match_reviews": [
            (i, *review, "r1", day(0)) for i, review in enumerate(reviews)
        ],
    }
    data_dir = sample_tables.write(tmp_path_factory.mktemp("tables"), rows)
    result_df = queries.reviewed_match_job(spark, data_dir, f"{tmp_path}/out")

    assert sorted(map(tuple, result_df.collect())) == [
        (1, 12, None, "confirmed"),
        (2, 12, None, "confirmed"),
        (4, None, 11, "accessory"),
        (5, 13, 11, "scored"),
        (6, None, 11, "scored"),
        (7, 11, 11, "scored"),
        (8, 11, 11, "scored"),
        (9, 13, 11, "scored"),
    ]
    published_df = spark.read.parquet(f"{tmp_path}/out/matches")
    assert sorted(row.listing_id for row in published_df.collect()) == [
        1,
        2,
        5,
        7,
        8,
        9,
    ]


def test_listings_match_catalog_as_of_event_time(spark, tmp_path_factory, tmp_path):
    changes = [
        change(1, 11, "back", 6),
        change(2, 11, None, 2),
        change(3, 12, "overwritten", 3),
        change(4, 12, "new", 3),
    ]
    rows = {
        "products": [(11, "first", *CAMERA)],
        "product_changes": changes * 2,
        "listings": [listing(seen, seen=seen) for seen in (1, 2, 3, 6, 6)]
        + [listing(5, seen=None, received=5)],
    }
    data_dir = sample_tables.write(tmp_path_factory.mktemp("tables"), rows)
    result_df = queries.point_in_time_match_job(spark, data_dir, f"{tmp_path}/out")

    assert sorted(map(tuple, result_df.drop("similarity").collect())) == [
        (1, 11, "first", None, day(2)),
        (3, 12, "new", 4, None),
        (5, 12, "new", 4, None),
        (6, 11, "back", 1, None),
    ]
    history_df = spark.read.parquet(f"{tmp_path}/out/history")
    assert collect_row_set(history_df, "product_name", "valid_from", "valid_until") == {
        ("first", None, day(2)),
        ("new", day(3), None),
        ("back", day(6), None),
    }


def test_job_rejects_overlapping_input_and_output_paths(spark, odd_dir):
    with pytest.raises(ValueError, match="must not overlap"):
        queries.master_catalog_job(spark, odd_dir, odd_dir)


def test_point_in_time_join_returns_min_valid_value_for_skewed_keys(spark, configure):
    configure(DIRECT_GROUP_SIZE, 1)
    rng = random.Random(3)
    starts = [rng.randrange(500) for _ in range(150)]
    periods = [
        ("hot", ts, ts + rng.choice([1, 2, 5, 90]), rng.randrange(999)) for ts in starts
    ]
    periods += [("hot", None, 4, 50), ("hot", 600, None, 70), ("calm", None, None, 1)]
    periods += [("pair", None, None, 9), ("pair", 7, 8, 2)]
    events = [
        (key, ts) for key in ("hot", "calm", "pair", "none") for ts in range(-3, 610)
    ]

    def iter_values_as_of(key, ts):
        for period_key, start, end, value in periods:
            has_started = start is None or start <= ts
            if period_key == key and has_started and (end is None or ts < end):
                yield value

    joined_df = point_in_time_join(
        spark.createDataFrame(events, "key string, moment int"),
        spark.createDataFrame(
            periods, "key string, valid_from int, valid_until int, value int"
        ),
        "key",
        "value",
    )
    expected = [
        (*event, min(iter_values_as_of(*event), default=None)) for event in events
    ]
    assert sorted(map(tuple, joined_df.collect())) == sorted(
        row for row in expected if None not in row
    )


def test_with_next_value_handles_groups_spanning_partitions(spark, configure):
    configure(ROWS_PER_TASK, 5)
    groups = {
        "hot": [None, *range(0, 90, 3)],
        "warm": list(range(9)),
        "small": [None, 4],
    }
    expected = {
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(values, [*values[1:], None])
    }
    df = spark.createDataFrame([row[:2] for row in expected], "key string, value int")
    assert collect_row_set(with_next_value(df, ["key"], "value", "next")) == expected
