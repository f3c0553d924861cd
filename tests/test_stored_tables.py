"""Test that persisted tables and streams handle replayed, late and interrupted loads."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfmatch import Catalog, match_listings
from shelfmatch.jobs.catalog import CatalogTable, apply_changes
from shelfmatch.jobs.offers import OfferTable
from shelfmatch.jobs.rematch import MatchTable, manufacturer_bucket
from shelfmatch.plans.maintenance import sql
from shelfmatch.plans.sql import OFFERS
from shelfmatch.plans.streams import queries as streams
from shelfmatch.plans.streams.sql import STREAM_MATCH_LISTINGS_SQL
from shelfmatch.settings import BROADCAST_BYTES
from shelfmatch.sources import store
from shelfmatch.sources.store import AppendTable, UpsertTable
from shelfmatch.sources.tables import SCHEMAS, Tables
from shelfmatch.streaming.base import MicroBatchJob, read_table_stream
from shelfmatch.streaming.listings import DistinctOffers, ListingRouter
from shelfmatch.streaming.live_catalog import LiveMatches, union_listings_and_changes
from tests.support import (
    assert_same_records,
    collect_records,
    run_sql,
    get_reference_sql,
)


@pytest.fixture
def paths_read(monkeypatch):
    """Return a list that records every path passed to DataFrameReader.parquet."""
    recorded_paths = []
    original_parquet = DataFrameReader.parquet

    def record_and_read(reader, *paths, **options):
        recorded_paths.extend(paths)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", record_and_read)
    return recorded_paths


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="interrupted"):
        table.append(
            0,
            spark.range(9).selectExpr("if(id < 8, id, raise_error('interrupted')) id"),
        )
    assert not table.has_load(0) and table.read().isEmpty()
    for _ in range(2):
        table.append(0, spark.range(3))
    assert table.read().count() == 3


def test_loads_are_compacted_level_by_level(spark, tmp_path, monkeypatch, paths_read):
    monkeypatch.setattr(store, "COMPACT_EVERY", 2)
    table = AppendTable(spark, str(tmp_path), "id bigint", col("id") % 3)
    for load_id in range(7):
        table.append(load_id, spark.range(load_id, load_id + 1))
    paths_read.clear()
    assert sorted(row.id for row in table.read().collect()) == list(range(7))
    assert len(paths_read) == 3
    assert sorted(row.id for row in table.read(before=3).collect()) == [0, 1, 2]
    assert sorted(row.id for row in table.read(buckets=[0]).collect()) == [0, 3, 6]


def test_upsert_is_idempotent_across_compactions(spark, tmp_path, monkeypatch):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(store, "COMPACT_EVERY", 2)
    table = UpsertTable(spark, str(tmp_path), "id bigint, n bigint", sum_by_id)
    for load_id in (0, 1, 1, 2):
        table.upsert(
            load_id, spark.range(load_id + 1).withColumn("n", lit(10**load_id))
        )
    assert dict(table.read().collect()) == {0: 111, 1: 110, 2: 100}
    assert dict(table.read(before=1).collect()) == {0: 1}


def test_catalog_merge_handles_out_of_order_and_replayed_loads(
    spark, tables, odd_dir, tmp_path
):
    older, newer = (
        tables.product_changes.filter(f"change_id {op} 20") for op in ("<", ">=")
    )
    catalog = CatalogTable(spark, str(tmp_path))
    catalog.initialize(tables.products)
    for load_id, changes in [(1, newer), (1, newer), (2, older), (3, older)]:
        catalog.merge_changes(load_id, changes)
    assert_same_records(
        collect_records(catalog.read()), run_sql(sql.CATALOG_MERGE_SQL, odd_dir)
    )


def test_match_update_equals_full_recompute_and_is_idempotent(
    spark, tables, odd_dir, tmp_path
):
    matches = MatchTable(spark, str(tmp_path))
    matches.add(0, tables.listings, Catalog(tables.products))
    catalog = Catalog(apply_changes(tables.products, tables.product_changes))
    assert not matches.update(
        1, tables.listings, catalog, tables.product_changes
    ).isEmpty()
    assert matches.update(2, tables.listings, catalog, tables.product_changes).isEmpty()
    expected = run_sql(f"FROM {sql.MATCHES_AFTER_CHANGES}", odd_dir)
    assert_same_records(collect_records(matches.read()), expected)


def test_offer_table_recovers_from_interrupted_load(
    spark, tables, odd_dir, tmp_path, monkeypatch
):
    def fail_upsert(*_):
        raise InterruptedError

    overlapping = [
        tables.listings.filter(cond)
        for cond in ("listing_id < 600", "listing_id > 300")
    ]
    offers = OfferTable(spark, str(tmp_path))
    catalog = Catalog(tables.products)
    offers.catch_up(overlapping[:1], catalog, tables.currencies)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_upsert)
        offers.catch_up(overlapping, catalog, tables.currencies)
    offers.catch_up(overlapping, catalog, tables.currencies)
    assert_same_records(
        collect_records(offers.read()),
        run_sql(sql.INCREMENTAL_MATCH_MERGE_SQL, odd_dir),
    )


def test_offer_load_prunes_listing_id_partitions_by_day(
    spark, tables, tmp_path, paths_read
):
    catalog = Catalog(tables.products)
    replayed = match_listings(tables.listings, tables.products, "price", "currency")
    replayed = replayed.filter("price = '120' AND currency = 'USD'").first().listing_id
    loads = [tables.listings, tables.listings.filter(col("listing_id") == replayed)]
    OfferTable(spark, str(tmp_path)).catch_up(loads, catalog, tables.currencies)
    [state_path] = [path for path in paths_read if path.startswith(str(tmp_path))]
    assert re.search(r"/counted_listings/[^/]+/bucket=\d+$", state_path)


def test_product_change_reads_only_its_manufacturer_bucket(spark, tmp_path, paths_read):
    base_df = spark.range(40).selectExpr(
        "id", "left(md5(string(id)), 8) AS manufacturer"
    )
    listings = base_df.selectExpr(
        "id AS listing_id", "manufacturer || ' Orbit Q1' AS title", "*"
    )
    record = {
        "product_name": "P",
        "model": "Q1",
        "family": "Orbit",
        "announced_date": "",
    }
    products = base_df.toDF("product_id", "manufacturer")
    products = products.withColumns(
        {name: lit(value) for name, value in record.items()}
    )
    change = products.filter("product_id = 7").selectExpr(
        "*",
        "1 AS change_id",
        "'delete' AS change_type",
        "localtimestamp() AS changed_at",
    )
    job = LiveMatches(spark, str(tmp_path), products)
    job.apply_batch(0, union_listings_and_changes(listings, change.limit(0)))
    job.apply_batch(1, union_listings_and_changes(listings.limit(0), change))

    bucket_dir = f"bucket={change.select(manufacturer_bucket(16)).first()[0]}"
    state_paths = [
        path for path in paths_read if re.search("/(listings|matches)/", path)
    ]
    assert [path.rpartition("/")[2] for path in state_paths] == [bucket_dir, bucket_dir]
    assert {row.listing_id for row in job.read().collect()} == set(range(40)) - {7}


def acme(model):
    """Return a synthetic Acme catalog record for the given model."""
    return f"Acme_{model}", "Acme", model, "Orbit", ""


def make_live_job(spark, path):
    products = spark.createDataFrame(
        [(1, *acme("Q1")), (2, *acme("Q2"))], SCHEMAS["products"]
    )
    return LiveMatches(spark, str(path), products)


def make_live_batch(spark, listings, changes=()):
    now = datetime(2024, 3, 4)
    change_rows = [
        (change_id, *change, now, now) for change_id, change in enumerate(changes)
    ]
    return union_listings_and_changes(
        spark.createDataFrame(
            listings, "listing_id long, title string, manufacturer string"
        ),
        spark.createDataFrame(change_rows, SCHEMAS["product_changes"]),
    )


def test_batch_with_changes_merges_each_stored_table_at_most_once(
    spark, tmp_path, monkeypatch
):
    scans, df_class = Counter(), type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def count_scans_and_checkpoint(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                path = leaf.relation().location().rootPaths().head().toString()
                scans[path.partition(f"{tmp_path}/")[2].split("/")[0]] += 1
        return original_checkpoint(df)

    job = make_live_job(spark, tmp_path)
    job.apply_batch(
        0, make_live_batch(spark, [(n, f"Acme Orbit Q{n}", "Acme") for n in (1, 2, 3)])
    )
    monkeypatch.setattr(df_class, "checkpoint", count_scans_and_checkpoint)
    changes = [(1, "upsert", *acme("Q3"))]
    job.apply_batch(
        1, make_live_batch(spark, [(4, "Acme Orbit Q3", "ACME Inc")], changes)
    )
    assert sorted(row[:2] for row in job.read().collect()) == [(2, 2), (3, 1), (4, 1)]
    assert (scans["listings"], scans["matches"], scans["catalog"]) == (2, 1, 3)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_live_matches_handle_nulls_and_duplicate_ids(
    spark, tmp_path, configure, broadcast_bytes
):
    # Synthetic listings: ID 1 is duplicated, ID 2 has two titles, and the rest have missing values.
    listings = [
        *[(1, "Acme Orbit Q1", "Acme")] * 2,
        (2, "Acme Orbit Q1", "Acme"),
        (2, "Acme Orbit Q2", "Acme"),
        (3, None, "Acme"),
        (4, "Acme Orbit Q2", None),
        (5, "", ""),
        (None, "Acme Orbit Q2", "Acme"),
    ]
    configure(BROADCAST_BYTES, broadcast_bytes)
    job = make_live_job(spark, tmp_path)
    job.apply_batch(0, make_live_batch(spark, listings))
    job.apply_batch(1, make_live_batch(spark, [], [(1, "delete", *[None] * 5)]))
    assert Counter(row[:2] for row in job.read().collect()) == {(2, 2): 1, (None, 2): 1}


@pytest.mark.parametrize(
    ("query", "tables_written"),
    [
        (streams.stream_match_job, ["quarantine", "matches", "products"]),
        (streams.stream_match_live_catalog, ["catalog", "listings", "matches"]),
        (streams.stream_daily_coverage, ["days"]),
    ],
)
def test_stream_recovers_from_failure_after_each_table_write(
    spark, odd_dir, monkeypatch, query, tables_written
):
    append = AppendTable.append
    start = MicroBatchJob.start
    pending_failures = []
    runs = []

    def append_then_fail(table, load, rows):
        append(table, load, rows)
        if pending_failures and table.path.endswith(pending_failures[0]):
            raise InterruptedError(pending_failures.pop(0))

    def start_with_retries(job, stream):
        runs.append(job)
        pending_failures.extend(tables_written if len(runs) == 2 else [])
        while pending_failures:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start(job, stream).awaitTermination()
        return start(job, stream)

    monkeypatch.setattr(AppendTable, "append", append_then_fail)
    monkeypatch.setattr(MicroBatchJob, "start", start_with_retries)
    assert_same_records(
        collect_records(query(spark, odd_dir)),
        run_sql(get_reference_sql(query), odd_dir),
    )


def test_router_recovers_from_failure_between_table_writes(
    spark, tables, odd_dir, tmp_path
):
    class InterruptedRouter(ListingRouter):
        @property
        def unmatched(self):
            raise InterruptedError

    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "job")
    stream = read_table_stream(spark, input_dir, "listings")
    tables.listings.filter("listing_id < 600").write.mode("append").parquet(input_dir)
    with pytest.raises(StreamingQueryException):
        InterruptedRouter(spark, state_dir, tables.products).start(
            stream
        ).awaitTermination()

    tables.listings.filter("listing_id > 300").write.mode("append").parquet(input_dir)
    router = ListingRouter(spark, state_dir, tables.products)
    assert router.matched.has_load(0) and not router.unmatched.has_load(0)
    router.start(stream).awaitTermination()
    assert_same_records(
        collect_records(router.read()), run_sql(STREAM_MATCH_LISTINGS_SQL, odd_dir)
    )


def test_stream_deduplicates_offers(spark, odd_dir):
    keys = "title, manufacturer, currency, amount"
    groups = run_sql(
        f"SELECT {keys}, list(listing_id) AS ids FROM {OFFERS} GROUP BY ALL", odd_dir
    )
    ids_by_offer = {tuple(group.values())[:-1]: group["ids"] for group in groups}
    deduplicated = streams.stream_distinct_listings(spark, odd_dir).collect()
    assert sorted(row[:-1] for row in deduplicated) == sorted(ids_by_offer)
    assert all(row.listing_id in ids_by_offer[row[:-1]] for row in deduplicated)


def test_running_stream_ingests_new_files(spark, tables, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = DistinctOffers(spark, str(tmp_path / "job"), tables.currencies)
    query = job.start(
        read_table_stream(spark, input_dir, "listings"), interval="200 milliseconds"
    )
    counts = []
    try:
        for cond in ("listing_id < 300", "true", "true"):
            tables.listings.filter(cond).write.mode("append").parquet(input_dir)
            query.processAllAvailable()
            counts.append(job.read().count())
    finally:
        query.stop()
    assert 0 < counts[0] < counts[1] == counts[2]
