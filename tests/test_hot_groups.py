"""Tests for joins, ranking, medians and sampling on skewed keys."""

import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number, spark_partition_id

from shelfmatch.operators import pages
from shelfmatch.operators.grouping import nest_by_product
from shelfmatch.operators.makers import group_products_by_maker
from shelfmatch.operators.prices import summarize_prices
from shelfmatch.operators.ranking import with_group_row_number
from shelfmatch.operators.sampling import simple_sample, stratified_sample
from shelfmatch.operators.skew import Lookup, salted_join
from shelfmatch.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import assert_same_records, collect_records

ROW_COUNT = 6000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table whose keys are 50% "hot", 25% null and 25% evenly distributed."""
    key = (
        "CASE id % 4 WHEN 0 THEN string(id % 40) WHEN 1 THEN null ELSE 'hot' END AS key"
    )
    return spark.range(ROW_COUNT, numPartitions=4).selectExpr("id", key)


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), ("4", 3), ("unused", 4), (None, 5)]
    return spark.createDataFrame(rows, "key string, value int")


@pytest.fixture
def many_partitions(spark, configure):
    """Lower the per-task row limit to split large groups, and disable AQE partition coalescing."""
    configure(ROWS_PER_TASK, 200)
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, configure, how):
    configure(ROWS_PER_TASK, 100)
    salted_df = salted_join(facts, lookup, ["key"], how)
    assert_same_records(
        collect_records(salted_df), collect_records(facts.join(lookup, "key", how))
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    facts, lookup, configure
):
    configure(ROWS_PER_TASK, 50)
    joined_df = salted_join(facts, lookup, ["key"], "left").select(
        "key", spark_partition_id()
    )
    rows = joined_df.collect()
    for key in ("hot", None):
        rows_per_partition = Counter(
            partition for row_key, partition in rows if row_key == key
        )
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_lookup_is_broadcast_only_below_size_threshold(spark, facts, configure, capsys):
    configure(BROADCAST_BYTES, 10_000)
    for width, strategy in ((10, "BroadcastHashJoin"), (2000, "SortMergeJoin")):
        df = spark.range(10).selectExpr(
            "string(id) AS key", f"struct(space({width})) AS nested"
        )
        Lookup(df).join(facts, ["key"]).explain()
        assert strategy in capsys.readouterr().out


@pytest.mark.usefixtures("many_partitions")
def test_group_row_number_matches_window_function(facts):
    non_null_df = facts.filter("key IS NOT NULL")
    order_by = [desc("id")]
    window = Window.partitionBy("key")
    expected_df = non_null_df.withColumns(
        {
            "place": row_number().over(window.orderBy(order_by)),
            "group_size": count("*").over(window),
        }
    )
    ranked_df = with_group_row_number(non_null_df, ["key"], order_by, "place")
    assert_same_records(collect_records(ranked_df), collect_records(expected_df))


@pytest.fixture
def thirds(spark):
    """Return an unsorted DataFrame in which a third of the rows have ``key`` 0."""
    permuted_df = spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        f"id * 7 % {ROW_COUNT} AS id"
    )
    return permuted_df.selectExpr("id", "if(id % 3 = 0, 0, id % 99) AS key")


def members(key):
    return [n for n in range(ROW_COUNT) if (n % 99 if n % 3 else 0) == key]


@pytest.mark.usefixtures("many_partitions")
def test_nest_by_product_keeps_all_listings_sorted_under_skew(thirds):
    matches_df = thirds.selectExpr(
        "id AS listing_id",
        "key AS product_id",
        "'P' AS product_name",
        "id % 4 / 2 AS similarity",
    )
    rows = nest_by_product(matches_df, []).collect()
    assert sum(row.listing_count for row in rows) == ROW_COUNT
    for row in rows:
        expected = sorted(members(row.product_id), key=lambda n: -(n % 4))
        assert [listing.listing_id for listing in row.listings] == expected
        assert row.best_similarity == 1.5


@pytest.mark.usefixtures("many_partitions")
def test_group_products_by_maker_keeps_all_products_sorted_under_skew(thirds):
    grouped_df = group_products_by_maker(
        thirds.selectExpr("id AS product_id", "string(key) AS manufacturer")
    )
    actual = {int(row.maker_key): row.product_ids for row in grouped_df.collect()}
    assert actual == {key: members(key) for key in range(99) if members(key)}


@pytest.mark.usefixtures("many_partitions")
def test_large_group_is_paginated_across_partitions_without_truncation(
    thirds, monkeypatch
):
    groups = pages.SortedGroups(thirds.toDF("item", "key"), ["key"])
    page_stats = groups.pages().select(F.size("items"), spark_partition_id()).collect()
    assert [size for size, _ in page_stats] == [200] * 10 and len(
        {partition for _, partition in page_stats}
    ) > 3
    monkeypatch.setattr(pages, "ROW_LIMIT_BYTES", 1000)
    with pytest.raises(pages.GroupTooLargeError):
        groups.lists()


@pytest.mark.usefixtures("many_partitions")
def test_medians_are_exact(spark):
    amounts = {
        "odd": [Decimal(i * 37 % 101) for i in range(501)],
        "even": [Decimal("0.001"), Decimal("0.002")],
        "huge": [Decimal("999999999999999.999")] * 2,
    }
    rows = [
        (key, *offer) for key, values in amounts.items() for offer in enumerate(values)
    ]
    offers_df = spark.createDataFrame(
        rows, "key string, listing_id bigint, amount decimal(18,3)"
    )
    medians = {
        row.key: row.median_amount
        for row in summarize_prices(offers_df, ["key"]).collect()
    }
    assert medians == {
        key: statistics.median(values) for key, values in amounts.items()
    }


def test_stratified_sample_depends_on_seed_not_row_order(facts):
    def sample_ids(df, seed):
        return {
            row.id for row in stratified_sample(df, ["key"], ["id"], 30, seed).collect()
        }

    ids = sample_ids(facts, seed=1)
    assert len(ids) == 12 * 30
    assert (
        ids
        == sample_ids(facts.orderBy(desc("id")).repartition(3), seed=1)
        != sample_ids(facts, seed=2)
    )


@pytest.mark.parametrize("size", [500, 2 * ROW_COUNT])
def test_simple_sample_is_uniform_and_has_requested_size(facts, size):
    sampled_ids = {
        row.id for row in simple_sample(facts, ["id"], size, ROW_COUNT).collect()
    }
    assert len(sampled_ids) == min(size, ROW_COUNT)
    assert statistics.mean(sampled_ids) == pytest.approx(ROW_COUNT / 2, rel=0.1)
