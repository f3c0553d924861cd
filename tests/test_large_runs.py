"""Tests for shuffle volume per input row in large runs. All products and titles are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import col, concat, contains, lit, struct, timestamp_seconds

from shelfmatch.learning import pairs
from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.linking import link_catalogs
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.records import with_title_forms
from shelfmatch.operators.recovery import top_candidates
from shelfmatch.operators.title_search import find_trigram_candidates
from shelfmatch.reports import sweeps
from shelfmatch.rules import MatchRules
from shelfmatch.settings import (
    BROADCAST_BYTES,
    DIRECT_GROUP_SIZE,
    MIN_PAIRS_FOR_INDEX,
    ROWS_PER_TASK,
)

PRODUCTS = "product_id long, product_name string, manufacturer string, family string, model string"
LISTINGS = (
    "listing_id long, title string, manufacturer string, currency string, price string"
)
LISTING_COUNT = 1200


def word(rng, length):
    return "".join(rng.choices(string.ascii_lowercase, k=length))


@pytest.fixture(scope="module")
def tables(spark):
    """Return listings (half with unknown models) and 40 products for each of four manufacturers."""
    rng, products, listings = random.Random(0), [], []
    for maker in [word(rng, 12) for _ in range(4)]:
        for family in [None, *(word(rng, 7) for _ in range(4))] * 8:
            model = f"{word(rng, 3)}{rng.randrange(100, 999)}"
            products.append((len(products), f"{maker} {model}", maker, family, model))
    for listing_id in range(LISTING_COUNT):
        _, _, maker, family, model = rng.choice(products)
        code = rng.choice(
            [model, model + "s", "x" + model + "kit", *(word(rng, 6) for _ in "123")]
        )
        title = " ".join([maker, family or "", code, *(word(rng, 7) for _ in range(6))])
        listings.append((listing_id, title, maker, "EUR", "100"))
    return spark.createDataFrame(listings, LISTINGS), spark.createDataFrame(
        products, PRODUCTS
    )


def shuffle_records(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return shuffle_records(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return shuffle_records(plan.plan())
    child_total = sum(
        shuffle_records(plan.children().apply(n)) for n in range(plan.children().size())
    )
    if node_type == "ShuffleExchangeExec":
        return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_total


@pytest.fixture
def run(spark, monkeypatch):
    """Provide a helper that returns a job's sorted rows and total shuffle records written."""
    dfs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or checkpoint(df)
    )

    def run_with_shuffle_count(job):
        dfs.clear()
        dfs.append(job())
        rows = sorted(dfs[-1].collect())
        plans = [df._jdf.queryExecution().executedPlan() for df in dfs]
        return rows, sum(map(shuffle_records, plans))

    return run_with_shuffle_count


@pytest.fixture
def shuffled_when_searched(run, configure):
    """Provide a helper that checks indexed search against all-pairs comparison.

    The helper returns the number of shuffle records per listing for the indexed run.
    """

    def verify_and_measure(job):
        expected = sorted(job().collect())
        configure(MIN_PAIRS_FOR_INDEX, 0)
        configure(ROWS_PER_TASK, 8000)
        actual, shuffle_count = run(job)
        assert actual and actual == expected
        return shuffle_count / LISTING_COUNT

    return verify_and_measure


def test_learned_matching_does_not_shuffle_title_words(
    tables, shuffled_when_searched, tmp_path
):
    listings_df, products_df = tables
    matcher = Matcher(listings_df, Catalog(products_df))
    model_path = str(tmp_path / "model")
    pairs_df = matcher.pairs(
        with_title_forms(matcher.in_blocks(listings_df.filter("listing_id < 50")))
    )
    labelled_df = pairs_df.withColumn("is_match", contains("title_text", "model_text"))
    pairs.train_pair_classifier(labelled_df, model_path)
    assert (
        shuffled_when_searched(lambda: pairs.predict_best_products(matcher, model_path))
        < 12
    )


def test_model_code_in_boilerplate_is_not_paired_with_every_title(
    spark, run, configure
):
    rng = random.Random(1)
    boilerplate = word(rng, 60)
    products = [
        (n, "name", "varno", "zoomline", boilerplate[n : n + 5]) for n in range(50)
    ]
    listings = [
        (n, f"{word(rng, 9)} {boilerplate}", None, None, None)
        for n in range(LISTING_COUNT)
    ]
    listings.append((-1, f"Varno Zoomline {boilerplate[:5]}", None, None, None))
    input_dfs = spark.createDataFrame(listings, LISTINGS), spark.createDataFrame(
        products, PRODUCTS
    )
    configure(BROADCAST_BYTES, 10_000)
    actual, shuffle_count = run(lambda: find_trigram_candidates(*input_dfs))
    assert actual == [(-1, 0, 1.0)] and shuffle_count < 15 * LISTING_COUNT


def test_cutoff_sweep_shuffles_only_best_match_per_listing(
    tables, shuffled_when_searched
):
    listings_df = tables[0]
    catalog = Catalog(tables[1])
    assert shuffled_when_searched(lambda: sweeps.cutoff_sweep(listings_df, catalog)) < 5


def test_top_candidates_shuffles_few_rows_per_listing(tables, shuffled_when_searched):
    matcher = Matcher(tables[0], Catalog(tables[1]))
    assert shuffled_when_searched(lambda: top_candidates(matcher)) < 6


def test_linking_small_blocks_does_not_shuffle_model_code_segments(
    tables, run, configure
):
    products_df = tables[1]
    lines_df = products_df.withColumnRenamed("product_id", "line_id")
    variants_df = lines_df.withColumn("model", concat("model", lit("s")))
    configure(BROADCAST_BYTES, 1000)
    actual, shuffle_count = run(
        lambda: link_catalogs(variants_df, products_df, ("line_id", "product_id"))
    )
    assert [row[:2] for row in actual] == [(n, n) for n in range(products_df.count())]
    assert shuffle_count < 25 * len(actual)


def test_relaxed_cutoffs_shuffle_few_rows_per_listing(tables, shuffled_when_searched):
    """Use struct IDs with decimal and timestamp fields, as the file-based job does."""
    listings_df, products_df = tables
    listing_key = struct("title", col("price").cast("decimal(20, 3)").alias("amount"))
    product_key = struct(
        "product_name", timestamp_seconds("product_id").alias("announced")
    )
    catalog = Catalog(products_df.withColumn("product_id", product_key))
    matcher = Matcher(
        listings_df.withColumn("listing_id", listing_key), catalog, MatchRules(1.0, 4.0)
    )
    assert shuffled_when_searched(matcher.best) < 3


def test_token_threshold_sweep_does_not_shuffle_maker_subsequences(
    tables, run, configure
):
    listings_df = tables[0].filter("listing_id < 100")
    catalog = Catalog(tables[1])
    match_count = Matcher(listings_df, catalog).best().count()
    configure(BROADCAST_BYTES, 10_000)
    actual, shuffle_count = run(
        lambda: sweeps.token_threshold_sweep(listings_df, catalog)
    )
    assert actual[1] == (80, match_count, 0, 0, 0) and shuffle_count < 1000


@pytest.fixture(scope="module")
def crowded_tables(spark):
    """Return listings (half with unknown models) and 300 products for a single manufacturer."""
    rng, products, listings = random.Random(2), [], []
    for family in [None, *(word(rng, 7) for _ in range(9))] * 30:
        model = f"{word(rng, 3)}{rng.randrange(100, 999)}"
        products.append((len(products), f"varno {model}", "varno", family, model))
    for listing_id in range(LISTING_COUNT):
        _, _, maker, family, model = rng.choice(products)
        code = rng.choice([model, model + "s", word(rng, 6), word(rng, 6)])
        title = " ".join([maker, family or "", code, *(word(rng, 7) for _ in range(6))])
        listings.append((listing_id, title, maker, "EUR", "100"))
    return spark.createDataFrame(listings, LISTINGS), spark.createDataFrame(
        products, PRODUCTS
    )


@pytest.fixture
def shuffled_when_crowded(run, configure):
    """Like ``shuffled_when_searched``, for a manufacturer block that is indexed by default."""

    def verify_and_measure(job):
        actual, shuffle_count = run(job)
        configure(DIRECT_GROUP_SIZE, 1000)
        assert actual and actual == sorted(job().collect())
        return shuffle_count / LISTING_COUNT

    return verify_and_measure


def test_top_candidates_avoids_word_shuffle_in_large_block(
    crowded_tables, shuffled_when_crowded
):
    matcher = Matcher(crowded_tables[0], Catalog(crowded_tables[1]))
    assert shuffled_when_crowded(lambda: top_candidates(matcher)) < 9


def test_ranking_does_not_require_product_text_columns(tables):
    matcher = Matcher(tables[0], Catalog(tables[1]))
    scored_df = matcher.qualifying_pairs().select(
        "listing_id", "product_id", "tie_rank", "similarity"
    )
    ranked_df = matcher.rank_products(scored_df, 1).drop("rank")
    assert sorted(ranked_df.collect()) == sorted(
        matcher.best().drop("product_name").collect()
    )


def test_relaxed_cutoffs_shuffle_large_block_records_once(
    crowded_tables, shuffled_when_crowded
):
    """Listings and products are shuffled for the search, and matches to join back to listings."""
    listings_df, products_df = crowded_tables
    listing_key = struct("title", col("price").cast("decimal(20, 3)").alias("amount"))
    product_key = struct(
        "product_name", timestamp_seconds("product_id").alias("announced")
    )
    catalog = Catalog(products_df.withColumn("product_id", product_key))
    matcher = Matcher(
        listings_df.withColumn("listing_id", listing_key), catalog, MatchRules(1.0, 4.0)
    )
    assert shuffled_when_crowded(matcher.best) < 1.9
