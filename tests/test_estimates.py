"""Tests comparing sample- and sketch-based estimates with exact results."""

from collections import Counter

import pytest

from shelfmatch.operators.title_search import find_trigram_candidates
from shelfmatch.plans.estimates import queries, sql
from shelfmatch.plans.matching.sql import BEST_PRODUCT_SQL
from shelfmatch.plans.quality.queries import review_sample
from shelfmatch.reports.estimates import estimate_coverage
from shelfmatch.sources.tables import Tables
from tests.support import assert_same_records, collect_records, run_sql


def compute_exact_coverage(data_dir):
    listing_count = len(run_sql("SELECT DISTINCT listing_id FROM listings", data_dir))
    return listing_count, len(run_sql(BEST_PRODUCT_SQL, data_dir)) / listing_count


def test_coverage_is_exact_when_all_listings_are_sampled(spark, odd_dir):
    count, coverage = compute_exact_coverage(odd_dir)
    assert tuple(queries.approx_coverage(spark, odd_dir).first()) == (
        count,
        count,
        coverage,
    )


def test_sampled_coverage_is_within_three_standard_errors(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    sample_size = 4000
    count, coverage = compute_exact_coverage(medium_dir)
    margin = 3 * (coverage * (1 - coverage) / sample_size) ** 0.5
    estimate = estimate_coverage(tables.listings, tables.products, sample_size).first()
    assert tuple(estimate) == (count, sample_size, pytest.approx(coverage, abs=margin))


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_distinct_titles_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = {
        row[0]: row[1:]
        for row in queries.approx_distinct_titles(spark, data_dir).collect()
    }
    assert estimates == {
        row["maker_key"]: (
            row["row_count"],
            pytest.approx(row["distinct_titles"], rel=0.03),
        )
        for row in run_sql(sql.EXACT_DISTINCT_TITLES_SQL, data_dir)
    }


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_price_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = {
        row[:2]: row
        for row in queries.approx_price_quantiles(spark, data_dir).collect()
    }
    for group in run_sql(sql.SORTED_AMOUNTS_SQL, data_dir):
        row, size = estimates.pop((group["currency"], group["is_matched"])), len(
            group["amounts"]
        )
        assert row.offer_count == size
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = [
                rank
                for rank, amount in enumerate(group["amounts"], 1)
                if amount == estimate
            ]
            assert any(abs(rank - quantile * size) <= 0.01 * size + 1 for rank in ranks)
    assert not estimates


def test_frequent_unmatched_tokens(spark, odd_dir):
    actual = collect_records(queries.approx_unmatched_tokens(spark, odd_dir))
    assert_same_records(actual, run_sql(sql.FREQUENT_UNMATCHED_TOKENS_SQL, odd_dir))


def test_title_candidates_have_perfect_precision_and_high_recall(spark, medium_dir):
    expected = {
        tuple(pair.values()) for pair in run_sql(sql.TRIGRAM_OVERLAPS_SQL, medium_dir)
    }
    actual = list(
        map(tuple, queries.approx_title_candidates(spark, medium_dir).collect())
    )
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= 0.98 * len(
        expected
    )


def test_title_candidates_are_exact_at_min_anchor_width(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    candidates_df = find_trigram_candidates(
        tables.listings, tables.products, anchor_width=3
    )
    assert_same_records(
        collect_records(candidates_df), run_sql(sql.TRIGRAM_OVERLAPS_SQL, odd_dir)
    )


def test_review_sample_is_stratified_by_similarity(spark, odd_dir):
    unreviewed = run_sql(
        f"""SELECT similarity, listing_id, product_id FROM ({BEST_PRODUCT_SQL})
            ANTI JOIN match_reviews USING (listing_id, product_id)""",
        odd_dir,
    )
    stratum_sizes = Counter(row["similarity"] for row in unreviewed)
    sample = review_sample(spark, odd_dir).collect()
    assert sorted(
        (row.similarity, row.draw_no, row.stratum_size) for row in sample
    ) == [
        (similarity, i + 1, stratum_sizes[similarity])
        for similarity in sorted(stratum_sizes)
        for i in range(min(stratum_sizes[similarity], 30))
    ]
    pairs = {(row.similarity, row.listing_id, row.product_id) for row in sample}
    assert len(pairs) == len(sample) > 0 and pairs <= {
        tuple(row.values()) for row in unreviewed
    }
