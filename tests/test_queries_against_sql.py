"""Compare each query with its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest

from shelfmatch.operators import search
from shelfmatch.plans import all_queries
from shelfmatch.settings import DIRECT_GROUP_SIZE, MIN_PAIRS_FOR_INDEX, ROWS_PER_TASK
from tests.support import (
    assert_same_records,
    collect_records,
    run_sql,
    get_reference_sql,
)

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
CURATION_JOBS = ("master_catalog_job", "reviewed_match_job", "point_in_time_match_job")


def check(spark, name, data_dir):
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dir)
    assert_same_records(collect_records(QUERIES[name](spark, data_dir)), expected)
    return expected


@pytest.fixture(scope="module")
def odd_checks(request, spark, odd_dir):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""
    selected = [
        item for item in request.session.items if item.originalname == "test_odd_tables"
    ]
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, odd_dir) for name in names}


@pytest.mark.parametrize("name", QUERIES)
def test_odd_tables(odd_checks, name):
    assert odd_checks[name].result()


@pytest.mark.parametrize("name", ["match_job", "match_job_as_written", "full_scores"])
def test_medium_tables(spark, medium_dir, name):
    assert check(spark, name, medium_dir)


@pytest.mark.parametrize(
    "name",
    [
        *CURATION_JOBS,
    ],
)
def test_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "cheap_scores",
            "cutoff_sweep",
            "top_candidates",
            "nearest_model",
            "match_rule_diff",
        ),
    ],
)
def test_searching_large_manufacturer_blocks_preserves_results(
    spark, odd_dir, configure, name
):
    configure(DIRECT_GROUP_SIZE, 3)
    assert check(spark, name, odd_dir)


@pytest.mark.parametrize("name", ["cheap_scores", "cutoff_sweep", "top_candidates"])
def test_indexing_blocks_over_task_row_limit_preserves_results(
    spark, odd_dir, configure, monkeypatch, name
):
    search_spy = Mock(wraps=search.search_crowded_blocks)
    monkeypatch.setattr(search, "search_crowded_blocks", search_spy)
    configure(DIRECT_GROUP_SIZE, 3)
    configure(ROWS_PER_TASK, 60)
    assert check(spark, name, odd_dir) and search_spy.called


def test_searching_smaller_blocks_in_large_run_preserves_results(
    spark, odd_dir, configure, monkeypatch
):
    monkeypatch.setattr(
        search, "search_blocks", search_spy := Mock(wraps=search.search_blocks)
    )
    configure(DIRECT_GROUP_SIZE, 75)
    configure(MIN_PAIRS_FOR_INDEX, 0)
    assert check(spark, "cutoff_sweep", odd_dir) and search_spy.called


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        *("best_product", "candidate_pairs", "score_given_pairs", "repost_clusters"),
    ],
)
def test_shuffle_and_salted_joins_preserve_results(spark, odd_dir, name):
    assert check(spark, name, odd_dir)
