"""Test report queries on a small synthetic dataset against hand-computed results."""

import random
from datetime import date, datetime

import pytest
from shelfmatch.plans import all_queries
from tests import sample_tables

QUERIES = all_queries()
MONDAY = datetime(2024, 3, 4, 23, 59)
TUESDAY = datetime(2024, 3, 5)

PRODUCTS = [
    (product_id, f"Acme_{model}", "Acme", model, "Orbit", sample_tables.DATE)
    for product_id, model in enumerate(["QX750", "LM110", "RT220"], start=1)
]
LISTINGS = [
    (1, "Orbit QX750 by Acme", "Acme", "USD", "10", MONDAY, MONDAY),
    (1, "Orbit QX750 by Acme", "Acme", "USD", "10", MONDAY, MONDAY),
    (2, "Acme Orbit QX750", "Acme", "USD", "1,0", TUESDAY, MONDAY),
    (3, "Case for Acme Orbit QX750, LM 110, RT220", "Acme", "XXX", "1,0", None, MONDAY),
    (4, "Acme Orbit LM110", "", "JPY", "5.5", MONDAY, TUESDAY),
    (5, "***", "-", "USD", "3", MONDAY, TUESDAY),
]
VERDICTS = [
    (1, 1, "match", "ann"),
    (1, 1, "match", "bo"),
    (1, 1, "other", "cy"),
    (3, 1, "accessory", "ann"),
    (3, 1, "other", "cy"),
    (4, 2, "match", "bo"),
    (4, 2, None, "cy"),
    (5, 3, "match", "bo"),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    rows_by_table = {
        "products": PRODUCTS,
        "listings": LISTINGS,
        "match_reviews": [
            (review_id, *vote, TUESDAY) for review_id, vote in enumerate(VERDICTS)
        ],
        "currencies": sample_tables.CURRENCIES,
    }
    data_dir = sample_tables.write(tmp_path_factory.mktemp("by_hand"), rows_by_table)
    return lambda name, **kwargs: sorted(
        QUERIES[name](spark, data_dir, **kwargs).collect()
    )


def test_pages_are_ordered_by_descending_similarity(report):
    pages = report("product_result_pages", page_size=2)
    actual = [
        (p.page, p.group_size, p.best_similarity, [x[0] for x in p.listings])
        for p in pages
    ]
    assert actual == [(1, 3, 12.5, [2, 3]), (2, 3, 5.5, [1])]


def test_verdict_agreement_requires_clear_majority_of_other_reviewers(report):
    assert report("verdict_agreement") == [
        ("ann", 2, 1, 1, 1.0),
        ("bo", 3, 0, 0, None),
        ("cy", 2, 2, 1, 0.5),
    ]


def test_reports_precision_and_recall_per_pass(report):
    assert report("match_quality_by_pass") == [
        ("main", 2, 1, 0.5, 1 / 3),
        ("nearest_model", 0, 0, None, 0.0),
        ("title_maker", 1, 1, 1.0, 1 / 3),
    ]


def test_reports_title_with_three_models(report):
    assert report("multi_model_matches") == [(3, 1, 3)]


def test_counts_data_quality_issues_by_arrival_date(report):
    assert report("listing_faults_by_day") == [
        (date(2024, 3, 4), 3, 0, 0, 1, 1, 2),
        (date(2024, 3, 5), 2, 1, 2, 0, 1, 0),
    ]
