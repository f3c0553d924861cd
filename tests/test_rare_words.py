"""Tests for matching on shared rare tokens. All products and titles are synthetic."""

import pytest

from shelfmatch.plans.recovery.queries import weighted_token_match
from shelfmatch.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests import sample_tables
from tests.support import (
    assert_same_records,
    get_plan_metrics,
    collect_records,
    run_sql,
    get_reference_sql,
)


def test_shared_model_code_alone_does_not_create_candidate_pairs(spark, tmp_path):
    """Each title's rarest token is a model code that twenty manufacturers share."""
    products = [(n, "name", f"maker{n // 30}", f"q{n % 30}") for n in range(600)]
    listings = [
        (n, f"{manufacturer} {model} camera") for n, _, manufacturer, model in products
    ]
    data_dir = sample_tables.write(
        tmp_path, {"products": products, "listings": listings}
    )
    matches = weighted_token_match(spark, data_dir)
    assert sorted(row[:2] for row in matches.collect()) == [(n, n) for n in range(600)]
    assert max(get_plan_metrics(matches, "Join", "numOutputRows")) <= 2 * len(listings)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_handles_nulls_duplicate_ids_and_single_tokens(
    spark, tmp_path, configure, broadcast_bytes
):
    products = [
        (1, "name", "Acme", "Q1", "Orbit"),
        (2, "copy", "ACME", "Q-1", "orbit"),
        (3, "name", "Acme", "Q2", None),
        (4, "name", "Acme", "Q3", "Orbit"),
        (5, "name", "", "", ""),
        (6, None, "Acme", "Q4", "Orbit"),
        (7, "name", "Solo", "solo", None),
    ]
    listings = [
        *[(1, "Orbit Q1 by Acme, Acme")] * 5,
        (2, "Acme Orbit"),
        (2, "Q3"),
        (2, None),
        (3, "only Q2"),
        (4, "solo"),
        (5, None),
        (6, ""),
        (7, "Q4 ***"),
        (8, "Q1 Q2 Q3"),
        (None, "Acme Q2"),
    ]
    data_dir = sample_tables.write(
        tmp_path, {"products": products, "listings": listings}
    )
    configure(BROADCAST_BYTES, broadcast_bytes)
    configure(ROWS_PER_TASK, 1)
    actual = collect_records(weighted_token_match(spark, data_dir))
    assert_same_records(
        actual, run_sql(get_reference_sql(weighted_token_match), data_dir)
    )
    product_by_listing = {row["listing_id"]: row["product_id"] for row in actual}
    assert product_by_listing == {1: 1, 2: 4, 3: 3, 4: 7, None: 3}
