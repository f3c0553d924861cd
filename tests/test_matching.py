"""Test scores and matches against hand-computed values, and check the physical plan."""

import math

import pytest

from shelfmatch import MatchRules, match_listings
from shelfmatch.operators import scoring
from shelfmatch.operators.reviews import join_pair_records
from shelfmatch.plans import sql
from shelfmatch.plans.matching.queries import best_product
from shelfmatch.rules import AS_WRITTEN, AS_WRITTEN_RULES
from shelfmatch.sources.tables import Tables
from tests.support import assert_same_records, collect_records, run_sql

PRODUCTS = [
    (1, "A1", "Acme", "QX-750", "Orbit"),
    (2, "A2", "Acme", "QX-760", "Orbit"),
    (3, "A3", "Acme", "T5", None),
    (4, "A4", "Acme", "QX-750", "Orbit Pro"),
    (5, "B1", "Brand-X", "Z9", "Nova"),
]
LISTINGS = [
    (1, "Acme Orbit QX-750 12MP Camera (Red)", "Acme"),
    (2, "Acme QX-750 Camera", "Acme"),
    (3, "Orbit QX-750 by Acme", "Acme"),
    (4, "Acme Orbit 12MP QX-750", "Acme"),
    (5, "Acme QX-750 Orbit", "Acme"),
    (6, "Zenith P90 zoom", "Zenith"),
    (7, "Acme Orbit QX-750 12MP Camera (Red)", "Acme Optics Ltd"),
    (8, "Acme Orbit QX-750", ""),
    (9, "Acme T5 compact", "Acme"),
    (10, "Brand-X Nova Z9", "Brand-X"),
]
# (listing_id, product_id) -> (cheap score, documented-rule similarity, legacy-rule similarity)
EXPECTED_SCORES = {
    (1, 1): (3.5, 12.5, 15.5),
    (1, 2): (3.0, 4.0, 15.5),
    (1, 4): (3.0, 0.5, 15.5),
    (2, 1): (3.0, 3.5, 10.5),
    (3, 1): (3.5, 5.5, 15.5),
    (4, 1): (3.5, 4.5, 10.5),
    (5, 1): (3.5, 5.5, 8.5),
    (6, 1): (0.0, -2.0, 14.5),
    (8, 1): (1.5, 11.5, 6.5),
    (9, 3): (3.0, 4.5, 4.5),
    (10, 5): (3.5, 11.5, 4.5),
}
PRODUCT_SCHEMA = "product_id bigint, product_name string, manufacturer string, model string, family string"


@pytest.fixture
def products(spark):
    return spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)


@pytest.fixture
def listings(spark):
    return spark.createDataFrame(
        LISTINGS, "listing_id bigint, title string, manufacturer string"
    )


def assigned(matches):
    return {row.listing_id: row.product_id for row in matches.collect()}


def test_scores(spark, listings, products):
    ids = spark.createDataFrame(
        list(EXPECTED_SCORES), "listing_id bigint, product_id bigint"
    )
    pairs = join_pair_records(ids, listings, products).withColumns(
        {
            "documented": scoring.title_containment_scores(),
            "legacy": scoring.title_containment_scores(AS_WRITTEN_RULES),
        }
    )
    scores = [
        scoring.cheap_score(),
        scoring.similarity("documented"),
        scoring.similarity("legacy"),
    ]
    assert {
        row[:2]: row[2:] for row in pairs.select(*ids.columns, *scores).collect()
    } == EXPECTED_SCORES


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (MatchRules(), {1: 1, 3: 1, 5: 1, 7: 1, 10: 5}),
        (MatchRules(similarity_cutoff=5.5), {1: 1, 7: 1, 10: 5}),
        (MatchRules(1.0, 4.0), {1: 1, 3: 1, 4: 1, 5: 1, 7: 1, 9: 3, 10: 5}),
        (AS_WRITTEN_RULES, {7: 1}),
    ],
)
def test_selects_best_product_per_listing(listings, products, rules, expected):
    assert assigned(match_listings(listings, products, rules=rules)) == expected


def test_breaks_ties_by_name_in_code_point_order_then_by_id(spark, listings):
    id_name_pairs = [(1, "😀"), (3, "Ａ"), (2, "Ａ")]
    tied_products = [(*pair, "Acme", "QX-750", "Orbit") for pair in id_name_pairs]
    matches = match_listings(
        listings, spark.createDataFrame(tied_products, PRODUCT_SCHEMA)
    )
    assert set(assigned(matches).values()) == {2}


def test_legacy_rule_matches_across_manufacturers_at_low_cheap_cutoff(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    rules = MatchRules(cheap_cutoff=0.5, token_rule=AS_WRITTEN)
    reference_sql = sql.matches(rule=sql.AS_WRITTEN_RULE, cheap_cutoff=0.5)
    matches = match_listings(tables.listings, tables.products, rules=rules)
    assert_same_records(
        collect_records(matches), run_sql(f"FROM {reference_sql}", odd_dir)
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"cheap_cutoff": "2.5"},
        {"similarity_cutoff": math.nan},
        {"similarity_cutoff": None},
        {"block_cutoff": -0.1},
        {"token_rule": "other"},
        {"token_percent": 100},
    ],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        MatchRules(**settings)


def test_plan_prunes_columns_uses_equi_joins_and_scores_once(spark, small_dir, capsys):
    best_product(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<listing_id:bigint,title:string,manufacturer:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(title), IsNotNull(manufacturer)]" in plan
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "SortAggregate")
    )
    assert plan.count(") ArrowEvalPython") == 1
