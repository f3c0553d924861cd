import random

import pytest

from shelfmatch.operators.assignment import assign_one_to_one
from shelfmatch.operators.components import connected_components
from shelfmatch.plans.clusters.queries import catalog_link_one_to_one
from shelfmatch.plans.clusters.sql import LINKABLE_PAIRS_SQL
from shelfmatch.settings import ROWS_PER_TASK
from tests.brute_force import link_greedily
from tests.support import run_sql


@pytest.mark.parametrize("rows_per_task", [150, 10_000])
def test_connected_components_on_chain_star_and_cycle(spark, configure, rows_per_task):
    configure(ROWS_PER_TASK, rows_per_task)
    chain = random.Random(3).sample(range(300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(1100, spoke) for spoke in range(1000, 1200)]
    edges += [(2000, 2001), (2001, 2000), (2001, 2000), (3000, 3000)]
    roots = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )

    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1200)
    ]
    assert sorted(map(tuple, roots.collect())) == expected + [(2001, 2000)]


@pytest.mark.parametrize("rows_per_task", [45, 10_000])
def test_assignment_matches_greedy_reference(spark, configure, rows_per_task):
    configure(ROWS_PER_TASK, rows_per_task)
    rng = random.Random(5)
    left, right = (
        [(rng.choice("xxxy"), rng.choice("aaabcd"), row_id) for row_id in range(size)]
        for size in (45, 35)
    )
    distances = {code * 2: 0.0 for code in "abc"}
    distances |= {"ab": 0.1, "ad": 0.1, "bd": 0.1, "da": 0.2, "dc": 0.2, "cd": 0.2}
    eligible = [
        (block, *codes, dist) for block in "xy" for codes, dist in distances.items()
    ]
    pairs = sorted(
        (distances[a + b], left_id, right_id)
        for left_block, a, left_id in left
        for right_block, b, right_id in right
        if left_block == right_block and a + b in distances
    )

    links = assign_one_to_one(
        spark.createDataFrame(left, "block string, left_code string, left_id bigint"),
        spark.createDataFrame(
            right, "block string, right_code string, right_id bigint"
        ),
        spark.createDataFrame(
            eligible,
            "block string, left_code string, right_code string, distance double",
        ),
    )
    expected = link_greedily((*ids, distance) for distance, *ids in pairs)
    assert sorted(map(tuple, links.collect())) == sorted(expected)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_catalog_links_match_greedy_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = link_greedily(
        tuple(pair.values()) for pair in run_sql(LINKABLE_PAIRS_SQL, data_dir)
    )
    links = catalog_link_one_to_one(spark, data_dir).collect()
    assert expected and sorted(map(tuple, links)) == sorted(expected)
