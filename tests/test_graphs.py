"""Test connected components, recurring pairs and the queries that use them against brute-force results."""

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from reelmart.operators.components import connected_components
from reelmart.operators.pairs import find_recurring_pairs
from reelmart.queries.quality import duplicate_movie_clusters
from reelmart.queries.reports import coproduction_groups
from tests import brute_force
from tests.catalogue import create_dataframe
from tests.comparison import connect_duckdb, sort_rows, collect_sorted_rows

_rng = random.Random(3)
GRAPHS = {
    "chain": list(pairwise(_rng.sample(range(-300, 300), 300))),
    "hub and islands": [(500, n) for n in range(80)]
    + [tuple(_rng.sample(range(70, 400), 2)) for _ in range(150)],
    "loops, repeats and nulls": [
        (1, 1),
        (2, 3),
        (3, 2),
        (2, 3),
        (None, 4),
        (5, None),
        (2**63 - 1, -(2**63)),
    ],
    "no edges": [],
}


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components(spark, as_if_large, graph):
    edges = [(a, b) for a, b in GRAPHS[graph] if None not in (a, b) and a != b]
    edge_endpoints = [(edge, node) for edge in edges for node in edge]
    expected = brute_force.find_connected_components(
        (node for _, node in edge_endpoints), edge_endpoints
    )
    actual_df = connected_components(
        create_dataframe(spark, GRAPHS[graph], "a bigint, b bigint")
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (node, min(component)) for node, component in expected.items()
    )


@pytest.mark.parametrize("crowd", [1, 4, 100])
def test_recurring_pairs(spark, as_if_large, crowd):
    rng = random.Random(crowd)
    memberships = []
    weights_by_pair = defaultdict(list)
    for group in range(40):
        members, weight = rng.sample(
            range(40), rng.choice([1, 2, 3, 6, 6, 25])
        ), rng.choice([None, group])
        memberships += [(group, member, weight) for member in members]
        for pair in combinations(sorted(members), 2):
            weights_by_pair[pair].append(weight)
    expected = []
    for pair, weights in weights_by_pair.items():
        non_null_weights = [weight for weight in weights if weight is not None]
        if len(weights) >= 2:
            expected.append(
                (
                    *pair,
                    len(weights),
                    sum(non_null_weights) if non_null_weights else None,
                )
            )
    actual_df = find_recurring_pairs(
        create_dataframe(spark, memberships, "team int, person int, weight bigint"),
        "team",
        "person",
        crowd,
    )
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_recurring_pairs_avoid_quadratic_expansion_of_skewed_group(spark):
    large_group_df = spark.range(100_000).selectExpr("0 AS team", "int(id) AS person")
    small_group_df = create_dataframe(
        spark, [(1, 5), (1, 6), (1, -1)], "team int, person int"
    )
    assert collect_sorted_rows(
        find_recurring_pairs(large_group_df.union(small_group_df), "team", "person")
    ) == [(5, 6, 2)]


def test_duplicate_movie_clusters(spark, data_dir):
    records = (
        connect_duckdb(data_dir)
        .sql("SELECT line_no, id, title FROM movies_main")
        .fetchall()
    )
    id_by_line = {
        line_no: int(raw_id)
        for line_no, raw_id, _ in records
        if re.fullmatch("[0-9]+", raw_id or "") and int(raw_id) < 2**63
    }
    match_keys = [(movie_id, line_no) for line_no, movie_id in id_by_line.items()] + [
        (title, line_no) for line_no, _, title in records if title
    ]
    clusters = brute_force.find_connected_components(
        (line_no for line_no, _, _ in records), match_keys
    )
    assert collect_sorted_rows(duplicate_movie_clusters(spark, data_dir)) == sorted(
        (
            line_no,
            min(cluster),
            len(cluster),
            len({id_by_line[member] for member in cluster if member in id_by_line}),
        )
        for line_no, cluster in clusters.items()
    )


def test_coproduction_groups(spark, data_dir):
    conn = connect_duckdb(data_dir)
    companies_sql = (
        "SELECT company_id FROM wh_companies WHERE lower(company_name) <> 'nan'"
    )
    bridge_sql = f"FROM wh_movie_companies WHERE company_id IN ({companies_sql}) AND movie_id IN (SELECT id FROM wh_movies)"
    components = brute_force.find_connected_components(
        (row[0] for row in conn.sql(companies_sql).fetchall()),
        conn.sql(bridge_sql).fetchall(),
    )
    expected = sorted(
        (company_id, min(component), len(component))
        for company_id, component in components.items()
    )
    assert collect_sorted_rows(coproduction_groups(spark, data_dir)) == expected
