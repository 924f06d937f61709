"""Check connected components, partner counts, PageRank and k-NN against brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from squadlake.analytics import queries as analytics
from squadlake.expected import prepend_shared_definitions
from squadlake.operators import partners
from squadlake.operators.components import connected_components
from squadlake.operators.neighbours import nearest_neighbours
from squadlake.operators.pagerank import pagerank
from tests.support.builders import create_df
from tests.support.comparing import run_duckdb_query, assert_same_rows


def create_nodes_df(spark, nodes):
    return create_df(spark, [(node,) for node in nodes], "node long")


def solve_exact_pagerank(nodes, edge_weights: Counter) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edge_weights.items():
        weights[node_index[target], node_index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    chain = Random(1).sample(range(-200, 200), 150)
    star = list(range(1000, 1060))
    isolated_nodes = [2**62, 5000]
    edges = [
        *pairwise(chain),
        *((1030, leaf) for leaf in star),
        (5000, 5000),
        tuple(chain[1::-1]),
    ]
    result_df = connected_components(
        create_nodes_df(spark, chain + star + isolated_nodes),
        create_df(spark, edges, "a long, b long"),
    )
    components = [chain, star, *([node] for node in isolated_nodes)]
    assert_same_rows(
        result_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


@pytest.mark.parametrize(("narrow_size", "block_size"), [(100, 512), (3, 512), (1, 2)])
def test_counts_distinct_partners_for_any_group_size(
    spark, monkeypatch, narrow_size, block_size
):
    monkeypatch.setattr(partners, "_CASES_PER_BLOCK", block_size)
    rng = Random(2)
    groups = [
        rng.sample(range(80), size) for size in [50, 30, 12, 8, 5, 3, 2, 2, 2, 2, 1, 1]
    ]
    partners_by_node = defaultdict(set)
    for nodes in groups:
        for node in nodes:
            partners_by_node[node].update(set(nodes) - {node})
    memberships = [
        (node, group_id) for group_id, nodes in enumerate(groups) for node in nodes
    ]
    result_df = partners.count_partners(
        create_df(spark, memberships, "node long, group long"), narrow_size
    )
    assert_same_rows(
        result_df,
        [(node, len(peers)) for node, peers in partners_by_node.items() if peers],
    )


def test_count_partners_avoids_pair_enumeration_for_many_large_groups(
    spark, monkeypatch
):
    input_row_counts = []
    original_listed_partners = partners._listed_partners
    monkeypatch.setattr(
        partners,
        "_listed_partners",
        lambda df: input_row_counts.append(df.count()) or original_listed_partners(df),
    )
    memberships_df = spark.range(1200 * 20).selectExpr(
        "id AS node", "id div 20 AS group"
    )
    counts_df = partners.count_partners(memberships_df).groupBy("n_partners").count()
    assert_same_rows(counts_df, [(19, 1200 * 20)])
    assert input_row_counts == [0]


def test_pagerank_with_hub_cycle_and_dangling_nodes(spark, as_if_huge):
    edge_weights = Counter({(0, leaf): leaf for leaf in range(1, 25)})
    edge_weights.update([(1, 30), (30, 31), (31, 30), (2, 0), (3, 3)])
    nodes = [*range(25), 30, 31, 99]
    weighted_edges = [(*edge, weight) for edge, weight in edge_weights.items()]
    edges_df = create_df(spark, weighted_edges, "source long, target long, weight long")
    ranks_df = pagerank(create_nodes_df(spark, nodes), edges_df)
    assert_same_rows(ranks_df, solve_exact_pagerank(nodes, edge_weights).items())


def test_team_transfer_rank_matches_exact_pagerank(spark, data_dir):
    select_clause = "SELECT lag(team_id) OVER (PARTITION BY player_id ORDER BY processed_at), team_id"
    _, team_pairs = run_duckdb_query(
        prepend_shared_definitions(f"{select_clause} FROM observations"), data_dir
    )
    transfers = [
        (source, target)
        for source, target in team_pairs
        if source not in (None, target)
    ]
    departures, arrivals = (Counter(team_ids) for team_ids in zip(*transfers))
    ranks = solve_exact_pagerank(
        list({team for _, team in team_pairs}), Counter(transfers)
    )
    expected = [
        (team, arrivals[team], departures[team], rank) for team, rank in ranks.items()
    ]
    assert_same_rows(analytics.team_transfer_rank(spark, data_dir), expected)


@pytest.mark.parametrize("cell_size", [8, 1000])
def test_neighbours_are_exact_with_duplicates_outliers_and_small_groups(
    spark, at_any_size, cell_size
):
    rng = Random(4)
    points = [(rng.gauss(0, 1), float(rng.randrange(4))) for _ in range(250)]
    points += [(0.5, 1.0)] * 120 + [(1e6, -1e6)]
    rows = [(n, rng.choice(["a", "a", None]), *point) for n, point in enumerate(points)]
    rows += [(900, "pair", 0.0, 0.0), (901, "pair", 3.0, 4.0), (902, "alone", 0.0, 0.0)]
    expected = []
    for point_id, group, *point in rows:
        peers = [row for row in rows if row[1] == group and row[0] != point_id]
        nearest = sorted(
            (round(math.dist(point, peer[2:]), 10), peer[0]) for peer in peers
        )[:3]
        expected += [
            (point_id, rank, peer_id, distance)
            for rank, (distance, peer_id) in enumerate(nearest, 1)
        ]
    points_df = create_df(spark, rows, "id long, g string, x double, y double")
    assert_same_rows(
        nearest_neighbours(points_df, "id", "g", ["x", "y"], 3, cell_size), expected
    )


def test_neighbour_search_partitions_points_one_ulp_apart(spark):
    points_df = create_df(
        spark, [(n, 0, 1 + n * 2**-52) for n in range(9)], "id long, g int, x double"
    )
    result_df = nearest_neighbours(points_df, "id", "g", ["x"], k=1, cell_size=2)
    assert_same_rows(result_df, [(n, 1, 0 if n else 1, 0.0) for n in range(9)])
