"""Test the graph operators against brute-force reference implementations."""

import collections
import itertools
import random

import numpy as np
import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    get_test_data_dir,
    make_df,
    run_sql,
    collect_tuples,
    write_tables,
)
from tradetally.operators.communities import detect_communities
from tradetally.operators.components import connected_components, strong_components
from tradetally.operators.pagerank import pagerank
from tradetally.plain_sql import load_sql_statements
from tradetally.reports.queries import trader_communities, trader_rank
from tradetally.sinks.scratch import ScratchSpace

TRANSFERS_SQL = (
    f"SELECT buyer, seller, usd_value FROM ({load_sql_statements()['transfers']})"
)


def random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def brute_force_scc(edges):
    successors = collections.defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reachable = {}
    for node in itertools.chain(*edges):
        reachable[node], frontier = {node}, {node}
        while (
            frontier := set().union(*(successors[current] for current in frontier))
            - reachable[node]
        ):
            reachable[node] |= frontier
    return {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }


def group_nodes_by_label(node_labels):
    groups = collections.defaultdict(list)
    for node, label in node_labels:
        groups[label].append(node)
    assert all(len(nodes) == len(set(nodes)) for nodes in groups.values())
    return set(map(frozenset, groups.values()))


def exact_pagerank(edges, damping=0.85):
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
            ),
        )
    )


def modularity(edges, labels):
    degrees = collections.Counter(labels[node] for edge in edges for node in edge[:2])
    num_internal_edges = sum(labels[edge[0]] == labels[edge[1]] for edge in edges)
    return num_internal_edges / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2 for degree in degrees.values()
    )


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per convergence check."""
    calls, original = [], ScratchSpace.keep_measured
    monkeypatch.setattr(
        ScratchSpace, "keep_measured", lambda *args: calls.append(1) or original(*args)
    )
    return calls


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components(spark, seed):
    edges = [*random_edges(seed, 300, 170), ("alone", "alone")]
    labels = connected_components(make_df(spark, "src string, dst string", edges))
    assert group_nodes_by_label(collect_tuples(labels)) == brute_force_scc(
        edges + [edge[::-1] for edge in edges]
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_strong_components(spark, seed):
    edges = random_edges(seed, 150, 210)
    for i in range(8):
        edges += [(f"a{i}", f"b{i}"), (f"b{i}", f"a{i}"), (f"b{i}", f"a{i + 1}")]
    actual = group_nodes_by_label(
        collect_tuples(
            strong_components(make_df(spark, "src string, dst string", edges))
        )
    )
    assert actual <= brute_force_scc(edges)
    assert actual >= {
        component for component in brute_force_scc(edges) if len(component) > 1
    }


@pytest.mark.parametrize("components", [connected_components, strong_components])
def test_long_cycle_converges_in_few_iterations(spark, passes, components):
    cycle = [(node, (node + 1) % 3000) for node in range(3000)]
    assert group_nodes_by_label(
        collect_tuples(components(make_df(spark, "src long, dst long", cycle)))
    ) == {frozenset(range(3000))}
    assert len(passes) < 30


def test_pagerank_with_dangling_nodes_and_rank_sinks(spark):
    rng = random.Random(4)
    rank_sink_edges = [("n1", "r0"), ("r0", "r1"), ("r1", "r2"), ("r2", "r0")]
    edges = [
        (*edge, rng.lognormvariate(0, 3))
        for edge in random_edges(4, 80, 120) + rank_sink_edges
    ]
    scores = dict(
        collect_tuples(
            pagerank(make_df(spark, "src string, dst string, weight double", edges))
        )
    )
    assert scores == pytest.approx(exact_pagerank(edges), rel=1e-6)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("rows", ["odd", "marketplace"])
def test_trader_rank(spark, tmp_path, rows):
    data_dir = (
        write_tables(tmp_path, **make_edge_case_tables(seed=1))
        if rows == "odd"
        else get_test_data_dir("sf0.01")
    )
    payments = collect_tuples(run_sql(data_dir, f"{TRANSFERS_SQL} WHERE usd_value > 0"))
    buyer_counts = collections.Counter(
        seller for _, seller in {payment[:2] for payment in payments}
    )

    actual = collect_tuples(trader_rank(spark, data_dir))

    assert {user: score for user, score, _ in actual} == pytest.approx(
        exact_pagerank(payments), rel=1e-6
    )
    assert all(num_buyers == buyer_counts[user] for user, _, num_buyers in actual)


@pytest.mark.parametrize("num_couples", [0, 20_000])
def test_planted_communities_are_recovered_regardless_of_isolated_pairs(
    spark, num_couples
):
    rng = random.Random(5)
    pairs = itertools.combinations(range(240), 2)
    edges = [
        (a, b, 1)
        for a, b in pairs
        if rng.random() < (0.4 if a // 30 == b // 30 else 0.004)
    ]
    isolated_pairs = [(1000 + 2 * i, 1001 + 2 * i) for i in range(num_couples)]
    labels = detect_communities(
        make_df(
            spark,
            "src long, dst long, weight long",
            edges + [(*pair, 1) for pair in isolated_pairs],
        )
    )
    planted_communities = [range(start, start + 30) for start in range(0, 240, 30)]
    assert group_nodes_by_label(collect_tuples(labels)) == set(
        map(frozenset, planted_communities + isolated_pairs)
    )


@pytest.mark.parametrize("rows", ["odd", "marketplace"])
def test_trader_communities_partition_all_traders(spark, tmp_path, rows):
    data_dir = (
        write_tables(tmp_path, **make_edge_case_tables(seed=1))
        if rows == "odd"
        else get_test_data_dir("sf0.01")
    )
    transfers = collect_tuples(run_sql(data_dir, TRANSFERS_SQL))

    actual = collect_tuples(trader_communities(spark, data_dir))

    labels = {user: community for user, community, *_ in actual}
    assert len(labels) == len(actual)
    assert labels.keys() == {user for transfer in transfers for user in transfer[:2]}
    for community, size, volume, internal_share in {row[1:] for row in actual}:
        members = {user for user in labels if labels[user] == community}
        internal_values = [
            value for buyer, seller, value in transfers if {buyer, seller} <= members
        ]
        num_incident_edges = sum(
            buyer in members or seller in members for buyer, seller, _ in transfers
        )
        assert (community, size) == (min(members), len(members))
        assert (volume or 0, internal_share) == pytest.approx(
            (
                sum(filter(None, internal_values)),
                len(internal_values) / num_incident_edges,
            )
        )
    assert modularity(transfers, labels) > (0.68 if rows == "marketplace" else -0.01)
