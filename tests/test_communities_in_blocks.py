"""Test that communities are independent of block partitioning and that local moving does not reshuffle edges."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tests.support import make_df, measure_shuffle, collect_tuples
from tradetally.operators import communities, graph_blocks
from tradetally.sinks.scratch import ScratchSpace


def test_local_moving_converges_without_reshuffling_edges(spark, monkeypatch):
    rng = random.Random(5)
    weights = np.zeros((120, 120))
    for a, b in itertools.combinations(range(120), 2):
        weights[a, b] = weights[b, a] = rng.random() < (
            0.4 if a // 30 == b // 30 else 0.02
        )
    degrees = weights.sum(axis=0)
    total_weight = weights.sum()
    edges = [(a << 8, b << 8, 1.0) for a, b in np.argwhere(weights).tolist()]
    nodes = [(node << 8, degree, total_weight) for node, degree in enumerate(degrees)]
    results = []

    def run_local_moving():
        with ScratchSpace(spark) as scratch:
            nodes_df = make_df(spark, "node long, degree double, total double", nodes)
            edges_df = make_df(spark, "src long, dst long, weight double", edges)
            results.append(
                sorted(
                    collect_tuples(
                        communities._run_local_moving(
                            nodes_df, edges_df, len(edges), scratch
                        )[0]
                    )
                )
            )

    run_local_moving()
    monkeypatch.setattr(graph_blocks, "MAX_BLOCK_EDGES", len(edges) // 3 + 1)
    assert measure_shuffle(spark, run_local_moving)["rows"] < 4 * len(edges)

    assert results[0] == results[1]
    community_ids = np.unique([label for _, label in results[1]], return_inverse=True)[
        1
    ]
    membership = np.eye(community_ids.max() + 1)[community_ids]
    gains = (
        weights @ membership
        - degrees[:, None]
        * (degrees @ membership - degrees[:, None] * membership)
        / total_weight
    )
    assert (gains.max(axis=1) <= gains[range(120), community_ids] + 1e-6).all()


def test_node_hash_matches_spark_xxhash64(spark):
    node_ids = [0, 1, -1, 2**63 - 1, -(2**63), 123456789012345]
    hashed_df = make_df(spark, "n long", [(n,) for n in node_ids]).select(
        F.xxhash64("n"), F.xxhash64("n", F.lit(7))
    )
    assert collect_tuples(hashed_df) == list(
        zip(*(communities._xxhash64(np.array(node_ids), salt) for salt in (None, 7)))
    )
