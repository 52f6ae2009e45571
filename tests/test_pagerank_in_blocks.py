import pytest

from tests.support import make_df, measure_shuffle, collect_tuples
from tests.test_graphs import random_edges, exact_pagerank
from tradetally.operators import graph_blocks
from tradetally.operators.pagerank import pagerank


def test_pagerank_iterations_do_not_shuffle_one_row_per_node(spark, monkeypatch):
    monkeypatch.setattr(graph_blocks, "MAX_BLOCK_EDGES", 700)
    edges = [
        (*edge, 1.0 + index % 7)
        for index, edge in enumerate(random_edges(3, 1500, 2000))
    ]
    scores = {}
    edges_df = make_df(spark, "src string, dst string, weight double", edges)

    shuffle_metrics = measure_shuffle(
        spark, lambda: scores.update(collect_tuples(pagerank(edges_df)))
    )

    assert scores == pytest.approx(exact_pagerank(edges), rel=1e-6)
    assert shuffle_metrics["rows"] < 10 * len(edges)
