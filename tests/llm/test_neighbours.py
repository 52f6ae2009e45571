import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, get_test_data_dir, make_df, collect_tuples
from tradetally.llm import adaptive_scan
from tradetally.llm.adaptive_scan import RotatedVectors, scan_top_k
from tradetally.llm.neighbours import build_index, search
from tradetally.llm.queries import nearest_neighbours

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def assert_recall(results, vectors, k):
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    queries = range(0, len(vectors), 20)
    kth_best = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    results = sorted(results)
    assert [row[:2] for row in results] == [
        (query, rank + 1) for query in queries for rank in range(k)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(query, neighbour) for query, _, neighbour, _ in results}) == len(
        results
    )
    assert all(
        score == pytest.approx(scores[query, neighbour], rel=1e-12)
        for query, _, neighbour, score in results
    )
    assert (
        np.mean([score >= kth_best[query] - 1e-9 for query, _, _, score in results])
        >= 0.93
    )


def test_query_meets_recall_target(spark):
    table = pq.read_table(f"{get_test_data_dir('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(table["embedding"].to_pylist())
    assert_recall(
        collect_tuples(nearest_neighbours(spark, get_test_data_dir("sf0.1"))),
        vectors,
        20,
    )


def test_recall_on_clusters_with_varying_norms_and_duplicate_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 80))[rng.integers(12, size=1500)] + rng.normal(
        size=(1500, 80)
    )
    vectors *= rng.lognormal(size=(1500, 1))
    vectors[::3] = vectors[0]
    df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    assert_recall(
        collect_tuples(
            search(build_index(df), df.filter("vec_id % 20 = 0"), 10, part_rows=40)
        ),
        vectors,
        10,
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2]),
        (2, [2]),
        (1, [-1, 1]),
        (1, [-4, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 20)],
    )
    df = df.selectExpr("*", "0 AS list", "0 AS floor", "0 AS score")
    result = search(build_index(df), df.filter("vec_id = 0 OR vec_id >= 20"), 20)
    assert_same_rows(result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize(("indexed", "asked"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_neighbours(spark, indexed, asked):
    rows = [(0, [1.0, 2.0])]
    index = build_index(make_df(spark, EMBEDDINGS_SCHEMA, rows[:indexed]))
    assert (
        search(index, make_df(spark, EMBEDDINGS_SCHEMA, rows[:asked]), 3).collect()
        == []
    )


def test_adaptive_scan_prunes_most_candidates_with_high_recall(monkeypatch):
    rng = np.random.default_rng(2)
    scored_candidates = []
    original_inner_products = adaptive_scan._inner_products
    rotation = np.linalg.qr(rng.normal(size=(128, 128)))[0].astype(np.float32)
    table = pa.table(
        {"vec_id": range(4000), "embedding": rng.normal(size=(4000, 128)).tolist()}
    )
    vectors = RotatedVectors.of(table, rotation)
    min_scores = np.full(50, -np.inf)
    exact = collect_tuples(scan_top_k(vectors[:50], min_scores, vectors, 5, exact=True))
    monkeypatch.setattr(
        adaptive_scan,
        "_inner_products",
        lambda *args: scored_candidates.extend(args[1])
        or original_inner_products(*args),
    )

    adaptive = collect_tuples(scan_top_k(vectors[:50], min_scores, vectors, 5))

    true_neighbours = np.argsort(-vectors.originals[:50] @ vectors.originals.T, axis=1)[
        :, 1:6
    ]
    assert [neighbour for _, neighbour, _ in exact] == true_neighbours.ravel().tolist()
    assert len(set(adaptive) & set(exact)) >= 0.98 * len(exact)
    assert len(scored_candidates) < 0.02 * 50 * 4000
