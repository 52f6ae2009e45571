"""Check order statistics, the as-of join, set overlaps and nearest neighbour search against brute-force results."""

import collections
import datetime as dt
import itertools
import math
import random
import statistics

import numpy as np
import pytest

from tests.support import assert_same_rows, at, make_df, collect_tuples
from tradetally.operators import neighbours
from tradetally.operators.as_of import join_as_of
from tradetally.operators.order_statistics import (
    exact_medians,
    percentile_position,
    rank_sums,
    values_at_positions,
)
from tradetally.operators.overlap import intersection_sizes


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(6)
    return {
        "wide": [rng.lognormvariate(0, 20) for _ in range(501)],
        "narrow": [1 + rng.random() * 1e-4 for _ in range(400)],
        "adjacent doubles": [1 + step * 2**-52 for step in range(300)],
        "ties": [rng.choice([0.0, 0.0, 2.0, 2.0000001]) for _ in range(200)],
        "extremes": [0.0, 5e-324, 1e300],
        None: [7.0],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    return make_df(
        spark,
        "name string, value double",
        [(name, value) for name in groups for value in groups[name]],
    )


@pytest.mark.parametrize("max_sorted_rows", [3, 1000])
def test_percentiles_are_exact_regardless_of_max_sorted_rows(
    groups, values, max_sorted_rows
):
    percents = (1, 50, 99, 100)
    positions = {f"p{percent}": percentile_position(percent) for percent in percents}
    actual_df = values_at_positions(
        values, ["name"], "value", positions, max_sorted_rows=max_sorted_rows
    )
    assert set(collect_tuples(actual_df)) == {
        (
            name,
            *(
                sorted(members)[math.ceil(percent * len(members) / 100) - 1]
                for percent in percents
            ),
        )
        for name, members in groups.items()
    }


def test_medians(groups, values):
    expected = [(name, statistics.median(members)) for name, members in groups.items()]
    assert_same_rows(exact_medians(values, ["name"], "value", "median"), expected)


def test_rank_sums(groups, values):
    expected = [
        (
            name,
            len(members),
            sum(members),
            sum(rank * value for rank, value in enumerate(sorted(members), 1)),
        )
        for name, members in groups.items()
    ]
    assert_same_rows(rank_sums(values, ["name"], "value"), expected)


def test_as_of_join(spark):
    rng = random.Random(7)

    def make_random_rows(count):
        timestamps = [
            None,
            *(at("2024-01-01") + dt.timedelta(minutes=5 * step) for step in range(60)),
        ]
        return [
            (rng.choice(["a", "a", "b", None]), rng.choice(timestamps), row_id)
            for row_id in range(count)
        ]

    rows = [*make_random_rows(300), ("c", at("2024-01-02"), 0)]
    history = make_random_rows(60)
    joined_df = join_as_of(
        make_df(spark, "key string, ts timestamp, id long", rows),
        make_df(spark, "key string, ts timestamp, value long", history),
        ["key"],
        "ts",
    )

    def get_latest_as_of(key, ts):
        candidates = [
            entry[1:]
            for entry in history
            if key and ts and entry[0] == key and entry[1] and entry[1] <= ts
        ]
        return max(candidates, default=(None, None))

    assert_same_rows(
        joined_df.select("id", "latest.*"),
        [(row_id, *get_latest_as_of(key, ts)) for key, ts, row_id in rows],
    )


@pytest.mark.parametrize("chunk_size", [2, 128])
def test_intersection_sizes_are_exact_regardless_of_chunk_size(spark, chunk_size):
    rng = random.Random(8)
    projects_by_user = [
        range(-5, 35),
        range(-5, 35),
        *(rng.sample(range(8), rng.randrange(1, 6)) for _ in range(100)),
    ]
    memberships = [
        (user, project)
        for user, projects in enumerate(projects_by_user)
        for project in projects
    ]
    pair_counts = collections.Counter(
        pair
        for projects in projects_by_user
        for pair in itertools.combinations(sorted(projects), 2)
    )

    memberships_df = make_df(spark, "user long, project long", memberships)
    actual_df = intersection_sizes(
        memberships_df, "user", "project", chunk_size=chunk_size
    )

    assert_same_rows(actual_df, [(*pair, count) for pair, count in pair_counts.items()])


def collect_nearest_neighbours(spark, vectors, k=3, **options):
    rows = [
        (str(index), list(range(len(vector))), list(vector))
        for index, vector in enumerate(vectors)
    ]
    vectors_df = make_df(
        spark, "id string, axes array<long>, values array<double>", rows
    )
    neighbours_df = neighbours.nearest_by_cosine(
        vectors_df, len(vectors[0]), k, **options
    )
    return collect_tuples(neighbours_df.select("id", "rank", "neighbour", "similarity"))


@pytest.mark.parametrize("shape", ["clustered", "pure noise", "a third alike"])
def test_nearest_neighbours_are_accurate_across_distributions(spark, shape):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1500, 40))
    if shape == "clustered":
        vectors += rng.normal(size=(30, 40))[np.arange(1500) % 30]
    if shape == "a third alike":
        vectors[:500] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_scores = unit_vectors @ unit_vectors.T - 9 * np.eye(1500)
    ranked_scores = -np.sort(-exact_scores, axis=1)

    actual = collect_nearest_neighbours(spark, vectors, cell_size=100)

    assert (
        len({(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual})
        == len(actual)
        == 4500
    )
    assert all(
        abs(similarity - exact_scores[int(query_id), int(neighbour_id)]) < 1e-9
        for query_id, _, neighbour_id, similarity in actual
    )
    assert (
        np.mean(
            [
                similarity >= ranked_scores[int(query_id), rank - 1] - 0.02
                for query_id, rank, _, similarity in actual
            ]
        )
        >= 0.93
    )


def test_nearest_neighbour_search_scales_subquadratically(spark, caplog):
    def count_assignments_and_pairs(num_vectors):
        rng = np.random.default_rng(num_vectors)
        vectors = rng.normal(size=(num_vectors, 40)) + 1.5 * rng.normal(
            size=(num_vectors // 25, 40)
        ).repeat(25, axis=0)
        caplog.clear()
        with caplog.at_level("INFO", neighbours.log.name):
            collect_nearest_neighbours(spark, vectors, cell_size=64)
        return np.sum(
            [
                record.args[1:]
                for record in caplog.records
                if record.name == neighbours.log.name
            ],
            axis=0,
        )

    assert (
        count_assignments_and_pairs(4000) < 8 * count_assignments_and_pairs(1000)
    ).all()


def test_nearest_neighbours_include_all_other_vectors_for_small_inputs(spark):
    assert collect_nearest_neighbours(spark, [[1.0, 0.0]]) == []
    assert sorted(collect_nearest_neighbours(spark, [[1.0, 0.0], [-2.0, 0.0]])) == [
        ("0", 1, "1", -1.0),
        ("1", 1, "0", -1.0),
    ]
    assert (
        len(
            collect_nearest_neighbours(
                spark, [[1.0, 0.0], [1.0, 0.1], [1.0, 0.2], [-1.0, 0.0]]
            )
        )
        == 12
    )
