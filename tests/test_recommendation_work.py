import random

import numpy as np
import pytest

from tests.support import day, make_event, make_df, collect_tuples
from tradetally.models import recommendations
from tradetally.schemas import LANDED_EVENTS_SCHEMA


def test_recommendations_prune_candidates_and_return_exact_top_k(spark, monkeypatch):
    rng = random.Random(2)
    counts = np.zeros((400, 120))
    for user in range(400):
        np.add.at(
            counts[user],
            rng.choices(range(120), [1 / (n + 3) for n in range(120)], k=6),
            1,
        )
    trades = [
        pair for pair in np.argwhere(counts).tolist() for _ in range(int(counts[*pair]))
    ]
    rows = [
        make_event("2024-03-01", user_id=str(user), project_id=project)
        for user, project in trades
    ]
    candidate_counts = []
    top_rows = recommendations.top_rows
    monkeypatch.setattr(
        recommendations,
        "top_rows",
        lambda *args: candidate_counts.append(args[0].count()) or top_rows(*args),
    )

    actual = collect_tuples(
        recommendations.recommend_projects(
            make_df(spark, LANDED_EVENTS_SCHEMA, rows), day("2024-03-18")
        )
    )

    shares = np.log1p(counts) / np.log1p(counts).sum(axis=1, keepdims=True)
    contributions = (
        np.c_[np.sqrt(shares), np.ones(400)][:, :, None] * shares[:, None, :]
    )
    affinities = ((contributions > 0) + np.rint(contributions * 1e6)).sum(axis=0)
    expected_scores = (
        np.c_[shares, np.full(400, 0.001)]
        @ (affinities / affinities.sum(axis=1, keepdims=True))
        * (counts == 0)
    )
    assert [
        row[3] for row in sorted(actual, key=lambda row: (int(row[0]), row[1]))
    ] == pytest.approx(-np.sort(-expected_scores)[:, :5].ravel())
    assert all(
        score == pytest.approx(expected_scores[int(user), project])
        for user, _, project, score in actual
    )
    assert sum(candidate_counts) < 4 * len(actual)
