"""Test sketches against exact results, and models against holdout data and simple baselines."""

import datetime as dt
import functools

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    get_test_data_dir,
    day,
    make_event,
    make_df,
    run_sql,
    collect_tuples,
    write_tables,
)
from tradetally.models import churn, forecast, recommendations, segments, unusual_trades
from tradetally.models import queries as models
from tradetally.plain_sql import load_sql_statements
from tradetally.reports import queries as reports
from tradetally.reports import sketches
from tradetally.schemas import LANDED_EVENTS_SCHEMA, RATES_SCHEMA
from tradetally.sources.tables import read_events, read_rates

CUTOFF = models.DEFAULT_CUTOFF
EDGE_CASE_CUTOFF = day("2024-02-26")
PREDICTION_QUERIES = [
    models.forecast_project_volume,
    models.predict_user_churn,
    models.recommend_projects,
]


@functools.cache
def valued_events(folder: str) -> pd.DataFrame:
    columns = f"ts, date, date - DATE '{CUTOFF}' AS ahead, project_id::TEXT AS project, user_id, symbol, usd_value"
    return run_sql(
        folder, f"SELECT {columns} FROM ({load_sql_statements()['valued_events']})"
    ).to_pandas()


def as_pandas(df) -> pd.DataFrame:
    if "project_id" in df.columns:
        df = df.withColumn("project", F.col("project_id").cast("string"))
    return df.toArrow().to_pandas()


def monday_of(date: dt.date) -> dt.date:
    return date - dt.timedelta(date.weekday())


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(params=["sf0.01", "sf0.1"])
def marketplace(request):
    return get_test_data_dir(request.param)


@pytest.fixture(params=["odd rows", "sf0.1"])
def folder(request, odd_folder):
    return (
        odd_folder if request.param == "odd rows" else get_test_data_dir(request.param)
    )


def test_unique_users_are_within_five_percent(spark, folder):
    events = valued_events(folder).dropna(subset=["date", "project", "user_id"])
    starts = {
        "week": events.date.map(monday_of),
        "month": events.date.map(lambda date: date.replace(day=1)),
        "all": "",
    }
    periods = pd.concat(
        events.assign(grain=grain, period_start=start)
        for grain, start in starts.items()
    )
    group_keys = ["project", "grain", "period_start"]
    exact = periods.groupby(group_keys, sort=False).user_id.agg(["size", "nunique"])

    result = (
        as_pandas(reports.approx_unique_users(spark, folder))
        .fillna({"period_start": ""})
        .join(exact, on=group_keys)
    )

    assert len(result) == len(exact)
    assert (result.num_transactions == result["size"]).all()
    assert (
        (result.approx_users - result["nunique"]).abs()
        <= np.maximum(0.05 * result["nunique"], 0.5)
    ).all()


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    trades = (
        valued_events(folder)
        .query("usd_value > 0")
        .assign(week=lambda df: df.date.map(monday_of))
    )
    exact = {
        key: np.sort(group.usd_value)
        for key, group in trades.groupby(["week", "symbol"])
    }
    exact |= {
        (week, None): np.sort(group.usd_value) for week, group in trades.groupby("week")
    }

    result = collect_tuples(reports.approx_trade_size_quantiles(spark, folder))

    assert len(result) == len(exact)
    for week, symbol, count, *estimates in result:
        sizes = exact[week, symbol]
        assert count == len(sizes) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank, max_rank = np.clip(
                [
                    np.floor((quantile - 0.005) * count),
                    np.ceil((quantile + 0.005) * count) + 1,
                ],
                1,
                count,
            )
            assert (
                sizes[int(min_rank) - 1] * (1 - 1e-9)
                <= estimate
                <= sizes[int(max_rank) - 1] * (1 + 1e-9)
            )


def assert_heavy_users_found(result: pd.DataFrame, events: pd.DataFrame) -> None:
    counts = events.groupby(["project", "user_id"]).size().rename("exact").reset_index()
    counts["total"] = counts.groupby("project").exact.transform("sum")
    joined = counts.merge(result, how="left", on=["project", "user_id"])
    matched = joined.dropna(subset="approx_transactions")
    assert len(matched) == len(result)
    assert (
        joined.query("exact >= 0.02 * total and exact >= 10")
        .approx_transactions.notna()
        .all()
    )
    assert matched.eval(
        "exact >= 0.01 * total and exact >= 5 and project_transactions == total"
    ).all()
    assert matched.eval("abs(approx_transactions - exact) <= 0.005 * total").all()


def test_heavy_users_are_within_error_bounds(spark, folder):
    assert_heavy_users_found(
        as_pandas(reports.approx_heavy_users(spark, folder)), valued_events(folder)
    )


def test_heavy_users_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 150 < 5, -2)
        .when(row_id % 150 == 7, -3)
        .otherwise(row_id)
    )
    range_df = spark.range(0, 300_000, numPartitions=7)
    events = range_df.select(
        F.lit(1).alias("project_id"), user_id.cast("string").alias("user_id")
    )
    assert_heavy_users_found(
        as_pandas(sketches.approx_heavy_users(events)), as_pandas(events)
    )


def test_comoving_currencies_approximate_exact_nearest_neighbors(spark, marketplace):
    returns = run_sql(
        marketplace, load_sql_statements()["plausible_returns"]
    ).to_pandas()
    returns = returns[returns.symbol.isin(valued_events(marketplace).symbol)]
    vectors = (
        returns.pivot(index="symbol", columns="date", values="rate_return")
        .dropna(thresh=30)
        .fillna(0)
    )
    vectors = vectors[vectors.abs().sum(axis=1) > 0]
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    exact = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))

    result = collect_tuples(models.approx_comoving_currencies(spark, marketplace))

    assert sorted(row[:2] for row in result) == [
        (symbol, rank) for symbol in sorted(unit_vectors.index) for rank in (1, 2, 3)
    ]
    assert all(
        abs(similarity - exact.at[symbol, neighbor]) < 1e-9
        for symbol, _, neighbor, similarity in result
    )
    errors = np.array(
        [
            exact[symbol].nlargest(rank).min() - similarity
            for symbol, rank, _, similarity in result
        ]
    )
    assert np.mean(errors <= 0.02) >= 0.95


def recent_events(spark, num_days):
    """Return sf0.1 events from `num_days` before the cutoff onward, as Spark and pandas DataFrames."""
    folder = get_test_data_dir("sf0.1")
    start_ts = at(str(CUTOFF)) - dt.timedelta(num_days)
    return read_events(spark, folder).where(F.col("ts") >= start_ts), valued_events(
        folder
    ).query(f"ahead >= {-num_days}")


def assert_forecast_beats_seasonal_naive(forecasts, events):
    volume_by_day = (
        events.assign(volume=events.usd_value.clip(lower=0))
        .groupby(["project", "ahead"])
        .volume
    )
    actuals = {
        "transactions_forecast": volume_by_day.size(),
        "volume_forecast_usd": volume_by_day.sum(),
    }

    result = as_pandas(forecasts)

    horizon = result.date.map(lambda date: (date - CUTOFF).days)
    assert len(result) == 14 * events.query("ahead < 0").project.nunique() and set(
        horizon
    ) == set(range(14))
    for column, actual in actuals.items():
        y_true, y_naive = (
            np.log1p(actual.reindex(zip(result.project, offset)).fillna(0).to_numpy())
            for offset in (horizon, horizon % 7 - 7)
        )
        assert np.mean((np.log1p(result[column]) - y_true) ** 2) <= 0.65 * np.mean(
            (y_naive - y_true) ** 2
        )


def test_forecasts_beat_seasonal_naive_baseline(spark, marketplace):
    assert_forecast_beats_seasonal_naive(
        models.forecast_project_volume(spark, marketplace), valued_events(marketplace)
    )


@pytest.mark.parametrize("stray", ["1970-01-01", "2024-01-15"])
def test_new_project_forecast_is_robust_to_an_outlier_timestamp(spark, stray):
    events, events_pdf = recent_events(spark, 14)
    outliers = (
        events.where(F.col("ts") < at(str(CUTOFF)))
        .select("project_id", F.lit(at(stray)).alias("ts"))
        .distinct()
    )
    events = events.unionByName(outliers, allowMissingColumns=True)
    forecasts = forecast.forecast_project_volume(
        events, read_rates(spark, get_test_data_dir("sf0.1")), CUTOFF
    )
    assert_forecast_beats_seasonal_naive(forecasts, events_pdf)


def test_weekday_seasonality_includes_thirteenth_week_of_history(spark):
    rows = [
        make_event(at(str(CUTOFF)) - dt.timedelta(days_ago))
        for days_ago in [*range(1, 92), *[91] * 50]
    ]
    forecasts = forecast.forecast_project_volume(
        make_df(spark, LANDED_EVENTS_SCHEMA, rows),
        make_df(spark, RATES_SCHEMA, []),
        CUTOFF,
    )
    monday, *other_days = (
        as_pandas(forecasts).sort_values("date").transactions_forecast[:7]
    )
    assert monday > 1.2 * max(other_days)


def assert_churn_beats_baselines(predictions, events, max_error_ratio):
    days_idle = -events.query("-28 <= ahead < 0").groupby("user_id").ahead.max()

    result = as_pandas(predictions)

    churned = ~result.user_id.isin(events.query("0 <= ahead < 14").user_id)

    def compute_roc_auc(score):
        return (score.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
            ~churned
        ).sum()

    assert dict(zip(result.user_id, result.days_idle)) == days_idle.to_dict()
    assert (
        compute_roc_auc(result.churn_probability)
        >= compute_roc_auc(result.days_idle) - 0.01
    )
    assert np.mean(
        (result.churn_probability - churned) ** 2
    ) < max_error_ratio * churned.var(ddof=0)


def test_churn_predictions_beat_recency_and_constant_baselines(spark, marketplace):
    predictions = models.predict_user_churn(spark, marketplace)
    assert_churn_beats_baselines(predictions, valued_events(marketplace), 0.9)


@pytest.mark.parametrize("num_days", [7, 14, 15, 17, 22, 28])
def test_churn_predictions_beat_baselines_across_history_lengths(spark, num_days):
    events, events_pdf = recent_events(spark, num_days)
    assert_churn_beats_baselines(
        churn.predict_user_churn(events, CUTOFF), events_pdf, 1.0
    )


def test_infrequent_users_have_higher_churn_probability_without_training_data(spark):
    visits = [("daily", 15), ("daily", 16), ("daily", 17), ("once", 10)]
    events = make_df(
        spark,
        LANDED_EVENTS_SCHEMA,
        [
            make_event(f"2024-03-{day_of_month}", user_id=user)
            for user, day_of_month in visits
        ],
    )
    probabilities = dict(
        collect_tuples(churn.predict_user_churn(events, CUTOFF).drop("days_idle"))
    )
    assert 0 < probabilities["daily"] < probabilities["once"] < 1


def test_churn_model_trains_on_constant_features(spark):
    dates = {"gone": ["2024-02-20"], "back": ["2024-02-20", "2024-03-10"]}
    rows = [
        make_event(date, user_id=f"{cohort}{n}")
        for cohort in dates
        for date in dates[cohort]
        for n in range(15)
    ]
    probabilities = as_pandas(
        churn.predict_user_churn(make_df(spark, LANDED_EVENTS_SCHEMA, rows), CUTOFF)
    ).churn_probability
    assert len(probabilities) == 30 and probabilities.between(0, 1).all()


def test_recommendations_beat_popularity_baseline(spark, marketplace):
    events = valued_events(marketplace).dropna(subset=["ts", "project", "user_id"])
    train = events.query("ahead < 0")
    seen, holdout = (
        df.groupby("user_id").project.agg(set)
        for df in (train, events.query("ahead >= 0"))
    )
    popular = (
        train.groupby("project").user_id.nunique().sort_values(ascending=False).index
    )

    result = (
        as_pandas(models.recommend_projects(spark, marketplace))
        .sort_values("rank")
        .groupby("user_id")
    )

    recommended = result.project.agg(set)
    assert all(len(recommended[user] - seen[user]) == 5 for user in seen.index)
    assert result.score.is_monotonic_decreasing.all()
    eval_users = seen.index.intersection(holdout.index)
    hits = sum(bool(recommended[user] & holdout[user]) for user in eval_users)
    baseline_hits = sum(
        bool(
            holdout[user].intersection([p for p in popular if p not in seen[user]][:5])
        )
        for user in eval_users
    )
    assert hits >= 1.25 * baseline_hits


def test_sixth_ranked_project_contributes_to_recommendations(spark):
    histories = {"ann": [1, 2, 3, 4, 5] * 3 + [6], "bob": [6, 7]} | {
        f"fan{n}": [10 + n % 8] for n in range(40)
    }
    rows = [
        make_event("2024-03-01", user_id=user, project_id=project)
        for user in histories
        for project in histories[user]
    ]
    result = recommendations.recommend_projects(
        make_df(spark, LANDED_EVENTS_SCHEMA, rows), CUTOFF
    )
    assert result.where("user_id = 'ann' AND rank = 1").first().project_id == 7


def test_user_with_sixty_equally_traded_projects_contributes_to_recommendations(spark):
    histories = {"ann": [1], "wide": range(1, 61)} | {
        f"fan{n}": [100 + n % 8] for n in range(40)
    }
    rows = [
        make_event("2024-03-01", user_id=user, project_id=project)
        for user in histories
        for project in histories[user]
    ]
    result = recommendations.recommend_projects(
        make_df(spark, LANDED_EVENTS_SCHEMA, rows), CUTOFF
    )
    assert [
        row.project_id
        for row in result.where("user_id = 'ann'").orderBy("rank").collect()
    ] == [2, 3, 4, 5, 6]


def test_low_ranked_neighbor_of_several_projects_ranks_first_by_summed_score(spark):
    histories = {"ann": [1, 2, 3]} | {
        f"peer{n}": [n, *range(100 * n, 100 * n + 30), 999] for n in (1, 2, 3)
    }
    histories["other"] = range(500, 510)
    histories["another"] = range(510, 520)
    rows = [
        make_event("2024-03-01", user_id=user, project_id=project)
        for user in histories
        for project in histories[user]
    ]
    result = recommendations.recommend_projects(
        make_df(spark, LANDED_EVENTS_SCHEMA, rows), CUTOFF
    )
    first, second = result.where("user_id = 'ann'").orderBy("rank").take(2)
    assert first.project_id == 999 and first.score == pytest.approx(3 * second.score)


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    histories = {"all": range(40), "most": range(38), "loner": [40]}
    rows = [
        make_event("2024-03-01", user_id=user, project_id=project)
        for user in histories
        for project in histories[user]
    ]
    result = as_pandas(
        recommendations.recommend_projects(
            make_df(spark, LANDED_EVENTS_SCHEMA, rows), CUTOFF
        )
    )
    recommended = result.groupby("user_id").project_id.agg(set)
    assert (
        recommended["all"],
        recommended["most"],
        len(recommended["loner"] - {40}),
    ) == ({40}, {38, 39, 40}, 5)


@pytest.mark.parametrize("model", PREDICTION_QUERIES)
def test_holdout_data_does_not_leak_into_predictions(spark, tmp_path, model):
    source_dir = get_test_data_dir("sf0.01")
    filters = {
        "market_events": pc.field("ts") < at(str(CUTOFF)),
        "exchange_rates": pc.field("date") < CUTOFF,
    }
    for name, predicate in filters.items():
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet", filters=predicate)[::-1],
            tmp_path / f"{name}.parquet",
        )
    assert_same_rows(model(spark, str(tmp_path)), model(spark, source_dir))


@pytest.mark.parametrize("model", PREDICTION_QUERIES)
def test_predictions_on_edge_case_data_are_finite(spark, odd_folder, model):
    values = (
        as_pandas(model(spark, odd_folder, EDGE_CASE_CUTOFF))
        .select_dtypes("float")
        .to_numpy()
    )
    assert np.isfinite(values).all() and (values >= 0).all()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segment_inertia_is_competitive_with_quantile_binning(spark, size):
    events = valued_events(get_test_data_dir(size))
    users = events.assign(volume=events.usd_value.clip(lower=0)).groupby("user_id")
    features = pd.concat(
        [
            users.size(),
            users.date.nunique(),
            users.project.nunique(),
            users.volume.sum(),
        ],
        axis=1,
    )

    result = (
        as_pandas(models.segment_users(spark, get_test_data_dir(size)))
        .set_index("user_id")
        .loc[features.index]
    )

    assert np.allclose(result.drop(columns="segment"), features)
    log_features = np.log1p(features.to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(points)), labels], distances.min(axis=1)

    assigned_distances, nearest_distances = compute_squared_distances(
        result.segment.to_numpy()
    )
    baseline_distances, _ = compute_squared_distances(
        points.sum(axis=1).argsort().argsort() * 5 // len(points)
    )
    assert np.mean(assigned_distances <= nearest_distances) >= 0.98
    assert assigned_distances.sum() <= 1.05 * baseline_distances.sum()


def test_identical_users_share_a_segment(spark):
    events = make_df(
        spark,
        LANDED_EVENTS_SCHEMA,
        [make_event(None, user_id=user) for user in ("a", "b", "", None)],
    )
    assert set(
        collect_tuples(
            segments.segment_users(events, make_df(spark, RATES_SCHEMA, [])).drop(
                "user_id"
            )
        )
    ) == {(1, 0, 1, 0.0, 0)}


def test_injected_anomalies_score_above_normal_trades_with_expected_reason(spark):
    def trade(ident, minutes, user, counterparty, price=10, **overrides):
        ts = at("2024-04-15") + dt.timedelta(minutes=minutes)
        return make_event(
            ts,
            amount=price,
            item=1,
            ident=ident,
            user_id=user,
            counterparty=counterparty,
            **overrides,
        )

    normal = [
        trade(0, 7 * n, f"user{n % 20}", f"seller{n}", 8 + n % 5) for n in range(200)
    ]
    overpriced = [trade(1, 5, "whale", "friend", price=5000)]
    burst = [trade(2, 600 + n / 10, "bot", f"other{n}") for n in range(30)]
    wash_trades = [
        trade(3, 120 * n, "ann", "bob", event=["sale", "purchase"][n % 2])
        for n in range(8)
    ]
    null_rows = [make_event(None, None, None, ident=0, project_id=None)]
    events = make_df(
        spark,
        LANDED_EVENTS_SCHEMA,
        normal + overpriced + burst + wash_trades + null_rows,
    )

    result = as_pandas(
        unusual_trades.score_unusual_trades(
            events, make_df(spark, RATES_SCHEMA, [(day("2024-04-15"), 1, "SFL")])
        )
    )

    assert len(result) == events.count()
    assert (
        result.query("ident > 0").score.min()
        > 3
        > 1
        > result.query("ident == 0").score.max()
    )
    reasons = result.query("ident > 0").groupby("ident").main_reason.agg(set).to_dict()
    assert reasons == {1: {"price"}, 2: {"timing"}, 3: {"accounts"}}


def test_every_event_gets_a_finite_score(spark, folder):
    scores = as_pandas(models.score_unusual_trades(spark, folder)).score
    assert len(scores) == len(valued_events(folder))
    assert np.isfinite(scores).all() and (scores >= 0).all()
