"""Query entry points that run the models against a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradetally.models import (
    churn,
    comovement,
    forecast,
    recommendations,
    segments,
    unusual_trades,
)
from tradetally.sources.tables import read_events, read_rates

# Default end date (exclusive) of the training data for the predictive models.
DEFAULT_CUTOFF = dt.date(2024, 3, 18)


def forecast_project_volume(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each project's daily transactions and USD volume for the next two weeks."""
    return forecast.forecast_project_volume(
        read_events(spark, data_dir), read_rates(spark, data_dir), cutoff
    )


def predict_user_churn(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each recently active user makes no transaction in the next two weeks."""
    return churn.predict_user_churn(read_events(spark, data_dir), cutoff)


def recommend_projects(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five projects to each user that they have not traded in yet."""
    return recommendations.recommend_projects(read_events(spark, data_dir), cutoff)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity and USD volume."""
    return segments.segment_users(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def approx_comoving_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three approximate nearest neighbours of each traded currency by daily returns."""
    return comovement.find_comoving_currencies(
        read_rates(spark, data_dir), read_events(spark, data_dir)
    )


def score_unusual_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every event for price, timing and account-pair anomalies."""
    return unusual_trades.score_unusual_trades(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )
