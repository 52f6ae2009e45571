"""Queries that run a streaming job over all available input in a data directory and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from tradetally.sinks.scratch import new_location
from tradetally.sources.tables import read_rates
from tradetally.streaming.loading import (
    StreamingEventDeduplicator,
    StreamingEventLoader,
    StreamingLatestRates,
)
from tradetally.streaming.running import replay_table
from tradetally.streaming.users import (
    DAILY_LIMIT_USD,
    StreamingSpendAlerts,
    StreamingSessions,
)
from tradetally.streaming.volume import (
    StreamingDailyVolume,
    StreamingPricedTotals,
    StreamingSlidingVolume,
)


def stream_daily_project_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume report, updated incrementally by each micro-batch."""
    job = StreamingDailyVolume(spark, new_location(spark, "live-daily-volume"))
    job.start(
        replay_table(spark, data_dir, "market_events"), read_rates(spark, data_dir)
    ).awaitTermination()
    return job.result.read()


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trading volume per project in one-hour windows that slide every 15 minutes."""
    job = StreamingSlidingVolume(spark, new_location(spark, "live-sliding-volume"))
    job.start(
        replay_table(spark, data_dir, "market_events"), read_rates(spark, data_dir)
    ).awaitTermination()
    return job.windows.read()


def stream_events_await_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-currency totals converted to USD, whether rates arrive before or after their events."""
    job = StreamingPricedTotals(spark, new_location(spark, "live-priced-totals"))
    events_df, rates_df = (
        replay_table(spark, data_dir, name)
        for name in ("market_events", "exchange_rates")
    )
    job.start(events_df, rates_df).awaitTermination()
    return job.totals.read()


def stream_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event lines, quarantine invalid ones and return a load summary per file, date and symbol."""
    job = StreamingEventLoader(spark, new_location(spark, "live-events"))
    job.start(replay_table(spark, data_dir, "event_csv_lines")).awaitTermination()
    return job.summary()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with exact duplicates removed."""
    job = StreamingEventDeduplicator(spark, new_location(spark, "live-distinct-events"))
    job.start(replay_table(spark, data_dir, "market_events")).awaitTermination()
    return job.read().select("ident", "ts", "project_id", "user_id", "props", "nums")


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each currency."""
    job = StreamingLatestRates(spark, new_location(spark, "live-latest-rates"))
    job.start(replay_table(spark, data_dir, "rate_responses")).awaitTermination()
    return job.latest.read()


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions with their USD volume. A gap of more than 30 minutes starts a new session."""
    job = StreamingSessions(spark, new_location(spark, "live-visits"))
    job.start(
        replay_table(spark, data_dir, "market_events"), read_rates(spark, data_dir)
    ).awaitTermination()
    job.visits.compact()
    return job.visits.read()


def stream_spend_alerts(
    spark: SparkSession, data_dir: str, limit: float = DAILY_LIMIT_USD
) -> DataFrame:
    """Return one alert for each user and date whose USD volume reaches `limit`."""
    job = StreamingSpendAlerts(spark, new_location(spark, "live-spend-alerts"), limit)
    job.start(
        replay_table(spark, data_dir, "market_events"), read_rates(spark, data_dir)
    ).awaitTermination()
    return job.alerts.read()
