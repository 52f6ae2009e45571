"""One-off batch jobs over a data directory. Each job writes to a new location in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from tradetally.operators.queries import agg_project_totals, project_rate_rows
from tradetally.plans.corrections import CorrectedEvents, IdentRanges
from tradetally.plans.quarantine import QuarantiningLoader
from tradetally.plans.rate_ingestion import backfill_rates, ingest_requested_days
from tradetally.plans.revisions import RateTable, RestatedVolume
from tradetally.plans.warehouse import store_volume_report
from tradetally.schemas import DAILY_VOLUME_SCHEMA, RATES_SCHEMA
from tradetally.sinks.catalog import Dataset
from tradetally.sinks.rate_files import write_rate_days
from tradetally.sinks.scratch import new_location
from tradetally.sources.rate_files import read_rate_snapshots
from tradetally.sources.responses import make_replay_source
from tradetally.sources.tables import (
    read_events,
    read_rates,
    read_requests,
    read_responses,
    read_table,
)


def daily_project_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transaction counts and USD volume per day and project to a result table, and return it sorted."""
    events = read_events(spark, data_dir)
    rates = read_rates(spark, data_dir)
    return store_volume_report(
        Dataset.create_unnamed(spark), "daily_volume", events, rates
    )


def write_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the volume report into an empty result table and return the stored rows."""
    table = Dataset.create_unnamed(spark).table("daily_volume", DAILY_VOLUME_SCHEMA)
    table.load(agg_project_totals(spark, data_dir))
    return table.read()


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a dataset and a typed, write-once table, load the rates into it, and return the stored rows."""
    table = Dataset.create_unnamed(spark).table("rates", RATES_SCHEMA)
    table.load(read_rates(spark, data_dir))
    return table.read()


def write_rates_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily rate files for every day in the response archive and return the stored rates."""
    landing = new_location(spark, "landing")
    write_rate_days(project_rate_rows(spark, data_dir), landing)
    return read_rate_snapshots(spark, landing)


def ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rate files for the requested days from saved responses and return the stored rates."""
    source = make_replay_source(read_responses(spark, data_dir))
    return ingest_requested_days(
        read_requests(spark, data_dir), source, new_location(spark, "landing")
    ).stored_rates()


def resume_rate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the requested days in resumable steps and return the ledger with each day's status."""
    source = make_replay_source(read_responses(spark, data_dir))
    return backfill_rates(
        read_requests(spark, data_dir), source, new_location(spark, "landing")
    )


def quarantine_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid event lines and return the quarantined lines with their rejection reasons."""
    loader = QuarantiningLoader(spark, new_location(spark, "events"))
    loader.load(read_table(spark, data_dir, "event_csv_lines"), batch=0)
    return loader.quarantine.read_batch(0)


def upsert_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the loaded events, then the landed CSV lines, and return the latest version of each event."""
    loaded_events = read_events(spark, data_dir)
    events = CorrectedEvents(
        spark,
        new_location(spark, "corrected-events"),
        IdentRanges.suited_to(loaded_events),
    )
    events.merge_events(loaded_events, delivery=0)
    events.merge_lines(read_table(spark, data_dir, "event_csv_lines"), delivery=1)
    return events.latest.read().select(
        "ident",
        "landed_at",
        "ts",
        "project_id",
        "user_id",
        "symbol",
        "amount",
        "num_versions",
    )


def merge_rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refetched quotes into the daily rates and return each row labeled as inserted, updated or kept."""
    rate_table = RateTable(spark, new_location(spark, "rate-book"))
    rate_table.start_from(read_rates(spark, data_dir))
    return rate_table.merge(read_responses(spark, data_dir), revision=1)


def restate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored daily volume using refetched quotes and return the old and new values."""
    volume = RestatedVolume(spark, new_location(spark, "restated-volume"))
    volume.start_from(read_events(spark, data_dir), read_rates(spark, data_dir))
    return volume.restate(read_responses(spark, data_dir), revision=1)
