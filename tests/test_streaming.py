"""Test that each stream matches its batch SQL equivalent after a mid-batch failure, a restart and additional input."""

import datetime as dt
import itertools

import pyarrow.parquet as pq
import pytest

from tests.landing import get_file_mtimes
from tests.odd_tables import make_edge_case_tables
from tests.stopping import stopped_after
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    make_event,
    make_df,
    collect_tuples,
    write_tables,
)
from tradetally.plain_sql import load_sql_statements
from tradetally.schemas import RATES_SCHEMA
from tradetally.sinks.changes import MergeOnReadTable
from tradetally.sinks.tables import BatchTable, KeyedTable
from tradetally.sources.tables import TABLE_SCHEMAS
from tradetally.streaming.loading import (
    StreamingEventDeduplicator,
    StreamingEventLoader,
    StreamingLatestRates,
)
from tradetally.streaming.running import replay_table
from tradetally.streaming.users import StreamingSpendAlerts, StreamingSessions
from tradetally.streaming.volume import StreamingPricedTotals, StreamingSlidingVolume

STATEMENTS = load_sql_statements()
TABLES = make_edge_case_tables(seed=2)


class FileStreamSource:
    """A directory-backed streaming source that reads each added file as one micro-batch."""

    def __init__(self, spark, base_dir, table_name):
        self.spark = spark
        self.folder = base_dir / f"{table_name}_feed"
        self.columns = TABLE_SCHEMAS[table_name]
        self.folder.mkdir()
        self.numbers = itertools.count()

    def add(self, rows):
        pq.write_table(
            make_arrow_table(self.columns, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )
        return self

    def stream(self):
        return (
            self.spark.readStream.schema(self.columns)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **TABLES)


@pytest.fixture
def rates(spark):
    return make_df(spark, RATES_SCHEMA, TABLES["exchange_rates"])


@pytest.fixture
def interrupted(spark, tmp_path):
    def run_with_restart(
        start_query,
        table_name="market_events",
        stop_at=(KeyedTable, "replace_partitions", 2),
    ):
        rows = TABLES[table_name]
        source = (
            FileStreamSource(spark, tmp_path, table_name)
            .add(rows[0::3])
            .add(rows[1::3])
        )
        with stopped_after(*stop_at):
            start_query(source.stream()).awaitTermination()
        start_query(source.stream()).awaitTermination()
        final_query = start_query(source.add(rows[2::3]).stream())
        final_query.awaitTermination()
        return final_query

    return run_with_restart


def test_sliding_volume(spark, tmp_path, folder, rates, interrupted):
    job = StreamingSlidingVolume(spark, str(tmp_path))
    interrupted(
        lambda events_df: job.start(events_df, rates),
        stop_at=(MergeOnReadTable, "write", 1),
    )
    assert_matches_sql(job.windows.read(), folder, STATEMENTS["stream_sliding_volume"])


def test_sessions(spark, tmp_path, folder, rates, interrupted):
    job = StreamingSessions(spark, str(tmp_path))
    interrupted(
        lambda events_df: job.start(events_df, rates),
        stop_at=(MergeOnReadTable, "write", 1),
    )
    assert_matches_sql(job.visits.read(), folder, STATEMENTS["stream_user_visits"])


def test_spend_alerts(spark, tmp_path, folder, rates, interrupted):
    job = StreamingSpendAlerts(spark, str(tmp_path), limit=250)
    interrupted(
        lambda events_df: job.start(events_df, rates),
        stop_at=(MergeOnReadTable, "write", 1),
    )
    assert_matches_sql(job.alerts.read(), folder, STATEMENTS["stream_spend_alerts"])


def test_latest_rates(spark, tmp_path, folder, interrupted):
    job = StreamingLatestRates(spark, str(tmp_path))
    final_query = interrupted(job.start, "rate_responses")
    assert (
        "rocksdbSstFileSize" in final_query.lastProgress.stateOperators[0].customMetrics
    )
    assert_matches_sql(job.latest.read(), folder, STATEMENTS["stream_latest_rates"])


def test_event_loader(spark, tmp_path, folder, interrupted):
    job = StreamingEventLoader(spark, str(tmp_path))
    interrupted(job.start, "event_csv_lines", stop_at=(BatchTable, "append", 3))
    assert_matches_sql(job.summary(), folder, STATEMENTS["stream_landing_events"])
    assert_matches_sql(
        job.quarantine.read().drop("batch"),
        folder,
        STATEMENTS["quarantine_event_lines"],
    )


def test_totals_are_priced_when_late_rates_arrive(spark, tmp_path, folder, interrupted):
    job = StreamingPricedTotals(spark, str(tmp_path))
    rate_source = FileStreamSource(spark, tmp_path, "exchange_rates").add(
        TABLES["exchange_rates"][:100]
    )
    interrupted(lambda events_df: job.start(events_df, rate_source.stream()))
    initial_priced_count = job.totals.read().dropna(subset="rate").count()

    events_df = spark.readStream.schema(TABLE_SCHEMAS["market_events"]).parquet(
        str(tmp_path / "market_events_feed")
    )
    job.start(
        events_df, rate_source.add(TABLES["exchange_rates"][100:]).stream()
    ).awaitTermination()

    assert 0 < initial_priced_count < job.totals.read().dropna(subset="rate").count()
    assert_matches_sql(
        job.totals.read(), folder, STATEMENTS["stream_events_await_rates"]
    )


def test_deduplicates_events_across_restarts(spark, tmp_path, folder):
    job = StreamingEventDeduplicator(spark, str(tmp_path))
    source = FileStreamSource(spark, tmp_path, "market_events")
    events = TABLES["market_events"]
    source.add(events[::2])
    for stop_at in [(BatchTable, "append"), (MergeOnReadTable, "write")]:
        with stopped_after(*stop_at):
            job.start(source.stream()).awaitTermination()
    job.start(
        source.add([row | {"landed_at": at("2030-01-01")} for row in events]).stream()
    ).awaitTermination()
    deduplicated_df = job.read().select(
        "ident", "ts", "project_id", "user_id", "props", "nums"
    )
    assert_matches_sql(deduplicated_df, folder, STATEMENTS["stream_dedup_events"])


def test_late_event_merges_sessions_in_partitions_weeks_apart(spark, tmp_path):
    job = StreamingSessions(spark, str(tmp_path))
    source = FileStreamSource(spark, tmp_path, "market_events")
    timestamps = [
        at("2024-03-31 23:00") + dt.timedelta(minutes=30 * step) for step in range(1000)
    ]
    events = [make_event(ts, user_id="bot") for ts in timestamps]
    empty_rates_df = make_df(spark, RATES_SCHEMA, [])

    job.start(
        source.add([events[0], *events[2:]]).stream(), empty_rates_df
    ).awaitTermination()
    assert job.visits.read().count() == 2
    job.start(source.add([events[1]]).stream(), empty_rates_df).awaitTermination()

    assert collect_tuples(job.visits.read()) == [
        ("bot", timestamps[0], timestamps[-1], 1000, None)
    ]


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (StreamingSessions, "visits"),
        (StreamingSlidingVolume, "windows"),
        (StreamingSpendAlerts, "spending"),
    ],
)
def test_late_event_reads_only_nearby_partitions_and_rewrites_none(
    spark, tmp_path, job_type, name
):
    job = job_type(spark, str(tmp_path))
    source = FileStreamSource(spark, tmp_path, "market_events")
    dates = [f"2024-04-{day_of_month}" for day_of_month in range(15, 22)]
    rates_df = make_df(spark, RATES_SCHEMA, [(day(date), 1, "SFL") for date in dates])
    history = [
        make_event(f"{date} 12:00", user_id=str(n), project_id=n)
        for date in dates
        for n in range(50)
    ]
    job.start(source.add(history).stream(), rates_df).awaitTermination()
    getattr(job, name).compact()
    # Corrupt the partitions that should be pruned, so any attempt to read them fails.
    for path in tmp_path.glob(f"{name}/settled/*=2024-04-?[!78]/*.parquet"):
        path.write_text("spoiled")
    base_mtimes = get_file_mtimes(tmp_path / name / "settled")

    job.start(
        source.add(
            [make_event("2024-04-17 12:05", user_id="7", project_id=7)]
        ).stream(),
        rates_df,
    ).awaitTermination()

    assert get_file_mtimes(tmp_path / name / "settled") == base_mtimes
    assert 1 <= spark.read.parquet(str(tmp_path / name / "changes/1")).count() <= 4


def test_alert_is_stored_at_spend_limit_and_updated_by_late_event(spark, tmp_path):
    job = StreamingSpendAlerts(spark, str(tmp_path), limit=1)
    source = FileStreamSource(spark, tmp_path, "market_events")
    monday = day("2024-04-15")
    rates_df = make_df(spark, RATES_SCHEMA, [(monday, 1, "SFL")])

    def run_and_read_alerts(*purchases):
        events = [
            make_event(f"{monday} {time}", amount=amount, user_id="ann")
            for time, amount in purchases
        ]
        job.start(source.add(events).stream(), rates_df).awaitTermination()
        return job.alerts.read()

    assert_same_rows(run_and_read_alerts(("10:00:01", "0.7"), ("11:00:00", "-5")), [])
    alerts_df = run_and_read_alerts(("10:00:02", "0.2"), ("10:00:03", "0.1"))
    assert_same_rows(alerts_df, [("ann", monday, at(f"{monday} 10:00:03"), 1.0, 3)])
    assert_same_rows(
        run_and_read_alerts(("09:00:00", "0.3")),
        [("ann", monday, at(f"{monday} 10:00:01"), 1.3, 4)],
    )


def test_replay_table_emits_all_rows_in_multiple_batches(spark, tmp_path, folder):
    batch_sizes = []
    writer = replay_table(spark, folder, "market_events").writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: batch_sizes.append(batch_df.count())
    )
    writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, len(TABLES["market_events"]))
