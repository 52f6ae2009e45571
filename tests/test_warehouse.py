import uuid

import pytest
from pyspark.errors import AnalysisException

from tests.landing import (
    HEADER,
    make_response_body,
    make_event_line,
    get_file_mtimes,
    write_landing_file,
    make_rate_line,
    make_response,
)
from tests.stopping import stopped_after
from tests.support import assert_same_rows, day, make_event, make_df, collect_tuples
from tradetally.errors import DataQualityError, TableNotEmptyError
from tradetally.plans.appending import GrowingWarehouse
from tradetally.plans.full_run import FullRun, run_scheduled_load
from tradetally.plans.warehouse import build_warehouse, load_files, store_volume_report
from tradetally.schemas import (
    DAILY_VOLUME_SCHEMA,
    EVENTS,
    LANDED_EVENTS_SCHEMA,
    RATE_REQUESTS_SCHEMA,
    RATE_RESPONSES_SCHEMA,
    RATES_SCHEMA,
)
from tradetally.sinks.catalog import Dataset
from tradetally.sinks.events import EventTable
from tradetally.sinks.tables import BatchTable, KeyedTable
from tradetally.sources.rate_files import RATE_FILES
from tradetally.sources.responses import make_replay_source

MONDAY = day("2024-04-15")
TUESDAY = day("2024-04-16")
REPORT = [(None, 1, 1, None), (MONDAY, None, 1, 2.0), (MONDAY, 1, 2, 4.0)]
FAIL_DURING_INGESTION = (BatchTable, "append")
FAIL_AFTER_RATES = (KeyedTable, "replace_partitions")
FAIL_DURING_REPORT = (KeyedTable, "replace_partitions", 2)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "events/a.csv",
        HEADER,
        make_event_line(),
        make_event_line(),
        make_event_line(project=""),
        make_event_line(ts=""),
    )
    write_landing_file(
        landing_dir,
        "events/b.csv",
        HEADER,
        make_event_line(),
        make_event_line(project="p-1"),
    )
    write_landing_file(landing_dir, "exchange-rates/2024-04-15.json", make_rate_line())
    return landing_dir


@pytest.fixture
def name():
    return f"dataset_{uuid.uuid4().hex}"


def test_build_creates_three_typed_tables_and_reports_rejected_files(
    spark, landing, name, tmp_path
):
    result_df = build_warehouse(
        spark,
        str(landing),
        name,
        "trades",
        "fx",
        "select",
        location=str(tmp_path / "it's here"),
    )

    assert collect_tuples(result_df) == REPORT
    for table, expected_schema in {
        "trades": EVENTS,
        "fx": RATES_SCHEMA,
        "`select`": DAILY_VOLUME_SCHEMA,
    }.items():
        assert spark.table(f"{name}.{table}").schema == expected_schema
    rejected_df = spark.table(f"{name}.ledger").filter("NOT accepted")
    assert collect_tuples(rejected_df.select("file_name", "reason")) == [
        ("raw/events/b.csv", "project_id")
    ]
    with pytest.raises(AnalysisException, match="SCHEMA_ALREADY_EXISTS"):
        build_warehouse(spark, str(landing), name)
    with pytest.raises(TableNotEmptyError, match="is not empty"):
        build_warehouse(
            spark, str(landing), f"other_{name}", location=str(tmp_path / "it's here")
        )


def test_fail_fast_loads_nothing_when_a_line_is_invalid(spark, landing, name):
    with pytest.raises(DataQualityError, match="b.csv has a bad line"):
        build_warehouse(spark, str(landing), name, fail_fast=True)
    assert spark.table(f"{name}.events").isEmpty()


@pytest.mark.parametrize(
    "tables", [("events`; --", "rates", "result"), ("events", "EVENTS", "result")]
)
def test_invalid_table_names_are_rejected_before_database_is_created(
    spark, landing, name, tables
):
    with pytest.raises(ValueError, match="names"):
        build_warehouse(spark, str(landing), name, *tables)
    assert not spark.catalog.databaseExists(name)


def test_loads_require_empty_target_table(spark, landing, name):
    dataset = Dataset.create(spark, name)
    rates_df = load_files(dataset, "rates", str(landing), RATE_FILES)
    with pytest.raises(TableNotEmptyError):
        load_files(dataset, "rates", str(landing), RATE_FILES)

    events_df = make_df(
        spark, LANDED_EVENTS_SCHEMA, [make_event("2024-04-15", amount="8")]
    )
    assert (
        collect_tuples(
            store_volume_report(dataset, "result", events_df.limit(0), rates_df)
        )
        == []
    )
    assert collect_tuples(
        store_volume_report(dataset, "result", events_df, rates_df)
    ) == [(MONDAY, 1, 1, 2.0)]
    with pytest.raises(TableNotEmptyError):
        store_volume_report(dataset, "result", events_df, rates_df)


@pytest.mark.parametrize(
    "stop",
    [
        FAIL_DURING_INGESTION,
        (EventTable, "append"),
        (BatchTable, "append", 3),
        FAIL_DURING_REPORT,
    ],
)
def test_interrupted_full_run_resumes_without_duplicate_loads(
    spark, landing, tmp_path, stop
):
    requests_df = make_df(spark, RATE_REQUESTS_SCHEMA, [(1, "2024-04-15")])
    fetch_calls = []

    def fetch_responses(days):
        fetch_calls.append(days)
        return make_df(
            spark,
            RATE_RESPONSES_SCHEMA,
            [make_response(1, "2024-04-15", make_response_body("2024-04-15", SFL=4))],
        )

    with stopped_after(*stop):
        FullRun(spark, str(landing), str(tmp_path / "out")).run(
            requests_df, fetch_responses
        )
    resumed_run = FullRun(spark, str(landing), str(tmp_path / "out"))
    assert "report" not in resumed_run.finished_stages()

    assert collect_tuples(resumed_run.run(requests_df, fetch_responses)) == REPORT
    assert len(fetch_calls) == (2 if stop == FAIL_DURING_INGESTION else 1)
    assert collect_tuples(resumed_run.refused_files().select("file_name")) == [
        ("raw/events/b.csv",)
    ]


def test_append_rewrites_only_partitions_affected_by_new_files(
    spark, landing, tmp_path
):
    warehouse = GrowingWarehouse(spark, str(tmp_path / "out"))
    history = [make_event("2024-04-16", amount="6"), make_event("2024-04-01")]
    warehouse.start_from(
        make_df(spark, LANDED_EVENTS_SCHEMA, history), make_df(spark, RATES_SCHEMA, [])
    )
    unaffected_mtimes = get_file_mtimes(tmp_path / "out/daily_volume/day=2024-04-01")

    assert warehouse.append_new_files(str(landing), files_per_step=1) == 3
    write_landing_file(
        landing,
        "exchange-rates/2024-04-17.json",
        make_rate_line("2024-04-16", 2),
        make_rate_line("2024-04-16", 3),
    )
    assert warehouse.append_new_files(str(landing)) == 1

    assert_same_rows(
        warehouse.result.read(),
        [*REPORT, (TUESDAY, 1, 2, 5.0), (day("2024-04-01"), 1, 1, None)],
    )
    assert (
        get_file_mtimes(tmp_path / "out/daily_volume/day=2024-04-01")
        == unaffected_mtimes
    )
    assert collect_tuples(
        warehouse.ledger.read().filter("NOT accepted").select("file_name")
    ) == [("raw/events/b.csv",)]

    all_mtimes = get_file_mtimes(tmp_path / "out")
    assert warehouse.append_new_files(str(landing)) == 0
    assert get_file_mtimes(tmp_path / "out") == all_mtimes
    with pytest.raises(TableNotEmptyError):
        warehouse.start_from(
            make_df(spark, LANDED_EVENTS_SCHEMA, []), make_df(spark, RATES_SCHEMA, [])
        )


@pytest.mark.parametrize("stop", [(BatchTable, "append"), FAIL_DURING_REPORT])
def test_interrupted_append_is_retried_with_newly_landed_files(
    spark, landing, tmp_path, stop
):
    warehouse = GrowingWarehouse(spark, str(tmp_path / "out"))
    with stopped_after(*stop):
        warehouse.append_new_files(str(landing))
    write_landing_file(
        landing, "events/c.csv", HEADER, make_event_line(ts="2024-04-16 00:00:00")
    )

    warehouse.append_new_files(str(landing))

    assert warehouse.events.read().count() == 5
    assert_same_rows(warehouse.result.read(), [*REPORT, (TUESDAY, 1, 1, None)])


def test_modified_rate_file_is_reported_and_reloaded_only_on_request(
    spark, landing, tmp_path
):
    write_landing_file(
        landing, "events/c.csv", HEADER, make_event_line(ts="2024-04-16 00:00:00")
    )
    write_landing_file(
        landing, "exchange-rates/2024-04-15.json", make_rate_line("2024-04-16")
    )
    warehouse = GrowingWarehouse(spark, str(tmp_path / "out"))
    warehouse.append_new_files(str(landing))
    original_rows = collect_tuples(warehouse.result.read())
    write_landing_file(landing, "exchange-rates/2024-04-15.json", make_rate_line())

    assert warehouse.append_new_files(str(landing)) == 0
    assert_same_rows(warehouse.result.read(), original_rows)
    expected_issues = [
        ("raw/events/b.csv", "project_id"),
        ("raw/exchange-rates/2024-04-15.json", "changed"),
    ]
    assert_same_rows(warehouse.troubles(str(landing)).drop("bad_line"), expected_issues)

    with stopped_after(*FAIL_AFTER_RATES):
        warehouse.append_new_files(str(landing), reload_rates=True)
    assert [
        warehouse.append_new_files(str(landing), reload_rates=True) for _ in range(2)
    ] == [1, 0]
    assert_same_rows(warehouse.result.read(), [*REPORT, (TUESDAY, 1, 1, None)])

    write_landing_file(landing, "exchange-rates/2024-04-15.json", "cut")
    assert warehouse.append_new_files(str(landing), reload_rates=True) == 1
    assert_same_rows(warehouse.result.read(), [*REPORT, (TUESDAY, 1, 1, None)])

    write_landing_file(landing, "exchange-rates/2024-04-15.json", "")
    assert warehouse.append_new_files(str(landing), reload_rates=True) == 1
    assert warehouse.result.read().filter("total_volume_usd IS NOT NULL").isEmpty()


def test_scheduled_runs_incrementally_update_tables_created_by_first_run(
    spark, landing, tmp_path, name
):
    requests_df = make_df(
        spark, RATE_REQUESTS_SCHEMA, [(1, "2024-04-15"), (2, "2024-04-16")]
    )
    output_dir = tmp_path / "out"
    responses = [
        make_response(1, "2024-04-16", make_response_body("2024-04-16", SFL=1))
    ]

    def run_load():
        source = make_replay_source(make_df(spark, RATE_RESPONSES_SCHEMA, responses))
        return collect_tuples(
            run_scheduled_load(requests_df, source, str(landing), name, str(output_dir))
        )

    assert run_load() == REPORT and spark.table(f"{name}.events").count() == 4
    null_partition_mtimes = get_file_mtimes(
        output_dir / "daily_volume/day=__HIVE_DEFAULT_PARTITION__"
    )
    responses.append(
        make_response(2, "2024-04-15", make_response_body("2024-04-15", SFL=2))
    )
    write_landing_file(landing, "events/b.csv", HEADER, make_event_line())
    repriced_rows = [(None, 1, 1, None), (MONDAY, None, 1, 4.0), (MONDAY, 1, 3, 12.0)]

    assert run_load() == repriced_rows
    assert_same_rows(spark.table(f"{name}.daily_volume"), repriced_rows)
    assert_same_rows(
        spark.table(f"{name}.rates"), [(MONDAY, 2.0, "SFL"), (TUESDAY, 1.0, "SFL")]
    )
    assert spark.table(f"{name}.events").count() == 5
    assert (
        null_partition_mtimes
        and null_partition_mtimes.items() <= get_file_mtimes(output_dir).items()
    )
    outcome_counts_df = spark.table(f"{name}.ledger").groupBy("outcome").count()
    assert_same_rows(
        outcome_counts_df, [("loaded", 4), ("refused", 1), ("reloaded", 1)]
    )

    all_mtimes = get_file_mtimes(tmp_path)
    assert run_load() == repriced_rows and get_file_mtimes(tmp_path) == all_mtimes
