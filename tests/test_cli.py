import uuid

import pytest

from tests.landing import (
    HEADER,
    make_response_body,
    make_event_line,
    write_landing_file,
)
from tests.support import day, make_event, make_df, collect_tuples, write_tables
from tradetally.cli import API_KEY_ENV_VAR, main
from tradetally.schemas import DAILY_VOLUME_SCHEMA, LANDED_EVENTS_SCHEMA, RATES_SCHEMA
from tradetally.sources.tables import TABLE_SCHEMAS
from tradetally.streaming.following import STREAMING_JOBS

REPORT = [(day("2024-04-15"), 1, 1, 2.0)]


@pytest.fixture
def ingesting(spark, tmp_path):
    """Return CLI arguments for a landing directory with one event and a saved rate response for its date."""
    write_landing_file(tmp_path, "events/a.csv", HEADER, make_event_line())
    responses_dir = write_landing_file(
        tmp_path, "saved/2024-04-15.json", make_response_body("2024-04-15", SFL=4)
    ).parent
    return ["--landing", str(tmp_path), "--saved-files", str(responses_dir)]


def test_ingest_rates_then_build_warehouse(spark, tmp_path, ingesting):
    dataset = f"dataset_{uuid.uuid4().hex}"
    assert main(["ingest-rates", *ingesting, "--date", "2024-04-15"]) == 0
    assert (
        main(
            [
                "build-warehouse",
                "--landing",
                str(tmp_path),
                "--dataset",
                dataset,
                "--fail-fast",
            ]
        )
        == 0
    )
    assert collect_tuples(spark.table(f"{dataset}.daily_volume")) == REPORT


def test_backfill_date_range_then_append(spark, tmp_path, ingesting, capsys):
    assert (
        main(["backfill-rates", *ingesting, "--between", "2024-04-15", "2024-04-16"])
        == 0
    )
    assert "missing" in capsys.readouterr().out
    assert (
        main(["append", "--landing", str(tmp_path), "--output", str(tmp_path / "out")])
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out/daily_volume")).first().total_volume_usd
        == 2.0
    )


@pytest.mark.parametrize("first_load", ["build-warehouse", "run"])
def test_load_append_and_query_same_warehouse(spark, tmp_path, ingesting, first_load):
    warehouse_dir = str(tmp_path / "ware house")
    landing_args = ["--landing", str(tmp_path)]
    date_args = ["--date", "2024-04-15"]
    if first_load == "run":
        assert main(["run", *ingesting, *date_args, "--output", warehouse_dir]) == 0
    else:
        assert main(["ingest-rates", *ingesting, *date_args]) == 0
        assert (
            main(
                [
                    first_load,
                    *landing_args,
                    "--dataset",
                    f"dataset_{uuid.uuid4().hex}",
                    "--location",
                    warehouse_dir,
                ]
            )
            == 0
        )
    write_landing_file(tmp_path, "events/b.csv", HEADER, make_event_line(amount="2"))
    write_landing_file(
        tmp_path, "saved/2024-04-15.json", make_response_body("2024-04-15", SFL=2)
    )

    assert main(["ingest-rates", *ingesting, *date_args]) == 0
    assert (
        main(
            [
                "append",
                *landing_args,
                "--output",
                warehouse_dir,
                "--reload-changed-rates",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "query",
                "sort_result",
                "--data",
                warehouse_dir,
                "--output",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )

    for table_path in (f"{warehouse_dir}/daily_volume", str(tmp_path / "answer")):
        assert collect_tuples(
            spark.read.parquet(table_path).select(*DAILY_VOLUME_SCHEMA.names)
        ) == [(day("2024-04-15"), 1, 2, 5.0)]


def test_stored_volume_is_retained_after_events_expire(
    spark, tmp_path, ingesting, capsys
):
    dataset = f"dataset_{uuid.uuid4().hex}"
    output_args = ["--output", str(tmp_path / "out")]
    assert main(["volume", *output_args]) == 1
    assert (
        main(
            [
                "scheduled-run",
                *ingesting,
                "--date",
                "2024-04-15",
                "--dataset",
                dataset,
                *output_args,
            ]
        )
        == 0
    )
    assert main(["upkeep", *output_args, "--as-of", "9999-01-01"]) == 0
    capsys.readouterr()

    assert main(["volume", *output_args]) == 0
    assert (
        "|2024-04-15|1 " in capsys.readouterr().out
        and spark.table(f"{dataset}.events").isEmpty()
    )


def test_full_run_prints_report(tmp_path, ingesting, capsys):
    assert (
        main(
            [
                "run",
                *ingesting,
                "--date",
                "2024-04-15",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "|2024-04-15|1 " in capsys.readouterr().out


def test_named_query_validates_options_and_writes_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, market_events=[make_event("2024-04-15", amount="2")]
    )
    args = [
        "query",
        "volume_in_reporting_currency",
        "--data",
        data_dir,
        "--currency",
        "SFL",
    ]
    assert main([*args, "--output", str(tmp_path / "out")]) == 0
    assert (
        collect_tuples(
            spark.read.parquet(str(tmp_path / "out")).drop("num_unconverted")
        )
        == REPORT
    )
    assert main([*args, "--limit", "5"]) == 1


def test_restarted_stream_processes_only_new_files(spark, tmp_path):
    make_df(spark, RATES_SCHEMA, [(day("2024-04-15"), 4, "SFL")]).write.parquet(
        str(tmp_path / "exchange_rates.parquet")
    )
    for _ in range(2):
        new_events_df = make_df(
            spark, LANDED_EVENTS_SCHEMA, [make_event("2024-04-15", amount="8")]
        )
        new_events_df.write.parquet(
            str(tmp_path / "market_events.parquet"), mode="append"
        )
        assert (
            main(
                [
                    "stream",
                    "daily-volume",
                    "--data",
                    str(tmp_path),
                    "--output",
                    str(tmp_path / "out"),
                ]
            )
            == 0
        )
    result = spark.read.parquet(str(tmp_path / "out/daily_volume")).drop("week")
    assert collect_tuples(result) == [(day("2024-04-15"), 1, 2, 4.0)]


def test_backlog_is_processed_in_batches_of_configured_size(spark, tmp_path):
    backlog_df = make_df(
        spark,
        LANDED_EVENTS_SCHEMA,
        [make_event("2024-04-15", ident=ident) for ident in range(2)],
    )
    backlog_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "market_events.parquet")
    )
    args = [
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
        "--batch-bytes",
        "1",
    ]
    assert main(["stream", "distinct-events", *args]) == 0
    assert sorted(
        collect_tuples(spark.read.parquet(str(tmp_path / "out/events")).select("batch"))
    ) == [(0,), (1,)]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_every_stream_starts_with_empty_source_directories(spark, tmp_path, name):
    for table in TABLE_SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    assert (
        main(
            ["stream", name, "--data", str(tmp_path), "--output", str(tmp_path / "out")]
        )
        == 0
    )


def test_rate_service_requires_api_key(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    args = [
        "--landing",
        str(tmp_path),
        "--service",
        "https://rates.example.invalid",
        "--date",
        "2024-04-15",
    ]
    assert main(["ingest-rates", *args]) == 1
    assert API_KEY_ENV_VAR in capsys.readouterr().err


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
