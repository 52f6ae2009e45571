"""Command-line interface to ingest rates, build or append to the warehouse, and run streaming jobs and queries."""

import argparse
import datetime as dt
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tradetally.errors import JobError
from tradetally.models import queries as model_queries
from tradetally.operators import queries as step_queries
from tradetally.plans import queries as job_queries
from tradetally.plans.appending import GrowingWarehouse
from tradetally.plans.full_run import FullRun, run_scheduled_load
from tradetally.plans.rate_ingestion import backfill_rates, ingest_requested_days
from tradetally.plans.warehouse import build_warehouse
from tradetally.reports import queries as report_queries
from tradetally.schemas import RATE_REQUESTS_SCHEMA, RATE_RESPONSES_SCHEMA
from tradetally.session import build_session
from tradetally.sources.rate_service import RateService
from tradetally.sources.responses import (
    ResponseSource,
    read_response_folder,
    make_replay_source,
)
from tradetally.sources.warehouse import is_warehouse
from tradetally.streaming import queries as stream_queries
from tradetally.streaming.following import (
    DEFAULT_BATCH_BYTES,
    STREAMING_JOBS,
    start_streaming_job,
)

# Read the API key from the environment because arguments show up in process lists and job logs.
API_KEY_ENV_VAR = "TRADETALLY_API_KEY"

# Optional parameters that only some queries accept.
_QUERY_OPTIONS = {
    "cutoff": (
        dt.date.fromisoformat,
        "for predictions: the first day they may not see",
    ),
    "currency": (str, "for reports in or against one currency"),
    "limit": (float, "for spend alerts: the daily dollar limit"),
    "documents": (
        str,
        "for scanning saved responses: a folder of them to read instead of the table",
    ),
}

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_registry() -> dict[str, Query]:
    """Return the queries available to the `query` command. Each takes a SparkSession and a data directory."""
    return discover_queries(
        job_queries, step_queries, report_queries, model_queries, stream_queries
    )


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tradetally").setLevel(logging.INFO)
    if options.job is None:
        for name, query in get_query_registry().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        result_df = options.job(
            SparkSession.getActiveSession() or build_session(), options
        )
        if result_df is not None:
            result_df.show(options.show, truncate=False)
    except (JobError, PySparkException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest_rates(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write rate files for the requested days and show any data quality issues."""
    requests_df = _build_rate_requests(spark, options)
    source = _build_response_source(spark, options)
    return ingest_requested_days(
        requests_df, source, options.landing, fail_fast=options.fail_fast
    ).problems


def _backfill_rates(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill rate files in resumable batches and show the incomplete days."""
    status_df = backfill_rates(
        _build_rate_requests(spark, options),
        _build_response_source(spark, options),
        options.landing,
    )
    return status_df.filter(status_df["state"] != "complete").orderBy("snapshot_date")


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create a dataset, load the landing directory into it and store the daily volume."""
    names = (
        options.dataset,
        options.events_table,
        options.rates_table,
        options.result_table,
    )
    return build_warehouse(
        spark,
        options.landing,
        *names,
        location=options.location,
        fail_fast=options.fail_fast,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest rates, load the files and store the daily volume, resuming an unfinished run."""
    pipeline = FullRun(
        spark, options.landing, options.output, fail_fast=options.fail_fast
    )
    return pipeline.run(
        _build_rate_requests(spark, options), _build_response_source(spark, options)
    )


def _append(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append newly landed files, update the daily volume and show any rejected or modified files."""
    warehouse = GrowingWarehouse(spark, options.output)
    warehouse.append_new_files(
        options.landing, reload_rates=options.reload_changed_rates
    )
    return warehouse.troubles(options.landing)


def _scheduled_run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest new responses, run an initial or incremental warehouse load, and show the daily volume."""
    locations = options.landing, options.dataset, options.output
    return run_scheduled_load(
        _build_rate_requests(spark, options),
        _build_response_source(spark, options),
        *locations,
    )


def _upkeep(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll up a warehouse's expired events into exact totals and compact its small event files."""
    _open_warehouse(spark, options.output).keep_up(options.as_of, options.months)


def _volume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the daily volume stored in a warehouse."""
    return _open_warehouse(spark, options.output).report()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream new data from a directory of Parquet tables into a live table, resuming from the last checkpoint."""
    trigger_args = options.interval, options.batch_bytes
    start_streaming_job(
        spark, options.name, options.data, options.output, *trigger_args
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query over a directory of Parquet tables, or over the events and rates of a warehouse."""
    query = get_query_registry()[options.name]
    query_kwargs = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unsupported_options := query_kwargs.keys() - inspect.signature(query).parameters:
        raise JobError(f"{options.name} takes no --{min(unsupported_options)}")
    result_df = query(spark, options.data, **query_kwargs)
    if not options.output:
        return result_df
    result_df.write.parquet(options.output)
    return spark.read.schema(result_df.schema).parquet(options.output)


def _open_warehouse(spark: SparkSession, location: str) -> GrowingWarehouse:
    if not is_warehouse(spark, location):
        raise JobError(f"{location} holds no warehouse")
    return GrowingWarehouse(spark, location)


def _build_rate_requests(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    dates = options.date
    if options.between:
        start_date, end_date = options.between
        dates = [
            (start_date + dt.timedelta(offset)).isoformat()
            for offset in range((end_date - start_date).days + 1)
        ]
    return spark.createDataFrame(list(enumerate(dates, start=1)), RATE_REQUESTS_SCHEMA)


def _build_response_source(
    spark: SparkSession, options: argparse.Namespace
) -> ResponseSource:
    if options.saved_files:
        return make_replay_source(read_response_folder(spark, options.saved_files))
    if options.saved_table:
        return make_replay_source(
            spark.read.schema(RATE_RESPONSES_SCHEMA).parquet(options.saved_table)
        )
    if not os.environ.get(API_KEY_ENV_VAR):
        raise JobError(
            f"put the key of the rate service into the environment variable {API_KEY_ENV_VAR}"
        )
    return RateService(
        options.service,
        archive=f"{options.landing}/raw/rate-responses",
        api_key=os.environ[API_KEY_ENV_VAR],
        key_header=options.key_header,
        max_concurrency=options.max_concurrency,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tradetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    ingestion = _build_ingestion_parser()
    show, landing, data, fail_fast, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    show.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    landing.add_argument(
        "--landing",
        required=True,
        help="the folder with raw/events and raw/exchange-rates",
    )
    data.add_argument("--data", required=True, help="the folder of the input tables")
    fail_fast.add_argument(
        "--fail-fast",
        action="store_true",
        help="stop at bad input instead of reporting it",
    )
    output.add_argument(
        "--output", required=True, help="the folder of the job's tables"
    )

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("ingest-rates", _ingest_rates, landing, ingestion, fail_fast, show)
    add_command("backfill-rates", _backfill_rates, landing, ingestion, show)
    build = add_command("build-warehouse", _build_warehouse, landing, fail_fast, show)
    build.add_argument("--dataset", required=True, help="the name of the new dataset")
    build.add_argument(
        "--location",
        help="where its tables go, if not in the catalog's warehouse folder",
    )
    build.add_argument("--events-table", default="events")
    build.add_argument("--rates-table", default="rates")
    build.add_argument("--result-table", default="daily_volume")
    add_command("run", _run, landing, ingestion, output, fail_fast, show)
    append = add_command("append", _append, landing, output, show)
    append.add_argument(
        "--reload-changed-rates",
        action="store_true",
        help="replace the days that were fetched again",
    )
    scheduled = add_command(
        "scheduled-run", _scheduled_run, landing, ingestion, output, show
    )
    scheduled.add_argument(
        "--dataset",
        required=True,
        help="the name of the dataset that the first run creates",
    )
    upkeep = add_command("upkeep", _upkeep, output)
    upkeep.add_argument(
        "--as-of",
        required=True,
        type=dt.date.fromisoformat,
        help="the day to count back from",
    )
    upkeep.add_argument(
        "--months",
        type=int,
        default=1,
        help="for how many calendar months events are kept",
    )
    add_command("volume", _volume, output, show)
    stream = add_command("stream", _stream, data, output)
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "--interval",
        help='such as "5 minutes"; without it, the job catches up and ends',
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="how much of a backlog one batch takes",
    )
    query = add_command("query", _query, data, show)
    query.add_argument(
        "name",
        choices=get_query_registry(),
        metavar="NAME",
        help="see the list command",
    )
    query.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    for name, (arg_type, help_text) in _QUERY_OPTIONS.items():
        query.add_argument(f"--{name}", type=arg_type, help=help_text)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)
    return parser


def _build_ingestion_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    date_group = parser.add_mutually_exclusive_group(required=True)
    date_group.add_argument(
        "--date", action="append", help="a day as YYYY-MM-DD; may be repeated"
    )
    date_group.add_argument(
        "--between", nargs=2, type=dt.date.fromisoformat, metavar=("FIRST", "LAST")
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service",
        help=f"the address of the rate service; its key is in {API_KEY_ENV_VAR}",
    )
    source_group.add_argument(
        "--saved-files", help="a folder of responses named DATE.json"
    )
    source_group.add_argument("--saved-table", help="a Parquet table of responses")
    parser.add_argument(
        "--key-header",
        default=RateService.key_header,
        help="the header that takes the key",
    )
    parser.add_argument(
        "--max-concurrency", type=int, default=RateService.max_concurrency
    )
    return parser
