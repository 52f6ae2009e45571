"""Ingest rates for requested days into daily files, in a single run or as a backfill tracked in a ledger."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.errors import DataQualityError
from tradetally.operators.quotes import (
    PAGE_KEY,
    get_latest_responses,
    decode_responses,
    is_usable,
    quote_rows,
)
from tradetally.operators.requests import rejected_requests, requested_days
from tradetally.operators.selection import isin_null_safe, collect_distinct_values
from tradetally.schemas import DATE, LONG, STRING, schema
from tradetally.sinks.rate_files import write_rate_days
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sinks.tables import BatchTable
from tradetally.sources.rate_files import read_rate_snapshots
from tradetally.sources.responses import ResponseSource, make_replay_source

log = logging.getLogger(__name__)

PROBLEMS_SCHEMA = schema(
    problem=STRING,
    request_id=LONG,
    date_text=STRING,
    snapshot_date=DATE,
    page_id=LONG,
    response_id=LONG,
)
LEDGER_SCHEMA = schema(
    snapshot_date=DATE,
    num_requests=LONG,
    num_pages=LONG,
    pages_stored=LONG,
    failed_attempts=LONG,
    num_quotes=LONG,
    state=STRING,
)
_RESPONSE_DIGESTS_SCHEMA = schema(snapshot_date=DATE, digest=LONG)
_FATAL_PROBLEMS = ("invalid_date", "no_usable_response")


@dataclass(frozen=True)
class IngestionResult:
    """The output location and data quality problems of an ingestion run.

    `problems` has a row for each rejected request (invalid_date), each unusable response (labeled with its
    `verdict`) and each requested day without rates (no_usable_response).
    """

    landing: str
    problems: DataFrame

    def stored_rates(self) -> DataFrame:
        """Read all rates from the files in the landing directory."""
        return read_rate_snapshots(self.problems.sparkSession, self.landing)


def ingest_requested_days(
    requests: DataFrame,
    source: ResponseSource,
    landing: str,
    *,
    fail_fast: bool = False,
) -> IngestionResult:
    """Validate the requests, fetch responses and write each day's quotes from its latest usable responses.

    Reruns are idempotent: days with a usable response are fully overwritten and all other days are left
    unchanged. Each run's problems are stored under reports/rate-ingestion. With `fail_fast`, an invalid date or
    a day without rates raises `DataQualityError` before any rates are written.
    """
    spark = requests.sparkSession
    problems_table = BatchTable(
        spark, f"{landing}/reports/rate-ingestion", PROBLEMS_SCHEMA
    )
    batch_id = problems_table.next_batch()
    days = requested_days(requests).select("snapshot_date")
    with ScratchSpace(spark) as scratch:
        decoded, num_quotes = _decode_and_materialize(source(days), scratch)
        num_problems = problems_table.append(
            _find_problems(requests, days, decoded), batch_id
        )
        problems = problems_table.read_batch(batch_id)
        if num_problems:
            log.warning(
                "%d requests, responses or days had a problem; see %s",
                num_problems,
                problems_table.location,
            )
        if fail_fast and (
            fatal := problems.filter(isin_null_safe("problem", _FATAL_PROBLEMS)).first()
        ):
            raise DataQualityError(
                f"{fatal.problem}: {fatal.snapshot_date or repr(fatal.date_text)}"
            )
        write_rate_days(quote_rows(get_latest_responses(decoded)), landing, num_quotes)
    return IngestionResult(landing, problems)


def ingest_new_responses(
    requests: DataFrame, source: ResponseSource, landing: str
) -> int:
    """Ingest only the requested days whose responses changed since the last run, and return the number of days.

    Other days' files keep their modification times, so the warehouse does not reload them. No-op if nothing changed.
    """
    spark = requests.sparkSession
    digest_table = BatchTable(
        spark, f"{landing}/reports/rate-responses-seen", _RESPONSE_DIGESTS_SCHEMA
    )
    responses = source(requested_days(requests).select("snapshot_date"))
    current = responses.groupBy("snapshot_date").agg(
        F.bit_xor(F.xxhash64("response_id", "fetched_at")).alias("digest")
    )
    previous = (
        digest_table.read()
        .groupBy("snapshot_date")
        .agg(F.max_by("digest", "batch").alias("seen_digest"))
    )
    is_unchanged = F.equal_null("digest", "seen_digest")
    with ScratchSpace(spark) as scratch:
        days, num_changed = scratch.keep_measured(
            current.join(previous, "snapshot_date", "left"), F.count_if(~is_unchanged)
        )
        if num_changed:
            unchanged = days.filter(is_unchanged).select(
                F.col("snapshot_date").cast("string").alias("date_text")
            )
            ingest_requested_days(
                requests.join(unchanged, "date_text", "anti"),
                make_replay_source(responses),
                landing,
            )
            digest_table.append(days.filter(~is_unchanged), digest_table.next_batch())
    return num_changed


def backfill_rates(
    requests: DataFrame,
    source: ResponseSource,
    landing: str,
    *,
    days_per_step: int = 64,
) -> DataFrame:
    """Backfill rates in steps of `days_per_step` days and return the ledger, with one row per requested day.

    A day is recorded only after its rates are written, so an interruption loses at most one step. A rerun
    retries `partial`, `failed` and `missing` days; for `complete` days it only refreshes the request count.
    """
    spark = requests.sparkSession
    ledger = _ledger_table(spark, landing)
    requested = requested_days(requests)
    completed = read_backfill_ledger(spark, landing).filter(
        F.col("state") == "complete"
    )
    pending_days = sorted(
        collect_distinct_values(
            requested.join(completed, "snapshot_date", "anti"), "snapshot_date"
        )
    )
    count_updates = completed.withColumnRenamed("num_requests", "counted").join(
        requested, "snapshot_date"
    )
    count_updates = count_updates.filter(F.col("num_requests") != F.col("counted"))
    if not count_updates.isEmpty():
        ledger.append(count_updates, ledger.next_batch())
    for start in range(0, len(pending_days), days_per_step):
        days = requested.filter(
            isin_null_safe("snapshot_date", pending_days[start : start + days_per_step])
        )
        with ScratchSpace(spark) as scratch:
            decoded, num_quotes = _decode_and_materialize(source(days), scratch)
            write_rate_days(
                quote_rows(get_latest_responses(decoded)), landing, num_quotes
            )
            ledger.append(_build_ledger_entries(days, decoded), ledger.next_batch())
    return read_backfill_ledger(spark, landing)


def read_backfill_ledger(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest ledger entry for each day a backfill has attempted."""
    entries = _ledger_table(spark, landing).read()
    latest = F.max_by(F.struct(*LEDGER_SCHEMA.names), "batch").alias("latest")
    return entries.groupBy("snapshot_date").agg(latest).select("latest.*")


def _ledger_table(spark: SparkSession, landing: str) -> BatchTable:
    return BatchTable(spark, f"{landing}/reports/rate-backfill", LEDGER_SCHEMA)


def _decode_and_materialize(
    responses: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int | None]:
    return scratch.keep_measured(
        decode_responses(responses).drop("body"), F.sum("num_quotes"), bulk=True
    )


def _find_problems(
    requests: DataFrame, days: DataFrame, decoded: DataFrame
) -> DataFrame:
    rejected = rejected_requests(requests).select(
        F.lit("invalid_date").alias("problem"), "request_id", "date_text"
    )
    unusable = decoded.filter(~is_usable()).select(
        F.col("verdict").alias("problem"), *PAGE_KEY, "response_id"
    )
    missing_days = days.join(
        decoded.filter(is_usable()).select("snapshot_date").distinct(),
        "snapshot_date",
        "anti",
    )
    return rejected.unionByName(unusable, allowMissingColumns=True).unionByName(
        missing_days.withColumn("problem", F.lit("no_usable_response")),
        allowMissingColumns=True,
    )


def _build_ledger_entries(days: DataFrame, decoded: DataFrame) -> DataFrame:
    latest_usable = F.max(
        F.when(is_usable(), F.struct("fetched_at", "response_id", "num_quotes"))
    )
    page_stats = decoded.groupBy(*PAGE_KEY).agg(
        F.count_if(~is_usable()).alias("failed_attempts"),
        latest_usable["num_quotes"].alias("num_quotes"),
    )
    daily_stats = page_stats.groupBy("snapshot_date").agg(
        F.count("*").alias("num_pages"),
        F.count("num_quotes").alias("pages_stored"),
        F.sum("failed_attempts").alias("failed_attempts"),
        F.sum("num_quotes").alias("num_quotes"),
    )
    state = (
        F.when(F.col("num_pages") == 0, "missing")
        .when(F.col("pages_stored") == 0, "failed")
        .when(F.col("pages_stored") < F.col("num_pages"), "partial")
        .otherwise("complete")
    )
    return (
        days.join(daily_stats, "snapshot_date", "left")
        .fillna(0)
        .withColumn("state", state)
    )
