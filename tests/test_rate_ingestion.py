import io
import math
from urllib.error import HTTPError

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.landing import (
    make_response_body,
    get_file_mtimes,
    write_landing_file,
    make_rate_line,
    make_response,
)
from tests.stopping import stopped_after
from tests.support import assert_same_rows, day, make_df, collect_tuples
from tradetally.errors import DataQualityError
from tradetally.operators.quotes import summarize_responses
from tradetally.operators.requests import requested_days
from tradetally.plans import rate_ingestion
from tradetally.plans.rate_ingestion import (
    backfill_rates,
    ingest_requested_days,
    read_backfill_ledger,
)
from tradetally.schemas import RATE_REQUESTS_SCHEMA, RATE_RESPONSES_SCHEMA
from tradetally.sinks.rate_files import write_rate_days
from tradetally.sources import http
from tradetally.sources.rate_files import read_rate_snapshots
from tradetally.sources.rate_service import RateService
from tradetally.sources.responses import read_response_folder, make_replay_source

MON, TUE, WED, THU = (f"2024-04-{day_of_month}" for day_of_month in (15, 16, 17, 18))
# Dummy value for these tests, not a real credential.
API_KEY = "not-a-real-key"


def make_requests_df(spark, *date_strings):
    return make_df(spark, RATE_REQUESTS_SCHEMA, enumerate(date_strings))


def make_response_source(spark, *responses):
    return make_replay_source(make_df(spark, RATE_RESPONSES_SCHEMA, responses))


def make_stored_rate(snapshot_date, rate, quote_date=None):
    return day(snapshot_date), "SFL", float(rate), day(quote_date or snapshot_date)


def test_ingestion_stores_latest_usable_responses_and_reports_all_problems(
    spark, tmp_path
):
    source = make_response_source(
        spark,
        make_response(1, MON, make_response_body(MON, SFL=1)),
        make_response(2, MON, make_response_body(MON, SFL=2)),
        make_response(3, MON, make_response_body(MON, SFL=3), status=503),
        make_response(
            4, MON, '{"rates":[{},{"asset_id_quote":"HUGE","rate":-1e999}]}', page=2
        ),
        make_response(5, TUE, "{cut"),
        make_response(6, WED, make_response_body(WED, SFL=6)),
    )

    ingestion = ingest_requested_days(
        make_requests_df(spark, MON, MON, TUE, "2024-4-17"), source, str(tmp_path)
    )

    undated_rates = [
        (day(MON), symbol, rate, day("0001-01-01"))
        for symbol, rate in [("", 0.0), ("HUGE", -math.inf)]
    ]
    assert_same_rows(
        ingestion.stored_rates(), [make_stored_rate(MON, 2), *undated_rates]
    )
    assert_same_rows(
        ingestion.problems.select(
            "problem", "date_text", "snapshot_date", "response_id"
        ),
        [
            ("invalid_date", "2024-4-17", None, None),
            ("http_error", None, day(MON), 3),
            ("malformed", None, day(TUE), 5),
            ("no_usable_response", None, day(TUE), None),
        ],
    )


def test_rerun_overwrites_only_partitions_with_new_rates(spark, tmp_path):
    write_landing_file(tmp_path, f"exchange-rates/{WED}.json", make_rate_line(WED, 7))
    write_landing_file(tmp_path, f"exchange-rates/{THU}.json", make_rate_line(THU, 8))
    initial_source = make_response_source(
        spark,
        make_response(1, MON, make_response_body(MON, SFL=1)),
        make_response(2, TUE, make_response_body(TUE, SFL=2)),
    )
    ingest_requested_days(
        make_requests_df(spark, MON, TUE), initial_source, str(tmp_path)
    )
    monday_mtimes = get_file_mtimes(
        tmp_path / f"raw/exchange-rates/snapshot_date={MON}"
    )

    rerun_responses = [
        make_response(3, MON, '{"rates":[]}'),
        make_response(4, TUE, make_response_body(MON, SFL=4)),
        make_response(5, WED, make_response_body(WED, SFL=5)),
    ]
    for _ in range(2):
        rerun = ingest_requested_days(
            make_requests_df(spark, MON, TUE, WED),
            make_response_source(spark, *rerun_responses),
            str(tmp_path),
        )
        assert_same_rows(
            rerun.stored_rates(),
            [
                make_stored_rate(MON, 1),
                make_stored_rate(TUE, 4, MON),
                make_stored_rate(WED, 5),
                make_stored_rate(THU, 8),
            ],
        )
    assert (
        get_file_mtimes(tmp_path / f"raw/exchange-rates/snapshot_date={MON}")
        == monday_mtimes
    )


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    rates_df = make_df(
        spark,
        "snapshot_date date, symbol string, rate double, date date",
        [make_stored_rate(MON, 1)],
    )
    write_rate_days(rates_df, str(tmp_path))

    failing_df = rates_df.repartition(2).withColumn(
        "symbol", F.raise_error(F.concat(F.lit("lost "), "symbol")).cast("string")
    )
    with pytest.raises(Exception, match="lost SFL"):
        write_rate_days(failing_df, str(tmp_path))

    assert collect_tuples(read_rate_snapshots(spark, str(tmp_path))) == [
        make_stored_rate(MON, 1)
    ]


@pytest.mark.parametrize("other_request", ["yesterday", TUE])
def test_fail_fast_stops_before_writing_any_rate(spark, tmp_path, other_request):
    source = make_response_source(
        spark, make_response(1, MON, make_response_body(MON, SFL=1))
    )
    with pytest.raises(DataQualityError, match=other_request):
        ingest_requested_days(
            make_requests_df(spark, MON, other_request),
            source,
            str(tmp_path),
            fail_fast=True,
        )
    assert not (tmp_path / "raw").exists()


def test_interrupted_backfill_resumes_without_refetching_complete_days(spark, tmp_path):
    replay_source = make_response_source(
        spark,
        make_response(1, MON, make_response_body(MON, SFL=1)),
        make_response(2, TUE, make_response_body(TUE, SFL=2)),
        make_response(3, TUE, None, page=2, status=None),
        make_response(4, WED, "{cut"),
    )
    fetched_dates = []

    def record_and_fetch(days_df):
        fetched_dates.extend(str(row.snapshot_date) for row in days_df.collect())
        return replay_source(days_df)

    requests_df = make_requests_df(spark, MON, MON, TUE, WED, THU, "never")
    with stopped_after(rate_ingestion, "write_rate_days", calls=2):
        backfill_rates(requests_df, record_and_fetch, str(tmp_path), days_per_step=1)
    assert collect_tuples(
        read_backfill_ledger(spark, str(tmp_path)).select("snapshot_date")
    ) == [(day(MON),)]

    ledger_df = backfill_rates(
        requests_df, record_and_fetch, str(tmp_path), days_per_step=1
    )

    assert fetched_dates == [MON, TUE, TUE, WED, THU]
    assert_same_rows(
        ledger_df,
        [
            (day(MON), 2, 1, 1, 0, 1, "complete"),
            (day(TUE), 1, 2, 1, 1, 1, "partial"),
            (day(WED), 1, 1, 0, 1, 0, "failed"),
            (day(THU), 1, 0, 0, 0, 0, "missing"),
        ],
    )
    assert_same_rows(
        read_rate_snapshots(spark, str(tmp_path)),
        [make_stored_rate(MON, 1), make_stored_rate(TUE, 2)],
    )


def test_duplicate_request_for_complete_day_is_counted_but_not_refetched(
    spark, tmp_path
):
    backfill_rates(
        make_requests_df(spark, MON),
        make_response_source(
            spark, make_response(1, MON, make_response_body(MON, SFL=1))
        ),
        str(tmp_path),
    )
    ledger_df = backfill_rates(
        make_requests_df(spark, MON, MON),
        lambda days_df: pytest.fail("fetched again"),
        str(tmp_path),
    )
    assert collect_tuples(ledger_df) == [(day(MON), 2, 1, 1, 0, 1, "complete")]


def test_rate_files_are_readable_with_standard_json_reader(spark, tmp_path):
    rows = [
        (day(MON), symbol, 1.0, day(MON))
        for symbol in (' "a",\\\x01\x02\n🎲# ', "", None)
    ]
    write_rate_days(
        make_df(
            spark, "snapshot_date date, symbol string, rate double, date date", rows
        ),
        str(tmp_path),
    )
    actual_df = spark.read.json(
        str(tmp_path),
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
        mode="FAILFAST",
    )
    assert_same_rows(actual_df.select("symbol", "rate"), [row[1:3] for row in rows])


def test_zero_byte_response_file_is_malformed(spark, tmp_path):
    response_dir = write_landing_file(tmp_path, f"saved 100%/{MON}.json").parent
    write_landing_file(tmp_path, f"saved 100%/{TUE}.json", "{}")
    summary_df = summarize_responses(read_response_folder(spark, str(response_dir)))
    expected = [(day(MON), "malformed", 0), (day(TUE), "empty", 3)]
    assert_same_rows(
        summary_df.select("snapshot_date", "verdict", "body_bytes"), expected
    )


def test_read_response_folder_returns_one_response_per_file(spark, tmp_path):
    (tmp_path / f"{MON}.json").write_text(
        make_response_body(MON, SFL=1, ZORVA=2).replace(",", ",\n")
    )
    (tmp_path / f"{MON}.2.json").write_text("{cut")
    summary_df = summarize_responses(read_response_folder(spark, str(tmp_path)))
    expected = [(day(MON), 1, "usable", 2), (day(MON), 2, "malformed", 0)]
    assert_same_rows(
        summary_df.select("snapshot_date", "page_id", "verdict", "num_quotes"), expected
    )


def test_read_response_folder_raises_on_missing_path_or_undated_filename(
    spark, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_response_folder(spark, str(tmp_path / "missing"))
    (tmp_path / "latest.json").write_text("{}")
    with pytest.raises(PySparkException, match="no date in the name"):
        read_response_folder(spark, str(tmp_path)).collect()


def test_client_fetches_each_day_once_and_retries_only_transient_errors(
    spark, tmp_path
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    responses = {
        MON: [(200, make_response_body(MON, SFL=1))],
        TUE: [None, (429, "{}"), (200, make_response_body(TUE, SFL=2))],
        WED: [(404, "{}")],
    }

    def fake_transport(url, headers, timeout):
        assert headers == {"X-Key": API_KEY}
        date = url.removeprefix(
            "https://rates.example.invalid/v1/exchangerate/USD?time="
        )
        attempt = len(list(calls_dir.glob(f"{date}*")))
        (calls_dir / f"{date}.{attempt}").touch()
        if responses[date][attempt] is None:
            raise TimeoutError
        return responses[date][attempt]

    client = RateService(
        "https://rates.example.invalid/v1/",
        str(tmp_path / "archive"),
        API_KEY,
        "X-Key",
        first_pause=0,
        transport=fake_transport,
    )
    ingestion = ingest_requested_days(
        make_requests_df(spark, MON, MON, TUE, WED), client, str(tmp_path)
    )

    assert_same_rows(
        ingestion.stored_rates(), [make_stored_rate(MON, 1), make_stored_rate(TUE, 2)]
    )
    assert len(list(calls_dir.iterdir())) == 5
    archive_df = spark.read.parquet(client.archive)
    assert_same_rows(
        archive_df.select("http_status"), [(200,), (None,), (429,), (200,), (404,)]
    )
    assert API_KEY not in repr(client)


def test_client_respects_max_concurrency(spark, tmp_path):
    def fake_transport(url, headers, timeout):
        from pyspark import TaskContext

        return 200, str(TaskContext.get().partitionId())

    client = RateService(
        "https://rates.example.invalid",
        str(tmp_path),
        API_KEY,
        max_concurrency=2,
        transport=fake_transport,
    )
    responses_df = client(
        requested_days(
            make_requests_df(
                spark, *(f"2024-03-{day_of_month}" for day_of_month in range(10, 30))
            )
        )
    )
    assert responses_df.count() == 20
    assert responses_df.select("body").distinct().count() == 2


def test_http_get_returns_error_responses_and_omits_api_key_on_redirect(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.headers, request.unredirected_hdrs) == ({}, {"X-key": API_KEY})
        raise HTTPError(
            request.full_url, 429, "slow down", {}, io.BytesIO(b'{"error":"later"}')
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http.http_get("https://rates.example.invalid", {"X-Key": API_KEY}, 1) == (
        429,
        '{"error":"later"}',
    )
