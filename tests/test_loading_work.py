"""Test that rate-loading optimizations skip unnecessary work without changing the results."""

import json
import threading

import pytest
from pyspark.sql import functions as F

from tests.landing import (
    HEADER,
    make_response_body,
    make_event_line,
    write_landing_file,
    make_rate_line,
    make_response,
)
from tests.support import day, make_df, measure_shuffle, collect_tuples
from tradetally.operators import joins, quotes
from tradetally.plans.appending import GrowingWarehouse
from tradetally.schemas import RATE_RESPONSES_SCHEMA
from tradetally.session import run_concurrently

MONDAY = "2024-04-15"


def test_rates_for_untraded_symbols_are_stored_but_not_shuffled(spark, tmp_path):
    untraded_rates = [make_rate_line(symbol=f"C{i}") for i in range(5000)]
    write_landing_file(
        tmp_path,
        f"exchange-rates/{MONDAY}.json",
        make_rate_line(rate=4),
        *untraded_rates,
        make_rate_line(rate=2),
    )
    write_landing_file(tmp_path, "events/a.csv", HEADER, make_event_line())
    warehouse = GrowingWarehouse(spark, str(tmp_path / "out"))

    assert (
        measure_shuffle(spark, lambda: warehouse.append_new_files(str(tmp_path)))[
            "rows"
        ]
        < 100
    )
    assert warehouse.current_rates().count() == 5002
    assert collect_tuples(warehouse.report()) == [(day(MONDAY), 1, 2, 6.0)]

    write_landing_file(
        tmp_path, "events/b.csv", HEADER, make_event_line().replace("SFL", "C77")
    )
    warehouse.append_new_files(str(tmp_path))
    assert collect_tuples(warehouse.report()) == [(day(MONDAY), 1, 3, 8.0)]


@pytest.mark.parametrize(("words", "most_others"), [(1, 9900), (16, 1500), (4096, 30)])
def test_prefilter_has_no_false_negatives_at_any_bitmap_saturation(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    df = spark.range(10_000).withColumn("name", F.col("id").cast("string"))
    keys_df = df.filter("id % 100 = 0")

    candidate_ids = [
        row_id
        for row_id, _ in collect_tuples(
            joins.prefilter_by_keys(df, keys_df.union(keys_df), ["id", "name"])
        )
    ]

    assert sorted(row_id for row_id in candidate_ids if row_id % 100 == 0) == list(
        range(0, 10_000, 100)
    )
    assert len(candidate_ids) <= 100 + most_others


def test_response_fast_path_matches_and_bypasses_strict_parser(spark, monkeypatch):
    def make_quote(time=f"{MONDAY}T12:00:00Z", symbol='"SFL"', rate="1.5"):
        return f'{{"time":"{time}","asset_id_quote":{symbol},"rate":{rate}}}'

    def decode_bodies(raw_bodies):
        responses = make_df(
            spark,
            RATE_RESPONSES_SCHEMA,
            [make_response(1, MONDAY, body) for body in raw_bodies],
        )
        return collect_tuples(
            quotes.decode_responses(responses).select("verdict", "num_quotes", "quotes")
        )

    # The response bodies are synthetic, and many are intentionally malformed.
    dates = [
        f"{year:04}-{month:02}-{n:02}"
        for year in (0, 2023, 2024)
        for month in range(14)
        for n in range(33)
    ]
    times = [
        "24:00:00Z",
        "23:59:60Z",
        "23:59:59.1234567890-23:59",
        "00:00:00.5+09:00",
        "00:00:00.Z",
        "00:00:00",
    ]
    rates = [
        "-0",
        "-0.0",
        "7",
        "1e999",
        "4.9E-324",
        "9" * 41,
        "9" * 1001,
        "01",
        "1.",
        "+1",
        "NaN",
        '"1.5"',
        "null",
    ]
    quote_lists = [make_quote(time=f"{date}T00:00:00Z") for date in dates] + [
        make_quote(time=f"{MONDAY}T{time}") for time in times
    ]
    quote_lists += [
        make_quote(symbol=symbol)
        for symbol in ('""', '"\\u0041"', '"a"b"', "'SFL'", "7", "null")
    ]
    quote_lists += [f"{make_quote()},{make_quote(rate=rate)}" for rate in rates] + [
        "",
        f"{make_quote()},",
        make_quote() * 2,
        f"{make_quote()},null",
    ]
    valid_bodies = [
        f'{{"rates":[{make_quote()}]}}',
        make_response_body(MONDAY, SFL=1.5),
        json.dumps(json.loads(make_response_body(MONDAY, SFL=1.5)), indent=2),
    ]
    bodies = [
        f'{{"asset_id_base":"USD","rates":[{quote_list}]}}'
        for quote_list in quote_lists
    ]
    bodies += [
        *valid_bodies,
        valid_bodies[0][:-1],
        valid_bodies[0] * 2,
        f"{valid_bodies[0]}\f",
    ]

    assert repr(decode_bodies(bodies)) == repr(
        decode_bodies(f" {body}" for body in bodies)
    )
    monkeypatch.setattr(
        quotes,
        "parse_object",
        lambda text, object_schema: F.lit(None).cast(object_schema),
    )
    assert (
        decode_bodies(valid_bodies)
        == [
            (
                "usable",
                1,
                [{"time": f"{MONDAY}T12:00:00Z", "symbol": "SFL", "rate": 1.5}],
            )
        ]
        * 3
    )


def test_steps_run_concurrently_and_inherit_caller_job_group(spark):
    barrier = threading.Barrier(2, timeout=60)
    results = []

    def count_rows(num_rows):
        barrier.wait()
        return len(spark.range(num_rows).repartition(2).collect())

    shuffle_metrics = measure_shuffle(
        spark,
        lambda: results.extend(
            run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(4))
        ),
    )
    assert (results, shuffle_metrics["rows"]) == ([3, 4], 7)


def test_run_concurrently_waits_for_all_steps_and_raises_first_step_error(spark):
    results = []

    def fail_slowly():
        raise LookupError(spark.range(5).count())

    with pytest.raises(LookupError, match="5"):
        run_concurrently(
            spark,
            fail_slowly,
            lambda: 1 / 0,
            lambda: results.append(spark.range(9).distinct().count()),
        )
    assert results == [9]
