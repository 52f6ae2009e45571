import math

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, day, make_event, make_df, collect_tuples
from tradetally.operators.volume import sort_report, volume_report
from tradetally.schemas import (
    DAILY_VOLUME_SCHEMA,
    LANDED_EVENTS_SCHEMA,
    RATES_SCHEMA,
    SYMBOL_RULES_SCHEMA,
)

MONDAY = day("2024-04-15")
TUESDAY = day("2024-04-16")


def report(spark, events, rates, **options):
    return volume_report(
        make_df(spark, LANDED_EVENTS_SCHEMA, events),
        make_df(spark, RATES_SCHEMA, rates),
        **options
    )


def test_report_matches_hand_computed_rows(spark):
    trades = [
        ("2024-04-15 00:00:00", 1, "SFL", "10"),
        ("2024-04-15 23:59:59.999999", 1, "SFL", 6),
        ("2024-04-15 10:00", 1, "USDC.E", "3"),
        ("2024-04-15 11:00", 1, "USDCE", "2"),
        ("2024-04-15 12:00", 1, "MATIC", "3000000000000000000"),
        ("2024-04-15 13:00", 1, "NORATE", "99"),
        ("2024-04-15 09:00", 2, "NORATE", "7"),
        ("2024-04-15 09:00", 3, "usdc.e", "7"),
        ("2024-04-15 09:00", None, "SFL", "8"),
        ("2024-04-15 09:00", 4, "DUP", "10"),
        ("2024-04-15 09:00", 5, None, "1"),
        ("2024-04-15 09:00", 5, "SFL", None),
        ("2024-04-15 09:00", 6, "MATIC", "500000000"),
        ("2024-04-15 09:00", 6, "MATIC", "500000000"),
        ("2024-04-15 09:00", 6, "MATIC", "499999999"),
        ("2024-04-16 00:00", 1, "SFL", "16"),
        ("2024-04-16 01:00", 2, "USDCE", "5"),
    ]
    monday_rates = [
        (4, "SFL"),
        (1, "USDCE"),
        (2, "MATIC"),
        (2, "DUP"),
        (5, "DUP"),
        (0, "UNUSED"),
    ]
    rates = [(MONDAY, *rate) for rate in monday_rates] + [(TUESDAY, 8, "SFL")]
    events = [
        make_event(ts, symbol, amount, project_id=project)
        for ts, project, symbol, amount in trades
    ]

    result_df = sort_report(report(spark, events, rates, fail_fast=True))

    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in DAILY_VOLUME_SCHEMA
    ]
    assert collect_tuples(result_df) == [
        (MONDAY, None, 1, 2.0),
        (MONDAY, 1, 6, 10.5),
        (MONDAY, 2, 1, None),
        (MONDAY, 3, 1, None),
        (MONDAY, 4, 2, 7.0),
        (MONDAY, 5, 2, None),
        (MONDAY, 6, 3, 1e-9),
        (TUESDAY, 1, 1, 2.0),
        (TUESDAY, 2, 1, None),
    ]


def test_amounts_are_summed_exactly_before_cast_to_double(spark):
    events = [
        make_event("2024-04-15", amount=amount) for amount in ("1e28", "0.5", "-1e28")
    ]
    assert collect_tuples(report(spark, events, [(MONDAY, 1, "SFL")])) == [
        (MONDAY, 1, 3, 0.5)
    ]


def test_invalid_rate_rows_are_counted_but_add_no_volume(spark):
    rates = [
        (MONDAY, rate, "SFL")
        for rate in (None, 0.0, math.inf, -math.inf, math.nan, -4.0)
    ]
    assert collect_tuples(
        report(spark, [make_event("2024-04-15", amount="8")], rates)
    ) == [(MONDAY, 1, 6, -2.0)]


def test_null_join_keys_match_no_rate(spark):
    events = [make_event(None), make_event("2024-04-15", symbol=None)]
    rates = [(None, 1, "SFL"), (MONDAY, 1, None)]
    assert_same_rows(
        report(spark, events, rates), [(None, 1, 1, None), (MONDAY, 1, 1, None)]
    )


def test_custom_symbol_rules_replace_defaults_and_do_not_chain(spark):
    rules_df = make_df(
        spark,
        SYMBOL_RULES_SCHEMA,
        [("old", "mid", 2), ("mid", "new", 0), ("wild", "mid", 19)],
    )
    events = [
        make_event("2024-04-15", symbol, "500", project_id=n)
        for n, symbol in enumerate(["old", "wild", "MATIC"])
    ]
    rates = [(MONDAY, 1, "mid"), (MONDAY, 1000, "new"), (MONDAY, 1, "MATIC")]
    expected = [(MONDAY, 0, 1, 5.0), (MONDAY, 1, 1, 500.0), (MONDAY, 2, 1, 500.0)]
    assert_same_rows(report(spark, events, rates, rules=rules_df), expected)


@pytest.mark.parametrize(
    ("amount", "rate", "message"),
    [
        ("n/a", 1, "bad amount: n/a"),
        ("0", 0, "division by a zero rate: SFL 2024-04-15"),
    ],
)
def test_fail_fast_raises_on_invalid_input(spark, amount, rate, message):
    result_df = report(
        spark,
        [make_event("2024-04-15", amount=amount)],
        [(MONDAY, rate, "SFL")],
        fail_fast=True,
    )
    with pytest.raises(PySparkException, match=message):
        result_df.collect()


def test_fail_fast_allows_zero_rate_when_amount_is_null(spark):
    result_df = report(
        spark,
        [make_event("2024-04-15", amount=None)],
        [(MONDAY, 0, "SFL")],
        fail_fast=True,
    )
    assert collect_tuples(result_df) == [(MONDAY, 1, 1, None)]


def test_raises_when_total_overflows(spark):
    with pytest.raises(PySparkException, match="(?i)overflow|out_of_range"):
        report(
            spark, [make_event("2024-04-15", amount="9e28")] * 2, [(MONDAY, 1, "SFL")]
        ).collect()
