"""Test each report against hand-computed rows that cover its edge cases."""

import datetime as dt
import itertools
import math
from decimal import Decimal

import pytest

from tests.landing import (
    HEADER,
    make_response_body,
    make_event_line,
    make_rate_line,
    make_response,
)
from tests.support import assert_same_rows, at, day, make_event, write_tables
from tradetally.reports import queries as reports

JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")
TICK = dt.timedelta(microseconds=1)


def date(days):
    """Return the date at the given day offset from 2024-01-01, a Monday."""
    return JANUARY + dt.timedelta(days)


def make_timestamp(days, hours=0):
    return at(str(JANUARY)) + dt.timedelta(days, hours=hours)


def make_trade(days, amount=1, symbol="SFL", **overrides):
    return make_event(make_timestamp(days), symbol, amount, **overrides)


def make_transfer(ts, seller, buyer, amount=1, item=1):
    return make_event(ts, amount=amount, user_id=buyer, counterparty=seller, item=item)


def make_rates(symbol, rates):
    return [(date(days), rate, symbol) for days, rate in dict(rates).items()]


# One unit of the default symbol is worth 1 USD.
PARITY_RATES = make_rates("SFL", dict.fromkeys(range(70), 1))


@pytest.fixture
def check(spark, tmp_path):
    def assert_report(report, events, expected, rates=PARITY_RATES, **tables):
        data_dir = write_tables(
            tmp_path, market_events=events, exchange_rates=rates, **tables
        )
        assert_same_rows(report(spark, data_dir), expected)

    return assert_report


def test_price_index_chains_matched_items_and_carries_forward_over_gaps(check):
    prices = [
        (0, "a", 1),
        (6, "a", 4),
        (0, "b", 10),
        (7, "a", 16),
        (7, "b", 5),
        (7, "new", 999),
        (21, "a", 1),
    ]
    check(
        reports.project_price_index,
        [make_trade(days, price, item=item) for days, item, price in prices]
        + [make_trade(7, 50, item="b", event="mint")],
        [
            (1, date(0), 2, 0, None, 100.0),
            (1, date(7), 3, 2, 2.0, 200.0),
            (1, date(21), 1, 0, None, 200.0),
        ],
    )


def test_resale_matches_latest_purchase_with_highest_price_as_tiebreaker(check):
    purchases = [
        make_transfer(make_timestamp(0, hours), "mint", "ann", price)
        for hours, price in [(0, 9), (2, 3), (2, 4), (999, 1)]
    ]
    sales = [
        make_transfer(make_timestamp(7), "ann", "bob", 10),
        make_transfer(make_timestamp(7), "ann", "bob", 10, item=2),
    ]
    check(reports.item_resales, purchases + sales, [(1, date(7), 1, 4.0, 10.0, 166.0)])


def test_holdings_carry_over_inactive_weeks_without_precision_loss_from_extreme_price(
    check,
):
    mints = [
        make_trade(0, 99, item=item, user_id="ann", event="mint") for item in (1, 1, 2)
    ]
    ignored = [
        make_trade(35, item=1, event="mint"),
        make_transfer(make_timestamp(35), "ann", "ann"),
        make_transfer(None, "ann", "bob"),
    ]
    tied = [make_transfer(make_timestamp(21), "cy", "bob", price) for price in (3, 5)]
    check(
        reports.weekly_item_holdings,
        [
            *mints,
            *ignored,
            make_transfer(make_timestamp(7), "ann", "bob", "1e20"),
            *tied,
            make_transfer(make_timestamp(28), "bob", "cy", -1),
        ],
        [
            (1, date(0), 1, 3, None),
            (1, date(7), 2, 3, 2e20),
            (1, date(21), 2, 5, 20.0),
            (1, date(28), 2, 4, 15.0),
        ],
    )


def test_round_trip_transfer_nets_to_zero_holdings(check):
    round_trip = [
        make_transfer(make_timestamp(0), "ann", "bob"),
        make_transfer(make_timestamp(1), "bob", "ann"),
    ]
    check(reports.weekly_item_holdings, round_trip, [(1, date(0), 0, 0, None)])


def test_finds_missing_idents_across_block_boundaries(check):
    idents = [
        -(2**63),
        2**14 - 1,
        2**14,
        2**14,
        2**14 + 2,
        2**30 - 1,
        2**30,
        2**46 + 1,
        None,
    ]
    gaps = [
        (1 - 2**63, 2**14 - 2, None),
        (2**14 + 1, 2**14 + 1, 1),
        (2**14 + 3, 2**30 - 2, 2**30 - 2**14 - 4),
    ]
    expected = [
        (*gap, make_timestamp(0), make_timestamp(0))
        for gap in [*gaps, (2**30 + 1, 2**46, 2**46 - 2**30)]
    ]
    check(
        reports.missing_event_numbers,
        [make_trade(0, ident=ident) for ident in idents],
        expected,
    )


def test_counts_rate_lines_that_overlap_or_conflict_with_loaded_rates(check):
    lines = [
        make_rate_line("2024-01-01", 1),
        make_rate_line("2024-01-01", 2),
        make_rate_line("2024-01-01", 2, "NEW"),
        "cut",
    ]
    landing_rows = [
        (line_number, date(0), line) for line_number, line in enumerate(lines)
    ]
    check(
        reports.rate_file_overlaps,
        [],
        [(date(0), 3, 2, 1)],
        rate_json_lines=landing_rows,
    )


def test_top_projects_tie_at_six_decimals_and_report_previous_rank_outside_top_ten(
    check,
):
    first_day_events = [
        make_trade(0, project_id=project) for project in range(1, 11)
    ] + [make_trade(0, "1.0000004", project_id=11)]
    later_events = [
        make_trade(1, 3, project_id=11),
        make_trade(1, -1, project_id=1),
        make_trade(3, 2, project_id=11),
    ]
    expected = [
        (date(0), project, project, 1.0, 1 / 11.0000004, None)
        for project in range(1, 11)
    ]
    expected += [(date(1), 1, 11, 3.0, 1.0, 11), (date(3), 1, 11, 2.0, 1.0, None)]
    check(reports.top_projects_daily, first_day_events + later_events, expected)


def test_active_user_windows_span_exactly_7_and_28_days(check):
    visits = [(0, "ann"), (0, "ann"), (6, ""), (7, ""), (27, ""), (28, ""), (28, None)]
    counts = {
        0: (1, 1, 1, 1),
        6: (1, 1, 2, 2),
        7: (0, 1, 1, 2),
        27: (0, 1, 1, 2),
        28: (0, 1, 1, 1),
    }
    expected = [(1, date(days), *row) for days, row in counts.items()]
    check(
        reports.active_users,
        [make_trade(days, user_id=user) for days, user in visits],
        expected,
    )


def test_session_uses_device_of_first_event_with_nulls_last(check):
    events = [
        make_trade(0, session_id="s", app=None),
        make_trade(0, session_id="s", app="z"),
        make_trade(0, session_id=""),
    ]
    events += [
        make_event(make_timestamp(0) + 1_500_000 * TICK, session_id="s", app="a"),
        make_trade(1, 4, session_id="t", app="z"),
    ]
    check(reports.session_metrics, events, [("z", None, None, 2, 4, 0.75, 7.0)])


def test_trading_ring_requires_three_distinct_timestamps_per_edge(check):
    ring_transfers = [
        make_transfer(make_timestamp(days), *pair)
        for days in range(3)
        for pair in ("ab", "bc", "ca", "cd")
    ]
    infrequent_transfers = [
        make_transfer(make_timestamp(days), "d", "a") for days in (0, 1, 1)
    ] + [make_transfer(make_timestamp(0), "b", "a", 5)]
    check(
        reports.trading_rings,
        ring_transfers + infrequent_transfers,
        [(user, "a", 3, 14.0) for user in "abc"],
    )


def test_round_trip_window_includes_168_hour_boundary(check):
    events = [
        make_transfer(make_timestamp(0), "a", "b", 2),
        make_transfer(make_timestamp(7), "b", "a", 3),
    ]
    events += [
        make_transfer(make_timestamp(0), "a", "b", item=2),
        make_transfer(make_timestamp(7) + TICK, "b", "a", item=2),
    ]
    check(
        reports.round_trip_volume,
        events,
        [(date(0), 1, 1, 2, 2.0, 3.0), (date(7), 1, 1, 2, 3.0, 4.0)],
    )


def test_quote_is_valid_for_exactly_48_hours_from_its_timestamp(check):
    timestamps = [
        make_timestamp(0, 12) - TICK,
        make_timestamp(0, 12),
        make_timestamp(2, 12),
        make_timestamp(2, 12) + TICK,
    ]
    responses = [
        make_response(
            rate, "2024-01-01", make_response_body("2024-01-01", SFL=rate), page=rate
        )
        for rate in (2, 4)
    ]
    expected = [(date(0), 1, 2, 1, 2.0), (date(2), 1, 2, 1, 2.0)]
    check(
        reports.volume_at_quote_time,
        [make_event(ts, amount=8) for ts in timestamps],
        expected,
        rate_responses=responses,
    )


def test_rate_is_forward_filled_for_exactly_seven_days(check):
    metrics = {0: (0, 1, None), 1: (0, 0, 4.0), 8: (1, 0, 4.0), 9: (0, 1, None)}
    expected = [(date(days), 1, 1, *row) for days, row in metrics.items()]
    rates = make_rates("SFL", {1: 2, 5: 0})
    check(
        reports.volume_with_carried_rates,
        [make_trade(days, 8) for days in metrics],
        expected,
        rates,
    )


def test_clean_volume_keeps_latest_version_and_sums_exactly(check):
    offsetting_trades = [make_trade(0, amount) for amount in ("1e18", "50", "-1e18")]
    versions = [
        make_trade(0, amount, ident=1, landed_at=make_timestamp(days))
        for days, amount in [(1, 9), (2, 1), (2, 2)]
    ]
    check(
        reports.clean_daily_volume,
        [*offsetting_trades, *versions, make_trade(0, "n/a")],
        [(date(0), 1, 5, 1, 52.0)],
        PARITY_RATES * 2,
    )


def test_rolling_volume_windows_span_7_and_28_days(check):
    inactive_rows = [
        (1, date(days), 0, 0.0, 5.0 * (days < 7), 5.0, 5.0) for days in range(1, 28)
    ]
    expected = [
        (1, date(0), 1, 5.0, 5.0, 5.0, 5.0),
        *inactive_rows,
        (1, date(28), 1, -1.0, -1.0, -1.0, 4.0),
    ]
    check(
        reports.rolling_project_volume, [make_trade(0, 5), make_trade(28, -1)], expected
    )


def test_activity_spike_requires_28_days_of_history_and_count_strictly_above_threshold(
    check,
):
    bursts = {1: (28, 11), 2: (28, 10), 3: (27, 99)}
    events = [
        make_trade(days, project_id=project)
        for project, (burst_day, size) in bursts.items()
        for days in [0] + [burst_day] * size
    ]
    check(reports.activity_spikes, events, [(1, date(28), 11, 0.0, 0.0)])


def test_cohort_weeks_start_on_monday(check):
    events = [
        make_trade(6, user_id="ann"),
        make_trade(0, user_id="bob"),
        make_trade(7, 5, user_id="ann"),
        make_trade(7, None, user_id="c"),
    ]
    expected = [
        (1, date(0), 0, 2, 2, 1.0, 2.0),
        (1, date(0), 1, 2, 1, 0.5, 5.0),
        (1, date(7), 0, 1, 1, 1.0, None),
    ]
    check(reports.cohort_retention, events, expected)


def test_lifetime_value_breaks_ties_in_ascending_order(check):
    rows = [
        (0, "", 9, "s"),
        (1, "web", 9, "s"),
        (1, "ads", 3, None),
        (2, "app", 3, "t"),
    ]
    events = [
        make_trade(
            days, user_id="u", source=source, project_id=project, session_id=session
        )
        for days, source, project, session in rows
    ]
    check(
        reports.user_lifetime_value,
        events,
        [("u", make_timestamp(0), make_timestamp(2), 4, 2, 3, 4.0, "ads", 3)],
    )


def test_spender_concentration_with_eleven_spenders_and_single_spender(check):
    events = [make_trade(0, 12 if n == 0 else 1, user_id=str(n)) for n in range(11)] + [
        make_trade(0, user_id="a", project_id=2)
    ]
    check(
        reports.spender_concentration,
        events,
        [(1, 11, 22.0, 21 / 22, 110 / 242), (2, 1, 1.0, 1.0, None)],
    )


def test_percentiles_round_rank_up(check):
    events = [make_trade(0, amount) for amount in range(-1, 12)]
    check(reports.trade_size_percentiles, events, [(1, 11, 6.0, 10.0, 11.0, 11.0, 6.0)])


def test_candles_break_timestamp_ties_by_price(check):
    events = [
        make_trade(days, price, item="a")
        for days, price in [(0, 5), (0, 4), (3, 9), (3, 1), (6, 2), (6, 3)]
    ]
    check(
        reports.item_price_candles,
        events,
        [(1, "a", date(0), 4.0, 9.0, 1.0, 3.0, 24.0, 6)],
    )


def test_audience_overlap_counts_distinct_users(check):
    visits = [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("A", 3), (None, 1), (None, 3)]
    events = [
        make_trade(0, user_id=user, project_id=project) for user, project in visits
    ]
    check(reports.project_audience_overlap, events, [(1, 2, 1, 1, 2, 0.5)])


def test_user_linking_ignores_empty_session_ids_and_null_users(check):
    visits = [("c", "s"), ("b", "s"), ("b", "t"), ("B", "t"), ("c", ""), ("d", "")]
    visits += [(None, "t"), (None, "u"), ("d", "u")]
    events = [
        make_trade(0, user_id=user, session_id=session) for user, session in visits
    ]
    check(
        reports.linked_user_groups,
        events,
        [("B", "B", 3), ("b", "B", 3), ("c", "B", 3), ("d", "d", 1)],
    )


def test_future_dated_event_is_not_counted_as_late(check):
    events = [
        make_trade(5, amount, landed_at=make_timestamp(days))
        for days, amount in [(4, None), (5, None), (8, 3), (8, 4)]
    ]
    check(
        reports.late_arrival_revisions,
        events,
        [(date(5), 0, 2, 2, None, 0.5), (date(5), 3, 2, 4, 7.0, 1.0)],
    )


def test_constant_currency_uses_previous_month_mean_rate(check):
    rates = make_rates("SFL", {0: 1, 30: 3, 31: 4}) + make_rates("NEW", {31: 1})
    expected = [(1, JANUARY, 8.0, None, 8.0, 0), (1, FEBRUARY, 3.0, 8.0, 5.0, 1)]
    check(
        reports.constant_currency_growth,
        [make_trade(0, 8), make_trade(31, 8), make_trade(31, 1, "NEW")],
        expected,
        rates,
    )


def test_amounts_in_reporting_currency_require_no_rate(check):
    events = [
        make_trade(days, *payment)
        for days in (0, 1)
        for payment in [(2, "SFL"), ("5e18", "MATIC")]
    ]
    expected = [(date(0), 1, 2, 0, 11.0), (date(1), 1, 2, 1, 5.0)]
    check(
        reports.volume_in_reporting_currency,
        events,
        expected,
        PARITY_RATES + make_rates("MATIC", {0: 3}),
    )


def test_rollup_distinguishes_null_groups_from_subtotals(check):
    expected = [
        ("symbol", JANUARY, None, "SFL", 1, 1, 2.0),
        ("symbol", JANUARY, None, None, 1, 1, None),
    ]
    expected += [
        (level, JANUARY, None, None, 2, 1, 2.0) for level in ("project", "month")
    ]
    events = [
        make_trade(0, 2, symbol, project_id=None, user_id="u")
        for symbol in ("SFL", None)
    ]
    check(
        reports.volume_rollup,
        events,
        [*expected, ("total", None, None, None, 2, 1, 2.0)],
    )


def test_cube_normalizes_dimension_values(check):
    events = [
        make_trade(0, country=" na", device_type=" ", event="SALE "),
        make_trade(0, country="NA", event="sale"),
    ]
    group_keys = itertools.product(["NA", None], [None, None], ["sale", None])
    check(
        reports.volume_by_country_device,
        events,
        [
            (grouping_id, *labels, 2, 2.0)
            for grouping_id, labels in enumerate(group_keys)
        ],
    )


def test_duplicate_rate_inflation_counts_zero_rate_rows(check):
    rates = [(date(0), rate, "SFL") for rate in (2, 4, 0)] + make_rates("ONE", {0: 1})
    check(
        reports.duplicate_rate_inflation,
        [make_trade(0, 8), make_trade(0, 1, "ONE")],
        [(date(0), 1, 1, 2, 4, 7.0, 3.0)],
        rates,
    )


def test_implied_rates_use_nested_medians(check):
    trades = [
        (0, 1, "SFL"),
        (1, 3, "SFL"),
        (6, 10, "ODD"),
        (6, 20, "ODD"),
        (7, 99, "ODD"),
    ]
    check(
        reports.implied_rates,
        [make_trade(*row, item="a") for row in trades],
        [("ODD", date(0), 2, 1, 7.5)],
    )


def test_rate_gaps_include_invalid_rates_but_exclude_leading_and_trailing_days(check):
    rates = make_rates("SFL", {1: 2, 2: 0, 3: math.inf, 5: 3, 6: 3, 8: None})
    check(
        reports.rate_gaps,
        [make_trade(days) for days in range(9)],
        [("SFL", date(2), date(4), 3, 2.0, 3.0, 3)],
        rates,
    )


def test_rate_spike_requires_more_than_threefold_deviation_and_four_neighbours(check):
    neighbour_rates = {0: 1, 6: 1, 8: 3, 14: 3}
    rates = make_rates("A", neighbour_rates | {7: 6.5}) + make_rates(
        "B", neighbour_rates | {7: 6}
    )
    rates += make_rates("C", {-1: 1, 6: 1, 7: 99, 8: 1, 9: 1})
    check(reports.rate_spikes, [], [("A", date(7), 6.5, 2.0, 4)], rates)


def test_returns_span_month_boundaries_but_drawdown_resets(check):
    expected = [
        ("A", JANUARY, 1, 0, None, 1.0),
        ("A", FEBRUARY, 3, 2, math.log(2) * math.sqrt(2), 0.25),
    ]
    check(
        reports.rate_volatility,
        [],
        expected,
        make_rates("A", {30: 1, 31: 2, 32: 1, 34: 4}),
    )


def test_beta_requires_ten_paired_returns(check):
    market_log_rates = [0.1 * (days % 2) for days in range(11)]
    correlated_rates = {
        days: math.exp(2 * log_rate + 0.01 * days)
        for days, log_rate in enumerate(market_log_rates)
    }
    rates = (
        make_rates("MATIC", enumerate(map(math.exp, market_log_rates)))
        + make_rates("A", correlated_rates)
        + make_rates("B", correlated_rates)[1:]
    )
    check(reports.rate_market_beta, [], [("A", 10, 0.01, 2.0, 1.0)], rates)


def test_detects_stale_and_future_dated_quotes(check):
    responses = [
        make_response(days, str(date(days)), make_response_body("2024-01-02", A=1))
        for days in (0, 1, 4)
    ]
    responses.append(
        make_response(9, "2024-01-03", make_response_body("2024-01-03", B=1))
    )
    check(reports.stale_quotes, [], [("A", 3, 1, 1, 3, 1)], rate_responses=responses)


def test_unpriced_event_gets_first_matching_reason(check):
    events = [
        make_event(None, None),
        make_event(None, "X", None),
        make_trade(0, "n/a", "X"),
        make_trade(1, 2, "X"),
        make_trade(99, 3),
    ]
    expected = [
        (None, "no_symbol", Decimal(1), None),
        ("X", "no_date", None, None),
        ("X", "no_amount", None, date(0)),
    ]
    expected += [
        ("X", "never_quoted", Decimal(2), date(1)),
        ("SFL", "no_rate_that_day", Decimal(3), date(99)),
    ]
    check(
        reports.unpriced_currencies,
        events,
        [
            (*key, 1, 1, total, event_date, event_date)
            for *key, total, event_date in expected
        ],
    )


def test_zero_rate_is_a_fail_fast_error_even_for_zero_amount(check):
    events = [make_trade(0, amount) for amount in (0, None, "", True, "1e29")]
    expected = [
        ("zero_rate", date(0), 1, "SFL", 1),
        ("bad_amount", date(0), 1, "SFL", 3),
    ]
    check(
        reports.strict_run_blockers,
        events,
        expected,
        PARITY_RATES + make_rates("SFL", {0: 0}) * 2,
    )


def test_alias_candidates_normalize_only_ascii_and_require_same_day_rate(check):
    events = [make_trade(days, 1, " s.fl") for days in (0, 0, 1, 99)] + [
        make_trade(0, 1, "\N{CYRILLIC CAPITAL LETTER DZE}FL")
    ]
    check(reports.symbol_alias_candidates, events, [(" s.fl", "SFL", 3, 2)])


def test_unit_scale_audit_requires_majority_of_events_in_base_units(check):
    payloads = [
        f'{{"currencyValueDecimal":"2","baseUnits":"{units}"}}'
        for units in ("2", "2000000", "1e-10")
    ]
    check(
        reports.unit_scale_audit,
        [make_trade(0, nums=payload) for payload in payloads],
        [("SFL", 2, 1, 0, False)],
    )


def test_json_profile_includes_only_top_level_fields(check):
    payloads = ['{"\\u0061":"1","b":{"c":1}}', '{"a":"x","A":null}', "[1]", "{}"]
    fields = [
        ("a", "string", 2, 0, 1),
        ("b", "object", 1, 0, 0),
        ("A", "null", 1, 1, 1),
    ]
    fields.append((None, "not_object", 1, 2, 2))
    expected = [
        ("props", *field, date(first), date(last)) for *field, first, last in fields
    ]
    check(
        reports.json_member_profile,
        [make_trade(n, props=payload, nums=None) for n, payload in enumerate(payloads)],
        expected,
    )


def test_manifest_counts_cross_file_duplicates_and_rejects_byte_order_mark(check):
    landing_files = {
        "a.csv": [HEADER, make_event_line(), "", "cut"],
        "b.csv": ["cut", make_event_line()],
        "c.csv": [HEADER],
    }
    lines = [
        (name, n, make_timestamp(0), line)
        for name, file_lines in landing_files.items()
        for n, line in enumerate(file_lines, 1)
    ]
    expected = [
        ("events", "a.csv", 4, 2, 1, 4, 1, False),
        ("events", "b.csv", 2, 1, 0, None, 1, True),
    ]
    expected += [("events", "c.csv", 1, 0, 0, None, 0, True)]
    expected += [("rates", "raw/exchange-rates/2024-01-01.json", 1, 1, 1, 7, 0, False)]
    bom_lines = [(7, date(0), f"﻿{make_rate_line()}")]
    check(
        reports.landing_file_manifest,
        [],
        expected,
        event_csv_lines=lines,
        rate_json_lines=bom_lines,
    )
