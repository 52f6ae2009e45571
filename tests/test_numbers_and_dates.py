import time
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import at, day, make_df, collect_tuples
from tradetally.functions.currency import (
    rate_symbol,
    shift_decimal_point,
    to_whole_units,
)
from tradetally.functions.dates import (
    event_time,
    instant,
    is_rfc_3339,
    strict_date,
    utc_day,
    written_day,
)
from tradetally.functions.numbers import integer, number, sorted_array_median
from tradetally.schemas import AMOUNT


def apply_column_function(spark, func, inputs):
    df = make_df(spark, "text string", [(text,) for text in inputs])
    return dict(collect_tuples(df.select("text", func(F.col("text")))))


def test_numbers_are_exact_and_rounded_half_away_from_zero(spark):
    expected = {
        "1e-7": "0.0000001",
        "0.0000000005": "0.000000001",
        "-0.0000000005": "-0.000000001",
        "0.00000000049999999999999": "0",
        " +12.5 ": "12.5",
        ".75": "0.75",
        "3.": "3",
        "2.5E+2": "250",
        "9" * 29 + ".999999999": "9" * 29 + ".999999999",
        "0" * 60 + "1": "1",
        "0e99": "0",
        "5e-10": "0.000000001",
        "1" + "0" * 60 + "e-60": "1",
        "7e-99999999999": "0",
    }
    assert apply_column_function(spark, number, expected) == {
        text: Decimal(value) for text, value in expected.items()
    }


def test_extreme_exponents_parse_quickly(spark):
    inputs = [f"{digits}e{sign}999999" for digits in range(1, 300) for sign in "+-"]
    start_time = time.monotonic()
    assert set(apply_column_function(spark, number, inputs).values()) == {0, None}
    assert time.monotonic() - start_time < 10


def test_invalid_or_out_of_range_numbers_parse_to_null(spark):
    inputs = [
        "",
        " ",
        ".",
        "abc",
        "NaN",
        "true",
        "1e",
        "12,5",
        "1 2",
        "\t1",
        "1\n",
        "１",
        "0x10",
        "1e29",
        None,
    ]
    assert set(
        apply_column_function(
            spark, number, [*inputs, "9" * 29 + ".9999999995", "1e99999999999"]
        ).values()
    ) == {None}


def test_integer_parsing_is_strict_and_limited_to_64_bits(spark):
    expected = {
        "+7": 7,
        "007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        " 7": None,
        "7.0": None,
        "p-7": None,
    }
    assert apply_column_function(spark, integer, expected) == expected


def test_to_whole_units_rounds_after_division(spark):
    expected = {
        "3000000000000000000": "3",
        "500000000": "1e-9",
        "499999999": "0",
        "-1500000000": "-2e-9",
    }
    actual = apply_column_function(
        spark, lambda text: to_whole_units(F.lit("MATIC"), number(text)), expected
    )
    assert actual == {text: Decimal(value) for text, value in expected.items()}


def test_shift_decimal_point_is_exact_for_every_unit_power(spark):
    amount = Decimal("12345678901234567890123456789.987654321")
    shifted_df = spark.range(19).select(
        shift_decimal_point(F.lit(str(amount)).cast(AMOUNT), F.col("id"))
    )
    unscaled = int(str(amount).replace(".", ""))
    expected = [
        Decimal(f"{(unscaled + 10**power // 2) // 10**power}e-9") for power in range(19)
    ]
    assert [value for (value,) in collect_tuples(shifted_df)] == expected


def test_aliases_match_exactly(spark):
    expected = {
        "USDC.E": "USDCE",
        "usdc.e": "usdc.e",
        "USDC.E ": "USDC.E ",
        "": "",
        None: None,
    }
    assert apply_column_function(spark, rate_symbol, expected) == expected


def test_medians_of_sorted_arrays(spark):
    df = make_df(
        spark,
        "values array<double>",
        [([],), ([4.0],), ([1.0, 2.0],), ([1.0, 2.0, 9.0],)],
    )
    assert collect_tuples(df.select(sorted_array_median(F.col("values")))) == [
        (None,),
        (4.0,),
        (1.5,),
        (2.0,),
    ]


def test_strict_dates(spark):
    nonexistent_dates = ["2024-02-30", "2023-02-29", "0000-01-01"]
    invalid = [
        *nonexistent_dates,
        "2024-4-5",
        " 2024-01-18",
        "2024-04-09\n",
        "２０２４-04-09",
        None,
    ]
    expected = dict.fromkeys(invalid) | {
        text: day(text) for text in ("2024-02-29", "0001-01-01", "9999-12-31")
    }
    assert apply_column_function(spark, strict_date, expected) == expected


def test_event_time_defaults_to_utc_without_offset(spark):
    expected = {
        "2024-04-15 10:00:00": at("2024-04-15 10:00"),
        "2024-04-15T10:00:00.123456Z": at("2024-04-15 10:00:00.123456"),
        "2024-04-15 10:00:00.5+05:30": at("2024-04-15 04:30:00.5"),
        "2024-04-15T10:00:00-00:30": at("2024-04-15 10:30"),
        "2024-04-15T10:00:00-23:59": at("2024-04-16 09:59"),
        "2024-04-15 10:00:00.1234567": None,
        "2024-04-15 24:00:00": None,
        "2024-04-31 10:00:00": None,
        "2024-04-15 10:00": None,
        "2024-04-15 10:00:00 UTC": None,
        "15/04/2024 10:00": None,
    }
    assert apply_column_function(spark, event_time, expected) == expected


def test_quote_timestamp_preserves_local_date(spark):
    text = "2024-04-15T23:30:00.1234569-05:00"
    assert apply_column_function(spark, written_day, [text]) == {
        text: day("2024-04-15")
    }
    assert apply_column_function(spark, instant, [text]) == {
        text: at("2024-04-16 04:30:00.123456")
    }


def test_is_rfc_3339_requires_t_separator_offset_and_valid_date(spark):
    invalid = ["2024-04-15 00:00:00Z", "2024-04-15T00:00:00", "2024-02-30T00:00:00Z"]
    expected = dict.fromkeys(invalid, False) | {"2024-04-15T00:00:00Z": True}
    assert apply_column_function(spark, is_rfc_3339, expected) == expected


def test_utc_day_rolls_over_at_midnight_including_before_epoch(spark):
    timestamps = [
        "2024-04-15 00:00",
        "2024-04-15 23:59:59.999999",
        "1969-12-31 23:59:59.999999",
    ]
    days_df = make_df(spark, "ts timestamp", [(at(ts),) for ts in timestamps]).select(
        utc_day("ts")
    )
    assert collect_tuples(days_df) == [(day(ts[:10]),) for ts in timestamps]
