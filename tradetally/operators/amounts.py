"""Derive each event's date, and parse its currency and exact amount from its two JSON columns.

JSON parsing dominates the cost of any report. It is skipped for events that already have the derived columns,
so a table materialized from `with_amounts` can serve every report without scanning the JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.functions.currency import (
    MAX_CURRENCY_DECIMALS,
    rate_symbol,
    shift_decimal_point,
    to_whole_units,
)
from tradetally.functions.dates import utc_day
from tradetally.functions.json_text import get_json_member
from tradetally.functions.numbers import number
from tradetally.operators.joins import join_lookup
from tradetally.operators.projection import compute_once

_DERIVED_COLUMNS = {"date", "raw_symbol", "symbol", "amount_text", "amount"}


def raw_symbol() -> Column:
    """Extract the raw currency symbol from `props`."""
    return get_json_member(F.col("props"), "currencySymbol")


def amount_text() -> Column:
    """Extract the raw amount string from `nums`."""
    return get_json_member(F.col("nums"), "currencyValueDecimal")


def is_bad_amount() -> Column:
    """Check whether a row from `with_amounts` has an amount that is present but not a valid number."""
    return F.col("amount_text").isNotNull() & F.col("amount").isNull()


def with_props_fields(events: DataFrame, *props_fields: str) -> DataFrame:
    """Add the given `props` fields as string columns of the same name, unless already present."""
    missing = {
        name: get_json_member(F.col("props"), name)
        for name in props_fields
        if name not in events.columns
    }
    return compute_once(events, **missing) if missing else events


def with_symbols(events: DataFrame) -> DataFrame:
    """Add `date`, `raw_symbol` and `symbol` without parsing the amounts."""
    if _DERIVED_COLUMNS.issubset(events.columns):
        return events
    extracted = compute_once(events, raw_symbol=raw_symbol())
    return extracted.withColumns(
        {"date": utc_day("ts"), "symbol": rate_symbol(F.col("raw_symbol"))}
    )


def with_amounts(events: DataFrame, *props_fields: str) -> DataFrame:
    """Add `date`, `raw_symbol`, `symbol`, `amount_text`, `amount` and any requested `props` fields.

    The amount is in whole currency units and rounded per row. It is null if missing or invalid.
    """
    events = with_props_fields(events, *props_fields)
    if _DERIVED_COLUMNS.issubset(events.columns):
        return events
    raw_symbol_col = F.col("raw_symbol")
    return compute_once(
        _with_raw_amounts(events),
        raw_symbol=raw_symbol_col,
        symbol=rate_symbol(raw_symbol_col),
        amount_text=F.col("amount_text"),
        amount=to_whole_units(raw_symbol_col, F.col("amount")),
    )


def with_amounts_from_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `with_amounts` columns using a lookup table of aliases and unit powers, with one rule per raw symbol.

    Rules are not applied transitively. A null or out-of-range power is treated as 0.
    """
    power = F.col("unit_power")
    scaled = F.when(
        power.between(1, MAX_CURRENCY_DECIMALS),
        shift_decimal_point(F.col("amount"), power),
    )
    return (
        join_lookup(
            _with_raw_amounts(events), rules.dropna(subset="raw_symbol"), ["raw_symbol"]
        )
        .withColumns(
            {
                "symbol": F.coalesce("rate_symbol", "raw_symbol"),
                "amount": F.coalesce(scaled, "amount"),
            }
        )
        .drop("rate_symbol", "unit_power")
    )


def fail_on_bad_amounts(events: DataFrame) -> DataFrame:
    """Make queries that read `amount` raise an error on invalid values instead of returning null."""
    error = F.raise_error(F.concat(F.lit("bad amount: "), F.col("amount_text")))
    return events.withColumn(
        "amount", F.when(is_bad_amount(), error).otherwise(F.col("amount"))
    )


def _with_raw_amounts(events: DataFrame) -> DataFrame:
    extracted = events.withColumns(
        {
            "date": utc_day("ts"),
            "raw_symbol": raw_symbol(),
            "amount_text": amount_text(),
        }
    )
    return extracted.withColumn("amount", number(F.col("amount_text")))
