"""USD conversion using one rate per date and symbol.

The *daily rate* is the maximum positive, finite rate for a date and symbol. An event's *USD value* is its
amount divided by its daily rate; if either is missing, the event is *unpriced*. Unlike in the volume report,
duplicate rate rows do not cause join fan-out here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.functions.numbers import is_positive_finite
from tradetally.operators.amounts import with_amounts, with_symbols
from tradetally.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_lookup,
    narrow_row_count,
)
from tradetally.operators.selection import all_not_null
from tradetally.sinks.scratch import ScratchSpace

RATE_KEY = ["date", "symbol"]


def get_daily_rates(rates: DataFrame) -> DataFrame:
    """Return one `rate` per non-null date and symbol."""
    valid_rates = rates.filter(
        all_not_null(*RATE_KEY) & is_positive_finite(F.col("rate"))
    )
    return valid_rates.groupBy(*RATE_KEY).agg(F.max("rate").alias("rate"))


def get_daily_rates_for_events(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the daily rates for pricing individual events, with a broadcast hint if they are small enough.

    The rate service quotes far more symbols than a marketplace trades. Rates too large to broadcast are therefore
    filtered to the keys present in the events, which costs an extra scan but avoids shuffling every event.
    """
    size_estimate = narrow_row_count("symbol")
    if fits_broadcast(rates.agg(size_estimate).first()[0]):
        return F.broadcast(get_daily_rates(rates))
    scratch = ScratchSpace.until_exit(events.sparkSession)
    event_keys = broadcast_if_small(
        *scratch.keep_measured(
            with_symbols(events).select(*RATE_KEY).distinct(), size_estimate
        )
    )
    return broadcast_if_small(
        *scratch.keep_measured(
            get_daily_rates(join_lookup(rates, event_keys, RATE_KEY, "semi")),
            size_estimate,
        )
    )


def with_usd_values(
    events: DataFrame, rates: DataFrame, *props_fields: str
) -> DataFrame:
    """Add the daily `rate` and `usd_value` to the output of `with_amounts`."""
    events_with_rates = join_lookup(
        with_amounts(events, *props_fields),
        get_daily_rates_for_events(events, rates),
        RATE_KEY,
    )
    return events_with_rates.withColumn(
        "usd_value", F.col("amount").cast("double") / F.col("rate")
    )


def positive_trades(
    events: DataFrame, rates: DataFrame, *props_fields: str
) -> DataFrame:
    """Return the events with a positive USD value, which excludes refunds and unpriced events."""
    return with_usd_values(events, rates, *props_fields).filter(F.col("usd_value") > 0)


def sum_amounts(amounts: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Compute `num_events`, `num_amounts`, `amount` (summed exactly, then cast to double) and `extra_aggs` per `keys`."""
    return amounts.groupBy(*keys).agg(
        F.count("*").alias("num_events"),
        F.count("amount").alias("num_amounts"),
        F.sum("amount").cast("double").alias("amount"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def amount_totals(events: DataFrame, *keys: str) -> DataFrame:
    """Aggregate events by date, symbol and `keys` using `sum_amounts`."""
    return sum_amounts(with_amounts(events), *RATE_KEY, *keys)


def with_usd_totals(totals: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Add `rate`, `usd_value` and `num_priced` to the output of `amount_totals`, given one rate per date and symbol."""
    return join_lookup(totals, daily_rates, RATE_KEY).withColumns(
        {
            "usd_value": F.col("amount") / F.col("rate"),
            "num_priced": F.nvl2("rate", "num_amounts", F.lit(0)),
        }
    )


def usd_totals(events: DataFrame, rates: DataFrame, *keys: str) -> DataFrame:
    """Return USD totals per date, symbol and `keys`.

    Aggregating first avoids shuffling individual events for the rate join.
    """
    return with_usd_totals(amount_totals(events, *keys), get_daily_rates(rates))
