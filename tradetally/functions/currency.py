"""Normalize event currency symbols and amounts to match the exchange rate data."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradetally.schemas import AMOUNT

# Maps event symbols to the rate service's symbols where they differ.
SYMBOL_ALIASES = {"USDC.E": "USDCE"}
# Currencies whose amounts arrive in base units, i.e. scaled by 10^decimals.
CURRENCY_DECIMALS = {"MATIC": 18}
MAX_CURRENCY_DECIMALS = 18


def rate_symbol(
    raw_symbol: Column, aliases: Mapping[str, str] = SYMBOL_ALIASES
) -> Column:
    """Return the symbol to use for rate lookups. Matching is exact, and aliases are not transitive."""
    return F.coalesce(
        *(F.when(raw_symbol == symbol, alias) for symbol, alias in aliases.items()),
        raw_symbol
    )


def shift_decimal_point(amount: Column, places: Column) -> Column:
    """Divide by 10^`places`, for `places` from 0 to 18, and round to nine decimal places, half away from zero.

    An integer divisor preserves all nine decimal places; multiplying by a decimal fraction would lose one.
    """
    divisor = F.pow(F.lit(10), places).cast("long")
    return (amount / divisor).cast(AMOUNT)


def to_whole_units(
    raw_symbol: Column, amount: Column, decimals: Mapping[str, int] = CURRENCY_DECIMALS
) -> Column:
    """Convert an amount from base units to whole currency units. Currencies not in `decimals` are unchanged."""
    scaled = (
        F.when(raw_symbol == symbol, shift_decimal_point(amount, F.lit(places)))
        for symbol, places in decimals.items()
    )
    return F.coalesce(*scaled, amount)
