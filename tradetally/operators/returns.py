"""Daily log returns of exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetally.operators.pricing import get_daily_rates

# An absolute daily log return above this threshold is treated as a bad quote.
MAX_PLAUSIBLE_RETURN = 0.5


def with_returns(rates: DataFrame) -> DataFrame:
    """Return daily rates with the one-day log return `rate_return`, null if the previous day has no rate."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    is_consecutive_day = F.datediff("date", F.lag("date").over(symbol_window)) == 1
    log_return = F.ln(F.col("rate") / F.lag("rate").over(symbol_window))
    return get_daily_rates(rates).withColumn(
        "rate_return", F.when(is_consecutive_day, log_return)
    )


def plausible_returns(rates: DataFrame) -> DataFrame:
    """Return `symbol`, `date` and `rate_return`, excluding outliers and null returns."""
    filtered = with_returns(rates).filter(F.abs("rate_return") <= MAX_PLAUSIBLE_RETURN)
    return filtered.select("symbol", "date", "rate_return")
