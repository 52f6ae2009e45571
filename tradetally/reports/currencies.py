"""Currency reports: volatility, market beta and exchange rates implied by trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.dates import month_start, week_start
from tradetally.operators.joins import join_lookup
from tradetally.operators.order_statistics import exact_medians
from tradetally.operators.pricing import with_usd_values
from tradetally.operators.returns import plausible_returns, with_returns
from tradetally.operators.selection import all_not_null
from tradetally.sinks.scratch import materialize


def rate_volatility(rates: DataFrame) -> DataFrame:
    """Compute the standard deviation of daily log returns and the maximum drawdown per symbol and month.

    Drawdown is reported as a trough-to-peak price ratio. Price is the inverse of the rate, so their log returns
    differ only in sign and the peak price corresponds to the lowest rate.
    """
    month_to_date_window = Window.partitionBy("symbol", "month").orderBy("date")
    return (
        with_returns(rates)
        .withColumn("month", month_start("date"))
        .withColumn(
            "share_of_peak", F.min("rate").over(month_to_date_window) / F.col("rate")
        )
        .groupBy("symbol", "month")
        .agg(
            F.count("*").cast("int").alias("num_days"),
            F.count("rate_return").cast("int").alias("num_returns"),
            F.stddev_samp("rate_return").alias("volatility"),
            F.min("share_of_peak").alias("trough_ratio"),
        )
    )


def rate_market_beta(
    rates: DataFrame, market_symbol: str, min_days: int = 10
) -> DataFrame:
    """Fit a least-squares regression of each symbol's daily returns on those of `market_symbol`."""
    is_market = F.col("symbol") == market_symbol
    market_returns = plausible_returns(rates.filter(is_market)).select(
        "date", F.col("rate_return").alias("market")
    )

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    covariance = F.covar_pop("rate_return", "market")
    beta = F.try_divide(covariance, F.var_pop("market"))
    return (
        join_lookup(
            plausible_returns(rates.filter(~is_market)),
            market_returns,
            ["date"],
            "inner",
        )
        .groupBy("symbol")
        .agg(
            F.count("*").cast("int").alias("num_days"),
            (F.avg("rate_return") - beta * F.avg("market")).alias("alpha"),
            beta.alias("beta"),
            F.try_divide(beta * covariance, F.var_pop("rate_return")).alias(
                "r_squared"
            ),
            (has_variance("rate_return") & has_variance("market")).alias("both_vary"),
        )
        .filter((F.col("num_days") >= min_days) & F.col("both_vary"))
        .drop("both_vary")
    )


def implied_rates(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate weekly rates for unpriced currencies from items that also traded in priced currencies that week.

    Each unpriced payment, divided by its item's median USD price, is one observation of the rate. The
    implied rate is the exact median of these observations.
    """
    item_week_key = ["project_id", "item", "week_start"]
    symbol_week_key = ["symbol", "week_start"]
    payments = materialize(
        with_usd_values(events.filter(all_not_null("ts", "project_id")), rates, "item")
        .dropna(subset=["symbol", "item"])
        .filter(F.col("amount") > 0)
        .withColumn("week_start", week_start("date"))
        .select(*item_week_key, "symbol", F.col("amount").cast("double"), "usd_value")
    )
    is_priced = F.col("usd_value").isNotNull()
    unpriced = payments.filter(~is_priced)
    unpriced_keys = unpriced.select(*item_week_key).distinct()
    priced = materialize(
        join_lookup(payments.filter(is_priced), unpriced_keys, item_week_key, "semi")
    )
    observations = materialize(
        join_lookup(
            unpriced,
            exact_medians(priced, item_week_key, "usd_value", "price"),
            item_week_key,
            "inner",
        ).select(
            *item_week_key, "symbol", (F.col("amount") / F.col("price")).alias("rate")
        )
    )
    counts = observations.groupBy(*symbol_week_key).agg(
        F.count("*").alias("num_observations"),
        F.count_distinct("project_id", "item").alias("num_items"),
    )
    return counts.join(
        exact_medians(observations, symbol_week_key, "rate", "implied_rate"),
        symbol_week_key,
    )
