"""Item price reports in USD, across all traded currencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.dates import utc_day, week_start
from tradetally.operators.as_of import join_as_of
from tradetally.operators.pricing import positive_trades
from tradetally.operators.selection import all_not_null
from tradetally.operators.transfers import is_purchase_or_sale, extract_priced_transfers
from tradetally.sinks.scratch import materialize

_ITEM_KEY = ["project_id", "item"]


def item_price_candles(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute weekly open, high, low and close (OHLC) prices for each item from its purchases and sales."""
    sort_key = F.struct("ts", "usd_value")
    return (
        _item_trades(events, rates)
        .groupBy(*_ITEM_KEY, "week_start")
        .agg(
            F.min(sort_key)["usd_value"].alias("open_usd"),
            F.max("usd_value").alias("high_usd"),
            F.min("usd_value").alias("low_usd"),
            F.max(sort_key)["usd_value"].alias("close_usd"),
            F.sum("usd_value").alias("volume_usd"),
            F.count("*").alias("num_trades"),
        )
    )


def project_price_index(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute a weekly chained price index per project (first week = 100), controlling for the mix of items sold.

    `price_change` is the geometric mean of the price ratios of items traded in both the current and the previous
    week. The index compounds these ratios and is unchanged in weeks with no matched items.
    """
    previous_week_window = (
        Window.partitionBy(*_ITEM_KEY)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    cumulative_window = Window.partitionBy("project_id").orderBy("week_start")
    return (
        _item_trades(events, rates)
        .groupBy(*_ITEM_KEY, "week_start")
        .agg(F.avg(F.ln("usd_value")).alias("log_price"))
        .withColumn(
            "change", F.col("log_price") - F.max("log_price").over(previous_week_window)
        )
        .groupBy("project_id", "week_start")
        .agg(
            F.count("*").alias("num_items"),
            F.count("change").alias("num_matched"),
            F.avg("change").alias("change"),
        )
        .withColumns(
            {
                "price_change": F.exp("change"),
                "price_index": 100
                * F.exp(
                    F.sum(F.coalesce("change", F.lit(0.0))).over(cumulative_window)
                ),
            }
        )
        .drop("change")
    )


def item_resales(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Summarize resales of previously purchased items per project and week, as a measure of speculation.

    An as-of join matches each sale to the seller's latest purchase of that item, with ties broken by highest price,
    to report cost, proceeds and holding period. Only transfers with a positive USD value are included.
    """
    transfers = extract_priced_transfers(
        events.filter(all_not_null("project_id")), rates, "item"
    ).dropna(subset="item")
    trades = materialize(
        transfers.filter(F.col("usd_value") > 0).select(
            *_ITEM_KEY, "buyer", "seller", "ts", "usd_value"
        )
    )
    sales = trades.groupBy(*_ITEM_KEY, F.col("seller").alias("owner"), "ts").agg(
        F.count("*").alias("count"), F.sum("usd_value").alias("proceeds")
    )
    purchases = trades.select(
        *_ITEM_KEY, F.col("buyer").alias("owner"), "ts", "usd_value"
    )
    num_sales = F.col("count")
    hours_held = (F.unix_micros("ts") - F.unix_micros("latest.ts")) / 3600e6
    return (
        join_as_of(sales, purchases, [*_ITEM_KEY, "owner"], "ts")
        .dropna(subset="latest")
        .groupBy("project_id", week_start(utc_day("ts")).alias("week_start"))
        .agg(
            F.sum(num_sales).alias("num_resales"),
            F.sum(num_sales * F.col("latest.usd_value")).alias("cost_usd"),
            F.sum("proceeds").alias("proceeds_usd"),
            (F.sum(num_sales * hours_held) / F.sum(num_sales)).alias("mean_hours_held"),
        )
    )


def _item_trades(events: DataFrame, rates: DataFrame) -> DataFrame:
    trades = positive_trades(
        events.filter(is_purchase_or_sale() & all_not_null("project_id")), rates, "item"
    )
    return trades.dropna(subset="item").withColumn("week_start", week_start("date"))
