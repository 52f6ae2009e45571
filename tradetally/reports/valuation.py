"""Variants of the daily volume report that use alternative counting and valuation rules."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.dates import to_micros, month_start, utc_day
from tradetally.operators.amounts import with_amounts
from tradetally.operators.as_of import join_as_of
from tradetally.operators.joins import join_lookup
from tradetally.operators.pricing import (
    amount_totals,
    get_daily_rates,
    with_usd_totals,
    sum_amounts,
    usd_totals,
)
from tradetally.operators.quotes import latest_valid_quotes
from tradetally.operators.selection import all_not_null
from tradetally.operators.volume import REPORT_KEY


def clean_daily_volume(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute daily volume and unpriced event counts after deduplicating events and rates.

    For each ident, the row with the latest `landed_at` is kept, with ties broken by the greatest amount, ts,
    project and symbol. Rows with a null ident are not deduplicated.
    """
    ordering_columns = ["landed_at", "amount", "ts", "project_id", "symbol"]
    has_ident = F.col("ident").isNotNull()
    latest = (
        with_amounts(events.filter(has_ident))
        .groupBy("ident")
        .agg(F.max(F.struct(*ordering_columns)).alias("row"))
    )
    deduplicated = latest.select("row.*").union(
        with_amounts(events.filter(~has_ident)).select(*ordering_columns)
    )
    totals = sum_amounts(
        deduplicated.withColumn("date", utc_day("ts")), *REPORT_KEY, "symbol"
    )
    return (
        with_usd_totals(totals, get_daily_rates(rates))
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("num_events").alias("num_transactions"),
            F.sum(F.col("num_events") - F.col("num_priced")).alias("num_unpriced"),
            F.sum("usd_value").alias("total_volume_usd"),
        )
    )


def volume_with_carried_rates(
    events: DataFrame, rates: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Compute daily volume, forward-filling missing daily rates for up to `max_age_days`.

    Each rate is exploded into one row per day it covers, so pricing only needs an equi-join on date and symbol.
    """
    days_to_next = F.datediff(
        F.lead("date").over(Window.partitionBy("symbol").orderBy("date")), "date"
    )
    filled_rates = (
        get_daily_rates(rates)
        .withColumn("last_age", F.least(days_to_next - 1, F.lit(max_age_days)))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "last_age")))
        .select(F.date_add("date", "age").alias("date"), "symbol", "rate", "age")
    )
    return (
        with_usd_totals(amount_totals(events, "project_id"), filled_rates)
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("num_events").alias("num_transactions"),
            F.sum(F.when(F.col("age") > 0, F.col("num_priced")).otherwise(0)).alias(
                "num_carried"
            ),
            F.sum(F.col("num_events") - F.col("num_priced")).alias("num_unpriced"),
            F.sum("usd_value").alias("total_volume_usd"),
        )
    )


def volume_at_quote_time(
    events: DataFrame,
    responses: DataFrame,
    max_age: dt.timedelta = dt.timedelta(hours=48),
) -> DataFrame:
    """Compute daily volume, pricing each event at its as-of quote if that quote is at most `max_age` old."""
    timestamp_totals = sum_amounts(with_amounts(events), "symbol", "ts", "project_id")
    quotes = latest_valid_quotes(responses).select(
        "symbol", F.col("quoted_at").alias("ts"), "rate"
    )
    is_fresh = F.unix_micros("ts") - F.unix_micros("latest.ts") <= to_micros(max_age)
    return (
        join_as_of(timestamp_totals, quotes, ["symbol"], "ts")
        .groupBy(utc_day("ts").alias("date"), "project_id")
        .agg(
            F.sum("num_events").alias("num_transactions"),
            F.sum(F.when(is_fresh, F.col("num_amounts")).otherwise(0)).alias(
                "num_priced"
            ),
            F.sum(F.when(is_fresh, F.col("amount") / F.col("latest.rate"))).alias(
                "total_volume_usd"
            ),
        )
    )


def volume_in_reporting_currency(
    events: DataFrame, rates: DataFrame, currency: str
) -> DataFrame:
    """Compute daily volume in `currency` using USD cross rates. Trades already in `currency` need no rate."""
    currency_rates = get_daily_rates(rates.filter(F.col("symbol") == currency))
    cross_rates = currency_rates.select("date", F.col("rate").alias("cross_rate"))
    converted_amount = F.col("usd_value") * F.col("cross_rate")
    reporting_amount = F.when(F.col("symbol") == currency, F.col("amount")).otherwise(
        converted_amount
    )
    return (
        join_lookup(usd_totals(events, rates, "project_id"), cross_rates, ["date"])
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("num_events").alias("num_transactions"),
            F.sum(
                F.col("num_events") - F.nvl2(reporting_amount, "num_amounts", F.lit(0))
            ).alias("num_unconverted"),
            F.sum(reporting_amount).alias("total_volume"),
        )
    )


def constant_currency_growth(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each project's monthly volume, previous-month volume and constant-currency volume.

    Constant-currency volume uses the previous month's average rates to separate trading growth from exchange
    rate movements. Symbols with no rates in the previous month are valued at their actual rates.
    """
    base_rates = (
        get_daily_rates(rates)
        .groupBy("symbol", F.add_months(month_start("date"), 1).alias("month"))
        .agg(F.avg("rate").alias("base_rate"))
    )
    priced = usd_totals(
        events.filter(all_not_null("project_id")), rates, "project_id"
    ).filter(F.col("num_priced") > 0)
    monthly = (
        join_lookup(
            priced.withColumn("month", month_start("date")),
            base_rates,
            ["symbol", "month"],
        )
        .groupBy("project_id", "month")
        .agg(
            F.sum("usd_value").alias("volume_usd"),
            F.sum(F.col("amount") / F.coalesce("base_rate", "rate")).alias(
                "constant_volume_usd"
            ),
            F.sum(F.nvl2("base_rate", "num_priced", F.lit(0))).alias("num_revalued"),
        )
    )
    project_window = Window.partitionBy("project_id").orderBy("month")
    has_previous_month = F.lag("month").over(project_window) == F.add_months(
        "month", -1
    )
    return monthly.select(
        "project_id",
        "month",
        "volume_usd",
        F.when(has_previous_month, F.lag("volume_usd").over(project_window)).alias(
            "previous_volume_usd"
        ),
        "constant_volume_usd",
        "num_revalued",
    )
