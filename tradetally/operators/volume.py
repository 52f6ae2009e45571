"""The volume report: transaction count and USD volume per date and project.

Events are counted and their exact amounts summed by date, project and symbol. Each total is then counted once
per rate row matching its date and symbol, or once with no volume if there is no match. Duplicate rate rows
therefore multiply both measures, and a group without any usable rate has null volume rather than 0.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.operators.amounts import (
    fail_on_bad_amounts,
    with_amounts,
    with_amounts_from_rules,
)
from tradetally.operators.joins import join_many_to_many
from tradetally.operators.pricing import RATE_KEY
from tradetally.operators.selection import all_not_null

REPORT_KEY = ["date", "project_id"]
TOTALS_KEY = [*REPORT_KEY, "symbol"]


def currency_totals(amounts: DataFrame) -> DataFrame:
    """Compute `num_transactions` and the exact `total_amount` per date, project and symbol."""
    return amounts.groupBy(*TOTALS_KEY).agg(
        F.count("*").alias("num_transactions"), F.sum("amount").alias("total_amount")
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Combine `currency_totals` that were computed over separate sets of events."""
    return totals.groupBy(*TOTALS_KEY).agg(
        F.sum("num_transactions").alias("num_transactions"),
        F.sum("total_amount").alias("total_amount"),
    )


def join_rate_rows(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join each total to every matching rate row, adding `rate` and `volume_usd`."""
    joined = join_many_to_many(
        totals, rates.select(*RATE_KEY, "rate").dropna(subset=RATE_KEY), RATE_KEY
    )
    return joined.withColumn(
        "volume_usd", F.col("total_amount").cast("double") / _rate_divisor()
    )


def with_reported_measures(
    totals: DataFrame, rates: DataFrame, fail_fast: bool = False
) -> DataFrame:
    """Add each total's contribution to the report: `reported_transactions` and `reported_volume_usd`.

    Equivalent to summing the output of `join_rate_rows`, but rates are pre-aggregated by date and symbol
    (`num_rate_rows`, `largest_rate`), so duplicate rate rows cannot cause join fan-out.
    """
    aggregated_rates = (
        rates.filter(all_not_null(*RATE_KEY))
        .withColumn("divisor", _rate_divisor())
        .groupBy(*RATE_KEY)
        .agg(
            F.count("*").alias("num_rate_rows"),
            F.count("divisor").alias("num_divisors"),
            F.max("divisor").alias("largest_rate"),
            F.sum(1 / F.col("divisor")).alias("usd_per_unit"),
            F.bool_or(F.col("rate") == 0).alias("has_zero_rate"),
        )
    )
    amount = F.col("total_amount").cast("double")
    volume = F.when(
        F.col("num_divisors") == 1, amount / F.col("largest_rate")
    ).otherwise(amount * F.col("usd_per_unit"))
    if fail_fast:
        error_message = F.concat_ws(
            " ", F.lit("division by a zero rate:"), "symbol", "date"
        )
        volume = F.when(
            F.col("has_zero_rate") & amount.isNotNull(), F.raise_error(error_message)
        ).otherwise(volume)
    # Each join key has at most one total per project, so there is no skew. A regular join reuses the rates shuffle.
    return totals.join(aggregated_rates, RATE_KEY, "left").withColumns(
        {
            "reported_transactions": F.col("num_transactions")
            * F.coalesce("num_rate_rows", F.lit(1)),
            "reported_volume_usd": volume,
        }
    )


def project_totals(
    totals: DataFrame, rates: DataFrame, fail_fast: bool = False
) -> DataFrame:
    """Aggregate `currency_totals` into the unsorted volume report."""
    return (
        with_reported_measures(totals, rates, fail_fast)
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("reported_transactions").alias("num_transactions"),
            F.sum("reported_volume_usd").alias("total_volume_usd"),
        )
    )


def volume_report(
    events: DataFrame,
    rates: DataFrame,
    *,
    rules: DataFrame | None = None,
    fail_fast: bool = False
) -> DataFrame:
    """Compute the unsorted volume report from events.

    `rules` replaces the built-in aliases and unit exponents. With `fail_fast`, an invalid amount or a division by
    a zero rate fails the query; otherwise those rows contribute no volume.
    """
    amounts = (
        with_amounts(events)
        if rules is None
        else with_amounts_from_rules(events, rules)
    )
    if fail_fast:
        amounts = fail_on_bad_amounts(amounts)
    return project_totals(currency_totals(amounts), rates, fail_fast)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by date, then project, nulls first."""
    return report.orderBy(*REPORT_KEY)


def _rate_divisor() -> Column:
    rate = F.col("rate")
    return F.when((rate != 0) & (F.abs(rate) < math.inf), rate)
