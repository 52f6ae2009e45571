"""Data quality reports for rates: duplicates, stale quotes, gaps and spikes.

Window functions run on daily rates, so each symbol contributes at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.numbers import sorted_array_median
from tradetally.operators.amounts import with_amounts, with_symbols
from tradetally.operators.joins import join_lookup
from tradetally.operators.pricing import RATE_KEY, amount_totals, get_daily_rates
from tradetally.operators.projection import compute_once
from tradetally.operators.quotes import latest_valid_quotes
from tradetally.operators.requests import requested_days
from tradetally.operators.selection import all_not_null
from tradetally.operators.volume import (
    REPORT_KEY,
    currency_totals,
    with_reported_measures,
)
from tradetally.sources.rate_files import parse_rate_lines


def duplicate_rate_inflation(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the volume report rows inflated by duplicate rates, alongside their totals at a single daily rate."""
    daily_rate = F.when(F.col("largest_rate") > 0, F.col("largest_rate"))
    return (
        with_reported_measures(currency_totals(with_amounts(events)), rates)
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum(F.when(F.col("num_rate_rows") > 1, F.col("num_transactions"))).alias(
                "num_affected"
            ),
            F.sum("num_transactions").alias("num_events"),
            F.sum("reported_transactions").alias("reported_transactions"),
            F.sum("reported_volume_usd").alias("reported_volume_usd"),
            F.sum(F.col("total_amount").cast("double") / daily_rate).alias(
                "single_rate_volume_usd"
            ),
        )
        .filter(F.col("num_affected") > 0)
    )


def rate_file_overlaps(rate_lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Count the valid lines in each rate landing file whose date and symbol are already loaded.

    Appending these lines causes join fan-out that inflates the report, so check this before loading. A line
    conflicts if its rate differs from any loaded row with the same key.
    """
    incoming = parse_rate_lines(rate_lines).filter(F.col("reason").isNull())
    loaded = rates.filter(all_not_null(*RATE_KEY)).groupBy(*RATE_KEY)
    rate_ranges = loaded.agg(
        F.count("*").alias("rows"),
        F.min("rate").alias("lowest"),
        F.max("rate").alias("highest"),
    )
    has_conflict = (F.col("rate") != F.col("lowest")) | (
        F.col("rate") != F.col("highest")
    )
    return (
        join_lookup(incoming, rate_ranges, RATE_KEY)
        .groupBy("file_date")
        .agg(
            F.count("*").alias("num_rates"),
            F.count("rows").alias("num_already_loaded"),
            F.count_if(has_conflict).alias("num_conflicting"),
        )
    )


def plan_missing_rate_days(
    events: DataFrame, rates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Rank days to backfill by the number of events missing a rate for a symbol that is quoted on other days."""
    daily_rates = get_daily_rates(rates)
    unmatched = join_lookup(
        amount_totals(events.filter(all_not_null("ts"))), daily_rates, RATE_KEY, "anti"
    )
    backfill_days = (
        unmatched.filter(F.col("num_amounts") > 0)
        .join(daily_rates.select("symbol").distinct(), "symbol", "semi")
        .groupBy("date")
        .agg(
            F.sum("num_amounts").alias("waiting_events"),
            F.count("*").alias("missing_symbols"),
        )
    )
    # Only one row per day remains, so an unpartitioned window is cheap regardless of input size.
    priority_window = Window.orderBy(F.desc("waiting_events"), "date")
    return (
        backfill_days.join(daily_rates.groupBy("date").count(), "date", "left")
        .join(
            requested_days(requests).withColumnRenamed("snapshot_date", "date"),
            "date",
            "left",
        )
        .select(
            *backfill_days.columns,
            F.coalesce("count", F.lit(0)).alias("quoted_symbols"),
            F.col("num_requests").isNotNull().alias("requested"),
            F.row_number().over(priority_window).alias("priority"),
        )
    )


def stale_quotes(responses: DataFrame) -> DataFrame:
    """Find symbols with quotes dated before or after the requested day, which cause duplicate and missing rates."""
    age_days = F.datediff("snapshot_date", "date")
    count_columns = ["num_quotes", "num_stale", "num_ahead"]
    return (
        latest_valid_quotes(responses)
        .groupBy(*RATE_KEY)
        .agg(
            F.count("*").alias("num_quotes"),
            F.count_if(age_days > 0).alias("num_stale"),
            F.count_if(age_days < 0).alias("num_ahead"),
            F.min(age_days).alias("min_age"),
            F.max(age_days).alias("max_age"),
        )
        .groupBy("symbol")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("max_age").alias("max_age_days"),
            F.count_if(F.col("min_age") < F.col("max_age")).alias("repeated_dates"),
        )
        .filter(F.col("num_stale") + F.col("num_ahead") > 0)
    )


def rate_gaps(rates: DataFrame, events: DataFrame) -> DataFrame:
    """Find the gaps between each symbol's daily rates and count the events in each gap.

    Daily rates and event counts are joined into one timeline per symbol, so gaps are never exploded into days.
    """
    event_counts = with_symbols(events).groupBy(*RATE_KEY).count().dropna()
    by_date = Window.partitionBy("symbol").orderBy("date")
    cumulative_unrated = F.sum(
        F.when(F.col("rate").isNull(), F.col("count")).otherwise(0)
    ).over(by_date)
    days_with_rates = (
        get_daily_rates(rates)
        .join(event_counts, RATE_KEY, "full")
        .withColumn("unrated", cumulative_unrated)
        .dropna(subset="rate")
    )
    previous_rate_date = F.lag("date").over(by_date)
    return days_with_rates.select(
        "symbol",
        F.date_add(previous_rate_date, 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", previous_rate_date) - 1).alias("num_days"),
        F.lag("rate").over(by_date).alias("rate_before"),
        F.col("rate").alias("rate_after"),
        (F.col("unrated") - F.lag("unrated").over(by_date)).alias("num_events"),
    ).filter(F.col("num_days") > 0)


def rate_spikes(
    rates: DataFrame, radius_days: int = 7, factor: float = 3, min_neighbours: int = 4
) -> DataFrame:
    """Find daily rates more than `factor` times above or below the median of their neighbours within `radius_days`."""
    by_date = Window.partitionBy("symbol").orderBy(F.unix_date("date"))
    windows = (
        by_date.rangeBetween(-radius_days, -1),
        by_date.rangeBetween(1, radius_days),
    )
    neighbours = F.sort_array(
        F.concat(*(F.collect_list("rate").over(window) for window in windows))
    )
    with_baseline = compute_once(
        get_daily_rates(rates).withColumn("neighbours", neighbours),
        baseline=sorted_array_median(F.col("neighbours")),
        num_neighbours=F.size("neighbours"),
    )
    rate, baseline = F.col("rate"), F.col("baseline")
    return (
        with_baseline.filter(F.col("num_neighbours") >= min_neighbours)
        .filter((rate > factor * baseline) | (rate < baseline / factor))
        .select("symbol", "date", "rate", "baseline", "num_neighbours")
    )
