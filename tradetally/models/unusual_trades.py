"""Anomaly scores that flag suspicious transactions for analyst review."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.functions.dates import time_bucket
from tradetally.operators.joins import join_lookup, join_sparse_keys
from tradetally.operators.pricing import with_usd_values
from tradetally.sinks.scratch import ScratchSpace, materialize

# Prior standard deviation of an item's log price, and the prior's weight as a number of trades.
_PRIOR_SPREAD, _PRIOR_TRADES = 0.5, 3
# Approximate standard deviation of the square root of a Poisson count, independent of its mean.
_SQRT_COUNT_STDDEV = 0.5
_BURST_WINDOW = dt.timedelta(hours=1)
_OUTPUT_COLUMNS = (
    "ident",
    "ts",
    "project_id",
    "item",
    "user_id",
    "counterparty",
    "usd_value",
)
_REASONS = ("price", "timing", "accounts")


def score_unusual_trades(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute three anomaly scores per event, each roughly in standard deviations and 0 when there is no evidence.

    `price_score` measures how far the log USD value deviates from the item's other trades. `timing_score` measures
    how far the user's event count in that hour exceeds their other active hours. `accounts_score` measures how far
    the trade count between the two accounts exceeds that of a typical pair, with round-trip trades and self-trades
    counted twice. `score` is the Euclidean norm of the three, and `main_reason` names the largest.
    """
    user = F.col("user_id")
    counterparty = F.col("counterparty")
    has_both_accounts = user.isNotNull() & counterparty.isNotNull()
    trades = materialize(
        with_usd_values(events, rates, "item", "counterparty").select(
            *_OUTPUT_COLUMNS,
            F.when(
                F.col("project_id").isNotNull() & F.col("item").isNotNull(),
                F.ln("usd_value"),
            ).alias("log_price"),
            time_bucket("ts", _BURST_WINDOW).alias("slot"),
            F.when(has_both_accounts, F.least(user, counterparty)).alias("lower"),
            F.when(has_both_accounts, F.greatest(user, counterparty)).alias("higher"),
            ((F.col("event") == "sale") == (user < counterparty)).alias("lower_sells"),
        )
    )
    enriched = join_sparse_keys(
        trades, _item_price_stats(trades), ["project_id", "item"]
    )
    enriched = join_sparse_keys(enriched, _score_bursts(trades), ["user_id", "slot"])
    enriched = join_sparse_keys(
        enriched, _score_account_pairs(trades), ["lower", "higher"]
    )
    scored = enriched.withColumn("price_score", _price_score()).fillna(
        0.0, [f"{name}_score" for name in _REASONS]
    )

    scores = [F.col(f"{name}_score") for name in _REASONS]
    max_score = F.greatest(*scores)
    main_reason = F.get(
        F.lit(list(_REASONS)),
        F.array_position(F.array(*scores), max_score).cast("int") - 1,
    )
    return scored.select(
        *_OUTPUT_COLUMNS,
        *scores,
        F.sqrt(sum(score * score for score in scores)).alias("score"),
        F.when(max_score > 0, main_reason).alias("main_reason"),
    )


def _item_price_stats(trades: DataFrame) -> DataFrame:
    price = F.col("log_price")
    return (
        trades.dropna(subset="log_price")
        .groupBy("project_id", "item")
        .agg(
            F.count("*").alias("num_prices"),
            F.sum(price).alias("sum"),
            F.sum(price * price).alias("squares"),
        )
        .filter(F.col("num_prices") > 1)
    )


def _price_score() -> Column:
    """Compute the absolute z-score of the log price, using leave-one-out statistics so an outlier cannot mask itself."""
    price = F.col("log_price")
    num_others = F.col("num_prices") - 1
    mean = (F.col("sum") - price) / num_others
    squared_deviations = F.greatest(
        F.col("squares") - price * price - num_others * mean * mean, F.lit(0.0)
    )
    variance = (squared_deviations + _PRIOR_TRADES * _PRIOR_SPREAD**2) / (
        num_others - 1 + _PRIOR_TRADES
    )
    return F.abs(price - mean) / F.sqrt(variance * (1 + 1 / num_others))


def _score_bursts(trades: DataFrame) -> DataFrame:
    hourly_counts = (
        trades.dropna(subset=["user_id", "slot"]).groupBy("user_id", "slot").count()
    )
    user_totals = hourly_counts.groupBy("user_id").agg(
        F.sum("count").alias("num_events"), F.count("*").alias("num_hours")
    )
    # Replace the scored hour's count with a pseudocount of two so that new users also have a baseline.
    baseline = (F.col("num_events") - F.col("count") + 2) / F.col("num_hours")
    excess = (F.sqrt("count") - F.sqrt(baseline)).alias("timing_score")
    return _standardize_above_median(
        join_lookup(hourly_counts, user_totals, ["user_id"]).select(
            "user_id", "slot", excess
        ),
        "timing_score",
    )


def _score_account_pairs(trades: DataFrame) -> DataFrame:
    num_forward = F.count_if("lower_sells")
    num_reverse = F.count_if(~F.col("lower_sells"))
    round_trip_trades = F.when(
        F.col("lower") == F.col("higher"), F.count("*")
    ).otherwise(2 * F.least(num_forward, num_reverse))
    pair_score = F.sqrt(F.count("*") + round_trip_trades).alias("accounts_score")
    return _standardize_above_median(
        trades.dropna(subset="lower").groupBy("lower", "higher").agg(pair_score),
        "accounts_score",
    )


def _standardize_above_median(df: DataFrame, score_col: str) -> DataFrame:
    """Keep rows whose square-root count score exceeds the global median, and convert it to a robust z-score.

    The standard deviation is estimated from the 97.7th percentile, which anomalies barely affect, and is floored
    at the level expected from Poisson noise.
    """
    scratch = ScratchSpace.until_exit(df.sparkSession)
    df, percentiles = scratch.keep_measured(
        df, F.percentile_approx(score_col, [0.5, 0.977])
    )
    median, upper_percentile = percentiles or (0.0, 0.0)
    stddev = max((upper_percentile - median) / 2, _SQRT_COUNT_STDDEV)
    return df.filter(F.col(score_col) > median).withColumn(
        score_col, (F.col(score_col) - median) / stddev
    )
