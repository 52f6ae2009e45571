"""Approximate reports that use fixed-size sketches to avoid shuffling every user or trade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tradetally.functions.dates import month_start, utc_day, week_start
from tradetally.operators.pricing import positive_trades
from tradetally.operators.selection import all_not_null
from tradetally.schemas import DATE, LONG, schema

USER_SKETCHES_SCHEMA = schema(
    project_id=LONG, date=DATE, num_transactions=LONG, users=BinaryType()
)

# 2^14 registers give a standard error of 0.8% in at most 8 kB.
_HLL_LG_CONFIG_K = 14
# The rank error is at most 1/1000 of the group size.
_QUANTILE_ACCURACY = 1000
# Counts are exact up to this many users per project. Above that, the error is under 0.2% of its event count.
_MAX_TRACKED_USERS = 1500


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per project and day. Sketches of later events can be appended."""
    # Hash the id because the sketch ignores empty strings, which are valid user ids here.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K)
    return (
        events.filter(all_not_null("ts", "project_id", "user_id"))
        .groupBy("project_id", utc_day("ts").alias("date"))
        .agg(F.count("*").alias("num_transactions"), user_sketch.alias("users"))
    )


def approx_unique_users(sketches: DataFrame) -> DataFrame:
    """Estimate each project's distinct users per week, per month and overall from `daily_user_sketches`."""
    periods = F.create_map(
        F.lit("week"),
        week_start("date"),
        F.lit("month"),
        month_start("date"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("project_id", "grain", "period_start")
        .agg(
            F.sum("num_transactions").alias("num_transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_trade_size_quantiles(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate weekly quantiles of positive USD values per symbol. Rows with a null symbol cover the whole market."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "usd_value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        positive_trades(events, rates)
        .select(week_start("date").alias("week_start"), "symbol", "usd_value")
        .groupingSets(
            [["week_start", "symbol"], ["week_start"]], "week_start", "symbol"
        )
        .agg(
            F.count("*").alias("num_trades"),
            *(
                quantiles[index].alias(f"p{percent}_usd")
                for index, percent in enumerate(percents)
            ),
        )
    )


def approx_heavy_users(
    events: DataFrame, min_share: float = 0.015, min_events: int = 8
) -> DataFrame:
    """Find users with about `min_share` or more of a project's events, using one frequent-items sketch per project."""
    # At most 1 / min_share users can reach that share, so this top-k limit excludes none of them.
    top_k = int(1 / min_share) + 1
    max_tracked = max(_MAX_TRACKED_USERS, 20 * top_k)
    top_users = F.call_function(
        "approx_top_k", F.col("user_id"), F.lit(top_k), F.lit(max_tracked)
    )
    estimate = F.col("approx_transactions")
    total = F.col("project_transactions")
    return (
        events.filter(all_not_null("project_id", "user_id"))
        .groupBy("project_id")
        .agg(top_users.alias("frequent"), F.count("*").alias("project_transactions"))
        .select(
            "project_id",
            F.inline("frequent").alias("user_id", "approx_transactions"),
            total,
        )
        .filter((estimate >= min_share * total) & (estimate >= min_events))
    )
