"""Market reports: trading activity by time, project, country and trade size.

Window functions run on daily per-project aggregates, never on raw events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.dates import month_start, utc_day
from tradetally.functions.numbers import sorted_array_median
from tradetally.functions.text import ascii_lower, ascii_upper
from tradetally.operators.joins import join_lookup
from tradetally.operators.numbering import with_row_index
from tradetally.operators.order_statistics import (
    percentile_position,
    values_at_positions,
)
from tradetally.operators.pricing import positive_trades, usd_totals, with_usd_values
from tradetally.operators.projection import compute_once
from tradetally.operators.selection import all_not_null
from tradetally.sinks.scratch import ScratchSpace, materialize

_ROLLUP_LEVELS = ["symbol", "project", "month", "total"]


def volume_rollup(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Roll up transactions, distinct users and volume by month, project and symbol, including a grand total.

    `level` distinguishes subtotal rows from groups whose key is null in the data.
    """
    keys = ["month", "project_id", "symbol"]
    user_totals = (
        with_usd_values(events, rates)
        .withColumn("month", month_start("date"))
        .groupBy(*keys, "user_id")
        .agg(F.count("*").alias("num_events"), F.sum("usd_value").alias("usd_value"))
    )
    # A rollup of empty input has no grand total row, so add a zero-count placeholder row.
    placeholder_row = events.sparkSession.range(1).select(F.lit(0).alias("num_events"))
    return (
        user_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            F.get(F.lit(_ROLLUP_LEVELS), F.bit_count(F.grouping_id())).alias("level"),
            F.sum("num_events").alias("num_transactions"),
            F.count_distinct("user_id").alias("num_users"),
            F.sum("usd_value").alias("total_volume_usd"),
        )
        .filter((F.col("num_transactions") > 0) | (F.col("level") == "total"))
        .select("level", *keys, "num_transactions", "num_users", "total_volume_usd")
    )


def volume_by_country_device(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Build a cube of transactions and volume by country, device type and event type.

    Dimension values are trimmed and their ASCII case is normalized first. `rolled_up` is a bitmask of the
    dimensions a row aggregates over: 4 for country, 2 for device type and 1 for event type.
    """
    case_normalizers = {
        "country": ascii_upper,
        "device_type": ascii_lower,
        "event": ascii_lower,
    }
    normalized = {
        name: F.nullif(normalize(F.trim(name)), F.lit(""))
        for name, normalize in case_normalizers.items()
    }
    keys = list(case_normalizers)
    return (
        usd_totals(events, rates, *keys)
        .groupBy(*keys)
        .agg(
            F.sum("num_events").alias("num_events"),
            F.sum("usd_value").alias("usd_value"),
        )
        .withColumns(normalized)
        .cube(*keys)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("num_events").alias("num_transactions"),
            F.sum("usd_value").alias("total_volume_usd"),
        )
        .select("rolled_up", *keys, "num_transactions", "total_volume_usd")
    )


def rolling_project_volume(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each project's daily, 7-day, 28-day and cumulative volume, zero-filling days without events."""
    by_date = Window.partitionBy("project_id").orderBy("date")
    gap_days = F.coalesce(
        F.datediff(F.lead("date").over(by_date), "date") - 1, F.lit(0)
    )

    def zero_fill(name: str) -> Column:
        return F.coalesce(
            F.when(F.col("days_later") == 0, F.col(name)), F.lit(0)
        ).alias(name)

    def sum_trailing_volume(frame_start: int) -> Column:
        return F.sum("volume_usd").over(by_date.rowsBetween(frame_start, 0))

    gap_filled = (
        _daily_project_totals(events, rates)
        .withColumn("idle_days", gap_days)
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), "idle_days")))
        .select(
            "project_id",
            F.date_add("date", "days_later").alias("date"),
            zero_fill("num_transactions"),
            zero_fill("volume_usd"),
        )
    )
    return gap_filled.withColumns(
        {
            "volume_7d_usd": sum_trailing_volume(-6),
            "volume_28d_usd": sum_trailing_volume(-27),
            "cumulative_usd": sum_trailing_volume(Window.unboundedPreceding),
        }
    )


def top_projects_daily(
    events: DataFrame, rates: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each day's top projects by volume, with their market share and previous day's rank.

    Projects are ranked by volume rounded to six decimals, which must be positive. Ties go to the lower id.
    """
    rounded_volume = F.round("volume_usd", 6)
    scratch = ScratchSpace.until_exit(events.sparkSession)
    eligible = scratch.keep(
        _daily_project_totals(events, rates).filter(rounded_volume > 0)
    )
    market_totals = eligible.groupBy("date").agg(
        F.sum("volume_usd").alias("market_usd")
    )
    indexed = with_row_index(
        eligible, "date", [rounded_volume.desc(), "project_id"], "place", scratch
    )
    ranked = join_lookup(indexed, market_totals, ["date"], "inner").select(
        "date",
        (F.col("place") + 1).cast("int").alias("rank"),
        "project_id",
        F.col("volume_usd").alias("total_volume_usd"),
        (F.col("volume_usd") / F.col("market_usd")).alias("market_share"),
    )
    previous_day = (
        Window.partitionBy("project_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-1, -1)
    )
    return ranked.withColumn("previous_rank", F.max("rank").over(previous_day)).filter(
        F.col("rank") <= limit
    )


def activity_spikes(
    events: DataFrame,
    history_days: int = 28,
    spread_multiplier: float = 5,
    min_spread: float = 2,
) -> DataFrame:
    """Find days on which a project's event count spikes relative to the preceding `history_days`.

    `baseline` is the median daily count over that lookback window, with inactive days counted as 0, and `spread`
    is the median absolute deviation. A spike exceeds the baseline by more than
    `spread_multiplier * max(spread, min_spread)`. A project is evaluated only once it has a full lookback window.
    """
    by_date = Window.partitionBy("project_id").orderBy(F.unix_date("date"))
    eligible_days = (
        events.filter(all_not_null("ts", "project_id"))
        .groupBy("project_id", utc_day("ts").alias("date"))
        .agg(F.count("*").alias("num_transactions"))
        .withColumns(
            {
                "age": F.datediff("date", F.min("date").over(by_date)),
                "active": F.collect_list("num_transactions").over(
                    by_date.rangeBetween(-history_days, -1)
                ),
            }
        )
        .filter(F.col("age") >= history_days)
    )
    zero_padding = F.array_repeat(
        F.lit(0).cast("long"), history_days - F.size("active")
    )
    baseline = F.col("baseline")
    with_deviations = (
        eligible_days.withColumn(
            "history", F.concat(zero_padding, F.sort_array("active"))
        )
        .withColumn("baseline", sorted_array_median(F.col("history")))
        .withColumn(
            "deviations",
            F.sort_array(F.transform("history", lambda count: F.abs(count - baseline))),
        )
    )
    return (
        compute_once(
            with_deviations,
            baseline=baseline,
            spread=sorted_array_median(F.col("deviations")),
        )
        .filter(
            F.col("num_transactions")
            > baseline + spread_multiplier * F.greatest("spread", F.lit(min_spread))
        )
        .select("project_id", "date", "num_transactions", "baseline", "spread")
    )


def trade_size_percentiles(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the exact median, 90th and 99th percentiles, maximum and mean of each project's positive USD values."""
    trade_sizes = materialize(
        positive_trades(events, rates).select("project_id", "usd_value")
    )
    positions = {
        f"p{percent}_usd": percentile_position(percent) for percent in (50, 90, 99)
    }
    summary = trade_sizes.groupBy("project_id").agg(
        F.count("*").alias("num_trades"),
        F.max("usd_value").alias("max_usd"),
        F.avg("usd_value").alias("mean_usd"),
    )
    percentiles = values_at_positions(
        trade_sizes, ["project_id"], "usd_value", positions
    )
    return join_lookup(summary, percentiles, ["project_id"]).select(
        "project_id", "num_trades", *positions, "max_usd", "mean_usd"
    )


def _daily_project_totals(events: DataFrame, rates: DataFrame) -> DataFrame:
    return (
        usd_totals(events.filter(all_not_null("ts", "project_id")), rates, "project_id")
        .groupBy("project_id", "date")
        .agg(
            F.sum("num_events").alias("num_transactions"),
            F.sum("usd_value").alias("volume_usd"),
        )
    )
