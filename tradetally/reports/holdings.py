"""Weekly item holdings report.

Avoids expanding to a row for every account and week. Events are aggregated into weekly deltas, and each window
partition contains only the weeks of one key, so high-volume items and accounts do not cause task skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradetally.functions.dates import week_start
from tradetally.operators.joins import join_lookup
from tradetally.operators.pricing import with_usd_values
from tradetally.operators.selection import all_not_null
from tradetally.operators.transfers import is_purchase_or_sale, is_transfer
from tradetally.sinks.scratch import materialize

_WEEK_KEY = ["project_id", "week_start"]


def weekly_item_holdings(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute closing `num_holders`, `units_held` and `value_usd` for each project and week with a mint or transfer.

    A mint credits one unit of an item to its account, and a transfer moves one from seller to buyer. An account's
    holding is its net balance, floored at zero. An item's price is the latest positive USD value among its transfers,
    with ties broken by highest value. Unpriced items add no value, and the value is null if no held item has a price.
    """
    deltas = materialize(_holding_deltas(events, rates))
    return _count_holders(deltas).join(_units_and_value(deltas), _WEEK_KEY)


def _weekly_window(*keys: str) -> WindowSpec:
    return Window.partitionBy("project_id", *keys).orderBy("week_start")


def _holding_deltas(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the change in units held (`gained`) and latest priced sale (`last_sale`) per item, account and week."""
    is_mint = (F.col("event") == "mint") & all_not_null("user_id")
    eligible = events.filter(
        all_not_null("ts", "project_id") & (is_mint | is_purchase_or_sale())
    )
    movements = with_usd_values(eligible, rates, "item", "counterparty").filter(
        all_not_null("item") & (is_mint | is_transfer())
    )

    def build_leg(account_col: str, units: Column) -> Column:
        return F.struct(F.col(account_col).alias("account"), units.alias("units"))

    unit_delta = F.when(F.col("event") == "sale", -1).otherwise(1)
    user_leg = build_leg("user_id", unit_delta)
    counterparty_leg = build_leg("counterparty", -unit_delta)
    legs = F.when(is_mint, F.array(user_leg)).otherwise(
        F.array(user_leg, counterparty_leg)
    )
    sale = F.when(~is_mint & (F.col("usd_value") > 0), F.struct("ts", "usd_value"))
    balance = F.sum("net").over(_weekly_window("item", "account"))
    return (
        movements.select(
            "project_id",
            "item",
            week_start("date").alias("week_start"),
            sale.alias("sale"),
            F.inline(legs),
        )
        .groupBy(*_WEEK_KEY, "item", "account")
        .agg(F.sum("units").alias("net"), F.max("sale").alias("last_sale"))
        .withColumn(
            "gained",
            F.greatest(balance, F.lit(0))
            - F.greatest(balance - F.col("net"), F.lit(0)),
        )
    )


def _count_holders(deltas: DataFrame) -> DataFrame:
    units_held = F.sum("gained").over(_weekly_window("account"))
    return (
        deltas.groupBy(*_WEEK_KEY, "account")
        .agg(F.sum("gained").alias("gained"))
        .withColumn(
            "joined",
            (units_held > 0).cast("int")
            - (units_held - F.col("gained") > 0).cast("int"),
        )
        .groupBy(*_WEEK_KEY)
        .agg(F.sum("joined").alias("joined"))
        .select(*_WEEK_KEY, F.sum("joined").over(_weekly_window()).alias("num_holders"))
    )


def _units_and_value(deltas: DataFrame) -> DataFrame:
    """Sum units held and USD value per project and week, forward-filling each item's state until its next change.

    A running sum of value deltas would be simpler, but one outlier price would cause precision loss in all later weeks.
    """
    item_window = _weekly_window("item")
    valid_from = F.col("week_start")
    valid_to = F.col("until")
    units = F.sum("gained").over(item_window)
    price = F.max("last_sale").over(item_window)["usd_value"]
    value = F.when(units > 0, units * price)
    intervals = (
        deltas.groupBy(*_WEEK_KEY, "item")
        .agg(F.sum("gained").alias("gained"), F.max("last_sale").alias("last_sale"))
        .withColumns(
            {
                "units": units,
                "value": value,
                "until": F.lead(valid_from).over(item_window),
            }
        )
        .groupBy(*_WEEK_KEY, "until")
        .agg(F.sum("units").alias("units"), F.sum("value").alias("value"))
    )
    project_weeks = deltas.groupBy("project_id").agg(
        F.collect_set("week_start").alias("weeks")
    )
    covered_weeks = F.filter(
        "weeks",
        lambda week: (week >= valid_from) & (valid_to.isNull() | (week < valid_to)),
    )
    return (
        join_lookup(intervals, project_weeks, ["project_id"], "inner")
        .withColumn("week_start", F.explode(covered_weeks))
        .groupBy(*_WEEK_KEY)
        .agg(F.sum("units").alias("units_held"), F.sum("value").alias("value_usd"))
    )
