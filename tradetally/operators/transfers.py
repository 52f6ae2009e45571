"""Extract account-to-account transfers from events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.operators.amounts import with_props_fields
from tradetally.operators.pricing import with_usd_values


def is_purchase_or_sale() -> Column:
    return F.col("event").isin("purchase", "sale")


def is_transfer() -> Column:
    """Match purchases and sales between two different accounts. Requires the `counterparty` column."""
    return is_purchase_or_sale() & (F.col("user_id") != F.col("counterparty"))


def extract_transfers(events: DataFrame) -> DataFrame:
    """Return purchases and sales between two different accounts, with their `buyer` and `seller`."""
    return _with_buyer_and_seller(
        with_props_fields(events.filter(is_purchase_or_sale()), "counterparty")
    )


def extract_priced_transfers(
    events: DataFrame, rates: DataFrame, *props_fields: str
) -> DataFrame:
    """Return the rows of `extract_transfers` with their `usd_value` and any additional `props` fields."""
    trades = events.filter(is_purchase_or_sale())
    return _with_buyer_and_seller(
        with_usd_values(trades, rates, "counterparty", *props_fields)
    )


def _with_buyer_and_seller(trades: DataFrame) -> DataFrame:
    user = F.col("user_id")
    counterparty = F.col("counterparty")
    is_purchase = F.col("event") == "purchase"
    return trades.filter(user != counterparty).withColumns(
        {
            "buyer": F.when(is_purchase, user).otherwise(counterparty),
            "seller": F.when(is_purchase, counterparty).otherwise(user),
        }
    )
