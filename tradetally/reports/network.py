"""Account graph reports: wash trading, shared sessions, trading rings, PageRank and communities."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.dates import to_micros, time_bucket
from tradetally.operators.communities import detect_communities
from tradetally.operators.components import connected_components, strong_components
from tradetally.operators.graphs import summarize_groups, with_endpoint_labels
from tradetally.operators.joins import join_lookup
from tradetally.operators.pagerank import pagerank
from tradetally.operators.selection import all_not_null
from tradetally.operators.transfers import extract_transfers, extract_priced_transfers
from tradetally.sinks.scratch import materialize

# Identifies an item and an unordered account pair. The direction is `down` when the buyer has the lower id.
_ROUTE_KEY = ["project_id", "item", "lower", "higher"]


def round_trip_volume(
    events: DataFrame, rates: DataFrame, within: dt.timedelta = dt.timedelta(hours=168)
) -> DataFrame:
    """Aggregate, per day and project, transfers with a reverse transfer of the same item between the same accounts.

    To avoid pairing transfers in a self-join, time is split into buckets of length `within`. A transfer is part
    of a round trip if and only if the last reverse transfer in its own and the previous bucket is at most `within`
    earlier, or the first in its own and the next bucket is at most `within` later.
    """
    transfers = materialize(
        extract_priced_transfers(
            events.filter(all_not_null("ts", "project_id")), rates, "item"
        )
        .dropna(subset="item")
        .select(
            "project_id",
            "item",
            F.least("buyer", "seller").alias("lower"),
            F.greatest("buyer", "seller").alias("higher"),
            (F.col("buyer") < F.col("seller")).alias("down"),
            time_bucket("ts", within).alias("slot"),
            F.unix_micros("ts").alias("at"),
            "date",
            "usd_value",
        )
    )
    ts = F.col("at")

    def has_match(direction: str) -> Column:
        return (ts - F.col(f"last_{direction}") <= to_micros(within)) | (
            F.col(f"first_{direction}") - ts <= to_micros(within)
        )

    is_round_trip = F.when(F.col("down"), has_match("up")).otherwise(has_match("down"))
    return (
        join_lookup(
            transfers, _slot_boundary_timestamps(transfers), [*_ROUTE_KEY, "slot"]
        )
        .groupBy("date", "project_id")
        .agg(
            F.count_if(is_round_trip).alias("num_round_trips"),
            F.count("*").alias("num_transfers"),
            F.sum(F.when(is_round_trip, F.col("usd_value"))).alias("round_trip_usd"),
            F.sum("usd_value").alias("transfer_usd"),
        )
        .filter(F.col("num_round_trips") > 0)
    )


def _slot_boundary_timestamps(transfers: DataFrame) -> DataFrame:
    """Return the first and last transfer timestamps in each direction per route and time bucket.

    `first_*` covers the current and next bucket, and `last_*` the previous and current one. A bucket is kept
    only if both directions occur within those three buckets.
    """
    ts = F.col("at")
    directions = {"down": F.col("down"), "up": ~F.col("down")}
    slot_bounds = transfers.groupBy(*_ROUTE_KEY, "slot").agg(
        *(
            F.min(F.when(condition, ts)).alias(f"first_{direction}")
            for direction, condition in directions.items()
        ),
        *(
            F.max(F.when(condition, ts)).alias(f"last_{direction}")
            for direction, condition in directions.items()
        ),
    )
    by_slot = Window.partitionBy(*_ROUTE_KEY).orderBy("slot")
    window_bounds = slot_bounds.withColumns(
        {
            f"first_{direction}": F.min(f"first_{direction}").over(
                by_slot.rangeBetween(0, 1)
            )
            for direction in directions
        }
        | {
            f"last_{direction}": F.max(f"last_{direction}").over(
                by_slot.rangeBetween(-1, 0)
            )
            for direction in directions
        }
    )
    for direction in directions:
        window_bounds = window_bounds.dropna(
            how="all", subset=[f"first_{direction}", f"last_{direction}"]
        )
    return window_bounds


def linked_user_groups(events: DataFrame) -> DataFrame:
    """Assign each user to a connected component of the shared-session graph, identified by its smallest user id.

    Users are linked only to the smallest user id in their session, which connects them without generating all pairs.
    """
    session_users = (
        events.select("session_id", "user_id")
        .dropna()
        .filter(F.col("session_id") != "")
        .distinct()
    )
    sessions = session_users.groupBy("session_id").agg(
        F.min("user_id").alias("dst"), F.count("*").alias("num_users")
    )
    edges = (
        join_lookup(
            session_users,
            sessions.filter(F.col("num_users") > 1),
            ["session_id"],
            "inner",
        )
        .filter(F.col("user_id") != F.col("dst"))
        .select(F.col("user_id").alias("src"), "dst")
        .distinct()
    )
    labels = connected_components(edges)
    groups = join_lookup(labels, summarize_groups(labels), ["label"]).withColumnRenamed(
        "node", "user_id"
    )
    return (
        events.select("user_id")
        .dropna()
        .distinct()
        .join(groups, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("smallest", "user_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def trading_rings(events: DataFrame, rates: DataFrame, min_sales: int = 3) -> DataFrame:
    """Find the accounts in trading rings (strongly connected components), with each ring's internal volume.

    An edge from seller to buyer requires sales at `min_sales` or more distinct timestamps.
    """
    edge_columns = {"seller": "src", "buyer": "dst"}
    sales = extract_transfers(events).withColumnsRenamed(edge_columns)
    edges = (
        sales.groupBy("src", "dst")
        .agg(F.count_distinct("ts").alias("times"))
        .filter(F.col("times") >= min_sales)
    )
    labels = strong_components(materialize(edges))

    # Few accounts are in a ring, so filter to their events before pricing.
    member_events = join_lookup(
        events, labels.select(F.col("node").alias("user_id")), ["user_id"], "semi"
    )
    volumes = (
        with_endpoint_labels(
            extract_priced_transfers(member_events, rates).withColumnsRenamed(
                edge_columns
            ),
            labels,
        )
        .filter(F.col("src_label") == F.col("dst_label"))
        .groupBy(F.col("src_label").alias("label"))
        .agg(F.sum("usd_value").alias("usd_value"))
    )
    rings = summarize_groups(labels).filter(F.col("size") > 1).join(volumes, "label")
    return join_lookup(labels, rings, ["label"], "inner").select(
        F.col("node").alias("user_id"),
        F.col("smallest").alias("ring_id"),
        F.col("size").alias("ring_size"),
        F.col("usd_value").alias("ring_volume_usd"),
    )


def trader_rank(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each account's PageRank in the USD-weighted payment graph and its number of distinct buyers."""
    payments = materialize(
        extract_priced_transfers(events, rates)
        .filter(F.col("usd_value") > 0)
        .groupBy(F.col("buyer").alias("src"), F.col("seller").alias("dst"))
        .agg(F.sum("usd_value").alias("weight"))
    )
    buyer_counts = payments.groupBy(F.col("dst").alias("node")).count()
    return (
        pagerank(payments)
        .join(buyer_counts, "node", "left")
        .select(
            F.col("node").alias("user_id"),
            "score",
            F.coalesce("count", F.lit(0)).alias("num_buyers"),
        )
    )


def trader_communities(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Assign each trading account to a community, identified by its smallest user id.

    Community detection favours groups with many internal transfers. `community_volume_usd` is the value of
    those transfers, and `inside_share` is their share of all transfers that involve the community.
    """
    edges = materialize(
        extract_priced_transfers(events, rates)
        .groupBy(
            F.least("buyer", "seller").alias("src"),
            F.greatest("buyer", "seller").alias("dst"),
        )
        .agg(F.count("*").alias("weight"), F.sum("usd_value").alias("usd_value"))
    )
    labels = detect_communities(edges)
    is_internal = F.col("src_label") == F.col("dst_label")
    community_stats = (
        with_endpoint_labels(edges, labels)
        .withColumn(
            "label", F.explode(F.array_distinct(F.array("src_label", "dst_label")))
        )
        .groupBy("label")
        .agg(
            F.sum(F.when(is_internal, F.col("usd_value"))).alias(
                "community_volume_usd"
            ),
            (
                F.sum(F.when(is_internal, F.col("weight")).otherwise(0))
                / F.sum("weight")
            ).alias("inside_share"),
        )
    )
    return join_lookup(
        labels, summarize_groups(labels).join(community_stats, "label"), ["label"]
    ).select(
        F.col("node").alias("user_id"),
        F.col("smallest").alias("community_id"),
        F.col("size").alias("community_size"),
        "community_volume_usd",
        "inside_share",
    )
