"""Streaming per-user tables: sessions and daily spending alerts.

State is held in the stored tables. Each micro-batch reprocesses only the users it contains, and raw events are
never grouped by user alone, so a bot with a large share of all events does not cause a skew bottleneck.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradetally.functions.dates import to_micros, time_bucket, utc_day
from tradetally.operators.amounts import with_amounts
from tradetally.operators.joins import broadcast_if_small, join_lookup, narrow_row_count
from tradetally.operators.pricing import RATE_KEY, sum_amounts
from tradetally.operators.selection import collect_distinct_values, all_not_null
from tradetally.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from tradetally.sinks.changes import MergeOnReadTable
from tradetally.sinks.layout import Partitioning
from tradetally.sinks.scratch import ScratchSpace
from tradetally.streaming.running import price_batch, start_foreach_batch

SESSIONS_SCHEMA = schema(
    user_id=STRING,
    visit_start=TIMESTAMP,
    visit_end=TIMESTAMP,
    num_transactions=LONG,
    volume_usd=DOUBLE,
)
SPENDING_SCHEMA = schema(
    user_id=STRING,
    date=DATE,
    ts=TIMESTAMP,
    batch=LONG,
    num_events=LONG,
    usd_value=DOUBLE,
)
ALERTS_SCHEMA = schema(
    user_id=STRING,
    date=DATE,
    crossed_at=TIMESTAMP,
    day_volume_usd=DOUBLE,
    num_transactions=LONG,
)

DAILY_LIMIT_USD = 250
_USER_DAY_KEY = ["user_id", "date"]
_LONG_SESSION_THRESHOLD = dt.timedelta(days=1)


def _session_partition_date() -> Column:
    """Return the session's UTC end date, or null for long sessions to bound the partitions scanned per event."""
    is_short = F.unix_micros("visit_end") - F.unix_micros("visit_start") <= to_micros(
        _LONG_SESSION_THRESHOLD
    )
    return F.when(is_short, utc_day("visit_end"))


def merge_sessions(partial_sessions: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most `gap` apart."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.unix_micros("visit_start") - F.unix_micros(
        max_previous_end
    ) <= to_micros(gap)
    return (
        partial_sessions.withColumn(
            "opens", F.when(is_same_session, None).otherwise(F.col("visit_start"))
        )
        .withColumn("visit_start", F.max("opens").over(user_window))
        .groupBy("user_id", "visit_start")
        .agg(
            F.max("visit_end").alias("visit_end"),
            F.sum("num_transactions").alias("num_transactions"),
            F.sum("volume_usd").alias("volume_usd"),
        )
    )


def find_limit_crossings(spending: DataFrame, limit: float) -> DataFrame:
    """Find when each user's cumulative daily spending, rounded to six decimals, first reaches `limit`.

    The running total is computed per minute first, then per timestamp within the minute that reaches the limit.
    """

    def reaches_limit(total: Column) -> Column:
        return F.round(total, 6) >= limit

    spending = spending.withColumn("minute", time_bucket("ts", dt.timedelta(minutes=1)))
    user_day_window = Window.partitionBy(*_USER_DAY_KEY)
    cumulative_window = user_day_window.orderBy("minute")
    previous_total = F.sum("usd_value").over(
        cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    crossing_minutes = (
        spending.groupBy(*_USER_DAY_KEY, "minute")
        .agg(
            F.sum("usd_value").alias("usd_value"),
            F.sum("num_events").alias("num_events"),
        )
        .select(
            *_USER_DAY_KEY,
            "minute",
            F.coalesce(previous_total, F.lit(0.0)).alias("before"),
            F.sum("usd_value").over(cumulative_window).alias("after"),
            F.sum("usd_value").over(user_day_window).alias("day_volume_usd"),
            F.sum("num_events").over(user_day_window).alias("num_transactions"),
        )
        .filter(reaches_limit(F.col("after")) & ~reaches_limit(F.col("before")))
    )
    daily_total_aggs = [
        F.max(name).alias(name) for name in ("day_volume_usd", "num_transactions")
    ]
    # A different floating-point summation order can fall just short of the limit; fall back to the minute's last timestamp.
    crossed_at = F.coalesce(
        F.min(F.when(reaches_limit(F.col("so_far")), F.col("ts"))), F.max("ts")
    )
    return (
        join_lookup(spending, crossing_minutes, [*_USER_DAY_KEY, "minute"], "inner")
        .groupBy(*_USER_DAY_KEY, "ts")
        .agg(
            F.sum("usd_value").alias("usd_value"),
            F.max("before").alias("before"),
            *daily_total_aggs,
        )
        .withColumn(
            "so_far",
            F.col("before") + F.sum("usd_value").over(user_day_window.orderBy("ts")),
        )
        .groupBy(*_USER_DAY_KEY)
        .agg(crossed_at.alias("crossed_at"), *daily_total_aggs)
    )


class StreamingSessions:
    """Sessionizes user events into `visits`, splitting on inactivity longer than `gap`. Late events can merge sessions."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        gap: dt.timedelta = dt.timedelta(minutes=30),
    ):
        self.location = location
        self.gap = gap
        key_columns = ["user_id", "visit_start", "visit_end"]
        self.visits = MergeOnReadTable(
            spark,
            f"{location}/visits",
            SESSIONS_SCHEMA,
            key_columns,
            Partitioning("day", _session_partition_date),
        )

    def start(
        self, events: DataFrame, rates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(
            batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
        ) -> None:
            if not self.visits.is_due(batch_id):
                return
            # A user's events within one time bucket of width `gap` always belong to the same session.
            bucketed = batch_df.withColumn("slot", time_bucket("ts", self.gap))
            totals = sum_amounts(
                bucketed,
                "user_id",
                "slot",
                *RATE_KEY,
                first=F.min("ts"),
                last=F.max("ts"),
            )
            partial_sessions = (
                price_batch(totals, rates, scratch)
                .groupBy("user_id", "slot")
                .agg(
                    F.min("first").alias("visit_start"),
                    F.max("last").alias("visit_end"),
                    F.sum("num_events").alias("num_transactions"),
                    F.sum("usd_value").alias("volume_usd"),
                )
            )
            self._add(scratch.keep(partial_sessions.drop("slot")), batch_id, scratch)

        amounts = with_amounts(events.filter(all_not_null("ts", "user_id"))).select(
            "user_id", "ts", *RATE_KEY, "amount"
        )
        return start_foreach_batch(amounts, self.location, interval, process_batch)

    def _add(
        self, partial_sessions: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        """Merge partial sessions into their users' stored sessions, reading only partitions that could hold a match."""

        def offset_date(ts_column: str, offset: dt.timedelta) -> Column:
            return utc_day(
                F.timestamp_micros(F.unix_micros(ts_column) + to_micros(offset))
            )

        start_date = offset_date("visit_start", -self.gap)
        end_date = offset_date("visit_end", self.gap + _LONG_SESSION_THRESHOLD)
        dates = F.transform(
            F.sequence(F.lit(0), F.datediff(end_date, start_date)),
            lambda i: F.date_add(start_date, i),
        )
        candidate_keys = partial_sessions.select(
            "user_id",
            F.explode(F.array_append(dates, F.lit(None).cast(DATE))).alias("date"),
        )
        existing = self.visits.read(
            collect_distinct_values(candidate_keys, "date")
        ).withColumn("date", _session_partition_date())
        candidates = scratch.keep(
            join_lookup(
                existing, candidate_keys.distinct(), _USER_DAY_KEY, "semi"
            ).drop("date")
        )
        self.visits.write(
            batch_id,
            merge_sessions(candidates.unionByName(partial_sessions), self.gap),
            removed=candidates,
        )


class StreamingSpendAlerts:
    """Maintains one row in `alerts` for each user and day whose positive USD values sum to at least `limit`.

    The full `spending` history is also retained, because a late event can move the crossing timestamp earlier.
    """

    def __init__(
        self, spark: SparkSession, location: str, limit: float = DAILY_LIMIT_USD
    ):
        if limit <= 0:
            raise ValueError("the limit must be positive")
        self.location = location
        self.limit = limit
        self.spending = MergeOnReadTable(
            spark,
            f"{location}/spending",
            SPENDING_SCHEMA,
            [*_USER_DAY_KEY, "ts", "batch"],
        )
        self.alerts = MergeOnReadTable(
            spark, f"{location}/alerts", ALERTS_SCHEMA, _USER_DAY_KEY
        )

    def start(
        self, events: DataFrame, rates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(
            batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
        ) -> None:
            priced = price_batch(
                sum_amounts(batch_df, "user_id", "ts", *RATE_KEY), rates, scratch
            )
            sum_aggs = (F.sum(name).alias(name) for name in ("num_events", "usd_value"))
            spending_by_ts = (
                priced.filter(F.col("usd_value") > 0)
                .groupBy(*_USER_DAY_KEY, "ts")
                .agg(*sum_aggs)
            )
            spending_by_ts = spending_by_ts.withColumn(
                "batch", F.lit(batch_id).cast(LONG)
            )
            batch_spending, num_rows = scratch.keep_measured(
                spending_by_ts, narrow_row_count("user_id")
            )
            self.spending.write(batch_id, batch_spending)
            affected_keys = broadcast_if_small(
                batch_spending.select(*_USER_DAY_KEY).distinct(), num_rows
            )
            stored_spending = self.spending.read(self.spending.days_of(batch_spending))
            affected_spending = scratch.keep(
                join_lookup(stored_spending, affected_keys, _USER_DAY_KEY, "semi")
            )
            self.alerts.write(
                batch_id, find_limit_crossings(affected_spending, self.limit)
            )

        amounts = with_amounts(events.filter(all_not_null("ts", "user_id"))).filter(
            F.col("amount") > 0
        )
        return start_foreach_batch(
            amounts.select("user_id", "ts", *RATE_KEY, "amount"),
            self.location,
            interval,
            process_batch,
        )
