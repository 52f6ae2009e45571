"""Streaming USD volume: daily totals, sliding one-hour windows, and totals priced from a stream of rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradetally.functions.dates import utc_day
from tradetally.functions.numbers import is_positive_finite
from tradetally.operators.amounts import with_amounts
from tradetally.operators.joins import join_lookup
from tradetally.operators.pricing import RATE_KEY, get_daily_rates, sum_amounts
from tradetally.operators.selection import (
    isin_null_safe,
    all_not_null,
    distinct_values_agg,
)
from tradetally.operators.volume import (
    REPORT_KEY,
    TOTALS_KEY,
    merge_totals,
    currency_totals,
    project_totals,
)
from tradetally.schemas import (
    CURRENCY_TOTALS_SCHEMA,
    DAILY_VOLUME_SCHEMA,
    DOUBLE,
    LONG,
    RATES_SCHEMA,
    TIMESTAMP,
    schema,
)
from tradetally.sinks.changes import MergeOnReadTable
from tradetally.sinks.layout import Partitioning
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sinks.tables import KeyedTable
from tradetally.streaming.running import price_batch, start_foreach_batch

WINDOWS_SCHEMA = schema(
    window_start=TIMESTAMP,
    project_id=LONG,
    num_transactions=LONG,
    total_volume_usd=DOUBLE,
    max_usd=DOUBLE,
)
PRICED_TOTALS_SCHEMA = schema(CURRENCY_TOTALS_SCHEMA, rate=DOUBLE, volume_usd=DOUBLE)
_WINDOW_KEY = ["window_start", "project_id"]


class StreamingDailyVolume:
    """Maintains the daily volume report in `result` from streaming events and static rates.

    The streaming state is one exact total per date, project and symbol, regardless of the number of events.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.totals = KeyedTable(
            spark, f"{location}/currency_totals", CURRENCY_TOTALS_SCHEMA, TOTALS_KEY
        )
        self.result = KeyedTable(
            spark, f"{location}/daily_volume", DAILY_VOLUME_SCHEMA, REPORT_KEY
        )

    def start(
        self, events: DataFrame, rates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(
            batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
        ) -> None:
            dates_and_weeks = F.struct(
                distinct_values_agg(F.col("date")),
                distinct_values_agg(self.totals.partitioning.value()),
            )
            updated_totals, (dates, weeks) = scratch.keep_measured(
                batch_df, dates_and_weeks
            )
            self.totals.upsert(batch_id, updated_totals, weeks)
            is_affected = isin_null_safe("date", dates)
            report = project_totals(
                self.totals.read(weeks).filter(is_affected), rates.filter(is_affected)
            )
            self.result.rewrite(
                batch_id,
                weeks,
                lambda existing: existing.filter(~is_affected.eqNullSafe(True)).union(
                    report
                ),
            )

        return start_foreach_batch(
            currency_totals(with_amounts(events)),
            self.location,
            interval,
            process_batch,
        )


class StreamingSlidingVolume:
    """Maintains each project's transaction count, volume and largest trade per sliding window in `windows`.

    Events are pre-aggregated per slide interval, so only those totals are replicated across overlapping windows.
    State is held in the table; the streaming query is stateless.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        slide_minutes: int = 15,
        slides_per_window: int = 4,
    ):
        self.location = location
        self.step = f"{slide_minutes} minutes"
        self.length = f"{slide_minutes * slides_per_window} minutes"
        daily_partitioning = Partitioning("day", lambda: utc_day("window_start"))
        self.windows = MergeOnReadTable(
            spark,
            f"{location}/windows",
            WINDOWS_SCHEMA,
            _WINDOW_KEY,
            daily_partitioning,
        )

    def start(
        self, events: DataFrame, rates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(
            batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
        ) -> None:
            if not self.windows.is_due(batch_id):
                return
            bucketed = batch_df.withColumn("step", F.window("ts", self.step)["start"])
            totals = sum_amounts(
                bucketed,
                *TOTALS_KEY,
                "step",
                largest=F.max(F.col("amount").cast("double")),
            )
            increments = price_batch(totals, rates, scratch).select(
                F.window("step", self.length, self.step)["start"].alias("window_start"),
                "project_id",
                F.col("num_events").alias("num_transactions"),
                F.col("usd_value").alias("total_volume_usd"),
                (F.col("largest") / F.col("rate")).alias("max_usd"),
            )
            increments = scratch.keep(_aggregate_windows(increments))
            existing = self.windows.read(self.windows.days_of(increments))
            affected_windows = join_lookup(
                existing, increments.select(*_WINDOW_KEY), _WINDOW_KEY, "semi"
            )
            self.windows.write(
                batch_id, _aggregate_windows(affected_windows.unionByName(increments))
            )

        amounts = with_amounts(events.filter(all_not_null("ts"))).select(
            "ts", *TOTALS_KEY, "amount"
        )
        return start_foreach_batch(amounts, self.location, interval, process_batch)


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    sum_aggs = (
        F.sum(name).alias(name) for name in ("num_transactions", "total_volume_usd")
    )
    return windows.groupBy(*_WINDOW_KEY).agg(
        *sum_aggs, F.max("max_usd").alias("max_usd")
    )


class StreamingPricedTotals:
    """Maintains priced per-currency `totals` from streams of events and rates that can arrive in any order.

    A total is written immediately, with a null rate if none is available, and is repriced whenever a higher rate
    for its date and symbol arrives in `rates`. State never expires.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.rates = KeyedTable(spark, f"{location}/day_rates", RATES_SCHEMA, RATE_KEY)
        self.totals = KeyedTable(
            spark, f"{location}/priced_totals", PRICED_TOTALS_SCHEMA, TOTALS_KEY
        )

    def start(
        self, events: DataFrame, rates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # One query reads both sources, so they share a checkpoint and never write concurrently.
        amounts = with_amounts(events).select(*TOTALS_KEY, "amount")
        valid_rates = rates.select(*RATES_SCHEMA.names).filter(
            is_positive_finite(F.col("rate"))
        )
        combined_stream = amounts.unionByName(valid_rates, allowMissingColumns=True)
        return start_foreach_batch(
            combined_stream, self.location, interval, self._apply
        )

    def _apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchSpace) -> None:
        updates = scratch.keep(
            batch_df.groupBy(*TOTALS_KEY).agg(
                F.count_if(F.col("rate").isNull()).alias("num_transactions"),
                F.sum("amount").alias("total_amount"),
                F.max("rate").alias("rate"),
            )
        )
        weeks = self.totals.partitions_of(updates)
        self.rates.rewrite(
            batch_id,
            weeks,
            lambda existing: get_daily_rates(
                existing.union(updates.select(*RATES_SCHEMA.names))
            ),
        )

        def merge_and_reprice(existing: DataFrame) -> DataFrame:
            new_totals = updates.filter(F.col("num_transactions") > 0)
            totals = merge_totals(
                existing.unionByName(new_totals, allowMissingColumns=True)
            )
            totals_with_rates = join_lookup(totals, self.rates.read(weeks), RATE_KEY)
            return totals_with_rates.withColumn(
                "volume_usd", F.col("total_amount").cast("double") / F.col("rate")
            )

        self.totals.rewrite(batch_id, weeks, merge_and_reprice)
