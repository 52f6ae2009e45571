"""Upsert refetched quotes into a rate table and restate the affected daily volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.operators.joins import join_lookup
from tradetally.operators.pricing import (
    RATE_KEY,
    amount_totals,
    get_daily_rates,
    with_usd_totals,
)
from tradetally.operators.quotes import revised_rates
from tradetally.operators.selection import (
    Values,
    isin_null_safe,
    collect_distinct_values,
)
from tradetally.operators.volume import REPORT_KEY
from tradetally.schemas import DAILY_VOLUME_SCHEMA, DATE, DOUBLE, LONG, STRING, schema
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sinks.tables import BatchTable, KeyedTable

REVISED_RATES_SCHEMA = schema(
    date=DATE, symbol=STRING, rate=DOUBLE, previous_rate=DOUBLE, revision=LONG
)
AMOUNT_TOTALS_SCHEMA = schema(
    date=DATE,
    project_id=LONG,
    symbol=STRING,
    num_events=LONG,
    num_amounts=LONG,
    amount=DOUBLE,
)
RESTATEMENTS_SCHEMA = schema(
    date=DATE,
    project_id=LONG,
    num_repriced=LONG,
    old_volume_usd=DOUBLE,
    new_volume_usd=DOUBLE,
)

# Revision number reserved for the initial load. Later revisions start at 1.
_INITIAL_REVISION = 0


class RateTable:
    """A persisted table with one rate per date and symbol. Each row records its most recent change."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.table = KeyedTable(spark, location, REVISED_RATES_SCHEMA, RATE_KEY)

    def start_from(self, rates: DataFrame) -> None:
        """Initialize the table with the daily rates derived from `rates`."""
        self._merge(
            get_daily_rates(rates), self.table.partitions_of(rates), _INITIAL_REVISION
        )

    def merge(self, responses: DataFrame, revision: int) -> DataFrame:
        """Upsert the latest quote for each date and symbol, and return the full table after the merge.

        Each row includes its `previous_rate` and an `action`: inserted, updated or kept. Rows are never deleted.
        If interrupted, retry with the same `revision`.
        """
        if revision <= _INITIAL_REVISION:
            raise ValueError("revisions are numbered from 1")
        with ScratchSpace(self.spark) as scratch:
            updates = scratch.keep(revised_rates(responses))
            self._merge(updates, self.table.partitions_of(updates), revision)
        previous = F.when(
            F.col("revision") == revision, F.col("previous_rate")
        ).otherwise(F.col("rate"))
        action = (
            F.when(previous.isNull(), "inserted")
            .when(previous != F.col("rate"), "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            *RATE_KEY, "rate", previous.alias("previous_rate"), action.alias("action")
        )

    def _merge(
        self, daily_rates: DataFrame, week_partitions: Values, revision: int
    ) -> None:
        def apply_updates(existing: DataFrame) -> DataFrame:
            joined = existing.join(
                daily_rates.withColumnRenamed("rate", "new_rate"), RATE_KEY, "full"
            )
            is_changed = F.col("new_rate").isNotNull() & ~F.equal_null(
                "new_rate", "rate"
            )
            new_values = {
                "rate": F.col("new_rate"),
                "previous_rate": F.col("rate"),
                "revision": F.lit(revision),
            }
            return joined.withColumns(
                {
                    name: F.when(is_changed, value).otherwise(F.col(name))
                    for name, value in new_values.items()
                }
            )

        self.table.rewrite(revision, week_partitions, apply_updates)


class RestatedVolume:
    """Maintains a daily `volume` table at daily rates, applying rate revisions and logging them in `changes`.

    Per-currency totals are also persisted, so a restatement never rescans the events.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.rates = RateTable(spark, f"{location}/rates")
        self.totals = BatchTable(
            spark, f"{location}/amount_totals", AMOUNT_TOTALS_SCHEMA
        )
        self.volume = KeyedTable(
            spark, f"{location}/daily_volume", DAILY_VOLUME_SCHEMA, REPORT_KEY
        )
        self.changes = BatchTable(spark, f"{location}/changes", RESTATEMENTS_SCHEMA)

    def start_from(self, events: DataFrame, rates: DataFrame) -> None:
        """Compute and store the initial daily volume from the events and the currently available rates."""
        self.rates.start_from(rates)
        self.totals.append(
            amount_totals(events, "project_id").sortWithinPartitions("date"),
            _INITIAL_REVISION,
        )
        totals = self.totals.read()
        volume = (
            with_usd_totals(totals, self.rates.table.read().select(*RATE_KEY, "rate"))
            .groupBy(*REPORT_KEY)
            .agg(
                F.sum("num_events").alias("num_transactions"),
                F.sum("usd_value").alias("total_volume_usd"),
            )
        )
        self.volume.rewrite(
            _INITIAL_REVISION,
            self.volume.partitions_of(totals),
            lambda existing: volume,
        )

    def restate(self, responses: DataFrame, revision: int) -> DataFrame:
        """Recompute volume for days and projects with an amount whose rate is new or changed; return the change log.

        If interrupted, retry with the same `revision` before applying the next one.
        """
        rates = self.rates.merge(responses, revision)
        is_revised = F.col("action") != "kept"
        is_revised_day = isin_null_safe(
            "date", collect_distinct_values(rates.filter(is_revised), "date")
        )
        restated = (
            join_lookup(
                self.totals.read().filter(is_revised_day),
                rates.filter(is_revised_day),
                RATE_KEY,
            )
            .groupBy(*REPORT_KEY)
            .agg(
                F.sum("num_events").alias("num_transactions"),
                F.sum(F.when(is_revised, F.col("num_amounts"))).alias("num_repriced"),
                F.sum(F.col("amount") / F.col("previous_rate")).alias("old_volume_usd"),
                F.sum(F.col("amount") / F.col("rate")).alias("new_volume_usd"),
            )
            .filter(F.col("num_repriced") > 0)
        )
        with ScratchSpace(self.spark) as scratch:
            restated = scratch.keep(restated)
            self.changes.append(restated, revision)
            self.volume.upsert(
                revision,
                restated.withColumnRenamed("new_volume_usd", "total_volume_usd"),
            )
        return self.changes.read_batch(revision)
