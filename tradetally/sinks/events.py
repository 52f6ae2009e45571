"""The event table and its maintenance: retention and small-file compaction."""

import calendar
import datetime as dt
import random

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradetally.functions.dates import utc_day
from tradetally.operators.amounts import with_amounts
from tradetally.operators.selection import (
    Values,
    collect_distinct_values,
    distinct_values_agg,
)
from tradetally.operators.volume import TOTALS_KEY, merge_totals, currency_totals
from tradetally.schemas import (
    CURRENCY_TOTALS_SCHEMA,
    LANDED_EVENTS_SCHEMA,
    LONG,
    schema,
)
from tradetally.sinks import files
from tradetally.sinks.layout import Partitioning
from tradetally.sinks.tables import BatchTable, KeyedTable

SMALL_FILE_BYTES = 8 << 20

_LANDING_DAY_PARTITIONING = Partitioning("landed_on", lambda: utc_day("landed_at"))
# Writes with the same attempt ID share a staging directory, so a later write would commit a killed write's files.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


class EventTable:
    """Events partitioned by landing date, so old events can be expired without scanning other partitions.

    Expired events are rolled up into exact totals per date, project and symbol in the table LOCATION_expired. The
    totals are tagged with the ID of the change that deletes their events, and only count once it is applied.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self._days = KeyedTable(
            spark,
            location,
            schema(LANDED_EVENTS_SCHEMA, batch=LONG),
            (),
            _LANDING_DAY_PARTITIONING,
        )
        self._expired = BatchTable(spark, f"{location}_expired", CURRENCY_TOTALS_SCHEMA)

    def read(self) -> DataFrame:
        return self._days.read().drop("batch")

    def expired_totals(self) -> DataFrame:
        return merge_totals(
            self._expired.read().filter(F.col("batch") <= self._days.last_change())
        )

    def kept_and_expired(self) -> DataFrame:
        """Return counts and exact amounts of retained and expired events per date, project and symbol."""
        retained = currency_totals(with_amounts(self.read())).toDF(
            *TOTALS_KEY, "num_kept", "kept_amount"
        )
        expired = self.expired_totals().toDF(
            *TOTALS_KEY, "num_expired", "expired_amount"
        )
        counts = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("num_kept", "num_expired")
        )
        amounts = (
            F.sum(name).alias(name) for name in ("kept_amount", "expired_amount")
        )
        return (
            retained.unionByName(expired, allowMissingColumns=True)
            .groupBy(*TOTALS_KEY)
            .agg(*counts, *amounts)
        )

    def append(self, events: DataFrame, batch: int) -> DataFrame:
        """Append `events` as `batch`, replacing any earlier attempt, and return the stored rows.

        The append does not shuffle. A null `landed_at` defaults to the current timestamp.
        """
        self.take_back(batch)
        files.write_note(self.spark, f"{self.location}/_begun/{batch}")
        landed = events.to(LANDED_EVENTS_SCHEMA).withColumn(
            "landed_at", F.coalesce("landed_at", F.current_timestamp())
        )
        batch_df = landed.withColumns(
            {
                "batch": F.lit(batch).cast(LONG),
                "landed_on": _LANDING_DAY_PARTITIONING.value(),
            }
        )
        observation = Observation()
        writer = batch_df.observe(
            observation, distinct_values_agg(F.col("landed_on")).alias("days")
        ).write
        writer.option(_ATTEMPT_OPTION, random.getrandbits(30)).parquet(
            self.location, "append", "landed_on"
        )
        files.write_note(self.spark, f"{self.location}/_ended/{batch}")
        return (
            self._days.read(observation.get["days"])
            .filter(F.col("batch") == batch)
            .drop("batch")
        )

    def take_back(self, batch: int) -> None:
        """Roll back a complete or partial append. Rolling back a batch that never started has no effect."""
        self._days.finish_pending()
        if files.exists(self.spark, f"{self.location}/_begun/{batch}"):
            in_batch = F.col("batch") == batch
            self._rewrite(
                self._days.partitions_of(self._days.read().filter(in_batch)),
                ~in_batch,
                F.lit(False),
            )

    def keep_up(
        self,
        as_of: dt.date,
        retention_months: int = 1,
        small_file_bytes: int = SMALL_FILE_BYTES,
    ) -> None:
        """Expire events that landed over `retention_months` calendar months before `as_of`, and compact small files.

        A partition is compacted if most of its files, and at least two, are small. Other partitions are untouched,
        so the operation is idempotent. To recover from an interrupted run, call it again with any date.
        """
        self._days.finish_pending()
        started, completed = (
            set(files.list_directory(self.spark, f"{self.location}/{marker_dir}"))
            for marker_dir in ("_begun", "_ended")
        )
        for batch in started - completed:
            self.take_back(int(batch))

        cutoff_date = _subtract_months(as_of, retention_months).isoformat()
        old_days = [day for day in self._days.partitions() if day < cutoff_date]
        days_to_expire = self._days.partitions_of(self._days.read(old_days))
        is_expired = _LANDING_DAY_PARTITIONING.value() < cutoff_date
        self._rewrite(
            sorted({*days_to_expire, *self._scattered_days(small_file_bytes)}),
            ~is_expired,
            is_expired,
        )

    def _scattered_days(self, small_file_bytes: int) -> Values:
        if not self._days.partitions():
            return []
        listing = self.spark.read.load(self.location, "binaryFile").coalesce(
            self.spark.sparkContext.defaultParallelism
        )
        num_small = F.count_if(F.col("length") < small_file_bytes)
        days = listing.groupBy("landed_on").agg(
            ((num_small >= 2) & (2 * num_small > F.count("*"))).alias("scattered")
        )
        return collect_distinct_values(days.filter("scattered"), "landed_on")

    def _rewrite(self, days: Values, is_retained: Column, is_expired: Column) -> None:
        if days:
            change_id = self._days.last_change() + 1
            self._expired.append(
                currency_totals(with_amounts(self._days.read(days).filter(is_expired))),
                change_id,
            )
            self._days.rewrite(change_id, days, lambda df: df.filter(is_retained))


def _subtract_months(day: dt.date, months: int) -> dt.date:
    """Subtract calendar months from `day`, clamping to the last day of the resulting month."""
    year, month = divmod(12 * day.year + day.month - 1 - months, 12)
    return dt.date(
        year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
    )
