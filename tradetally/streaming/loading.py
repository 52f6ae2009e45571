"""Streaming ingestion jobs: load event lines into a typed table, deduplicate events and track the latest quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from tradetally.functions.dates import utc_day
from tradetally.operators.amounts import with_amounts
from tradetally.operators.joins import join_lookup
from tradetally.operators.quotes import decode_responses, valid_quotes
from tradetally.plans.quarantine import QuarantiningLoader
from tradetally.schemas import DATE, DOUBLE, EVENTS, LONG, STRING, TIMESTAMP, schema
from tradetally.sinks.changes import MergeOnReadTable
from tradetally.sinks.layout import Partitioning
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sinks.tables import BatchTable, KeyedTable
from tradetally.streaming.running import start_foreach_batch, start_writer

FINGERPRINTS_SCHEMA = schema(date=DATE, fingerprint=BinaryType())
LATEST_QUOTES_SCHEMA = schema(
    symbol=STRING, quoted_at=TIMESTAMP, rate=DOUBLE, response_id=LONG, num_quotes=LONG
)


class StreamingEventLoader(QuarantiningLoader):
    """Loads a stream of event lines, appending valid records to `events` and invalid ones to `quarantine`."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.location = location

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_writer(
            self.spark,
            lines_df.writeStream.foreachBatch(self.load),
            self.location,
            interval,
        )

    def summary(self) -> DataFrame:
        """Return event counts, user counts and exact totals per file, date and symbol for source reconciliation."""
        return (
            with_amounts(self.events.read())
            .groupBy("file_name", "date", "symbol")
            .agg(
                F.count("*").alias("num_events"),
                F.count_distinct("user_id").alias("num_users"),
                F.sum("amount").alias("total_amount"),
            )
        )


class StreamingEventDeduplicator:
    """Appends each event once, no matter how late duplicates arrive. Corrections differ, so they count as new events.

    The `seen` table stores a SHA-256 hash of each event's sixteen columns. Duplicates share a date, so each batch
    reads only the fingerprints for the dates it contains.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.events = BatchTable(spark, f"{location}/events", EVENTS)
        self.seen = MergeOnReadTable(
            spark, f"{location}/seen", FINGERPRINTS_SCHEMA, FINGERPRINTS_SCHEMA.names
        )

    def start(
        self, events_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        content = F.struct(
            *(
                F.unix_micros(name).alias(name) if name == "ts" else name
                for name in EVENTS.names
            )
        )
        dedup_keys = {
            "date": utc_day("ts"),
            "fingerprint": F.unhex(F.sha2(F.to_json(content), 256)),
        }
        return start_foreach_batch(
            events_df.select(*EVENTS.names).withColumns(dedup_keys),
            self.location,
            interval,
            self._apply,
        )

    def read(self) -> DataFrame:
        return self.events.read().drop("batch")

    def _apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchSpace) -> None:
        if self.seen.is_due(batch_id):
            deduplicated_df = scratch.keep(batch_df.dropDuplicates(["fingerprint"]))
            seen_df = self.seen.read(self.seen.days_of(deduplicated_df))
            self.events.append(
                join_lookup(
                    deduplicated_df, seen_df, FINGERPRINTS_SCHEMA.names, "anti"
                ),
                batch_id,
            )
            self.seen.write(batch_id, deduplicated_df)


class StreamingLatestRates:
    """Upserts the latest valid quote per symbol into `latest` from a response stream, skipping invalid responses.

    Ties on `quoted_at` are broken by the highest response ID, then the highest rate.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        symbol_partitioning = Partitioning(
            "bucket", lambda: F.pmod(F.hash("symbol"), F.lit(8))
        )
        self.latest = KeyedTable(
            spark,
            f"{location}/latest_rates",
            LATEST_QUOTES_SCHEMA,
            ["symbol"],
            symbol_partitioning,
        )

    def start(
        self, responses_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def upsert_batch(
            batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
        ) -> None:
            self.latest.upsert(batch_id, scratch.keep(batch_df))

        latest_quotes_df = (
            valid_quotes(decode_responses(responses_df))
            .groupBy("symbol")
            .agg(
                F.max(F.struct("quoted_at", "response_id", "rate")).alias("quote"),
                F.count("*").alias("num_quotes"),
            )
            .select("symbol", "quote.*", "num_quotes")
        )
        return start_foreach_batch(
            latest_quotes_df, self.location, interval, upsert_batch
        )
