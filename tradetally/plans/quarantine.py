"""Permissive event loading that quarantines invalid lines instead of rejecting the whole file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.schemas import (
    LANDED_EVENTS_SCHEMA,
    LONG,
    QUARANTINE_SCHEMA,
    STRING,
    schema,
)
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sinks.tables import BatchTable
from tradetally.sources.event_files import is_event_record, parse_event_lines

TRACED_EVENTS_SCHEMA = schema(LANDED_EVENTS_SCHEMA, file_name=STRING, line_no=LONG)


def split_event_lines(
    lines: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Parse numbered lines in a single pass, and return the valid typed events and the invalid lines."""
    is_invalid = F.col("reason").isNotNull()
    parsed = parse_event_lines(lines.filter(is_event_record()))
    staged = scratch.keep(parsed.withColumn("line", F.when(is_invalid, F.col("line"))))
    return staged.filter(~is_invalid).select(
        *TRACED_EVENTS_SCHEMA.names
    ), staged.filter(is_invalid).select(*QUARANTINE_SCHEMA.names)


class QuarantiningLoader:
    """Routes each record to exactly one of two tables under `location`: typed `events` or `quarantine`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.events = BatchTable(spark, f"{location}/events", TRACED_EVENTS_SCHEMA)
        self.quarantine = BatchTable(spark, f"{location}/quarantine", QUARANTINE_SCHEMA)

    def load(self, lines: DataFrame, batch: int) -> None:
        """Parse and write numbered lines. Reloading the same `batch` is idempotent."""
        with ScratchSpace(self.spark) as scratch:
            valid_events, invalid_lines = split_event_lines(lines, scratch)
            self.events.append(valid_events, batch)
            self.quarantine.append(invalid_lines, batch)
