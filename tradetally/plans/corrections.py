"""Upsert resent and corrected events into a table holding the latest version of each event."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.operators.amounts import with_amounts
from tradetally.operators.joins import broadcast_if_small, fits_broadcast, join_lookup
from tradetally.operators.selection import all_not_null
from tradetally.plans.quarantine import split_event_lines
from tradetally.schemas import (
    AMOUNT,
    LANDED_EVENTS_SCHEMA,
    LONG,
    QUARANTINE_SCHEMA,
    STRING,
    schema,
)
from tradetally.sinks import files
from tradetally.sinks.layout import Partitioning
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sinks.tables import BatchTable, KeyedTable

LATEST_VERSIONS_SCHEMA = schema(
    LANDED_EVENTS_SCHEMA, symbol=STRING, amount=AMOUNT, num_versions=LONG
)
# Deduplication keeps the version that sorts highest by these columns, with nulls sorting lowest.
PRECEDENCE = ["landed_at", "amount", "ts", "project_id", "symbol", "user_id"]
# Idents with more versions than this are hot keys, and are pre-aggregated map-side to avoid skewing one task.
_MAX_VERSIONS_TO_GATHER = 1000


@dataclass(frozen=True)
class IdentRanges:
    """Range partitions of `width` consecutive idents, starting at `first`.

    Producers assign idents sequentially, so a delivery of recent events touches only the last few partitions.
    Idents below `first` share an underflow partition, and those beyond `max_ranges` partitions share an overflow one.
    """

    first: int = 0
    width: int = 1 << 22
    max_ranges: int = 1 << 20

    @classmethod
    def suited_to(
        cls, events: DataFrame, rows_per_range: int = 1 << 22, min_ranges: int = 16
    ) -> Self:
        """Derive equal-width ranges from the events' idents, ignoring outliers and allowing for 100x growth."""
        percentiles = F.percentile_approx(F.col("ident").cast("double"), [0.001, 0.999])
        count, bounds = events.agg(F.count("ident"), percentiles).first()
        lower_bound, upper_bound = (
            min(int(bound), 2**63 - 1) for bound in bounds or (0, 0)
        )
        num_ranges = max(count // rows_per_range, min_ranges)
        return cls(
            lower_bound, (upper_bound - lower_bound) // num_ranges + 1, 100 * num_ranges
        )

    def number(self) -> Column:
        range_index = F.floor(
            (F.col("ident").cast("decimal(20,0)") - self.first) / self.width
        )
        return F.greatest(F.least(range_index, F.lit(self.max_ranges)), F.lit(-1)).cast(
            LONG
        )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by ident, keeping the highest-precedence version and summing `num_versions`.

    The aggregation is associative and commutative, so the result does not depend on merge order or batching.
    """
    other_cols = [
        name
        for name in LATEST_VERSIONS_SCHEMA.names
        if name not in (*PRECEDENCE, "ident", "num_versions")
    ]
    return (
        versions.groupBy("ident")
        .agg(
            F.max(F.struct(*PRECEDENCE, *other_cols)).alias("winner"),
            F.sum("num_versions").alias("num_versions"),
        )
        .select("ident", "winner.*", "num_versions")
    )


def _deduplicate_by_range(versions: DataFrame) -> DataFrame:
    """Deduplicate by ident, using a single range shuffle for both the aggregation and the storage layout."""
    return get_latest_versions(versions.repartitionByRange("ident"))


def _split(versions: DataFrame, idents: DataFrame) -> list[DataFrame]:
    """Split `versions` into the rows that match `idents` and the rows that do not."""
    return [join_lookup(versions, idents, ["ident"], how) for how in ("semi", "anti")]


class CorrectedEvents:
    """Maintains the `latest` table under `location`, plus the quarantine tables `bad_lines` and `without_ident`.

    Merges are idempotent per delivery number. `ranges` is persisted when the table is created, and the
    persisted value is used whenever the table is reopened.
    """

    def __init__(
        self, spark: SparkSession, location: str, ranges: IdentRanges = IdentRanges()
    ):
        self.spark = spark
        metadata_path = f"{location}/_ranges.json"
        if not files.exists(spark, metadata_path):
            files.write_note(spark, metadata_path, json.dumps(asdict(ranges)))
        by_range = Partitioning(
            "range",
            IdentRanges(**json.loads(files.read_text(spark, metadata_path))).number,
        )
        self.latest = KeyedTable(
            spark,
            f"{location}/latest",
            LATEST_VERSIONS_SCHEMA,
            ["ident"],
            by_range,
            clustered=True,
        )
        self.bad_lines = BatchTable(spark, f"{location}/bad_lines", QUARANTINE_SCHEMA)
        self.without_ident = BatchTable(
            spark, f"{location}/without_ident", LANDED_EVENTS_SCHEMA
        )

    def merge_events(self, events: DataFrame, delivery: int) -> None:
        """Upsert parsed events, which must include `landed_at`."""
        self.without_ident.append(events.filter(F.col("ident").isNull()), delivery)
        keyed_events = events.filter(all_not_null("ident"))
        versions = (
            with_amounts(keyed_events)
            .withColumn("num_versions", F.lit(1))
            .select(*LATEST_VERSIONS_SCHEMA.names)
        )

        def upsert(existing: DataFrame) -> DataFrame:
            is_hot_key = F.col("count") > _MAX_VERSIONS_TO_GATHER
            idents, num_hot_keys = scratch.keep_measured(
                keyed_events.groupBy("ident").count(), F.count_if(is_hot_key)
            )
            incoming = versions
            if num_hot_keys:
                skewed, non_skewed = _split(
                    versions,
                    broadcast_if_small(idents.filter(is_hot_key), num_hot_keys),
                )
                incoming = non_skewed.unionByName(get_latest_versions(skewed))
            matched_keys, num_matched = scratch.keep_counted(
                existing.select("ident").join(idents, "ident", "semi")
            )
            if not fits_broadcast(num_matched):
                return _deduplicate_by_range(existing.unionByName(incoming))
            matched, unmatched = _split(existing, F.broadcast(matched_keys))
            return unmatched.unionByName(
                _deduplicate_by_range(matched.unionByName(incoming))
            )

        with ScratchSpace(self.spark) as scratch:
            self.latest.rewrite(
                delivery, self.latest.partitions_of(keyed_events), upsert
            )

    def merge_lines(self, lines: DataFrame, delivery: int) -> None:
        """Parse event file lines, upserting the valid ones and quarantining the rest."""
        with ScratchSpace(self.spark) as scratch:
            valid_events, invalid_lines = split_event_lines(lines, scratch)
            self.bad_lines.append(invalid_lines, delivery)
            self.merge_events(valid_events, delivery)
