"""A merge-on-read table for streaming, where a batch's write cost scales with the rows it changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetally.operators.joins import join_lookup
from tradetally.operators.selection import Values, isin_null_safe
from tradetally.schemas import BOOLEAN, DATE, LONG, schema
from tradetally.sinks import files
from tradetally.sinks.layout import DAILY_PARTITIONING, Partitioning
from tradetally.sinks.tables import KeyedTable


class MergeOnReadTable:
    """A table with one row per `key`, stored as a date-partitioned base table (`settled`) plus recent deltas.

    Late-arriving events cause nearly every batch to touch many partitions. Each batch therefore writes only its
    changed rows to one of `max_pending` delta directories, which are compacted into the base table once all are
    in use. The key must determine a row's partition date.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: StructType,
        key: Sequence[str],
        days: Partitioning = DAILY_PARTITIONING,
        max_pending: int = 32,
    ):
        self.spark = spark
        self.location = location
        self.max_pending = max_pending
        self.settled = KeyedTable(spark, f"{location}/settled", columns, key, days)

    def read(self, days: Values | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to `days`. Other partitions are pruned."""
        return self._changed(self.settled.read(days), days)

    def days_of(self, df: DataFrame) -> Values:
        return self.settled.partitions_of(df)

    def is_due(self, batch: int) -> bool:
        """Return whether the batch is uncommitted. Call before reading, as this recovers an interrupted compaction."""
        self.settled.finish_pending()
        if batch <= max(self._pending(), default=self.settled.last_change()):
            return False
        if self._folder(batch) in self._pending().values():
            self.compact()
        return True

    def write(
        self, batch: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the `removed` rows and upsert `df` by key. Batches that are already committed are skipped."""
        if not self.is_due(batch):
            return
        column_names = self.settled.columns.names
        changes = df.select(*column_names, F.lit(True).alias("_stays"))
        if removed is not None:
            changes = changes.union(removed.select(*column_names, F.lit(False)))
        changes = changes.withColumns(
            {
                "_batch": F.lit(batch).cast(LONG),
                "_day": self.settled.partitioning.value(),
            }
        )
        changes.sortWithinPartitions("_day", *self.settled.key).write.parquet(
            self._folder(batch), mode="overwrite"
        )
        files.write_note(self.spark, f"{self._folder(batch)}/_batch-{batch}")

    def compact(self) -> None:
        """Merge pending changes into the base partitions, so `settled` holds the full table as plain Parquet."""
        self.settled.finish_pending()
        if pending := self._pending():
            self.settled.rewrite(
                max(pending),
                self.days_of(self._latest_changes(pending, None)),
                self._changed,
            )

    def _changed(self, base_df: DataFrame, days: Values | None = None) -> DataFrame:
        if not (pending := self._pending()):
            return base_df
        changes = self._latest_changes(pending, days)
        key = self.settled.key
        unchanged_df = join_lookup(base_df, changes.select(*key), key, "anti")
        return unchanged_df.union(changes.filter("_stays").select(*base_df.columns))

    def _latest_changes(
        self, pending: dict[int, str], days: Values | None
    ) -> DataFrame:
        columns = self.settled.columns
        key = self.settled.key
        delta_schema = schema(columns, _stays=BOOLEAN, _batch=LONG, _day=DATE)
        changes = self.spark.read.schema(delta_schema).parquet(*pending.values())
        latest = F.max(
            F.struct(
                "_batch", "_stays", *(name for name in columns.names if name not in key)
            )
        )
        changes = (
            changes if days is None else changes.filter(isin_null_safe("_day", days))
        )
        return (
            changes.groupBy(*key).agg(latest.alias("latest")).select(*key, "latest.*")
        )

    def _pending(self) -> dict[int, str]:
        """Map each committed batch that has not been compacted to its delta directory."""
        markers = (
            path.split("/_batch-")
            for path in files.glob_relative_paths(
                self.spark, self.location, "changes/*/_batch-*"
            )
        )
        last_compacted = self.settled.last_change()
        return {
            int(batch): f"{self.location}/{folder}"
            for folder, batch in markers
            if int(batch) > last_compacted
        }

    def _folder(self, batch: int) -> str:
        return f"{self.location}/changes/{batch % self.max_pending}"
