"""Parquet tables with idempotent writes that can be retried after a failure without losing or duplicating rows.

Each table is an ordinary partitioned directory readable with `spark.read.parquet`, and assumes a single writer.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetally.operators.joins import join_lookup
from tradetally.operators.selection import Values, empty_dataframe, distinct_values_agg
from tradetally.schemas import LONG, schema
from tradetally.sinks import files
from tradetally.sinks.layout import WEEKLY_PARTITIONING, Partitioning

_PARALLEL_WRITES = 8


def _read_parquet(spark: SparkSession, location: str, columns: StructType) -> DataFrame:
    if not files.exists(spark, location):
        return empty_dataframe(spark, columns)
    return spark.read.schema(columns).parquet(location)


def _write_with_metrics(
    df: DataFrame, location: str, columns: StructType, **metrics: Column
) -> dict[str, Any]:
    """Write `df` as Parquet and return the row count (under "rows") along with any additional `metrics`."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    writer = (
        df.select(*columns.names)
        .observe(observation, F.count("*").alias("rows"), *metric_exprs)
        .write
    )
    writer.option(files.SUCCESS_MARKER_OPTION, True).parquet(location, mode="overwrite")
    return observation.get


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch ID. Writing the same batch again overwrites it."""

    spark: SparkSession
    location: str
    columns: StructType

    def append(self, df: DataFrame, batch: int) -> int:
        """Write `df` as the given batch and return the row count."""
        return _write_with_metrics(df, self._folder(batch), self.columns)["rows"]

    def read(self) -> DataFrame:
        """Read all committed batches, including the `batch` column."""
        df = _read_parquet(self.spark, self.location, schema(self.columns, batch=LONG))
        return df.filter(F.col("batch") < self.next_batch())

    def read_batch(self, batch: int) -> DataFrame:
        return _read_parquet(self.spark, self._folder(batch), self.columns)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        names = files.list_directory(self.spark, self.location)
        started_batches = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        for batch in reversed(started_batches):
            if files.exists(self.spark, f"{self._folder(batch)}/_SUCCESS"):
                return batch + 1
        return 0

    def _folder(self, batch: int) -> str:
        return f"{self.location}/batch={batch}"


@dataclass(frozen=True)
class KeyedTable:
    """A copy-on-write table with one row per `key`. Each change rewrites only the affected partitions.

    Set `clustered` to skip the shuffle and sort if input rows are always clustered by partition value.
    """

    spark: SparkSession
    location: str
    columns: StructType
    key: Sequence[str]
    partitioning: Partitioning = WEEKLY_PARTITIONING
    clustered: bool = False

    def read(self, partitions: Values | None = None) -> DataFrame:
        """Read the table, optionally restricted to `partitions`."""
        return self.partitioning.read(
            self.spark, self.location, self.columns, partitions
        )

    def partitions(self) -> Values:
        return self.partitioning.stored_values(self.spark, self.location)

    def partitions_of(self, df: DataFrame) -> Values:
        return self.partitioning.values_in(df)

    def replace_partitions(self, df: DataFrame, num_rows: int | None = None) -> None:
        """Overwrite the partitions present in `df`, which must not read from this table."""
        df = df.select(*self.columns.names)
        if self.clustered:
            self.partitioning.overwrite_clustered(df, self.location)
        else:
            self.partitioning.overwrite(df, num_rows, self.location, order=self.key)

    def empty_partitions(self, partitions: Values) -> None:
        """Truncate the given partitions, which the dynamic overwrite in `replace_partitions` cannot do."""
        folders = self.partitioning.existing_folders(
            self.spark, self.location, partitions
        )
        empty_df = empty_dataframe(self.spark, self.columns).drop(
            self.partitioning.name
        )
        with ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            list(
                pool.map(
                    lambda folder: empty_df.write.parquet(
                        f"{self.location}/{folder}", mode="overwrite"
                    ),
                    folders,
                )
            )

    def upsert(
        self, change_id: int, changes: DataFrame, partitions: Values | None = None
    ) -> Values:
        """Upsert `changes` by key and return the affected partitions."""

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            unchanged_df = join_lookup(
                existing_df, changes.select(*self.key), self.key, "anti"
            )
            return unchanged_df.unionByName(changes.select(*self.columns.names))

        partitions = self.partitions_of(changes) if partitions is None else partitions
        self.rewrite(change_id, partitions, merge_changes)
        return partitions

    def rewrite(
        self,
        change_id: int,
        partitions: Values,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their rows, exactly once per `change_id`.

        The output rows must belong to those partitions. They are fully staged before the table is modified, so
        recovery replays the staged data instead of recomputing it from a partially updated table.
        """
        self.finish_pending()
        if not partitions or self._has_applied(change_id):
            return
        staging_dir = files.ManagedDirectory(
            self.spark, f"{self.location}/_staged/{uuid.uuid4().hex}"
        )
        output_partitions = distinct_values_agg(self.partitioning.value())
        metrics = _write_with_metrics(
            transform(self.read(partitions)),
            f"{staging_dir.location}/rows",
            self.columns,
            filled=output_partitions,
        )
        emptied_partitions = {
            None if value is None else str(value) for value in partitions
        } - set(metrics["filled"])
        plan = {
            "change_id": change_id,
            "num_rows": metrics["rows"],
            "emptied": list(emptied_partitions),
        }
        files.write_note(
            self.spark, f"{staging_dir.location}/plan.json", json.dumps(plan)
        )
        files.write_note(self.spark, f"{staging_dir.location}/ready")
        self._apply(staging_dir.location)
        staging_dir.remove()

    def _has_applied(self, change_id: int) -> bool:
        return files.exists(self.spark, f"{self.location}/_applied/{change_id}")

    def last_change(self) -> int:
        """Return the highest applied change ID, or -1 if there is none."""
        return max(
            map(int, files.list_directory(self.spark, f"{self.location}/_applied")),
            default=-1,
        )

    def finish_pending(self) -> None:
        """Apply any fully staged change left by an interrupted run."""
        for name in files.list_directory(self.spark, f"{self.location}/_staged"):
            if files.exists(self.spark, f"{self.location}/_staged/{name}/ready"):
                self._apply(f"{self.location}/_staged/{name}")

    def _apply(self, staging_path: str) -> None:
        plan = json.loads(files.read_text(self.spark, f"{staging_path}/plan.json"))
        if self._has_applied(plan["change_id"]):
            return
        staged_df = self.spark.read.schema(self.columns).parquet(f"{staging_path}/rows")
        self.replace_partitions(staged_df, plan["num_rows"])
        self.empty_partitions(plan["emptied"])
        files.write_note(self.spark, f"{self.location}/_applied/{plan['change_id']}")
