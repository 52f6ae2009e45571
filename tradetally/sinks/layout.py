"""Table partition layouts and the distribution of rows across write tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetally.functions.dates import week_start
from tradetally.operators.selection import (
    Values,
    collect_distinct_values,
    empty_dataframe,
)
from tradetally.sinks import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SMALL_WRITE_ROWS = 500_000
_SMALL_WRITE_TASKS = 8
# Number of partitions a task can write concurrently before it falls back to sorting rows by partition.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 8


def repartition_for_write(
    rows: DataFrame, column: str, num_rows: int | None
) -> DataFrame:
    """Repartition by `column` to limit the number of output files, splitting large partitions across tasks.

    Rebalancing would coalesce a small write into a single task that writes its files sequentially. If `num_rows`,
    an upper bound on the row count, indicates a small write, hash-partition across a few tasks instead.
    """
    if num_rows is not None and num_rows <= SMALL_WRITE_ROWS:
        return rows.repartition(_SMALL_WRITE_TASKS, column)
    return rows.hint("rebalance", column)


@dataclass(frozen=True)
class Partitioning:
    """Hive-style NAME=VALUE partitioning on a date or integer derived from each row."""

    name: str
    value: Callable[[], Column]

    def folder(self, value: str | None) -> str:
        return f"{self.name}={_NULL_PARTITION if value is None else value}"

    def values_in(self, rows: DataFrame) -> Values:
        return collect_distinct_values(rows, self.value())

    def stored_values(self, spark: SparkSession, location: str) -> Values:
        name_parts = (
            name.partition("=") for name in files.list_directory(spark, location)
        )
        return [
            None if value == _NULL_PARTITION else value
            for name, _, value in name_parts
            if name == self.name
        ]

    def existing_folders(
        self, spark: SparkSession, location: str, values: Values | None
    ) -> list[str]:
        existing = set(map(self.folder, self.stored_values(spark, location)))
        return sorted(
            existing
            if values is None
            else existing.intersection(map(self.folder, values))
        )

    def read(
        self,
        spark: SparkSession,
        location: str,
        columns: StructType,
        values: Values | None,
    ) -> DataFrame:
        """Read the given partitions, or all if `values` is None. Files in other partitions are not listed."""
        folders = [
            f"{location}/{folder}"
            for folder in self.existing_folders(spark, location, values)
        ]
        if not folders:
            return empty_dataframe(spark, columns)
        paths = [location] if values is None else folders
        return (
            spark.read.schema(columns)
            .option("basePath", location)
            .parquet(*paths)
            .select(*columns.names)
        )

    def overwrite(
        self,
        rows: DataFrame,
        num_rows: int | None,
        location: str,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite only the partitions present in `rows`."""
        repartitioned_df = repartition_for_write(
            rows.withColumn(self.name, self.value()), self.name, num_rows
        )
        self._overwrite(
            repartitioned_df.sortWithinPartitions(self.name, *order), location
        )

    def overwrite_clustered(self, rows: DataFrame, location: str) -> None:
        """Overwrite partitions without a shuffle or sort, for rows already clustered by partition value."""
        conf = rows.sparkSession.conf
        previous_limit = conf.get(_OPEN_FILES_SETTING)
        conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), _OPEN_FILES))
        try:
            self._overwrite(rows.withColumn(self.name, self.value()), location)
        finally:
            conf.set(_OPEN_FILES_SETTING, previous_limit)

    def _overwrite(self, rows: DataFrame, location: str) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(location, mode="overwrite", partitionBy=self.name)


DAILY_PARTITIONING = Partitioning("date", lambda: F.col("date"))
# Late-arriving events cause nearly every change to span several weeks, so weekly partitions cost little more to
# rewrite than daily ones and produce one seventh as many files.
WEEKLY_PARTITIONING = Partitioning("week", lambda: week_start("date"))
