"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

Writing a DataFrame out cuts its lineage in a way that survives the loss of executors. Parquet also gives
the planner true sizes for choosing joins, and lets each reader take only the columns it needs.
"""

import atexit
import shutil
import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradetally.errors import JobError
from tradetally.sinks.files import SUCCESS_MARKER_OPTION, ManagedDirectory

_BULK_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise JobError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tradetally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_location(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A directory of intermediate tables that is deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = ManagedDirectory(spark, new_location(spark, "scratch"))

    @classmethod
    def until_exit(cls, spark: SparkSession) -> Self:
        """Create scratch space that lasts until the application exits, for tables that back lazy results."""
        scratch = cls(spark)
        scratch._folder.remove_at_exit()
        return scratch

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_location(self) -> str:
        return f"{self._folder.location}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, *, bulk: bool = False) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame backed by those files.

        Use `bulk` for large, short-lived text data. It uses compression alone, which is faster than dictionary encoding.
        """
        location = self.new_location()
        options = _BULK_WRITE_OPTIONS if bulk else {}
        rows.write.option(SUCCESS_MARKER_OPTION, False).options(**options).parquet(
            location
        )
        return self.spark.read.schema(rows.schema).parquet(location)

    def keep_measured(
        self, rows: DataFrame, metric: Column, *, bulk: bool = False
    ) -> tuple[DataFrame, Any]:
        """Materialize `rows` with `keep`, and also return an aggregate metric observed during the write."""
        observation = Observation()
        materialized_df = self.keep(
            rows.observe(observation, metric.alias("value")), bulk=bulk
        )
        return materialized_df, observation.get["value"]

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        return self.keep_measured(rows, F.count("*"))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to avoid recomputation when a lazy result reads them more than once."""
    return ScratchSpace.until_exit(rows.sparkSession).keep(rows)
