"""Utilities for limiting memory usage outside the JVM heap.

The Python driver process and Spark's Python workers outlive a pipeline step. Their allocators retain freed memory,
which counts against the container's memory limit while later steps need it for the JVM.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

Batch = TypeVar("Batch")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    A task holds several copies of each batch across the JVM and Python, and Spark's default allows 64 MB per batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers allocate through libc, and only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_and_release_memory(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's output batches, then release unused memory to the operating system."""
    yield from batches
    release_memory()
