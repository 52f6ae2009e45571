"""Spark session setup with recommended settings. The jobs also run on any other Spark 4.1 session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Decimal overflow in an exact sum must raise an error instead of returning null.
    "spark.sql.ansi.enabled": "true",
    # Results do not depend on the time zone; this only keeps displayed timestamps consistent with UTC dates.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution chooses broadcast joins from runtime sizes and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the call site of every column expression costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tradetally").config(
        map=SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use otherwise idle cores, and return their results in order.

    Spark jobs inherit the caller's job group. All steps finish before the first failed step's exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
