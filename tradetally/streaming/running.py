"""Shared helpers for starting streaming jobs and replaying stored tables as streams.

No job sets a watermark, because late events must never be dropped. Each job stores its checkpoint next to its
tables and uses the batch ID to apply each batch exactly once, so restarting with the same location resumes it.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradetally.operators.pricing import get_daily_rates, with_usd_totals
from tradetally.operators.selection import isin_null_safe, collect_distinct_values
from tradetally.sinks import files
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sources.tables import TABLE_SCHEMAS, read_table, table_location

# State grows unbounded without a watermark, so store it on disk in RocksDB instead of on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, location: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval` (e.g. "5 minutes"); if None, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONFIG[key])
        return (
            writer.option("checkpointLocation", f"{location}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    location: str,
    interval: str | None,
    process_batch: Callable[[DataFrame, int, ScratchSpace], None],
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each batch's new or updated rows, batch ID and scratch space."""
    spark = stream_df.sparkSession

    def process_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            process_batch(batch_df, batch_id, scratch)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_with_scratch
    )
    return start_writer(spark, writer, location, interval)


def price_batch(
    totals_df: DataFrame, rates_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Apply `with_usd_totals` to one batch's totals, reading only the rates for the dates in that batch."""
    totals_df = scratch.keep(totals_df)
    return with_usd_totals(
        totals_df,
        get_daily_rates(
            rates_df.filter(
                isin_null_safe("date", collect_distinct_values(totals_df, "date"))
            )
        ),
    )


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of roughly `num_batches` micro-batches, to run a job on historical data.

    A table with enough files is streamed in place. Otherwise it is first split into scratch files, preserving order.
    """
    df = read_table(spark, data_dir, table_name)
    location = table_location(data_dir, table_name)
    if len(df.inputFiles()) < num_batches or not files.exists(spark, location):
        location = ScratchSpace.until_exit(spark).new_location()
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / (4 * num_batches))
        ).parquet(location)
        df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(location)
    files_per_batch = max(math.ceil(len(df.inputFiles()) / num_batches), 1)
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(location)
    )
