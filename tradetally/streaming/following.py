"""Launch streaming jobs by name against a data directory whose tables continuously receive new files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradetally.sources.tables import TABLE_SCHEMAS, read_table, table_location
from tradetally.streaming.loading import (
    StreamingEventDeduplicator,
    StreamingEventLoader,
    StreamingLatestRates,
)
from tradetally.streaming.users import StreamingSpendAlerts, StreamingSessions
from tradetally.streaming.volume import (
    StreamingDailyVolume,
    StreamingPricedTotals,
    StreamingSlidingVolume,
)

# Job name -> (job class, streaming input tables, static input tables).
STREAMING_JOBS = {
    "daily-volume": (StreamingDailyVolume, ["market_events"], ["exchange_rates"]),
    "sliding-volume": (StreamingSlidingVolume, ["market_events"], ["exchange_rates"]),
    "priced-totals": (StreamingPricedTotals, ["market_events", "exchange_rates"], []),
    "visits": (StreamingSessions, ["market_events"], ["exchange_rates"]),
    "spend-alerts": (StreamingSpendAlerts, ["market_events"], ["exchange_rates"]),
    "distinct-events": (StreamingEventDeduplicator, ["market_events"], []),
    "event-loader": (StreamingEventLoader, ["event_csv_lines"], []),
    "latest-rates": (StreamingLatestRates, ["rate_responses"], []),
}
DEFAULT_BATCH_BYTES = 32 << 30


def start_streaming_job(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    location: str,
    interval: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> StreamingQuery:
    """Start the named job with its output tables under `location`, resuming from any checkpoint there.

    Backlogs are processed in micro-batches of `batch_bytes` per table, which limits the work lost on a restart.
    """
    job_cls, streaming_tables, static_tables = STREAMING_JOBS[job_name]
    streaming_dfs = [
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(table_location(data_dir, table))
        for table in streaming_tables
    ]
    static_dfs = [read_table(spark, data_dir, table) for table in static_tables]
    return job_cls(spark, location).start(
        *streaming_dfs, *static_dfs, interval=interval
    )
