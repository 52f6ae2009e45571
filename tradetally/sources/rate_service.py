"""A response source backed by the remote exchange rate API."""

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tradetally.operators.requests import request_url
from tradetally.schemas import (
    DATE,
    INT,
    RATE_RESPONSES_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from tradetally.sinks.tables import BatchTable
from tradetally.sources import http

# Pickle the http module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(http)

_FETCH_ATTEMPTS_SCHEMA = schema(
    snapshot_date=DATE, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)


@dataclass(frozen=True)
class RateService:
    """Fetches all USD-based rates for each date and writes every attempt, including failures, to `archive`.

    At most `max_concurrency` requests run at once. The returned DataFrame reads from the archive, so evaluating
    it never calls the API again. The API key is passed only in task closures and never appears in a column,
    query plan or Spark config.
    """

    address: str
    archive: str
    api_key: str = field(repr=False)
    key_header: str = "X-API-Key"
    max_concurrency: int = 4
    max_attempts: int = 3
    first_pause: float = 1.0
    timeout: float = 30.0
    transport: http.Transport = http.http_get

    def __call__(self, days: DataFrame) -> DataFrame:
        archive_table = BatchTable(
            days.sparkSession, self.archive, RATE_RESPONSES_SCHEMA
        )
        batch_id = archive_table.next_batch()
        archive_table.append(self._fetch(days), batch_id)
        return archive_table.read_batch(batch_id)

    def _fetch(self, days: DataFrame) -> DataFrame:
        transport = self.transport
        headers = {self.key_header: self.api_key}
        timeout = self.timeout
        get_with_retries = functools.partial(
            http.attempts, max_attempts=self.max_attempts, first_pause=self.first_pause
        )
        arrow_schema = to_arrow_schema(_FETCH_ATTEMPTS_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    for attempt in get_with_retries(
                        functools.partial(transport, row["url"], headers, timeout)
                    ):
                        yield pa.record_batch(
                            [[value] for value in (row["snapshot_date"], *attempt)],
                            arrow_schema,
                        )

        return (
            days.select(
                "snapshot_date",
                request_url(F.col("snapshot_date"), self.address).alias("url"),
            )
            .repartition(self.max_concurrency, "url")
            .mapInArrow(fetch_partition, _FETCH_ATTEMPTS_SCHEMA)
            .withColumn(
                "response_id",
                F.shiftrightunsigned(F.xxhash64("snapshot_date", "fetched_at"), 1),
            )
            .withColumn("page_id", F.lit(1).cast("long"))
        )
