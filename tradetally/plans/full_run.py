"""The end-to-end rate ingestion, load and report pipeline, as a resumable one-off run or a scheduled job."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tradetally.plans.appending import GrowingWarehouse
from tradetally.plans.rate_ingestion import ingest_new_responses, ingest_requested_days
from tradetally.sinks import files
from tradetally.sources.responses import ResponseSource
from tradetally.sources.warehouse import TableNames, is_warehouse

log = logging.getLogger(__name__)


class FullRun:
    """Builds the daily volume report from rate requests and event files, in a `warehouse` under `output`."""

    def __init__(
        self, spark: SparkSession, landing: str, output: str, *, fail_fast: bool = False
    ):
        self.spark = spark
        self.landing = landing
        self.output = output
        self.fail_fast = fail_fast
        self.warehouse = GrowingWarehouse(spark, output, fail_fast=fail_fast)

    def run(self, requests: DataFrame, source: ResponseSource) -> DataFrame:
        """Run the unfinished stages, stopping at the first failure, and return the report."""
        stages = {
            "ingest_rates": lambda: ingest_requested_days(
                requests, source, self.landing, fail_fast=self.fail_fast
            ),
            "load": self._load,
            "report": self.warehouse.update_result,
        }
        finished = self.finished_stages()
        for name, stage in stages.items():
            if name in finished:
                log.info("keeping the finished stage %s", name)
                continue
            stage()
            files.write_note(self.spark, f"{self.output}/_finished/{name}")
        return self.warehouse.report()

    def finished_stages(self) -> list[str]:
        return files.list_directory(self.spark, f"{self.output}/_finished")

    def refused_files(self) -> DataFrame:
        """Return the ledger entries for rejected event and rate files."""
        return self.warehouse.ledger.read().filter("NOT accepted")

    def _load(self) -> None:
        if self.warehouse.is_empty():
            self.warehouse.load_all_files(self.landing)
        else:
            self.warehouse.append_new_files(self.landing)


def run_scheduled_load(
    requests: DataFrame,
    source: ResponseSource,
    landing: str,
    dataset_name: str,
    location: str,
) -> DataFrame:
    """Incrementally load the data that arrived since the last run, and return the stored daily volume report.

    The first run creates the dataset. Later runs append new event files to the same tables and reload rates for
    dates with new responses. An interrupted run is safe to retry, and a run with no new data is a no-op.
    """
    spark = requests.sparkSession
    ingest_new_responses(requests, source, landing)
    if not is_warehouse(spark, location):
        GrowingWarehouse.create(spark, TableNames(dataset_name), location)
    warehouse = GrowingWarehouse(spark, location)
    warehouse.append_new_files(landing, reload_rates=True)
    return warehouse.report()
