"""Incremental loading of landed files into the warehouse, for scheduled runs."""

import datetime as dt
import json
import logging
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tradetally.errors import TableNotEmptyError
from tradetally.operators.amounts import fail_on_bad_amounts, with_amounts
from tradetally.operators.joins import prefilter_by_keys
from tradetally.operators.pricing import RATE_KEY
from tradetally.operators.selection import (
    Values,
    isin_null_safe,
    collect_distinct_values,
    empty_dataframe,
)
from tradetally.operators.volume import merge_totals, currency_totals, project_totals
from tradetally.schemas import FILE_STATES_SCHEMA, LONG, STRING
from tradetally.session import run_concurrently
from tradetally.sinks import files
from tradetally.sinks.catalog import Dataset
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sources.deliveries import FileFormat, validate_files, list_deliveries
from tradetally.sources.event_files import EVENT_FILES
from tradetally.sources.rate_files import RATE_FILES
from tradetally.sources.warehouse import (
    LEDGER_SCHEMA,
    TableNames,
    Warehouse,
    delivery_slot,
)

log = logging.getLogger(__name__)


class GrowingWarehouse(Warehouse):
    """Loads landed files into the tables under `location` and incrementally updates the volume report.

    Each load writes one numbered batch, committing to the ledger last. An interrupted load is retried with the same
    batch ID, so no file is loaded twice. Affected report dates are recomputed from the stored totals, so old events
    are never rescanned. With `fail_fast`, a malformed line, an invalid amount or a division by a zero rate raises.
    """

    def __init__(self, spark: SparkSession, location: str, *, fail_fast: bool = False):
        super().__init__(spark, location)
        self.fail_fast = fail_fast

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        names: TableNames,
        location: str | None,
        *,
        fail_fast: bool = False,
    ) -> Self:
        """Create a dataset with empty tables, by default in the catalog's warehouse directory. Fails if it exists."""
        location = Dataset.create(spark, names.dataset, location).location
        names.record(spark, location)
        warehouse = cls(spark, location, fail_fast=fail_fast)
        warehouse.show_in_catalog()
        return warehouse

    def is_empty(self) -> bool:
        return not self.ledger.next_batch()

    def start_from(self, events: DataFrame, rates: DataFrame) -> None:
        """Bootstrap the warehouse, which must be empty, from existing events and rates."""
        self._require_empty()
        self._store(
            0,
            events,
            rates.sortWithinPartitions("date").withColumn(
                "file_name", F.lit(None).cast(STRING)
            ),
        )
        self.ledger.append(empty_dataframe(self.spark, LEDGER_SCHEMA), 0)
        self.update_result()

    def load_all_files(self, landing: str) -> None:
        """Load a landing directory into the warehouse, which must be empty. `update_result` then builds the report."""
        self._require_empty()
        self._load(landing, None, None)

    def append_new_files(
        self, landing: str, *, reload_rates: bool = False, files_per_step: int = 10_000
    ) -> int:
        """Load or reject each new delivery, update the affected dates, and return the number of deliveries processed.

        A rejected delivery is retried once it is modified. A loaded delivery that was modified only triggers a warning,
        so no data is removed, unless it contains rates and `reload_rates` is set. In that case its new rows replace
        the previous ones, which are kept only if the new version is rejected.
        """
        is_rates = F.col("file_name").startswith(f"{RATE_FILES.folder}/")
        should_load = ~F.col("was_loaded") | (is_rates & F.lit(reload_rates))
        num_processed, has_more = 0, True
        while has_more:
            deliveries = self._arrivals(landing).withColumns(
                {"is_rates": is_rates, "is_due": should_load}
            )
            candidates = deliveries.orderBy(
                F.desc("is_due"), "landed_at", "file_name"
            ).take(files_per_step)
            pending = [row for row in candidates if row.is_due]
            if pending:
                self._load_arrivals(landing, pending)
            if len(pending) < len(candidates):
                log.warning(
                    "deliveries such as %s have changed since they were loaded",
                    candidates[-1].file_name,
                )
            num_processed = num_processed + len(pending)
            has_more = len(pending) == files_per_step
        self.update_result()
        return num_processed

    def update_result(self) -> None:
        """Recompute only the report dates affected by batches loaded since the last update."""
        batch_ids = range(self.result.last_change() + 1, self.ledger.next_batch())
        if batch_ids:
            totals = self.totals.read()
            rates = self.rates.read()
            is_new = F.col("batch") >= batch_ids.start
            loaded_dates = (
                totals.filter(is_new)
                .select("date")
                .union(rates.filter(is_new).select("date"))
            )
            affected_dates = list(
                {
                    *self.result.partitions_of(loaded_dates),
                    *self._days_of_replaced_rates(batch_ids),
                }
            )
            is_affected = isin_null_safe("date", affected_dates)
            traded_rates = prefilter_by_keys(
                rates.filter(is_affected), totals.filter(is_affected), RATE_KEY
            )
            report = project_totals(
                merge_totals(totals.filter(is_affected)), traded_rates, self.fail_fast
            )
            self.result.rewrite(batch_ids[-1], affected_dates, lambda existing: report)
        self.show_in_catalog()

    def keep_up(self, as_of: dt.date, retention_months: int = 1) -> None:
        """Expire old events and compact small files. The report still includes the expired events."""
        self.events.take_back(self.ledger.next_batch())
        self.events.keep_up(as_of, retention_months)
        self.show_in_catalog()

    def troubles(self, landing: str) -> DataFrame:
        """Return `file_name`, `reason` and any `bad_line` for deliveries last rejected or modified since loading."""
        latest_status = F.max_by(F.struct("reason", "bad_line"), "batch").alias(
            "verdict"
        )
        latest = (
            self.ledger.read()
            .groupBy("file_name")
            .agg(latest_status)
            .select("file_name", "verdict.*")
        )
        modified = (
            self._arrivals(landing)
            .filter("was_loaded")
            .select("file_name", F.lit("changed"), F.lit(None))
        )
        return latest.filter(F.isnotnull("reason")).union(modified)

    def _require_empty(self) -> None:
        if not self.is_empty():
            raise TableNotEmptyError(
                f"{self.ledger.location} shows that the warehouse is in use"
            )

    def _arrivals(self, landing: str) -> DataFrame:
        """Return deliveries whose slot is new or differs from the ledger in size or timestamp, with `was_loaded`."""
        state = F.struct(*FILE_STATES_SCHEMA.names)
        slot = delivery_slot().alias("slot")
        processed = (
            self.ledger.read()
            .groupBy("file_name")
            .agg(
                F.max_by(state, "batch").alias("state"),
                F.bool_or("accepted").alias("was_loaded"),
            )
            .groupBy(slot)
            .agg(
                F.collect_list("state").alias("states"),
                F.bool_or("was_loaded").alias("was_loaded"),
            )
        )
        landed = (
            self._landed(landing, EVENT_FILES)
            .union(self._landed(landing, RATE_FILES))
            .select("*", slot)
        )
        is_unchanged = F.bool_and(
            F.array_contains("states", state).eqNullSafe(True)
        ).over(Window.partitionBy("slot"))
        joined = landed.join(processed, "slot", "left").withColumn(
            "is_known", is_unchanged
        )
        return (
            joined.filter(~F.col("is_known"))
            .select("file_name", "landed_at", "was_loaded")
            .fillna(False)
        )

    def _landed(self, landing: str, file_format: FileFormat) -> DataFrame:
        if not files.exists(self.spark, f"{landing}/{file_format.folder}"):
            return empty_dataframe(self.spark, FILE_STATES_SCHEMA)
        return list_deliveries(self.spark, landing, file_format)

    def _load_arrivals(self, landing: str, deliveries: list[Row]) -> None:
        event_files = [row.file_name for row in deliveries if not row.is_rates]
        rate_files = [row.file_name for row in deliveries if row.is_rates]
        self._load(
            landing,
            event_files,
            rate_files,
            [row.file_name for row in deliveries if row.was_loaded],
        )

    def _load(
        self,
        landing: str,
        event_files: list[str] | None,
        rate_files: list[str] | None,
        reloaded: Sequence[str] = (),
    ) -> None:
        batch_id = self.ledger.next_batch()
        is_reloaded = isin_null_safe("file_name", reloaded)
        outcome = (
            F.when(~F.col("accepted"), "refused")
            .when(is_reloaded, "reloaded")
            .otherwise("loaded")
        )
        with ScratchSpace(self.spark) as scratch:
            events, rates = run_concurrently(
                self.spark,
                lambda: validate_files(
                    scratch, landing, EVENT_FILES, event_files, fail_fast=self.fail_fast
                ),
                lambda: validate_files(
                    scratch, landing, RATE_FILES, rate_files, fail_fast=self.fail_fast
                ),
            )
            if reloaded:
                self._prepare_to_replace(
                    rates.deliveries.filter(is_reloaded & F.col("accepted")), batch_id
                )
            self._store(batch_id, events.named_rows, rates.named_rows)
            self.ledger.append(
                events.deliveries.union(rates.deliveries).withColumn(
                    "outcome", outcome
                ),
                batch_id,
            )
        log.info("loaded batch %d into %s", batch_id, self.location)

    def _store(self, batch_id: int, events: DataFrame, rates: DataFrame) -> None:
        amounts = with_amounts(self.events.append(events, batch_id))
        totals = currency_totals(
            fail_on_bad_amounts(amounts) if self.fail_fast else amounts
        )
        # Sort by date within each file to enable data skipping in later runs.
        self.totals.append(totals.sortWithinPartitions("date"), batch_id)
        self.rates.replace_partitions(
            rates.withColumn("batch", F.lit(batch_id).cast(LONG))
        )

    def _prepare_to_replace(self, deliveries: DataFrame, batch_id: int) -> None:
        """Record the dates of the rates about to be overwritten, and clear the partitions that get no new rows."""
        dates = self.result.partitions_of(
            self.rates.read(self.rates.partitions_of(deliveries))
        )
        files.write_note(
            self.spark,
            f"{self.location}/_replaced/{batch_id}/{uuid.uuid4().hex}",
            json.dumps(dates),
        )
        self.rates.empty_partitions(
            self.rates.partitions_of(deliveries.filter(F.col("num_records") == 0))
        )

    def _days_of_replaced_rates(self, batch_ids: range) -> Values:
        folders = (f"{self.location}/_replaced/{batch_id}" for batch_id in batch_ids)
        paths = (
            f"{folder}/{name}"
            for folder in folders
            for name in files.list_directory(self.spark, folder)
        )
        return [
            date
            for path in paths
            for date in json.loads(files.read_text(self.spark, path) or "[]")
        ]
