"""Build the warehouse: typed event, rate and daily volume tables that must be empty before loading."""

from pyspark.sql import DataFrame, SparkSession

from tradetally.operators.volume import sort_report, volume_report
from tradetally.plans.appending import GrowingWarehouse
from tradetally.schemas import DAILY_VOLUME_SCHEMA, DELIVERIES_SCHEMA
from tradetally.sinks.catalog import Dataset
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sources.deliveries import FileFormat, validate_files
from tradetally.sources.warehouse import TableNames


def load_files(
    dataset: Dataset,
    table_name: str,
    landing: str,
    file_format: FileFormat,
    *,
    fail_fast: bool = False,
) -> DataFrame:
    """Load landing files of the given format into a typed table, which must be empty, and return its rows.

    A file with any invalid line is rejected entirely; with `fail_fast` it aborts the load. The `{table_name}_files`
    table records whether each file was `accepted`, with a sample invalid line for each rejected file.
    """
    table = dataset.table(table_name, file_format.columns)
    table.require_empty()
    with ScratchSpace(dataset.spark) as scratch:
        validated = validate_files(scratch, landing, file_format, fail_fast=fail_fast)
        table.load(validated.rows)
        dataset.table(f"{table_name}_files", DELIVERIES_SCHEMA).append(
            validated.deliveries
        )
    return table.read()


def store_volume_report(
    dataset: Dataset,
    table_name: str,
    events: DataFrame,
    rates: DataFrame,
    *,
    fail_fast: bool = False,
) -> DataFrame:
    """Write the volume report to a table, which must be empty, and return it sorted by day and project."""
    table = dataset.table(table_name, DAILY_VOLUME_SCHEMA)
    table.load(volume_report(events, rates, fail_fast=fail_fast))
    return sort_report(table.read())


def build_warehouse(
    spark: SparkSession,
    landing: str,
    dataset_name: str,
    events_table: str = "events",
    rates_table: str = "rates",
    result_table: str = "daily_volume",
    *,
    location: str | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Create a dataset, load the landing directory into it, and store and return the volume report.

    Fails if the dataset exists. `location` overrides the catalog's warehouse directory for its tables. The `ledger`
    table records every file as loaded or refused. With `fail_fast`, any invalid line, invalid amount or division by a
    zero rate aborts the build. An `GrowingWarehouse` at the dataset's location can keep loading the same tables.
    """
    table_names = TableNames(dataset_name, events_table, rates_table, result_table)
    warehouse = GrowingWarehouse.create(
        spark, table_names, location, fail_fast=fail_fast
    )
    warehouse.load_all_files(landing)
    warehouse.update_result()
    return warehouse.report()
