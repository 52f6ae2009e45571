"""Warehouse tables. Builds, full runs and incremental appends all write to the same tables."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.operators.requests import RATES_FOLDER
from tradetally.operators.volume import REPORT_KEY, sort_report
from tradetally.schemas import (
    CURRENCY_TOTALS_SCHEMA,
    DAILY_VOLUME_SCHEMA,
    DELIVERIES_SCHEMA,
    EVENTS,
    LONG,
    RATES_SCHEMA,
    STRING,
    schema,
)
from tradetally.sinks import files
from tradetally.sinks.catalog import Dataset, quote_identifier
from tradetally.sinks.events import EventTable
from tradetally.sinks.layout import Partitioning
from tradetally.sinks.tables import BatchTable, KeyedTable

# `outcome` is one of "loaded", "reloaded" or "refused".
LEDGER_SCHEMA = schema(DELIVERIES_SCHEMA, outcome=STRING)

_NOTE = "_tables.json"
_LEDGER = "ledger"
_TOTALS = "currency_totals"
# Keep `date` in the data files too, so the catalog can read them without partition discovery.
_REPORT_PARTITIONING = Partitioning("day", lambda: F.col("date"))


def delivery_slot() -> Column:
    """Derive a path-safe partition key from `file_name`. Rate files and directories for the same date share a key."""
    name = F.regexp_replace(
        "file_name", rf"\A{RATES_FOLDER}/(?:snapshot_date=)?|\.json\z", ""
    )
    return F.when(name.rlike(r"\A\d{4}-\d\d-\d\d\z"), name).otherwise(
        F.concat(F.lit("file-"), F.md5(name))
    )


@dataclass(frozen=True)
class TableNames:
    """Names of the three main tables and the optional catalog `dataset` they are registered in."""

    dataset: str | None = None
    events: str = "events"
    rates: str = "rates"
    result: str = "daily_volume"

    def __post_init__(self) -> None:
        names = [
            self.events,
            self.rates,
            self.result,
            _LEDGER,
            _TOTALS,
            f"{self.events}_expired",
        ]
        if len({quote_identifier(name).lower() for name in names}) < len(names):
            raise ValueError(
                f"the tables of a warehouse need different names, not {', '.join(names)}"
            )

    def record(self, spark: SparkSession, location: str) -> None:
        files.write_note(spark, f"{location}/{_NOTE}", json.dumps(asdict(self)))


def is_warehouse(spark: SparkSession, location: str) -> bool:
    return any(files.exists(spark, f"{location}/{name}") for name in (_NOTE, _LEDGER))


class Warehouse:
    """Provides the `events` and `rates` tables, the volume report (`result`) and a `ledger` of processed deliveries.

    `totals` stores the exact per-currency totals for each event batch and is retained after the events expire.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.names = TableNames()
        if files.exists(spark, f"{location}/{_NOTE}"):
            self.names = TableNames(
                **json.loads(files.read_text(spark, f"{location}/{_NOTE}"))
            )
        rates_partitioning = Partitioning("delivery", delivery_slot)
        stored_rates_schema = schema(RATES_SCHEMA, file_name=STRING, batch=LONG)
        self.events = EventTable(spark, f"{location}/{self.names.events}")
        self.rates = KeyedTable(
            spark,
            f"{location}/{self.names.rates}",
            stored_rates_schema,
            ["date"],
            rates_partitioning,
            clustered=True,
        )
        self.result = KeyedTable(
            spark,
            f"{location}/{self.names.result}",
            DAILY_VOLUME_SCHEMA,
            REPORT_KEY,
            _REPORT_PARTITIONING,
        )
        self.totals = BatchTable(spark, f"{location}/{_TOTALS}", CURRENCY_TOTALS_SCHEMA)
        self.ledger = BatchTable(spark, f"{location}/{_LEDGER}", LEDGER_SCHEMA)

    def all_events(self) -> DataFrame:
        return self.events.read()

    def current_rates(self) -> DataFrame:
        return self.rates.read().select(*RATES_SCHEMA.names)

    def report(self) -> DataFrame:
        """Return the stored volume report, sorted by date and project."""
        return sort_report(self.result.read())

    def show_in_catalog(self) -> None:
        """Register or refresh the tables in their dataset, even if it is not yet in this session's catalog."""
        if self.names.dataset:
            dataset = Dataset.open(self.spark, self.names.dataset, self.location)
            names = self.names
            table_schemas = {
                names.events: EVENTS,
                names.rates: RATES_SCHEMA,
                names.result: DAILY_VOLUME_SCHEMA,
                _LEDGER: LEDGER_SCHEMA,
            }
            for name, table_schema in table_schemas.items():
                dataset.list_folder(name, table_schema, f"{self.location}/{name}")
