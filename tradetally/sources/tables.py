"""Readers for the input tables in a data directory, each a Parquet file or directory named NAME.parquet.

Events and rates can also be read from a warehouse directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tradetally import schemas
from tradetally.sources.warehouse import Warehouse, is_warehouse

TABLE_SCHEMAS = {
    "market_events": schemas.LANDED_EVENTS_SCHEMA,
    "exchange_rates": schemas.RATES_SCHEMA,
    "event_csv_lines": schemas.EVENT_LINES_SCHEMA,
    "rate_json_lines": schemas.RATE_LINES_SCHEMA,
    "rate_responses": schemas.RATE_RESPONSES_SCHEMA,
    "rate_requests": schemas.RATE_REQUESTS_SCHEMA,
    "symbol_rules": schemas.SYMBOL_RULES_SCHEMA,
}
_WAREHOUSE_READERS = {
    "market_events": Warehouse.all_events,
    "exchange_rates": Warehouse.current_rates,
}


def table_location(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    if table_name in _WAREHOUSE_READERS and is_warehouse(spark, data_dir):
        return _WAREHOUSE_READERS[table_name](Warehouse(spark, data_dir)).to(
            TABLE_SCHEMAS[table_name]
        )
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_location(data_dir, table_name)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_events")


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_rates")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_responses")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_requests")
