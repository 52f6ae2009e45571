"""Datasets and typed tables in the session's catalog."""

import re
import uuid
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradetally.errors import TableNotEmptyError
from tradetally.sinks import files
from tradetally.sinks.scratch import new_location


def quote_identifier(name: str) -> str:
    """Validate and quote a dataset or table name for safe use in SQL."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"names may hold only ASCII letters, digits and underscores, not {name!r}"
        )
    return f"`{name}`"


@dataclass(frozen=True)
class CatalogTable:
    """A typed catalog table. Concurrent writers are not supported."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def require_empty(self) -> None:
        self.spark.catalog.refreshTable(self.name)
        existing_df = self.read()
        if existing_df.inputFiles() and not existing_df.isEmpty():
            raise TableNotEmptyError(f"{self.name} already has rows")

    def load(self, df: DataFrame) -> None:
        """Load `df` into the table, raising `TableNotEmptyError` if the table already has rows."""
        self.require_empty()
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table, matching columns by name."""
        df.select(*self.read().columns).write.insertInto(self.name)


@dataclass(frozen=True)
class Dataset:
    """A catalog schema that holds the tables of one warehouse."""

    spark: SparkSession
    name: str

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> Self:
        """Create the dataset, by default in the catalog's warehouse directory. Fails if it already exists."""
        statement = f"CREATE SCHEMA {quote_identifier(name)}"
        if not location:
            spark.sql(statement)
        elif files.list_directory(spark, location):
            # Spark's default catalog loses its metadata when the session ends, but the data files remain.
            raise TableNotEmptyError(
                f"{location} is not empty, so the dataset {name} cannot be created there"
            )
        else:
            spark.sql(
                f"{statement} LOCATION :location",
                args={"location": files.qualify_path(spark, location)},
            )
        return cls(spark, name)

    @classmethod
    def open(cls, spark: SparkSession, name: str, location: str) -> Self:
        """Open the dataset at `location`, registering it in the catalog if needed."""
        statement = (
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)} LOCATION :location"
        )
        spark.sql(statement, args={"location": files.qualify_path(spark, location)})
        return cls(spark, name)

    @classmethod
    def create_unnamed(cls, spark: SparkSession) -> Self:
        """Create a uniquely named dataset in the shared directory for a one-off run."""
        return cls.create(
            spark, f"tradetally_{uuid.uuid4().hex}", new_location(spark, "dataset")
        )

    @property
    def location(self) -> str:
        return unquote(
            self.spark.catalog.getDatabase(quote_identifier(self.name)).locationUri
        )

    def table(self, name: str, columns: StructType) -> CatalogTable:
        """Return the named table, creating it as an empty Parquet table if it does not exist."""
        full_name = f"{quote_identifier(self.name)}.{quote_identifier(name)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} ({columns.toDDL()}) USING parquet"
        )
        return CatalogTable(self.spark, full_name)

    def list_folder(self, name: str, columns: StructType, location: str) -> None:
        """Register or refresh an external table that recursively reads the Parquet files under `location`."""
        full_name = f"{quote_identifier(self.name)}.{quote_identifier(name)}"
        if self.spark.catalog.tableExists(full_name):
            self.spark.catalog.refreshTable(full_name)
        else:
            path = files.qualify_path(self.spark, location)
            self.spark.catalog.createTable(
                full_name, path, "parquet", columns, recursiveFileLookup="true"
            )
