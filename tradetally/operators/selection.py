"""Helpers for predicate pushdown and for partition pruning by date or bucket."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Values are strings, as in partition directory names, because not every date round-trips through Python.
Values = Sequence[str | None]


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it can be pushed down to Parquet scans."""
    return functools.reduce(operator.and_, map(F.isnotnull, columns))


def collect_distinct_values(df: DataFrame, column: Column | str) -> Values:
    """Collect the distinct values of a low-cardinality column, such as dates or bucket numbers, as strings."""
    distinct = df.select(column).distinct().toDF("value")
    return [row[0] for row in distinct.select(F.col("value").cast("string")).collect()]


def distinct_values_agg(column: Column) -> Column:
    """Build an aggregate form of `collect_distinct_values` to observe during a write, avoiding an extra scan."""
    return F.flatten(F.collect_set(F.array(column.cast("string"))))


def isin_null_safe(column: str, values: Values) -> Column:
    """Return an `isin` predicate that also matches null when `values` contains None."""
    is_in_values = F.col(column).isin([value for value in values if value is not None])
    return is_in_values | F.col(column).isNull() if None in values else is_in_values


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).select().to(schema).filter(F.lit(False))
