"""A projection for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression once per row however often it is used downstream.

    Spark pushes a filter through a projection by inlining the projected expressions, which would reparse a
    value for every reference. It does not do so through a generator, so this uses one that yields exactly
    one row. Filters on the other columns are still pushed down to the scan.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(computed)))
