"""Detect gaps in a sequence of 64-bit integers without a single-partition sort of the full dataset."""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Compare values within blocks, then blocks within progressively larger blocks, and finally the top-level blocks,
# so that no window partition exceeds 2^18 rows.
_BLOCK_BITS = (14, 30, 46)


def find_gaps(df: DataFrame, seq_col: str) -> DataFrame:
    """Return the rows on either side of each sequence gap as the structs `before` and `after`.

    `df` must have one row per non-null `seq_col` value. It is scanned once per block level.
    """
    row_struct = F.struct(seq_col, *df.drop(seq_col).columns)
    ranges = df.select(row_struct.alias("first"), row_struct.alias("last"))
    levels = [[F.shiftright(f"first.{seq_col}", bits)] for bits in _BLOCK_BITS] + [[]]
    candidates = []
    for block_key in levels:
        next_start = F.lead("first").over(
            Window.partitionBy(*block_key).orderBy(f"first.{seq_col}")
        )
        candidates.append(
            ranges.select(F.col("last").alias("before"), next_start.alias("after"))
        )
        ranges = ranges.groupBy(*block_key).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return functools.reduce(DataFrame.union, candidates).filter(
        F.col(f"after.{seq_col}") - 1 > F.col(f"before.{seq_col}")
    )
