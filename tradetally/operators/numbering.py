"""Row numbers for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.operators.joins import join_lookup
from tradetally.sinks.scratch import ScratchSpace

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def with_row_index(
    rows: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    index_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a 0-based `index_col` within each `group_col`, sorted by `order`, without shuffling a group to one task.

    Rows are range-partitioned, sorted and checkpointed with their position in the partition. The window only
    processes one summary row per group and partition. `rows` is scanned twice, once to sample the range boundaries.
    """
    sorted_rows = rows.repartitionByRange(group_col, *order).sortWithinPartitions(
        group_col, *order
    )
    indexed = scratch.keep(
        sorted_rows.withColumn(index_col, F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", F.shiftright(index_col, _ROW_BITS))
    partition_stats = indexed.groupBy(group_col, "_range").agg(
        F.count("*").alias("_rows"), F.max(index_col).alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    offsets = partition_stats.select(
        group_col, "_range", (cumulative_count - 1 - F.col("_last")).alias("_shift")
    )
    joined = join_lookup(indexed, offsets, [group_col, "_range"], "inner")
    return joined.withColumn(index_col, F.col(index_col) + F.col("_shift")).drop(
        "_range", "_shift"
    )
