"""Assign indivisible groups of rows to shards using best-fit-decreasing bin packing.

Packing is sequential, but it only needs the number of groups of each size, and n bytes yield fewer than sqrt(2n)
distinct sizes. Spark computes the size histogram, the driver builds a packing plan from it, and groups are assigned
to shards by joining to the plan on size and rank within that size. The plan has about one row per size plus a few
per shard.

In both sharding functions, a null group key forms its own group, sizes that are null or below 1 count as 1, duplicate
rows each get a slot, and empty input yields empty output. Input columns are preserved, except that `shard` and `slot`
are overwritten.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.llm.best_fit import Placement, best_fit_decreasing
from tradetally.operators.joins import join_lookup
from tradetally.operators.numbering import with_row_index
from tradetally.sinks.scratch import ScratchSpace

Histogram = list[tuple[int, int]]

_RANKS_PER_BLOCK = 256


def shard_by_capacity(
    df: DataFrame, capacity: int, group_col: Column, size_col: Column, order_col: Column
) -> DataFrame:
    """Add `shard` and `slot` columns, bin-packing groups into shards of at most `capacity`.

    A group that exceeds the capacity gets its own shard. Slots are numbered consecutively from 0 within each shard.
    Rows in a group are contiguous and sorted by `order_col`.
    """
    if capacity < 1:
        raise ValueError("a shard must hold something")
    return _assign_shards(
        df,
        group_col,
        size_col,
        order_col,
        lambda histogram: best_fit_decreasing(histogram, capacity),
    )


def shard_evenly(
    df: DataFrame,
    num_shards: int,
    group_col: Column,
    size_col: Column,
    order_col: Column,
) -> DataFrame:
    """Like `shard_by_capacity`, but balance the total size across `num_shards` shards.

    A group larger than the average shard size gets its own shard, and the rest are balanced across the remaining
    shards. Those differ in size by at most their largest group, and usually by at most one of the smallest.
    """
    if num_shards < 1:
        raise ValueError("there must be a shard")

    def build_plan(histogram: Histogram) -> Iterator[Placement]:
        return best_fit_decreasing(
            histogram, _even_shard_capacity(histogram, num_shards), num_shards
        )

    return _assign_shards(df, group_col, size_col, order_col, build_plan)


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)


def _even_shard_capacity(histogram: Histogram, num_shards: int) -> int:
    total = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_shards <= total or count >= num_shards:
            break
        total = total - size * count
        num_shards = num_shards - count
    return total // num_shards


def _assign_shards(
    df: DataFrame,
    group_col: Column,
    size_col: Column,
    order_col: Column,
    build_plan: Callable[[Histogram], Iterator[Placement]],
) -> DataFrame:
    spark = df.sparkSession
    size_col = F.greatest(size_col.cast("long"), F.lit(1))
    keyed_df = df.select(
        group_col.alias("group"),
        size_col.alias("size"),
        order_col.alias("order"),
        F.struct("*").alias("row"),
    )
    with ScratchSpace(spark) as scratch:
        group_sizes = scratch.keep(
            keyed_df.groupBy("group").agg(F.sum("size").alias("size"))
        )
        size_counts = group_sizes.groupBy("size").count().toArrow().to_pydict()
        placements = list(
            build_plan(
                sorted(zip(size_counts["size"], size_counts["count"]), reverse=True)
            )
        )
        columns = [
            pa.array([placement[i] for placement in placements], pa.int64())
            for i in range(4)
        ]
        ranked_groups = with_row_index(group_sizes, "size", ["group"], "rank", scratch)
        shard_lookup = _join_placements(
            ranked_groups,
            spark.createDataFrame(pa.table(columns, names=Placement._fields)),
        )
        sharded_df = join_lookup(
            keyed_df.drop("size"), shard_lookup, ["group"], "inner"
        )
        indexed_df = with_row_index(
            sharded_df,
            "shard",
            ["group", "order"],
            "slot",
            ScratchSpace.until_exit(spark),
        )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return indexed_df.select(output_row.alias("row")).select("row.*")


def _join_placements(ranked_groups: DataFrame, placements: DataFrame) -> DataFrame:
    """Map each `group` to its `shard`. Bucketing ranks into blocks allows an equi-join and avoids skew on common sizes."""

    def get_block_id(rank: Column) -> Column:
        return F.floor(rank / _RANKS_PER_BLOCK)

    first_rank = F.col("first")
    last_rank = F.col("first") + F.col("count") - 1
    placement_blocks = placements.withColumn(
        "block",
        F.explode(F.sequence(get_block_id(first_rank), get_block_id(last_rank))),
    )
    return (
        ranked_groups.withColumn("block", get_block_id(F.col("rank")))
        .join(placement_blocks, ["size", "block"])
        .filter(F.col("rank").between(first_rank, last_rank))
        .select("group", F.col("bin").cast("int").alias("shard"))
    )
