"""Exact medians, percentiles and rank sums of non-negative values, without sorting a group in one task.

Values are assigned to narrow logarithmic *buckets*. Counting rows per bucket is a plain aggregation, and the counts
determine which sorted positions each bucket covers, so only individual buckets ever need sorting.

Inputs must be materialized. These functions shuffle by value, and a floating-point sum that is recomputed after
executor loss may differ in its last digit and be sent to a different task.
"""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.operators.joins import join_lookup
from tradetally.sinks.scratch import ScratchSpace

# Buckets per power of two, from coarse to fine. The finest buckets span only a few thousand representable doubles.
_RESOLUTIONS = (2**8, 2**24, 2**40)
_ZERO_BUCKET = -(2**62)
MAX_SORTED_ROWS = 1_000_000

# Maps a group's size to a 1-based target position.
PositionFn = Callable[[Column], Column]


def percentile_position(percent: int) -> PositionFn:
    """Return a function for the nearest-rank percentile position: `percent`% of the group size, rounded up."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def values_at_positions(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
    *,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return one row per group, with the value at each named position in ascending order.

    Each pass keeps only the buckets that contain a target position. Buckets with a single distinct value are
    resolved directly. The rest are subdivided while any has more than `max_sorted_rows` rows, and then sorted.
    """
    scratch = ScratchSpace.until_exit(rows.sparkSession)
    names, group_cols = list(positions), list(keys)
    group_size = F.sum("count").over(Window.partitionBy(*keys))
    target_positions = {
        name: position_fn(group_size) for name, position_fn in positions.items()
    }
    has_multiple_values = F.col("lowest") < F.col("highest")

    rows, results = rows.select(*keys, value_col), []
    for resolution in _RESOLUTIONS:
        bucket_col = f"band_{resolution}"
        rows = rows.withColumn(bucket_col, _log_bucket(value_col, resolution))
        buckets, max_bucket_size = scratch.keep_measured(
            _find_target_buckets(
                rows, group_cols, bucket_col, value_col, target_positions
            ),
            F.max(F.when(has_multiple_values, F.col("count"))),
        )
        results.append(buckets.filter(~has_multiple_values))
        group_cols.append(bucket_col)
        rows = join_lookup(
            rows.drop(*names),
            buckets.filter(has_multiple_values).select(*group_cols, *names),
            group_cols,
            "inner",
        )
        target_positions = {name: F.col(name) for name in names}
        if (max_bucket_size or 0) <= max_sorted_rows:
            break
    if max_bucket_size:
        results.append(
            _find_target_buckets(
                rows.withColumn("exact", F.col(value_col)),
                group_cols,
                "exact",
                value_col,
                target_positions,
            )
        )

    combined = functools.reduce(
        DataFrame.union, (result.select(*keys, "lowest", *names) for result in results)
    )
    return combined.groupBy(*keys).agg(
        *(F.max(F.nvl2(name, "lowest", F.lit(None))).alias(name) for name in names)
    )


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median as `output_col`, averaging the two middle values for even-sized groups."""
    middle_positions = {
        "lower": lambda size: F.shiftright(size + 1, 1),
        "upper": lambda size: F.shiftright(size, 1) + 1,
    }
    middle_values = values_at_positions(rows, keys, value_col, middle_positions)
    return middle_values.select(
        *keys, (F.col("lower") / 2 + F.col("upper") / 2).alias(output_col)
    )


def rank_sums(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `count`, `total` and `rank_sum`, the sum of each value times its ascending rank."""
    count, value = F.col("count"), F.col(value_col)
    value_counts = (
        rows.groupBy(*keys, value_col)
        .count()
        .withColumn("band", _log_bucket(value_col, 2**12))
    )
    cumulative_count = F.sum(count).over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    buckets = (
        value_counts.withColumn("mean_place", cumulative_count - (count - 1) / 2)
        .groupBy(*keys, "band")
        .agg(
            F.sum(count).alias("count"),
            F.sum(count * value).alias("total"),
            F.sum(count * value * F.col("mean_place")).alias("rank_sum"),
        )
    )
    bucket_offset = F.sum(count).over(Window.partitionBy(*keys).orderBy("band")) - count
    return (
        buckets.withColumn(
            "rank_sum", F.col("rank_sum") + bucket_offset * F.col("total")
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("count", "total", "rank_sum")))
    )


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group with their `rank`. Each task applies the limit locally before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _log_bucket(value_col: str, resolution: int) -> Column:
    return F.coalesce(F.floor(F.log2(value_col) * resolution), F.lit(_ZERO_BUCKET))


def _find_target_buckets(
    rows: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    value_col: str,
    positions: Mapping[str, Column],
) -> DataFrame:
    """Return the buckets containing a target position, with each position relative to the bucket, or null if outside it."""
    bucket_stats = rows.groupBy(
        *(name for name in rows.columns if name != value_col)
    ).agg(
        F.count("*").alias("count"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(bucket_col)
    ) - F.col("count")
    rebased = bucket_stats.withColumns(
        {name: position - bucket_offset for name, position in positions.items()}
    )
    positions_in_bucket = {
        name: F.when(F.col(name).between(1, F.col("count")), F.col(name))
        for name in positions
    }
    return rebased.withColumns(positions_in_bucket).dropna(
        how="all", subset=list(positions)
    )
