"""Skew-resistant as-of join."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.dates import time_bucket
from tradetally.sinks.scratch import materialize


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_size: dt.timedelta = dt.timedelta(minutes=10),
) -> DataFrame:
    """Add a `latest` struct holding the most recent `history` row with the same keys at or before each row's time.

    Timestamp ties in `history` resolve to the greatest row by struct ordering. Both inputs are unioned and sorted
    per key and time bucket, so a hot key is never sorted in a single partition. Values from earlier buckets are
    forward-filled using one summary row per bucket. Each row matches at most one history row, so dense inputs
    cause no fan-out.
    """
    entry = F.struct(
        time_col, *(name for name in history.columns if name not in (*keys, time_col))
    )
    entries = (
        history.dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(F.max(entry).alias("entry"))
    )
    timeline = materialize(
        df.unionByName(entries, allowMissingColumns=True).withColumn(
            "slot", time_bucket(time_col, bucket_size)
        )
    )
    is_left_row = F.col("entry").isNull()

    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        timeline.groupBy(*keys, "slot")
        .agg(F.max("entry").alias("closing"), F.bool_or(is_left_row).alias("needed"))
        .withColumn("carried", F.max("closing").over(preceding_buckets))
        .filter(F.col("needed") & F.col("carried").isNotNull())
        .select(*keys, "slot", f"carried.{time_col}", F.col("carried").alias("entry"))
    )
    bucket_window = Window.partitionBy(*keys, "slot").orderBy(time_col)
    return (
        timeline.unionByName(forward_filled, allowMissingColumns=True)
        .withColumn("latest", F.max("entry").over(bucket_window))
        .filter(is_left_row)
        .select(*df.columns, "latest")
    )
