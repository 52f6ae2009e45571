"""Exact pairwise intersection sizes for many sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.operators.joins import join_lookup


def intersection_sizes(
    memberships: DataFrame, element_col: str, set_col: str, *, chunk_size: int = 128
) -> DataFrame:
    """Return the IDs (`lower`, `higher`) and intersection size (`shared`) of every pair of overlapping sets.

    `memberships` has one row per element and set. Only pairs that appear in the result are generated, and they
    are pre-aggregated in the task that generates them. When an element belongs to many sets, its set IDs are split
    into chunks of about `chunk_size`, and each pair of chunks is a separate *tile*, distributing the work across
    the cluster. Identical tiles, such as those of elements in the same sets, are exploded only once.
    """
    chunk_counts = memberships.groupBy(element_col).agg(
        F.ceil(F.count("*") / chunk_size).alias("num_chunks")
    )
    chunks = (
        join_lookup(
            memberships, chunk_counts.filter(F.col("num_chunks") > 1), [element_col]
        )
        .fillna({"num_chunks": 1})
        .groupBy(
            element_col,
            "num_chunks",
            F.pmod(F.xxhash64(set_col), "num_chunks").alias("chunk"),
        )
        .agg(F.sort_array(F.collect_list(set_col)).alias("owners"))
    )
    hot_key_chunks = chunks.filter(F.col("num_chunks") > 1)
    left_chunks = hot_key_chunks.filter(F.col("chunk") > 0).select(
        element_col,
        F.explode(F.sequence(F.lit(0), F.col("chunk") - 1)).alias("chunk"),
        "owners",
    )
    right_chunks = hot_key_chunks.select(
        element_col, "chunk", F.col("owners").alias("others")
    )
    chunk_pairs = join_lookup(
        left_chunks, right_chunks, [element_col, "chunk"], "inner"
    )
    tiles = (
        chunks.filter(F.size("owners") > 1)
        .unionByName(chunk_pairs, allowMissingColumns=True)
        .groupBy("owners", "others")
        .agg(F.count("*").alias("copies"))
    )
    remaining_set_ids = F.slice("owners", F.col("place") + 2, F.size("owners"))
    return (
        tiles.select("*", F.posexplode("owners").alias("place", "one"))
        .select(
            "one",
            F.explode(F.coalesce("others", remaining_set_ids)).alias("other"),
            "copies",
        )
        .groupBy(
            F.least("one", "other").alias("lower"),
            F.greatest("one", "other").alias("higher"),
        )
        .agg(F.sum("copies").alias("shared"))
    )
