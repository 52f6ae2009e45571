"""Joins that keep partitions balanced when the join keys are skewed."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tens of megabytes, assuming narrow rows.
MAX_BROADCAST_ROWS = 1_000_000
_NARROW_ROW_BYTES = 64
_BITMAP_WORDS = 1 << 19


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup` to `rows` using a null-safe join on `keys`.

    Without a broadcast hint, Spark broadcasts the lookup only if its size is under the session's threshold.
    Otherwise both sides are shuffled, and adaptive query execution (AQE) splits the skewed partitions. AQE can
    do that only when both sides come directly from a shuffle, which is not the case when a plain join reuses an
    aggregate's partitioning. Null-safe keys are hashed differently, so they always force that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = (F.equal_null(key, alias) for key, alias in key_aliases.items())
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*key_aliases.values())


def join_sparse_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `join_lookup` on keys that are often null. Null keys never match.

    Rows with a null key are salted with a hash of their columns so that they are not all shuffled to one task.
    """
    has_null_key = functools.reduce(operator.or_, map(F.isnull, keys))
    salted = rows.withColumn(
        "_lot",
        F.when(has_null_key, F.pmod(F.hash(*rows.columns), F.lit(1 << 16))).otherwise(
            0
        ),
    )
    return join_lookup(
        salted, lookup.withColumn("_lot", -has_null_key.cast("int")), [*keys, "_lot"]
    ).drop("_lot")


def join_many_to_many(
    rows: DataFrame, matches: DataFrame, keys: Sequence[str], *, part_size: int = 1000
) -> DataFrame:
    """Left join `rows` to `matches`, returning a row per match, when a key may be hot on both sides.

    Such a key has a small input and a huge output, which AQE cannot predict. Its matches, including duplicates,
    are therefore salted into buckets of about `part_size` rows, and each bucket is joined separately.
    """
    hot_keys = (
        matches.groupBy(*keys)
        .agg(F.ceil(F.count("*") / part_size).alias("_parts"))
        .filter(F.col("_parts") > 1)
    )
    if hot_keys.isEmpty():
        return join_lookup(rows, matches, keys)

    num_copies = F.col("_copies")
    counted_matches = (
        matches.groupBy(*matches.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(part_size)))
        )
        .withColumn("_copies", F.least(num_copies - F.col("_start"), F.lit(part_size)))
    )
    num_salts = F.coalesce("_parts", F.lit(1))
    salted = join_lookup(counted_matches, hot_keys, keys).withColumn(
        "_part", F.pmod(F.xxhash64(*matches.columns, "_start"), num_salts)
    )
    replicated = join_lookup(rows, hot_keys, keys).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )

    # An explicit partition count stops AQE from coalescing the small partitions.
    replicated = replicated.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *keys, "_part"
    )
    return (
        join_lookup(replicated, salted.drop("_parts", "_start"), [*keys, "_part"])
        .filter(num_copies.isNotNull() | F.col("_parts").isNull())
        .withColumn("_copy", F.explode_outer(F.sequence(F.lit(1), num_copies)))
        .drop("_parts", "_part", "_copies", "_copy")
    )


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose `keys` occur in `wanted`, plus some false positives, to reduce a later join's shuffle.

    The key types must match on both sides. The key hashes are broadcast as a bitmap of bounded size (a single-hash
    Bloom filter), with a false positive rate of about 3% per million keys in `wanted`.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = wanted.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_idx == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "semi",
    )


def narrow_row_count(text: str) -> Column:
    """Return a row count aggregate for sizing a broadcast, counting a row with a long `text` value as several."""
    return F.count("*") + F.coalesce(
        F.sum(F.floor(F.octet_length(text) / _NARROW_ROW_BYTES)), F.lit(0)
    )


def fits_broadcast(num_rows: int) -> bool:
    return num_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint if a lookup of `num_rows` narrow rows is small enough; otherwise return it unchanged."""
    return F.broadcast(lookup) if fits_broadcast(num_rows) else lookup
