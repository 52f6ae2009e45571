"""Compact document keys, so that operators can shuffle per-document results instead of the full text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.llm.arrays import merge_spans
from tradetally.operators.joins import broadcast_if_small, join_lookup
from tradetally.sinks.scratch import ScratchSpace

# IDs may be null or duplicated, so the text hash is part of the key.
DOC_KEY = ["doc_id", "text_hash"]


def key_documents(docs: DataFrame) -> DataFrame:
    """Return the DOC_KEY columns, with the original columns nested in a `row` struct to avoid name collisions."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )


def with_marked_spans(
    df: DataFrame, marked_spans: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add a `spans` column with the merged `start` .. `end` ranges for each row's key, empty if there are none."""
    spans = marked_spans.groupBy(*join_keys).agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    spans, num_spans = ScratchSpace.until_exit(df.sparkSession).keep_measured(
        spans, F.sum(F.size("spans"))
    )
    joined = join_lookup(df, broadcast_if_small(spans, num_spans or 0), join_keys)
    return joined.withColumn("spans", F.coalesce("spans", F.array()))
