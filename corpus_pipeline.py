"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where sf_dir is the data directory, and processes the full output of the
previous stage. All but the last preserve their input columns. Null and empty texts pass the cleaning stages unless
the classifier rejects them, and are packed as a single end-of-document token. Empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.llm.line_dedup import remove_repeated_lines
from tradetally.llm.near_duplicates import drop_near_duplicates
from tradetally.llm.pii import mask_personal_data
from tradetally.llm.queries import pack_documents
from tradetally.llm.tables import read_documents, read_labels
from tradetally.llm.toxicity import drop_toxic
from tradetally.sinks.scratch import ScratchSpace, materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in sf_dir and drop documents scoring at or above their language's threshold."""
    return drop_toxic(docs, read_labels(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank as a result."""
    removed_count_col = f"removed_{uuid.uuid4().hex}"
    deduped = remove_repeated_lines(docs, counter=removed_count_col)
    return _refresh_n_chars(
        deduped.filter(
            (F.col(removed_count_col) == 0) | F.col("text").rlike(r"\S")
        ).drop(removed_count_col)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, linked by Jaccard similarity >= 0.8 on 5-word shingles."""
    return drop_near_duplicates(docs)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with a placeholder such as <EMAIL>."""
    return _refresh_n_chars(mask_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into 2,048-token sequences, returning each document segment's token ids and position."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir, writing intermediate results as Parquet to the shared directory."""
    *initial_stages, last_cleaning_stage, final_stage = (stage for _, stage in STAGES)
    docs = read_documents(spark, sf_dir)
    with ScratchSpace(spark) as scratch:
        for stage in initial_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        docs = materialize(last_cleaning_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
