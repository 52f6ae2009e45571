"""Read corpus tables from a data directory and locate public tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tradetally.errors import JobError
from tradetally.sources.tables import table_location


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(table_location(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table (vec_id, embedding)."""
    return spark.read.parquet(table_location(data_dir, "embeddings"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: doc_id and toxic (0 or 1) for a subset of the documents."""
    return spark.read.parquet(table_location(data_dir, "labels"))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise JobError("set TOKENIZER_DIR to the folder of the tokenizer files")
    return Path(tokenizer_dir, filename)
