"""Readers for saved rate service responses, stored in a table or a directory of JSON files."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.functions.dates import strict_date

# Takes one row per requested `snapshot_date` and returns the matching responses with RATE_RESPONSES_SCHEMA.
ResponseSource = Callable[[DataFrame], DataFrame]


def make_replay_source(responses_df: DataFrame) -> ResponseSource:
    """Create a source that replays previously fetched responses."""

    def get_responses(days: DataFrame) -> DataFrame:
        # The broadcast size is bounded: there are fewer than four million valid dates.
        return responses_df.join(
            F.broadcast(days.select("snapshot_date")), "snapshot_date", "semi"
        )

    return get_responses


def read_response_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one response per DATE.json or DATE.PAGE.json file, using its modification time as `fetched_at`.

    Fails on a missing directory or a name without a valid date. Empty files get an empty body and null `fetched_at`.
    """
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    # Spark's scan skips empty files, so recover them from the file listing.
    listing_df = spark.createDataFrame(
        pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
    )
    scanned_df = files_df.select(
        _strip_uri_scheme("_metadata.file_path").alias("scanned")
    )
    empty_files_df = listing_df.join(
        scanned_df, _strip_uri_scheme("path") == F.col("scanned"), "anti"
    ).withColumn("content", F.lit(b""))
    files_df = files_df.unionByName(empty_files_df, allowMissingColumns=True)
    file_name = F.substring_index("path", "/", -1)
    missing_date_error = F.raise_error(
        F.concat(F.lit("no date in the name of "), "path")
    )
    page_id = F.regexp_extract(file_name, r"\.(\d+)\.json\z", 1).try_cast("long")
    return files_df.select(
        F.shiftrightunsigned(F.xxhash64("path"), 1).alias("response_id"),
        F.coalesce(
            strict_date(F.substring_index(file_name, ".", 1)), missing_date_error
        ).alias("snapshot_date"),
        F.coalesce(page_id, F.lit(1)).alias("page_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )


def _strip_uri_scheme(uri_column: str) -> Column:
    return F.regexp_replace(uri_column, r"\A[^/]*/+", "")
