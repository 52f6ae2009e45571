"""Strict validation of landing files: a delivery with any invalid line is rejected in full.

A *delivery* is a single landing file or an equivalent directory of part files. Files are read as splittable
text, so large files are distributed across tasks, and rows are never shuffled by file.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetally.errors import DataQualityError
from tradetally.operators.joins import broadcast_if_small, join_lookup, narrow_row_count
from tradetally.operators.selection import isin_null_safe, empty_dataframe
from tradetally.schemas import FILE_VALIDATION_SCHEMA, STRING, schema
from tradetally.session import run_concurrently
from tradetally.sinks import files
from tradetally.sinks.scratch import ScratchSpace

log = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst|zstd|gzip)\z"


def _default_input_paths(spark: SparkSession, folder: str) -> list[str]:
    return [folder]


@dataclass(frozen=True)
class FileFormat:
    """Describes how to locate and parse one type of landing file.

    `name_pattern` matches a delivery's path relative to `folder`; other files are ignored. Every file in `folder`
    ending in `suffix` is a delivery or one of its part files. `parse` takes rows with a `line` column and adds
    `columns` plus a `reason` that is null for valid lines. `locate` returns the input paths.
    """

    folder: str
    suffix: str
    name_pattern: str
    columns: StructType
    parse: Callable[[DataFrame], DataFrame]
    has_header: bool = False
    locate: Callable[[SparkSession, str], list[str]] = _default_input_paths

    def locations(
        self,
        spark: SparkSession,
        landing_dir: str,
        file_names: Sequence[str] | None = None,
    ) -> list[str]:
        """Return the glob-escaped input paths for the given deliveries (all by default)."""
        if file_names is None:
            paths = self.locate(spark, f"{landing_dir}/{self.folder}")
        else:
            paths = [f"{landing_dir}/{name}" for name in file_names]
        return [files.escape_glob(path) for path in paths]

    def owns(self, path: Column) -> Column:
        # Spark evaluates this for every line, so short-circuit the regex in the common case.
        has_suffix = path.endswith(self.suffix) & path.contains(f"/{self.folder}/")
        return has_suffix | path.rlike(
            rf"/{self.folder}/(?:{self.name_pattern})(?:/|\z)"
        )

    def delivery_name(self, uri: Column) -> Column:
        """Extract the delivery's path, relative to the landing directory, from a file URI."""
        path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
        return F.regexp_extract(
            path, rf"\A.*/({self.folder}/(?:{self.name_pattern}))(?:/|\z)", 1
        )

    def hidden_files(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Return the `path` of each delivery or part file that Spark skips as hidden."""
        names = files.find_hidden_files(
            spark, f"{landing_dir}/{self.folder}", self.suffix
        )
        if not names:
            return empty_dataframe(spark, schema(path=STRING))
        return spark.createDataFrame(
            pa.table({"path": [quote(f"/{self.folder}/{name}") for name in names]})
        )


@dataclass(frozen=True)
class FileValidationResult:
    """Typed rows from accepted deliveries, with `file_name` and `landed_at`, and each delivery's validation status."""

    named_rows: DataFrame
    deliveries: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.named_rows.drop("file_name", "landed_at")

    @property
    def verdicts(self) -> DataFrame:
        return self.deliveries.select(*FILE_VALIDATION_SCHEMA.names)

    @property
    def refused(self) -> DataFrame:
        return self.verdicts.filter(~F.col("accepted"))


def list_deliveries(
    spark: SparkSession, landing_dir: str, file_format: FileFormat
) -> DataFrame:
    """Return the `file_name`, `num_bytes` and `landed_at` of every delivery without opening any files."""
    listing_df, hidden_df = run_concurrently(
        spark,
        lambda: spark.read.load(
            file_format.locations(spark, landing_dir),
            "binaryFile",
            recursiveFileLookup=True,
        ),
        lambda: file_format.hidden_files(spark, landing_dir),
    )
    return (
        listing_df.select(
            F.col("_metadata.file_path").alias("path"), "length", "modificationTime"
        )
        .coalesce(spark.sparkContext.defaultParallelism)
        .unionByName(hidden_df, allowMissingColumns=True)
        .filter(file_format.owns(F.col("path")))
        .groupBy(file_format.delivery_name(F.col("path")).alias("file_name"))
        .agg(
            F.sum("length").alias("num_bytes"),
            F.max("modificationTime").alias("landed_at"),
        )
    )


def scan_lines(
    spark: SparkSession,
    landing_dir: str,
    file_format: FileFormat,
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read each `line` without its terminator, plus `line_bytes` (terminator included) and an `in_first_split` flag.

    `path`, `num_bytes` and `landed_at` are the source file's URI, size and modification time.
    """
    text_df = spark.read.text(
        file_format.locations(spark, landing_dir, file_names),
        lineSep="\n",
        recursiveFileLookup=True,
    )
    path = F.col("_metadata.file_path")
    value = F.col("value")
    return text_df.filter(file_format.owns(path)).select(
        path.alias("path"),
        F.col("_metadata.file_size").alias("num_bytes"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        (F.octet_length(value) + 1).alias("line_bytes"),
        F.when(value.endswith("\r"), F.regexp_replace(value, r"\r\z", ""))
        .otherwise(value)
        .alias("line"),
    )


def validate_files(
    scratch: ScratchSpace,
    landing_dir: str,
    file_format: FileFormat,
    file_names: Sequence[str] | None = None,
    *,
    fail_fast: bool = False,
) -> FileValidationResult:
    """Validate every field of the given deliveries (all by default). With `fail_fast`, raise on any invalid line.

    Lines are parsed once and materialised in `scratch`, so the loaded rows are exactly those that were validated. A
    missing directory always raises. Files whose names start with _ or a dot are rejected as `hidden_name`.
    """
    spark = scratch.spark
    lines_df, hidden_df = run_concurrently(
        spark,
        lambda: scratch.keep(
            _validate_lines(
                scan_lines(spark, landing_dir, file_format, file_names), file_format
            ),
            bulk=True,
        ),
        lambda: file_format.hidden_files(spark, landing_dir),
    )
    if file_names is not None:
        hidden_df = hidden_df.withColumn(
            "name", file_format.delivery_name(F.col("path"))
        ).filter(isin_null_safe("name", file_names))

    metrics = F.struct(narrow_row_count("path"), F.sum("num_bad"))
    part_stats_df, metrics = scratch.keep_measured(
        _summarise_part_files(lines_df, hidden_df, file_format), metrics
    )
    num_parts, num_invalid = metrics
    # Joining to get the delivery name is much cheaper than parsing it from the path on every line.
    lookup_df = broadcast_if_small(
        part_stats_df.select("path", "file_name", "refused", "good_header"), num_parts
    )
    should_drop = F.col("refused") | (F.col("position") == F.col("good_header"))
    valid_df = join_lookup(lines_df.filter("is_good"), lookup_df, ["path"]).filter(
        ~F.coalesce(should_drop, F.lit(False))
    )

    records_df = valid_df.select(*file_format.columns.names, "file_name", "landed_at")
    result = FileValidationResult(records_df, _summarise_deliveries(part_stats_df))
    if num_invalid and fail_fast:
        rejected = result.refused.orderBy("file_name").first()
        raise DataQualityError(
            f"{rejected.file_name} has a bad line ({rejected.reason}): {rejected.bad_line}"
        )
    if num_invalid:
        log.warning(
            "%d bad lines in %s; the files that hold them are refused",
            num_invalid,
            file_format.folder,
        )
    return result


def _validate_lines(lines_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse the lines and assign an increasing `position` to those in the first split of each file."""
    is_non_empty = F.col("line") != ""
    is_invalid = is_non_empty & F.col("reason").isNotNull()
    return file_format.parse(
        lines_df.withColumn("position", F.monotonically_increasing_id())
    ).select(
        "path",
        "num_bytes",
        "landed_at",
        "line_bytes",
        F.when(F.col("in_first_split"), F.col("position")).alias("position"),
        (is_non_empty & ~is_invalid).alias("is_good"),
        F.when(is_invalid, F.col("reason")).alias("reason"),
        F.when(is_invalid, F.col("line")).alias("bad_line"),
        *file_format.columns.names,
    )


def _summarise_part_files(
    lines_df: DataFrame, hidden_df: DataFrame, file_format: FileFormat
) -> DataFrame:
    """Return valid and invalid record counts, an `example` error and the `good_header` position per physical file."""

    def make_error(reason: str, line: str) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(line).alias("bad_line"))

    def first_line_matches(condition: Column) -> Column:
        return F.equal_null(
            F.min(F.when(condition, F.col("position"))),
            F.coalesce(F.min("position"), F.lit(-1)),
        )

    is_valid = F.col("is_good")
    is_invalid = F.col("reason").isNotNull()
    # The text reader silently strips a BOM, so detect it by comparing the file size with the total line bytes. The
    # last line may have no trailing newline. In files with a header, the BOM is skipped with the rest of line 1.
    size_diff = (
        F.max("num_bytes") - F.sum("line_bytes") - len(_BYTE_ORDER_MARK.encode())
    )
    has_bom_error = (
        size_diff.between(-1, 0)
        & ~F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
        & (not file_format.has_header)
    )
    skip_first_line = has_bom_error | file_format.has_header
    stats_df = lines_df.groupBy("path").agg(
        F.max("num_bytes").alias("num_bytes"),
        F.max("landed_at").alias("landed_at"),
        F.when(first_line_matches(is_valid) & skip_first_line, F.min("position")).alias(
            "good_header"
        ),
        (
            F.count_if(is_valid)
            - (first_line_matches(is_valid) & skip_first_line).cast("int")
        ).alias("num_good"),
        (
            F.count_if(is_invalid)
            - (first_line_matches(is_invalid) & skip_first_line).cast("int")
            + has_bom_error.cast("int")
        ).alias("num_bad"),
        F.when(has_bom_error, make_error("byte_order_mark", _BYTE_ORDER_MARK)).alias(
            "example"
        ),
    )
    last_error = F.max(
        F.struct(
            F.isnull("position"),
            "position",
            F.struct("reason", "bad_line").alias("fault"),
        )
    )
    errors_df = (
        lines_df.filter(is_invalid)
        .groupBy("path")
        .agg(last_error["fault"].alias("fault"))
    )
    sample_error = F.when(F.col("num_bad") > 0, F.coalesce("example", "fault"))
    hidden_file_stats = {
        "num_good": F.lit(0),
        "num_bad": F.lit(1),
        "example": make_error("hidden_name", ""),
    }
    return (
        stats_df.join(errors_df, "path", "left")
        .withColumn("example", sample_error)
        .drop("fault")
        .unionByName(
            hidden_df.select("path").withColumns(hidden_file_stats),
            allowMissingColumns=True,
        )
        .withColumn("file_name", file_format.delivery_name(F.col("path")))
        .withColumn(
            "refused", F.sum("num_bad").over(Window.partitionBy("file_name")) > 0
        )
    )


def _summarise_deliveries(part_stats_df: DataFrame) -> DataFrame:
    return part_stats_df.groupBy("file_name").agg(
        F.sum(F.col("num_good") + F.col("num_bad")).alias("num_records"),
        F.sum("num_bad").alias("num_bad"),
        F.bool_and(~F.col("refused")).alias("accepted"),
        F.min("example")["reason"].alias("reason"),
        F.min("example")["bad_line"].alias("bad_line"),
        F.sum("num_bytes").alias("num_bytes"),
        F.max("landed_at").alias("landed_at"),
    )
