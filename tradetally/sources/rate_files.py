"""Parsing for rate files: newline-delimited JSON, with one file or directory per snapshot date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tradetally.functions.dates import strict_date
from tradetally.functions.json_text import is_string_or_null, parse_object
from tradetally.operators.projection import compute_once
from tradetally.operators.requests import RATES_FOLDER
from tradetally.schemas import DOUBLE, RATES_SCHEMA, STRING, schema
from tradetally.sinks import files
from tradetally.sources.deliveries import FileFormat, scan_lines

_RATE_JSON_SCHEMA = schema(date=STRING, rate=DOUBLE, symbol=VariantType())
# The format written by `write_rate_days`. Matching lines are strict ASCII JSON with commas only between fields.
_CANONICAL_LINE_PATTERN = (
    r'\A\{"symbol":"[\w .-]{0,100}","rate":-?(?:0|[1-9]\d{0,20})\.\d{1,20}(?:E-?\d{1,3})?,'
    r'"date":"(?!0000)\d{4}-\d\d-\d\d"\}\z'
)


def is_rate_record() -> Column:
    """Return a filter that excludes empty lines."""
    return F.col("line") != ""


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """Add `date`, `rate`, `symbol` and a `reason` column that is null for valid lines.

    The reason is `json` if the line is not a strict JSON object or has a non-numeric rate; otherwise it names the
    invalid field. Missing and null fields become null; unknown fields are ignored. As a fast path, canonical lines
    are validated with one regex and split by offset, so only the remaining lines need the JSON parser.
    """
    line = F.col("line")
    parsed_json = F.col("row")
    canonical_bytes = F.col("plain")
    is_canonical = canonical_bytes.isNotNull()
    comma_pos = F.col("first_comma")
    end_pos = F.length(canonical_bytes) + 1

    def slice_line(start: Column, stop: Column) -> Column:
        return F.substr(canonical_bytes, start, stop - start).cast("string")

    symbol_text = slice_line(F.lit(1 + len('{"symbol":"')), comma_pos - 1)
    rate_text = slice_line(
        comma_pos + len(',"rate":'), end_pos - len(',"date":"YYYY-MM-DD"}')
    )
    date_text = slice_line(end_pos - len('YYYY-MM-DD"}'), end_pos - len('"}'))
    rate = F.when(is_canonical, rate_text.cast(DOUBLE)).otherwise(parsed_json["rate"])
    symbol = F.when(is_canonical, symbol_text).otherwise(
        parsed_json["symbol"].cast("string")
    )
    reason = (
        F.when(~is_canonical & parsed_json.isNull(), "json")
        .when(
            (is_canonical | parsed_json["date"].isNotNull()) & F.col("date").isNull(),
            "date",
        )
        .when(~is_string_or_null(parsed_json["symbol"]), "symbol")
    )
    parsed_df = (
        lines.withColumn(
            "plain", F.when(line.rlike(_CANONICAL_LINE_PATTERN), line.cast("binary"))
        )
        .withColumn("first_comma", F.instr(line, ","))
        .withColumn("row", F.when(~is_canonical, parse_object(line, _RATE_JSON_SCHEMA)))
        .withColumn(
            "date",
            F.when(is_canonical, date_text.try_cast("date")).otherwise(
                strict_date(parsed_json["date"])
            ),
        )
    )
    typed_df = compute_once(
        parsed_df, date=F.col("date"), rate=rate, symbol=symbol, reason=reason
    )
    return typed_df.drop("row", "plain", "first_comma")


def _list_current_snapshot_paths(spark: SparkSession, folder: str) -> list[str]:
    """List input paths, excluding any DATE.json or DATE/ superseded by a re-ingested snapshot_date=DATE/ partition."""
    names = set(files.list_directory(spark, folder))
    current_names = [
        name
        for name in sorted(names)
        if f"snapshot_date={name.removesuffix('.json')}" not in names
    ]
    if len(current_names) == len(names):
        return [folder]
    return [
        f"{folder}/{name}" for name in current_names if not name.startswith(("_", "."))
    ]


RATE_FILES = FileFormat(
    RATES_FOLDER,
    ".json",
    r"[^/]+\.json|[^/]+(?=/)",
    RATES_SCHEMA,
    parse_rate_lines,
    locate=_list_current_snapshot_paths,
)


def read_rate_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Read all valid records from the rate files, deriving `snapshot_date` from the file path."""
    valid_df = parse_rate_lines(scan_lines(spark, landing, RATE_FILES)).filter(
        F.col("reason").isNull()
    )
    relative_path = F.substring_index("path", f"/{RATES_FOLDER}/", -1)
    snapshot_date = F.regexp_extract(relative_path, r"\d{4}-\d\d-\d\d", 0).try_cast(
        "date"
    )
    return valid_df.select(
        snapshot_date.alias("snapshot_date"), "symbol", "rate", "date"
    )
