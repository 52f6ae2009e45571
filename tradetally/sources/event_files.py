"""Parsing for event files: CSV with a header row and sixteen fields, two of which contain JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.functions.dates import event_time
from tradetally.functions.json_text import is_json
from tradetally.functions.numbers import integer
from tradetally.operators.projection import compute_once
from tradetally.schemas import EVENT_JSON_COLUMNS, EVENTS, LONG, TIMESTAMP
from tradetally.sources.deliveries import FileFormat

# Matches one RFC 4180 field and its trailing comma, anchored to the previous match. Spark's CSV reader is unsuitable
# because it silently repairs stray and unclosed quotes and treats U+FFFF as the end of a line.
_CSV_FIELD_PATTERN = r'\G("?+)((?<=")[^"]*(?:""[^"]*)*+|[^",]*)\1,'
# Sentinel appended as the last field. Lines never contain it, so it matches only if all preceding quoting is valid.
_END_OF_RECORD_MARKER = "\n"
_PARSERS_BY_TYPE = {TIMESTAMP: event_time, LONG: integer}


def is_event_record() -> Column:
    """Return a filter on numbered lines that excludes headers and empty lines."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add the sixteen typed event columns and a `reason` column that is null for valid lines.

    The reason is `shape` if the line does not have exactly sixteen correctly quoted fields; otherwise it names the
    first column that fails type validation. Empty fields become null, and whitespace is not trimmed.
    """
    raw_fields = F.col("cells")
    empty = F.lit("")
    quote = F.lit('"')
    escaped_quote = F.lit('""')
    terminated_line = F.concat("line", F.lit(f",{_END_OF_RECORD_MARKER},"))
    split_df = lines.withColumn(
        "cells", F.regexp_extract_all(terminated_line, F.lit(_CSV_FIELD_PATTERN), 2)
    ).withColumns(
        {
            name: F.replace(
                F.nullif(F.get(raw_fields, index), empty), escaped_quote, quote
            )
            for index, name in enumerate(EVENTS.names)
        }
    )

    typed_columns = {}
    reason = F.when(
        ~F.get(raw_fields, len(EVENTS)).eqNullSafe(_END_OF_RECORD_MARKER), "shape"
    )
    for index, field in enumerate(EVENTS):
        if field.dataType in _PARSERS_BY_TYPE:
            typed_columns[field.name] = _PARSERS_BY_TYPE[field.dataType](
                F.col(field.name)
            )
            reason = reason.when(
                (F.get(raw_fields, index) != empty) & F.col(field.name).isNull(),
                field.name,
            )
        elif field.name in EVENT_JSON_COLUMNS:
            reason = reason.when(~is_json(F.col(field.name)), field.name)
    return compute_once(split_df.withColumns(typed_columns), reason=reason).drop(
        "cells"
    )


EVENT_FILES = FileFormat(
    "raw/events", ".csv", r".*?\.csv", EVENTS, parse_event_lines, has_header=True
)
