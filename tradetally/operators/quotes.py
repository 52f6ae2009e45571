"""Parse rate service responses into quotes."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from tradetally.functions.dates import (
    SIMPLE_TIMESTAMP_PATTERN,
    instant,
    is_rfc_3339,
    written_day,
)
from tradetally.functions.json_text import is_string_or_null, parse_object
from tradetally.functions.numbers import is_positive_finite
from tradetally.operators.pricing import RATE_KEY
from tradetally.operators.projection import compute_once
from tradetally.schemas import DOUBLE, STRING, schema

# The fields read from a response body, and the defaults for missing quote fields.
BODY_SCHEMA = schema(
    rates=ArrayType(schema(time=STRING, asset_id_quote=VariantType(), rate=DOUBLE))
)
NO_SYMBOL = ""
NO_RATE = 0.0
NO_DATE = dt.date(1, 1, 1)

PAGE_KEY = ["snapshot_date", "page_id"]

# Match the service's usual body format, compact or indented. A match guarantees strict JSON with well-formed quotes.
_GAP = r"[ \t\r\n]*"
_PLAIN_SYMBOL = r'"[\w .-]{0,100}+"'
_PLAIN_RATE_PATTERN = (
    r"(?!-0[^.])-?(?:0|[1-9]\d{0,40}+)(?:\.\d{1,40}+)?(?:[eE][+-]?\d{1,3})?"
)
_PLAIN_QUOTE_PATTERN = (
    rf'\{{{_GAP}"time":{_GAP}"{SIMPLE_TIMESTAMP_PATTERN}",{_GAP}"asset_id_quote":{_GAP}{_PLAIN_SYMBOL},'
    rf'{_GAP}"rate":{_GAP}{_PLAIN_RATE_PATTERN}{_GAP}\}}'
)
_PLAIN_BODY_PATTERN = (
    rf'\A\{{{_GAP}(?:"asset_id_base":{_GAP}{_PLAIN_SYMBOL},{_GAP})?"rates":{_GAP}\[{_GAP}'
    rf"{_PLAIN_QUOTE_PATTERN}(?:,{_GAP}{_PLAIN_QUOTE_PATTERN})*+{_GAP}\]{_GAP}\}}{_GAP}\z"
)
_QUOTES_TYPE = ArrayType(schema(time=STRING, symbol=STRING, rate=DOUBLE))


def is_usable() -> Column:
    """Return a predicate matching the `decode_responses` rows that have usable quotes."""
    return F.col("verdict") == "usable"


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each response, adding `verdict`, the raw `quotes` (null unless usable) and `num_quotes`.

    `verdict` is http_error without a 2xx status, usable for a strict JSON object with at least one quote,
    empty for one with no quotes, and malformed otherwise. A single mistyped quote invalidates the whole response.
    Bodies in the usual format take a regex fast path; only the rest fall back to the more expensive JSON parser.
    """

    def is_well_formed(quote: Column) -> Column:
        is_valid_time = quote["time"].isNull() | is_rfc_3339(quote["time"])
        return (
            quote.isNotNull()
            & is_valid_time
            & is_string_or_null(quote["asset_id_quote"])
        )

    is_http_success = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    body = F.col("body")
    quotes = F.col("document.rates")
    fast_path_quotes = F.col("plain")
    is_fast_path = fast_path_quotes.isNotNull()
    parse_status = (
        F.when(~is_http_success, "http_error")
        .when(is_fast_path, "usable")
        .when(F.col("document").isNull(), "malformed")
        .when(quotes.isNull() | (F.size(quotes) == 0), "empty")
        .when(F.forall(quotes, is_well_formed), "usable")
        .otherwise("malformed")
    )
    fast_path_expr = F.when(
        is_http_success & body.rlike(_PLAIN_BODY_PATTERN), _parse_plain_quotes(body)
    )
    document = parse_object(F.when(is_http_success & ~is_fast_path, body), BODY_SCHEMA)
    parsed = responses.withColumn("plain", fast_path_expr).withColumn(
        "document", document
    )
    return compute_once(
        parsed.withColumn("verdict", parse_status),
        verdict=F.col("verdict"),
        quotes=F.when(is_fast_path, fast_path_quotes).when(
            is_usable(), quotes.cast(_QUOTES_TYPE)
        ),
        num_quotes=F.when(is_fast_path, F.size(fast_path_quotes))
        .when(is_usable(), F.size(quotes))
        .otherwise(0)
        .cast("long"),
    ).drop("plain", "document")


def _parse_plain_quotes(body: Column) -> Column:
    patterns = (
        r'"time":\s*"([^"]*)',
        r'"asset_id_quote":\s*"([^"]*)',
        r'"rate":\s*([\d.eE+-]*)',
    )
    times, symbols, rates = (
        F.regexp_extract_all(body, F.lit(pattern)) for pattern in patterns
    )
    return F.arrays_zip(times, symbols, rates.cast(ArrayType(DOUBLE))).cast(
        _QUOTES_TYPE
    )


def get_latest_responses(decoded: DataFrame) -> DataFrame:
    """Return the latest usable response per snapshot date and page, by fetch time and then response ID.

    Spark pushes the one-row limit below the shuffle, so a frequently refetched page does not cause skew.
    """
    latest_first = Window.partitionBy(*PAGE_KEY).orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    ranked = decoded.filter(is_usable()).withColumn(
        "age", F.row_number().over(latest_first)
    )
    return ranked.filter(F.col("age") == 1).drop("age")


def explode_raw_quotes(decoded: DataFrame) -> DataFrame:
    """Return one row per quote, with its `position` in the response. Missing fields are null."""
    exploded = decoded.select(
        "response_id",
        "snapshot_date",
        F.posexplode("quotes").alias("position", "quote"),
    )
    return exploded.select("response_id", "position", "snapshot_date", "quote.*")


def quote_rows(decoded: DataFrame) -> DataFrame:
    """Return one rate row per quote, with `date` in the quote's own UTC offset and the timestamp `quoted_at`."""
    return explode_raw_quotes(decoded).select(
        "response_id",
        "position",
        "snapshot_date",
        F.coalesce("symbol", F.lit(NO_SYMBOL)).alias("symbol"),
        F.coalesce("rate", F.lit(NO_RATE)).alias("rate"),
        F.coalesce(
            written_day(F.col("time")), F.lit(NO_DATE.isoformat()).cast("date")
        ).alias("date"),
        instant(F.col("time")).alias("quoted_at"),
    )


def valid_quotes(decoded: DataFrame) -> DataFrame:
    """Return the `quote_rows` that have a symbol, a timestamp and a positive finite rate."""
    has_symbol_and_time = (F.col("symbol") != NO_SYMBOL) & F.col(
        "quoted_at"
    ).isNotNull()
    return quote_rows(decoded).filter(
        has_symbol_and_time & is_positive_finite(F.col("rate"))
    )


def latest_valid_quotes(responses: DataFrame) -> DataFrame:
    """Return the valid quotes from the latest usable responses."""
    return valid_quotes(get_latest_responses(decode_responses(responses)))


def revised_rates(responses: DataFrame) -> DataFrame:
    """Return the latest `rate` in `latest_valid_quotes` per quote date and symbol, breaking ties by highest rate."""
    latest = F.max(F.struct("quoted_at", "rate"))
    return (
        latest_valid_quotes(responses)
        .groupBy(*RATE_KEY)
        .agg(latest["rate"].alias("rate"))
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return the parse status, quote count and body size in bytes of each archived response."""
    return decode_responses(responses).select(
        "response_id",
        *PAGE_KEY,
        "verdict",
        "num_quotes",
        F.octet_length("body").cast("long").alias("body_bytes"),
    )
