"""Volume report and rate ingestion steps exposed as queries over a data directory, for debugging results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.functions.dates import instant, utc_day, written_day
from tradetally.functions.numbers import number
from tradetally.operators import amounts, pricing, quotes, requests, volume
from tradetally.sources.responses import read_response_folder, make_replay_source
from tradetally.sources.tables import (
    read_events,
    read_rates,
    read_requests,
    read_responses,
    read_table,
)


def json_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the currency and amount JSON fields from each event as strings."""
    fields = amounts.raw_symbol().alias("raw_symbol"), amounts.amount_text().alias(
        "amount_text"
    )
    return read_events(spark, data_dir).select("ident", *fields)


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC reporting date of each event."""
    return read_events(spark, data_dir).select(
        "ident", "ts", utc_day("ts").alias("date")
    )


def normalize_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw currency symbol and the normalized symbol used for rate lookups."""
    return amounts.with_symbols(read_events(spark, data_dir)).select(
        "ident", "raw_symbol", "symbol"
    )


def cast_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw amount and its exact decimal value, before unit scaling."""
    return json_scalar(spark, data_dir).select(
        "ident", "amount_text", number(F.col("amount_text")).alias("number")
    )


def scale_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw amount and the amount scaled to whole currency units."""
    return amounts.with_amounts(read_events(spark, data_dir)).select(
        "ident", "raw_symbol", "amount_text", "amount"
    )


def normalize_event_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's date, currency, exact amount, amount status (ok, missing or bad) and USD value."""
    status = (
        F.when(amounts.is_bad_amount(), "bad")
        .when(F.col("amount").isNull(), "missing")
        .otherwise("ok")
    )
    return pricing.with_usd_values(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    ).select(
        "ident",
        "project_id",
        "date",
        "raw_symbol",
        "symbol",
        "amount",
        status.alias("amount_status"),
        "usd_value",
    )


def agg_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and sum their exact amounts by date, project and symbol."""
    return volume.currency_totals(amounts.with_amounts(read_events(spark, data_dir)))


def priced_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each currency total to every matching rate row and compute the USD volume at that rate."""
    joined = volume.join_rate_rows(
        agg_currency_totals(spark, data_dir), read_rates(spark, data_dir)
    )
    return joined.withColumnsRenamed(
        {"symbol": "currency_symbol", "total_amount": "currency_value"}
    )


def join_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency total's number of matching rate rows and the resulting reported transaction count."""
    joined = volume.with_reported_measures(
        agg_currency_totals(spark, data_dir), read_rates(spark, data_dir)
    )
    return joined.select(
        *volume.TOTALS_KEY, "num_transactions", "num_rate_rows", "reported_transactions"
    )


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD volume that each currency total contributes to the report."""
    joined = volume.with_reported_measures(
        agg_currency_totals(spark, data_dir), read_rates(spark, data_dir)
    )
    return joined.select(*volume.TOTALS_KEY, "total_amount", "reported_volume_usd")


def agg_project_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume report without sorting or writing it."""
    return volume.volume_report(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def sort_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume report sorted by date and project, nulls first, without writing it."""
    return volume.sort_report(agg_project_totals(spark, data_dir))


def volume_with_symbol_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume report using the aliases and unit exponents in the symbol_rules table."""
    rules = read_table(spark, data_dir, "symbol_rules")
    return volume.volume_report(
        read_events(spark, data_dir), read_rates(spark, data_dir), rules=rules
    )


def plan_rate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate request with its validity flag, URL and landing path."""
    return requests.build_request_plan(read_requests(spark, data_dir))


def parse_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw and parsed date, with the number of archived responses for that date."""
    response_counts = read_responses(spark, data_dir).groupBy("snapshot_date").count()
    parsed = requests.with_snapshot_dates(read_requests(spark, data_dir))
    return parsed.join(response_counts, "snapshot_date", "left").select(
        *parsed.columns, F.coalesce("count", F.lit(0)).alias("num_responses")
    )


def snapshot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate request URL and landing path for each date that has events."""
    by_date = (
        read_events(spark, data_dir)
        .dropna(subset="ts")
        .groupBy(utc_day("ts").alias("snapshot_date"))
    )
    snapshot_date = F.col("snapshot_date")
    return by_date.agg(F.count("*").alias("num_events")).withColumns(
        {
            "request_url": requests.request_url(snapshot_date),
            "landing_path": requests.landing_path(snapshot_date),
        }
    )


def fetch_rate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived responses that ingestion would receive for the requested dates."""
    source = make_replay_source(read_responses(spark, data_dir))
    return source(requests.requested_days(read_requests(spark, data_dir)))


def scan_rate_snapshots(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Return each archived response's parse status and quote count, from the table or the `documents` directory."""
    archive = (
        read_response_folder(spark, documents)
        if documents
        else read_responses(spark, data_dir)
    )
    return quotes.summarize_responses(archive)


def parse_rate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote count and the minimum and maximum symbol and rate of each usable response."""
    usable = quotes.decode_responses(read_responses(spark, data_dir)).filter(
        quotes.is_usable()
    )
    return usable.select(
        "response_id",
        "num_quotes",
        F.array_min("quotes.symbol").alias("first_symbol"),
        F.array_max("quotes.symbol").alias("last_symbol"),
        F.array_min("quotes.rate").alias("lowest_rate"),
        F.array_max("quotes.rate").alias("highest_rate"),
    )


def flatten_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode usable responses into one row per raw quote, leaving missing fields null."""
    return quotes.explode_raw_quotes(
        quotes.decode_responses(read_responses(spark, data_dir))
    )


def quote_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date (in the quote's own offset) and the UTC date of each timestamped quote."""
    time = F.col("time")
    date_cols = written_day(time).alias("date"), utc_day(instant(time)).alias(
        "utc_date"
    )
    return (
        flatten_rates(spark, data_dir)
        .dropna(subset="time")
        .select("response_id", "position", time, *date_cols)
    )


def flatten_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote history: one rate row per quote in every usable response, with its response ID."""
    return quotes.quote_rows(quotes.decode_responses(read_responses(spark, data_dir)))


def project_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate rows from the latest usable responses, with their snapshot dates."""
    latest_responses = quotes.get_latest_responses(
        quotes.decode_responses(read_responses(spark, data_dir))
    )
    return quotes.quote_rows(latest_responses).select(
        "snapshot_date", "symbol", "rate", "date"
    )
