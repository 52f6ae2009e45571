"""Validate daily rate requests and build their URLs and landing paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.functions.dates import strict_date
from tradetally.operators.joins import join_lookup

# A placeholder base URL, the endpoint for all USD-based rates on a date, and the rates landing directory.
EXAMPLE_SERVICE = "https://rates.example.invalid/v1"
DAY_RATES_PATH = "/exchangerate/USD?time="
RATES_FOLDER = "raw/exchange-rates"


def request_url(snapshot_date: Column, base_url: str = EXAMPLE_SERVICE) -> Column:
    """Build the rate service URL for a snapshot date."""
    return F.concat(
        F.lit(base_url.rstrip("/") + DAY_RATES_PATH), snapshot_date.cast("string")
    )


def landing_path(snapshot_date: Column) -> Column:
    """Build the path of a single-file rate snapshot, relative to the landing directory."""
    return F.concat(
        F.lit(f"{RATES_FOLDER}/"), snapshot_date.cast("string"), F.lit(".json")
    )


def with_snapshot_dates(requests: DataFrame) -> DataFrame:
    """Add `snapshot_date`, which is null unless `date_text` is a valid date in strict YYYY-MM-DD format."""
    return requests.withColumn("snapshot_date", strict_date(F.col("date_text")))


def requested_days(requests: DataFrame) -> DataFrame:
    """Return one row per valid `snapshot_date`, with its `num_requests` and `first_request_id`."""
    return (
        with_snapshot_dates(requests)
        .dropna(subset="snapshot_date")
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("num_requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(strict_date(F.col("date_text")).isNull())


def build_request_plan(
    requests: DataFrame, base_url: str = EXAMPLE_SERVICE
) -> DataFrame:
    """Return each request with its URL and landing path. `is_first` flags one request per valid date."""
    snapshot_date = F.col("snapshot_date")
    return join_lookup(
        with_snapshot_dates(requests), requested_days(requests), ["snapshot_date"]
    ).select(
        "request_id",
        snapshot_date.isNotNull().alias("valid"),
        snapshot_date,
        request_url(snapshot_date, base_url).alias("request_url"),
        landing_path(snapshot_date).alias("landing_path"),
        F.equal_null("request_id", "first_request_id").alias("is_first"),
    )
