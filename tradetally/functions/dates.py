"""Strict date and timestamp parsing and bucketing. Days are in UTC regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_UTC_OFFSET = rf"(?:Z|[+-]{_HOUR_MINUTE})"
_EVENT_TIME = rf"\A{_DATE}[ T]{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?{_UTC_OFFSET}?\z"
_RFC_3339 = rf"\A{_DATE}T{_HOUR_MINUTE}:[0-5]\d(?:\.\d++)?{_UTC_OFFSET}\z"
_NON_LEAP_MONTH_DAY = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
# For use within larger patterns. Excludes leap days, so any match satisfies `is_rfc_3339` without date validation.
SIMPLE_TIMESTAMP_PATTERN = rf"(?!0000)\d{{4}}-{_NON_LEAP_MONTH_DAY}T{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,9}})?{_UTC_OFFSET}"


def to_micros(duration: dt.timedelta) -> int:
    """Convert a duration to microseconds, the unit of `unix_micros`."""
    return duration // dt.timedelta(microseconds=1)


def time_bucket(ts: Column | str, duration: dt.timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing `ts`. `duration` is truncated to whole seconds."""
    return F.floor(F.unix_seconds(ts) / int(duration.total_seconds()))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, dt.timedelta(days=1)).cast("int"))


def utc_midnight(day: dt.date) -> Column:
    """Return the start of `day` in UTC as a timestamp literal that supports Parquet predicate pushdown."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def strict_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date. Return null for anything else, such as 2024-4-5 or surrounding spaces."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def instant(text: Column) -> Column:
    """Parse a well-formed timestamp, truncating to microseconds and assuming UTC if it has no offset.

    The offset is subtracted as an interval because Spark does not support zone offsets beyond 18 hours.
    """
    suffix = F.substring(text, -6, 6)

    def parse_as_utc(local_time: Column) -> Column:
        return F.concat(local_time, F.lit("Z")).try_cast("timestamp")

    adjusted_ts = parse_as_utc(F.left(text, F.length(text) - 6)) - suffix.try_cast(
        "interval hour to minute"
    )
    utc_ts = parse_as_utc(F.replace(text, F.lit("Z")))
    return F.when(F.substring(suffix, 1, 1).isin("+", "-"), adjusted_ts).otherwise(
        utc_ts
    )


def event_time(text: Column) -> Column:
    """Parse an event's ts field: YYYY-MM-DD hh:mm:ss with optional T, fraction and offset. Return null if invalid."""
    return F.when(text.rlike(_EVENT_TIME), instant(text))


def written_day(text: Column) -> Column:
    """Extract the local date from a timestamp string without converting it to UTC."""
    return F.substring(text, 1, 10).try_cast("date")


def is_rfc_3339(text: Column) -> Column:
    """Check whether the text is a valid RFC 3339 timestamp with a T separator and an offset."""
    return text.rlike(_RFC_3339) & written_day(text).isNotNull()
