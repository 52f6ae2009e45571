"""Explicit schema definitions. The library never infers schemas from data, and every column is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 9)
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Event file columns, in file order. props and nums contain JSON strings.
EVENTS = schema(
    app=STRING,
    ts=TIMESTAMP,
    event=STRING,
    project_id=LONG,
    source=STRING,
    ident=LONG,
    user_id=STRING,
    session_id=STRING,
    country=STRING,
    device_type=STRING,
    device_os=STRING,
    device_os_ver=STRING,
    device_browser=STRING,
    device_browser_ver=STRING,
    props=STRING,
    nums=STRING,
)
EVENT_JSON_COLUMNS = ("props", "nums")
LANDED_EVENTS_SCHEMA = schema(EVENTS, landed_at=TIMESTAMP)

# Rates are quoted in units of the symbol per US dollar.
RATES_SCHEMA = schema(date=DATE, rate=DOUBLE, symbol=STRING)

CURRENCY_TOTALS_SCHEMA = schema(
    date=DATE,
    project_id=LONG,
    symbol=STRING,
    num_transactions=LONG,
    total_amount=AMOUNT,
)
DAILY_VOLUME_SCHEMA = schema(
    date=DATE, project_id=LONG, num_transactions=LONG, total_volume_usd=DOUBLE
)

EVENT_LINES_SCHEMA = schema(
    file_name=STRING, line_no=LONG, landed_at=TIMESTAMP, line=STRING
)
RATE_LINES_SCHEMA = schema(line_id=LONG, file_date=DATE, line=STRING)
QUARANTINE_SCHEMA = schema(file_name=STRING, line_no=LONG, reason=STRING, line=STRING)
FILE_VALIDATION_SCHEMA = schema(
    file_name=STRING,
    num_records=LONG,
    num_bad=LONG,
    accepted=BOOLEAN,
    reason=STRING,
    bad_line=STRING,
)
FILE_STATES_SCHEMA = schema(file_name=STRING, num_bytes=LONG, landed_at=TIMESTAMP)
DELIVERIES_SCHEMA = schema(FILE_VALIDATION_SCHEMA, num_bytes=LONG, landed_at=TIMESTAMP)

RATE_REQUESTS_SCHEMA = schema(request_id=LONG, date_text=STRING)
RATE_RESPONSES_SCHEMA = schema(
    response_id=LONG,
    snapshot_date=DATE,
    page_id=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
SYMBOL_RULES_SCHEMA = schema(raw_symbol=STRING, rate_symbol=STRING, unit_power=INT)
