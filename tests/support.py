"""Helpers for building small inputs and for comparing results."""

import contextlib
import datetime as dt
import io
import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradetally.session import build_session
from tradetally.sources.tables import TABLE_SCHEMAS


def start_session(base_dir: Path) -> SparkSession:
    """Start a Spark session in a time zone far from UTC to expose any dependence on the session time zone."""
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run hundreds of tiny queries that finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.buffer.pageSize": "1m",
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> dict[str, int]:
    """Run `action` and return its total shuffle write as `rows` and `bytes`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return {
        "rows": sum(stage.shuffleWriteRecords() for stage in stages),
        "bytes": sum(stage.shuffleWriteBytes() for stage in stages),
    }


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(text: str) -> dt.datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_event(
    ts: str | dt.datetime | None,
    symbol: str | None = "SFL",
    amount: object = "1",
    **overrides,
) -> dict:
    """Build a market_events row. `item` and `counterparty` go into props; JSON fields set to None are omitted."""
    props = {
        "currencySymbol": symbol,
        **{name: overrides.pop(name, None) for name in ("item", "counterparty")},
    }
    row = {
        "ts": at(ts) if isinstance(ts, str) else ts,
        "event": "purchase",
        "project_id": 1,
        "props": json.dumps(
            {name: value for name, value in props.items() if value is not None}
        ),
        "nums": json.dumps({} if amount is None else {"currencyValueDecimal": amount}),
        "landed_at": at("2024-05-01"),
    }
    return row | overrides


def make_arrow_table(schema: StructType, rows: Iterable[dict | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **rows: Iterable[dict | Sequence]) -> str:
    """Write each table as Parquet and return the data directory. Tables not named in `rows` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_query_plan(rows: DataFrame) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        rows.explain("formatted")
    return buffer.getvalue()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for doubles because summation order can vary."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            exact_key = [
                (
                    (0,)
                    if value is None
                    else (1,) if isinstance(value, float) else (2, value)
                )
                for value in row
            ]
            return exact_key, [
                (math.isnan(value), value) for value in row if isinstance(value, float)
            ]

        return sorted(rows, key=sort_key)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual_rows = sort_rows(collect_tuples(actual))
    expected_rows = sort_rows(
        collect_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def assert_matches_sql(
    result: DataFrame, data_dir: str, statement: str, *, may_be_empty: bool = False
) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert expected.num_rows or may_be_empty, "the input does not exercise this query"
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
