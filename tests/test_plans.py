"""Check the physical plan properties that determine query performance on large and skewed data."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    day,
    make_event,
    make_df,
    get_query_plan,
    collect_tuples,
)
from tradetally.operators import joins
from tradetally.operators.amounts import with_amounts
from tradetally.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_many_to_many,
)
from tradetally.operators.pricing import positive_trades, with_usd_values
from tradetally.operators.queries import agg_project_totals, project_rate_rows
from tradetally.operators.volume import volume_report
from tradetally.reports.event_quality import symbol_alias_candidates
from tradetally.reports.network import round_trip_volume
from tradetally.reports.valuation import clean_daily_volume
from tradetally.schemas import LANDED_EVENTS_SCHEMA, RATES_SCHEMA
from tradetally.sources.tables import read_events, read_rates


def get_plan_operators(df) -> list[str]:
    """Return the physical operator names from the root down to the scans, with the left side of each join first."""
    return re.findall(
        r"(\w+)[\w ]* \(\d+\)$", get_query_plan(df).split("\n\n")[0], re.MULTILINE
    )


def test_project_totals_prunes_columns_and_aggregates_before_shuffle_or_join(spark):
    report_df = agg_project_totals(spark, get_test_data_dir("sf0.001"))
    assert (
        "ReadSchema: struct<ts:timestamp,project_id:bigint,props:string,nums:string>"
        in get_query_plan(report_df)
    )
    operators = " ".join(get_plan_operators(report_df))
    assert re.search(
        r"Join HashAggregate Exchange HashAggregate (Project |Generate )+Scan",
        operators,
    )
    assert "Python" not in operators


def test_filters_are_pushed_down_without_reparsing_json(spark):
    data_dir = get_test_data_dir("sf0.001")
    trades_df = positive_trades(
        read_events(spark, data_dir), read_rates(spark, data_dir), "item"
    )
    plan = get_query_plan(
        trades_df.filter(
            "symbol <> '' AND item IS NOT NULL AND project_id = 52"
        ).select("usd_value")
    )
    assert plan.count("regexp_extract(") == 3
    assert "EqualTo(project_id,52)" in plan


@pytest.mark.parametrize(
    "report",
    [volume_report, round_trip_volume, symbol_alias_candidates, clean_daily_volume],
)
def test_reports_accept_materialized_amounts_without_json_columns(
    spark, tmp_path, report
):
    events_df = read_events(spark, get_test_data_dir("sf0.01"))
    rates_df = read_rates(spark, get_test_data_dir("sf0.01"))
    with_amounts(events_df, "item", "counterparty").drop("props", "nums").write.parquet(
        str(tmp_path / "read")
    )
    assert_same_rows(
        report(spark.read.parquet(str(tmp_path / "read")), rates_df),
        report(events_df, rates_df),
    )


def test_responses_are_parsed_once_and_deduplicated_before_shuffle(spark):
    rates_df = project_rate_rows(spark, get_test_data_dir("sf0.001"))
    assert get_query_plan(rates_df).count("from_json(") == 1
    assert "Exchange WindowGroupLimit" in " ".join(get_plan_operators(rates_df))


def test_large_rate_table_is_pruned_to_traded_rates_to_avoid_shuffling_events(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events_df = read_events(spark, get_test_data_dir("sf0.01"))
    rates_df = read_rates(spark, get_test_data_dir("sf0.01"))
    expected_df = with_usd_values(events_df, rates_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", rates_df.count() // 2)

    actual_df = with_usd_values(events_df, rates_df)

    assert "Exchange" not in get_plan_operators(actual_df)
    assert_same_rows(actual_df, expected_df)


def test_few_rates_with_very_long_symbols_are_not_broadcast(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    events_df = make_df(
        spark, LANDED_EVENTS_SCHEMA, [make_event("2024-04-15", "X" * 1000)]
    )
    priced_df = with_usd_values(
        events_df, make_df(spark, RATES_SCHEMA, [(day("2024-04-15"), 2, "X" * 1000)])
    )
    assert "BroadcastHashJoin" not in get_plan_operators(priced_df)


def test_sort_merge_join_splits_skewed_currency_across_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    events_df = spark.range(0, 40_000, numPartitions=8).select(
        F.timestamp_seconds("id").alias("ts"),
        F.lit('{"currencySymbol":"SFL"}').alias("props"),
        F.lit('{"currencyValueDecimal":"4"}').alias("nums"),
    )
    priced_df = with_usd_values(
        events_df, make_df(spark, RATES_SCHEMA, [(day("1970-01-01"), 2, "SFL")])
    )

    partition_sizes = collections.Counter(
        partition_id
        for partition_id, *_ in collect_tuples(
            priced_df.select(F.spark_partition_id(), "*")
        )
    )

    assert "SortMergeJoin" in get_plan_operators(priced_df)
    assert partition_sizes.total() == 40_000
    assert max(partition_sizes.values()) <= 10_000


def test_many_to_many_join_matches_left_join_and_splits_hot_keys(spark):
    left_df = make_df(
        spark,
        "key string, row long",
        [*(("hot", n) for n in range(30)), ("cold", 0), ("lonely", 0)],
    )
    right_rows = (
        [("hot", 7)] * 205
        + [("hot", None)] * 3
        + [*(("hot", n) for n in range(200)), ("cold", 1), ("unused", 1)]
    )
    right_df = make_df(spark, "key string, value long", right_rows)

    joined_df = join_many_to_many(left_df, right_df, ["key"], part_size=10)

    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    partition_sizes = collections.Counter(
        collect_tuples(joined_df.select(F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()


@pytest.mark.parametrize(
    ("num_rows", "join"),
    [(5, "BroadcastHashJoin"), (MAX_BROADCAST_ROWS + 1, "SortMergeJoin")],
)
def test_broadcast_hint_is_applied_only_within_row_limit(
    spark, configure, num_rows, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert join in get_plan_operators(
        spark.range(9).join(broadcast_if_small(spark.range(num_rows), num_rows), "id")
    )
