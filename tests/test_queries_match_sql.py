"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import re

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_test_data_dir,
    get_query_plan,
    write_tables,
)
from tradetally.cli import get_query_registry
from tradetally.operators import joins
from tradetally.plain_sql import load_sql_statements
from tradetally.sinks import layout

QUERIES = get_query_registry()
STATEMENTS = load_sql_statements()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or get_writer(df)),
    )
    return plans


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_marketplace_data_without_cross_joins_or_row_wise_udfs(
    spark, written_plans, name
):
    data_dir = get_test_data_dir("sf0.01")
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])
    for plan in [*written_plans, get_query_plan(result_df)]:
        assert not re.findall("NestedLoopJoin|CartesianProduct|BatchEvalPython", plan)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, configure, monkeypatch, odd_folder, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(layout, "SMALL_WRITE_ROWS", 0)
    assert_matches_sql(QUERIES[name](spark, odd_folder), odd_folder, STATEMENTS[name])


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_folder, name):
    result_df = QUERIES[name](spark, empty_folder)
    if name in STATEMENTS:
        assert_matches_sql(result_df, empty_folder, STATEMENTS[name], may_be_empty=True)
    else:
        assert result_df.collect() == []
