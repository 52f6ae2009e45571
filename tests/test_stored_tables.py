import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.landing import get_file_mtimes
from tests.stopping import stopped_after
from tests.support import assert_same_rows, day, make_df
from tradetally.schemas import DATE, LONG, STRING, schema
from tradetally.sinks import files
from tradetally.sinks.changes import MergeOnReadTable
from tradetally.sinks.layout import DAILY_PARTITIONING
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sinks.tables import BatchTable, KeyedTable

COUNTS_SCHEMA = schema(date=DATE, name=STRING, count=LONG)
MONDAY = day("2024-04-15")
TUESDAY = day("2024-04-16")


def add_counts(table, change_id, increments_df):
    def merge_counts(existing_df):
        return (
            existing_df.union(increments_df)
            .groupBy("date", "name")
            .agg(F.sum("count").alias("count"))
        )

    table.rewrite(change_id, table.partitions_of(increments_df), merge_counts)


@pytest.fixture
def table(spark, tmp_path):
    counts_table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["date", "name"], DAILY_PARTITIONING
    )
    counts_table.upsert(
        0,
        make_df(
            spark, COUNTS_SCHEMA, [(MONDAY, "a", 1), (TUESDAY, "a", 2), (None, None, 3)]
        ),
    )
    return counts_table


def test_upsert_matches_null_keys_and_preserves_other_partitions(
    spark, table, tmp_path
):
    tuesday_mtimes = get_file_mtimes(tmp_path / "date=2024-04-16")
    table.upsert(1, make_df(spark, COUNTS_SCHEMA, [(MONDAY, "b", 4), (None, None, 5)]))

    expected = [(MONDAY, "a", 1), (MONDAY, "b", 4), (TUESDAY, "a", 2), (None, None, 5)]
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(*COUNTS_SCHEMA.names), expected
    )
    assert get_file_mtimes(tmp_path / "date=2024-04-16") == tuesday_mtimes


@pytest.mark.parametrize("notes", [1, 2, 3])
def test_change_is_applied_exactly_once_after_failure_at_any_step(spark, table, notes):
    change_df = make_df(spark, COUNTS_SCHEMA, [(MONDAY, "a", 10)])
    with stopped_after(files, "write_note", notes):
        add_counts(table, 1, change_df)
    for _ in range(2):
        add_counts(table, 1, change_df)
    assert_same_rows(table.read([MONDAY]), [(MONDAY, "a", 11)])


def test_partition_lost_during_swap_is_recovered_before_next_change(
    spark, table, tmp_path
):
    with stopped_after(KeyedTable, "replace_partitions"):
        add_counts(table, 1, make_df(spark, COUNTS_SCHEMA, [(MONDAY, "a", 10)]))
    shutil.rmtree(tmp_path / "date=2024-04-15")

    add_counts(table, 2, make_df(spark, COUNTS_SCHEMA, [(MONDAY, "a", 100)]))

    assert_same_rows(table.read([MONDAY]), [(MONDAY, "a", 111)])


def test_rewrite_can_empty_a_partition(table):
    table.rewrite(
        1,
        [MONDAY, TUESDAY, None],
        lambda existing_df: existing_df.filter(F.col("count") == 2),
    )
    assert_same_rows(table.read(), [(TUESDAY, "a", 2)])


def test_merge_on_read_defers_compaction_until_max_pending_is_exceeded(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path / "counts"), COUNTS_SCHEMA, ["date", "name"], max_pending=2
    )
    table.write(
        0,
        make_df(
            spark,
            COUNTS_SCHEMA,
            [(MONDAY, "a", 1), (MONDAY, "b", 1), (TUESDAY, "a", 2), (None, None, 3)],
        ),
    )
    table.compact()
    base_mtimes = get_file_mtimes(tmp_path / "counts/settled")

    table.write(
        1,
        make_df(spark, COUNTS_SCHEMA, [(MONDAY, "a", 9)]),
        make_df(spark, COUNTS_SCHEMA, [(MONDAY, n, 1) for n in "ab"]),
    )
    table.write(2, make_df(spark, COUNTS_SCHEMA, [(MONDAY, "a", 4), (None, None, 5)]))
    assert get_file_mtimes(tmp_path / "counts/settled") == base_mtimes
    assert_same_rows(
        table.read([str(MONDAY), None]), [(MONDAY, "a", 4), (None, None, 5)]
    )

    table.write(3, make_df(spark, COUNTS_SCHEMA, []))
    assert_same_rows(
        table.settled.read(), [(MONDAY, "a", 4), (TUESDAY, "a", 2), (None, None, 5)]
    )
    assert (
        get_file_mtimes(tmp_path / "counts/settled/date=2024-04-16").items()
        <= base_mtimes.items()
    )


@pytest.mark.parametrize("notes", [1, 2, 3, 4, 5])
def test_merge_on_read_batch_is_applied_exactly_once_after_failure_at_any_step(
    spark, tmp_path, notes
):
    table = MergeOnReadTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["date", "name"], max_pending=1
    )

    def increment_count(batch_ids):
        for batch_id in batch_ids:
            if table.is_due(batch_id):
                current_total = sum(row["count"] for row in table.read().collect())
                table.write(
                    batch_id,
                    make_df(spark, COUNTS_SCHEMA, [(MONDAY, "a", current_total + 1)]),
                )

    with stopped_after(files, "write_note", notes):
        increment_count([0, 1])
    increment_count([0, 1, 1])
    assert_same_rows(table.read(), [(MONDAY, "a", 2)])


def test_uncommitted_batch_is_overwritten_as_next_batch(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "batches"), COUNTS_SCHEMA)
    assert (batch_table.next_batch(), batch_table.read().count()) == (0, 0)
    for batch_id in (0, 1):
        batch_table.append(
            make_df(spark, COUNTS_SCHEMA, [(MONDAY, "a", batch_id)]), batch_id
        )
    (tmp_path / "batches/batch=1/_SUCCESS").unlink()

    assert (batch_table.next_batch(), batch_table.read().count()) == (1, 1)
    assert batch_table.append(make_df(spark, COUNTS_SCHEMA, []), 1) == 0
    assert_same_rows(batch_table.read(), [(MONDAY, "a", 0, 0)])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        materialized_df, count = scratch.keep_counted(spark.range(5))
        file_path = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert count == 5
        assert file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file_path.exists()


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedDirectory(spark, str(tmp_path))
