import collections
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_document_rows
from tests.support import assert_same_rows, get_test_data_dir, make_df, collect_tuples
from tradetally.llm.best_fit import best_fit_decreasing
from tradetally.llm.queries import document_shards
from tradetally.llm.sharding import shard_by_capacity, shard_evenly, write_shards

SHARDING_COLUMNS = ("group", "size", "id")


def naive_best_fit(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def get_shard_sizes(sharded_df):
    return [
        size
        for _, size in sorted(
            collect_tuples(sharded_df.groupBy("shard").agg(F.sum("size")))
        )
    ]


def assert_contiguous_slots(sharded_df):
    assignments = sorted(collect_tuples(sharded_df.select("shard", "slot")))
    counts = collections.Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_naive_best_fit(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, rng.choice([5, 40, 120])) for _ in range(300)]
    bins = collections.defaultdict(list)
    for placement in best_fit_decreasing(
        sorted(collections.Counter(sizes).items(), reverse=True), 100
    ):
        bins[placement.bin] += [placement.size] * placement.count
    assert list(bins.values()) == naive_best_fit(sizes, 100)


def test_tree_stays_shallow_with_many_bins():
    assert (
        max(
            placement.bin
            for placement in best_fit_decreasing([(6, 20_000), (4, 20_000)], 10)
        )
        == 19_999
    )


def test_packs_shards_without_splitting_groups_and_writes_in_slot_order(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (n, n if n % 2 else rng.randrange(-200, 0), 3 if n % 2 else rng.randint(1, 50))
        for n in range(1500)
    ]
    group_sizes = collections.Counter()
    for _, group, size in rows:
        group_sizes[group] += size

    sharded_df = shard_by_capacity(
        make_df(spark, "id long, group long, size long", rows),
        2000,
        *map(F.col, SHARDING_COLUMNS),
    )

    assert get_shard_sizes(sharded_df) == [
        sum(items) for items in naive_best_fit(group_sizes.values(), 2000)
    ]
    assert sharded_df.select("group", "shard").distinct().count() == len(group_sizes)
    assert_contiguous_slots(sharded_df)
    write_shards(sharded_df, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out/shard=3").glob("*.parquet"))
    slots = [
        slot
        for path in part_files
        for (slot,) in collect_tuples(spark.read.parquet(str(path)).select("slot"))
    ]
    assert slots == list(range(sharded_df.filter("shard = 3").count()))


def test_oversized_group_gets_own_shard_and_other_shards_are_balanced(spark):
    df = make_df(
        spark,
        "id long, group long, size long",
        [(n, max(n, 99), 10) for n in range(117)],
    )
    assert sorted(
        get_shard_sizes(shard_evenly(df, 8, *map(F.col, SHARDING_COLUMNS)))
    ) == [20] * 4 + [30] * 3 + [1000]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_assigns_slot_to_every_edge_case_row(spark, rows):
    docs_df = make_documents_df(spark, rows)
    sharded_df = shard_evenly(
        docs_df.withColumn("slot", F.lit("old")),
        3,
        F.col("text"),
        F.length("text"),
        F.col("doc_id"),
    )
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)
    assert_contiguous_slots(sharded_df)


def test_document_shards_balances_bytes_and_colocates_duplicate_texts(spark):
    result = document_shards(spark, get_test_data_dir("sf0.01"))
    contents = [
        (doc_id, text.encode()) for doc_id, text in read_document_rows("sf0.01")
    ]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes", None)
        for doc_id, content in contents
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    assert result.select("text_crc32", "shard").distinct().count() == len(
        {row[2] for row in expected}
    )
    assert len(sizes := get_shard_sizes(result)) == 8 and max(sizes) < 1.001 * min(
        sizes
    )
    assert_contiguous_slots(result)
