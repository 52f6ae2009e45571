import collections
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_document_rows,
    random_words,
)
from tests.support import assert_same_rows, get_test_data_dir
from tradetally.llm import near_duplicates, queries
from tradetally.llm.hyperminhash import JaccardEstimator, ShingleSets, band_keys
from tradetally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tradetally.operators import joins


def brute_force(rows, shingle_size, threshold_pct):
    sets = {}
    doc_ids_by_shingle = collections.defaultdict(list)
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
        for shingle in sets[doc_id]:
            doc_ids_by_shingle[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in {
        pair
        for ids in set(map(tuple, doc_ids_by_shingle.values()))
        for pair in itertools.combinations(ids, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(
            sets[a] & sets[b]
        ) >= threshold_pct * len(sets[a] | sets[b]):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (doc_id, len(sets[doc_id]), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id in sets
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for word in random_words(rng, num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice([[], [word], ["the"]])
    return edited


def make_near_duplicate_rows():
    """Build copies above and below the threshold, a long edit chain, shared boilerplate, and very short and long texts."""
    rng = random.Random(1)
    original = random_words(rng, 100)
    boilerplate = random_words(rng, 80)
    long_text = random_words(rng, 60_000)
    texts = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(150)]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=random_words(rng, 120),
    )
    texts += [boilerplate + random_words(rng, rng.randint(3, 25)) for _ in range(100)]
    texts += [original[:size] for size in range(1, 16)] + [
        long_text,
        apply_random_edits(rng, long_text, 300),
        ["A", "b"],
        ["a\t\x0bB"],
    ]
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


def run_near_duplicate_groups(spark, rows, config):
    return near_duplicate_groups(make_documents_df(spark, rows), config).drop(
        "text_hash"
    )


def test_default_groups_match_brute_force(spark):
    assert_same_rows(
        run_near_duplicate_groups(
            spark, make_near_duplicate_rows(), SimilarityConfig()
        ),
        brute_force(make_near_duplicate_rows(), 5, 80),
    )


def test_small_tiles_and_large_scale_plans_match_brute_force(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(near_duplicates, "MAX_LINKS_PER_TASK", 0)
    result = run_near_duplicate_groups(
        spark,
        make_near_duplicate_rows(),
        SimilarityConfig(3, 0.85, block_shingles=8000),
    )
    assert_same_rows(result, brute_force(make_near_duplicate_rows(), 3, 85))


def test_tile_fan_out_is_bounded_for_large_groups_and_boilerplate(spark, monkeypatch):
    rng = random.Random(2)
    assignment_counts = []
    original_link = near_duplicates._ComponentFinder._link
    original = random_words(rng, 100)
    boilerplate = random_words(rng, 80)
    variant = original[:86] + random_words(rng, 14)
    texts = [
        base + random_words(rng, rng.choice([1, 2, 25]))
        for base in (original, variant)
        for _ in range(300)
    ]
    texts += [boilerplate + random_words(rng, 20) for _ in range(300)]
    rows = list(enumerate(map(" ".join, texts)))
    monkeypatch.setattr(
        near_duplicates._ComponentFinder,
        "_link",
        lambda *args: assignment_counts.append(args[1].count()) or original_link(*args),
    )

    assert_same_rows(
        run_near_duplicate_groups(
            spark, rows, SimilarityConfig(3, 0.85, block_shingles=4000)
        ),
        brute_force(rows, 3, 85),
    )
    assert sum(assignment_counts) < 2 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    a, b = (random_words(random.Random(seed), 102) for seed in (1, 2))
    rows = list(enumerate(map(" ".join, [a, a[:87], b, b[:86]])))
    expected = [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]
    assert_same_rows(
        run_near_duplicate_groups(spark, rows, SimilarityConfig(3, 0.85)), expected
    )


def test_keeps_one_row_per_group_and_does_not_group_blank_texts(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "TWICE"),
        (7, "One  ID"),
        (8, ""),
        (9, "É"),
        (10, "é"),
    ]
    expected = set(rows) - {(None, "TWICE"), (7, "One  ID")}
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, rows)),
        make_documents_df(spark, expected),
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [20, 3000])
def test_estimates_and_band_collision_rate_track_jaccard_similarity(size):
    pools = [[f"{pair}-{n}" for n in range(size * 5 // 4)] for pair in range(30)]
    sets = ShingleSets.of(
        pa.array(
            [" ".join(words) for pool in pools for words in (pool[:size], pool[-size:])]
        ),
        1,
    )
    estimator = JaccardEstimator(sets.registers(), sets.sizes)
    keys = band_keys(sets.registers(), 2)
    assert np.mean(
        [estimator.between(n, np.array([n + 1])) for n in range(0, 60, 2)]
    ) == pytest.approx(0.6, abs=0.02)
    assert np.mean(keys[::2] == keys[1::2]) == pytest.approx(0.36, abs=0.03)
    assert not (keys[0] == keys[2:]).any()


def test_bias_correction_matches_register_collision_rate_of_disjoint_sets():
    sets = ShingleSets.of(
        pa.array(
            [" ".join(f"{doc_id}-{n}" for n in range(2000)) for doc_id in range(200)]
        ),
        1,
    )
    registers = sets.registers()
    collision_rate = (registers[:100, None] == registers[None, 100:]).mean()
    correction = (
        1 - JaccardEstimator(registers, sets.sizes).between(0, np.array([0]))[0]
    )
    assert correction == pytest.approx(collision_rate, rel=0.2)


def test_query_matches_brute_force(spark):
    result = queries.near_duplicates(spark, get_test_data_dir("sf0.01"))
    assert_same_rows(result, brute_force(read_document_rows("sf0.01"), 3, 85))
