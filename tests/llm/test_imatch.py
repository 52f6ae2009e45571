import collections
import math
import random

import numpy as np
import pytest
import regex

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_document_rows,
    random_words,
)
from tests.support import assert_same_rows, make_df, get_query_plan, collect_tuples
from tradetally.llm.imatch import (
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tradetally.operators import joins

ROWS = read_document_rows("sf0.001")


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents_df(spark, ROWS), 2.0, 5.0)


@pytest.fixture(scope="module")
def banded_terms():
    doc_freqs = collections.Counter(
        term
        for _, text in ROWS
        for term in set(regex.findall(r"[^\W_]+", text.lower()))
    )
    return sorted(
        term
        for term, count in doc_freqs.items()
        if 2 <= math.log(len(ROWS) / count) <= 5
    )


def collect_fingerprints(spark, lexicon, texts):
    fingerprints_by_id = dict(
        collect_tuples(
            compute_fingerprints(make_documents_df(spark, enumerate(texts)), lexicon)
        )
    )
    return [fingerprints_by_id[doc_id] for doc_id in range(len(texts))]


def compute_similarities(spark, reference, candidates):
    pairs = make_df(
        spark,
        "a string, b string",
        [(reference, candidate) for candidate in candidates],
    )
    return [
        value
        for (value,) in collect_tuples(pairs.select(fingerprint_similarity("a", "b")))
    ]


def make_near_duplicates(original, count):
    """Yield synthetic near-duplicates, each with two words replaced by terms unique to that copy."""
    for seed in range(count):
        edit_positions = random.Random(seed).sample(range(len(original)), 2)
        yield " ".join(
            f"edit{seed}at{pos}" if pos in edit_positions else word
            for pos, word in enumerate(original)
        )


def test_lexicon_matches_terms_in_idf_range(spark, lexicon, banded_terms):
    expected = make_df(
        spark, "word string", [(term,) for term in banded_terms]
    ).selectExpr("xxhash64(word)")
    assert_same_rows(lexicon.terms.select("term"), expected)


def test_fingerprint_ignores_order_repetition_case_and_terms_outside_idf_range(
    spark, lexicon, banded_terms
):
    terms = banded_terms[:40]
    texts = [
        " ".join(terms),
        ", ".join(terms[::-1] * 3000).title() + " the unheardofword",
        " ".join(terms[1:]),
    ]
    original, equivalent, shortened = collect_fingerprints(spark, lexicon, texts)
    assert original == equivalent != shortened


def test_added_term_changes_exactly_the_hashes_whose_subset_contains_it(
    spark, lexicon, banded_terms
):
    before, after = collect_fingerprints(
        spark, lexicon, [" ".join(banded_terms[:size]) for size in (300, 301)]
    )
    added_term_df = make_df(spark, "word string", [(banded_terms[300],)]).selectExpr(
        "xxhash64(word) AS term"
    )
    sampling_expr = "transform(sequence(1, 12), family -> transform(sequence(1, 4), step -> hash(code, family, step) >= 0))"
    (family_masks,) = (
        added_term_df.join(lexicon.terms, "term").selectExpr(sampling_expr).first()
    )
    expected = [
        [not all(mask[: step + 1]) for step in range(4)] for mask in family_masks
    ]
    before, after = (
        [family.split(":")[:4] for family in fingerprint.split("/")[1:]]
        for fingerprint in (before, after)
    )
    assert (np.array(before) == np.array(after)).tolist() == expected


def test_similarity_decreases_with_edit_size(spark, lexicon, banded_terms):
    terms = random.Random(1).sample(banded_terms, 160)
    fingerprints = collect_fingerprints(
        spark,
        lexicon,
        [" ".join(terms[offset : offset + 80]) for offset in (0, 1, 20, 80)],
    )
    identical, small_edit, large_edit, unrelated = compute_similarities(
        spark, fingerprints[0], fingerprints
    )
    assert 1 == identical > small_edit > large_edit > unrelated == 0


@pytest.mark.parametrize("share", [0.1, 1 / 3, 0.5, 0.9])
def test_near_duplicates_stay_similar_regardless_of_group_size(spark, share):
    copies = list(
        make_near_duplicates(
            random_words(random.Random(2), 300), round(len(ROWS) * share / (1 - share))
        )
    )
    lexicon = build_lexicon(make_documents_df(spark, [*ROWS, *enumerate(copies, 9000)]))

    reference, *candidates = collect_fingerprints(
        spark, lexicon, [*copies[:11], *(text for _, text in ROWS[:10])]
    )

    similarities = compute_similarities(spark, reference, candidates)
    assert min(similarities[:10]) > 0.8 and max(similarities[10:]) < 0.2


def test_detects_partial_overlap_when_near_duplicates_are_a_third_of_corpus(spark):
    original = random_words(random.Random(2), 300)
    copies = list(make_near_duplicates(original, len(ROWS) // 2))
    lexicon = build_lexicon(make_documents_df(spark, [*ROWS, *enumerate(copies, 9000)]))
    unrelated_words = " ".join(text for _, text in ROWS).split()[:150]

    full_copy, partial_copy = collect_fingerprints(
        spark, lexicon, [copies[0], " ".join(original[:150] + unrelated_words)]
    )

    assert 0.1 < compute_similarities(spark, full_copy, [partial_copy])[0] < 0.8


def test_a_few_common_terms_do_not_make_short_texts_similar(spark):
    lexicon = build_lexicon(make_documents_df(spark, enumerate(["it is in the"] * 10)))
    first, second = collect_fingerprints(
        spark, lexicon, ["it is in the box", "it is in the news"]
    )
    assert compute_similarities(spark, first, [second]) == [0]


def test_duplicate_rows_do_not_change_fingerprint(spark, lexicon, banded_terms):
    text = " ".join(banded_terms[:40])
    fingerprints_by_id = dict(
        collect_tuples(
            compute_fingerprints(
                make_documents_df(spark, [(1, text), (2, text), (2, text)]), lexicon
            )
        )
    )
    assert fingerprints_by_id[1] == fingerprints_by_id[2]


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark, lexicon):
    fingerprints = collect_fingerprints(spark, lexicon, [None, "", "zzz", "?!"])
    assert compute_similarities(spark, fingerprints[0], fingerprints) == [1, 1, 0, 0]


def test_shuffle_join_matches_broadcast_on_edge_cases_without_python_udfs(
    spark, configure, monkeypatch
):
    rows = [*ROWS[:50], *make_edge_case_rows()]
    docs = make_documents_df(spark, rows)
    lexicon = build_lexicon(docs)
    broadcast_rows = collect_tuples(compute_fingerprints(docs, lexicon))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)

    shuffled_df = compute_fingerprints(docs, lexicon)

    assert len(broadcast_rows) == len(set(rows))
    assert_same_rows(shuffled_df, broadcast_rows)
    assert not regex.findall(
        "Python|Arrow|Pandas|Broadcast", get_query_plan(shuffled_df)
    )


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert compute_fingerprints(docs, build_lexicon(docs)).collect() == []
