import collections
import hashlib
import os
import random
import re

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
from tradetally.llm.queries import repeated_passages
from tradetally.llm.repeats import remove_repeats
from tradetally.llm.run_index import RunLengthIndex
from tradetally.llm.text_buffers import flatten_to_bytes
from tradetally.operators import joins


def brute_force(rows, size):
    """Yield the expected (doc_id, byte count, removed span count, retained bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = collections.Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                removed_mask[i : i + size] = True
        num_spans = np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) == 1)
        yield doc_id, len(text), num_spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def brute_force_passages(rows, size):
    """Yield each row's merged byte spans covered by repeated n-grams of `size` words."""
    windows = []
    for _, text in rows:
        words = list(re.finditer(rb"\S+", (text or "").encode()))
        ngrams = (words[i : i + size] for i in range(len(words) - size + 1))
        windows.append(
            [
                (
                    b" ".join(word[0] for word in ngram),
                    ngram[0].start(),
                    ngram[-1].end(),
                )
                for ngram in ngrams
            ]
        )
    counts = collections.Counter(
        passage for doc_windows in windows for passage, _, _ in doc_windows
    )
    for doc_windows in windows:
        spans = []
        for passage, start, end in doc_windows:
            if counts[passage] == 1:
                continue
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = end
            else:
                spans.append({"start": start, "end": end})
        yield spans


def assert_passages_match_brute_force(spark, rows, size, **options):
    result = remove_repeats(
        make_documents_df(spark, rows), passage_words=size, **options
    )
    actual = [(row["doc_id"], row["passages"]) for row in result.toArrow().to_pylist()]
    expected = [
        (doc_id, spans)
        for (doc_id, _), spans in zip(rows, brute_force_passages(rows, size))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def assert_matches_brute_force(spark, rows, size, **options):
    result = remove_repeats(make_documents_df(spark, rows), size, **options)
    assert_same_rows(
        result.selectExpr("doc_id", "n_bytes", "size(spans)", "kept"),
        brute_force(rows, size),
    )


@pytest.mark.parametrize("seed", range(25))
def test_matching_statistics_equal_longest_match_at_other_positions(seed):
    rng = random.Random(seed)
    texts = [
        bytes(rng.choices([0, 0, 0, 97, 255], k=rng.randrange(40)))
        for _ in range(rng.randint(1, 5))
    ]
    texts += [texts[0], b"ab" * seed]
    suffixes = list(
        enumerate(text[offset:] for text in texts for offset in range(len(text)))
    )
    expected = [
        max(len(os.path.commonprefix([a, b])) for j, b in suffixes if i != j)
        for i, a in suffixes
    ]
    assert (
        RunLengthIndex(*flatten_to_bytes(pa.array(texts)))
        .matching_statistics()
        .tolist()
        == expected
    )


def test_duplicate_texts_add_few_index_runs():
    text = " ".join(random_words(random.Random(1), 500))
    baseline_runs, duplicated_runs = (
        RunLengthIndex(*flatten_to_bytes(pa.array([text] * copies))).num_runs
        for copies in (1, 50)
    )
    assert duplicated_runs < baseline_runs + 50


@pytest.mark.parametrize("size", [1, 9, 14])
def test_short_repeats_in_random_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    texts = ["".join(rng.choices("abé", k=rng.randrange(80))) for _ in range(120)]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], size)


def test_min_length_is_exact_and_matches_may_overlap_but_not_cross_documents(spark):
    rng = random.Random(2)
    a, b, c, d, long_text = (
        " ".join(random_words(rng, count)) for count in (90, 90, 90, 90, 170_000)
    )
    texts = [
        f"<{a[:400]}>",
        f"[{a[:400]}]",
        f"<{b[:399]}>",
        f"[{b[:399]}]",
        c[:250],
        c[250:500],
        c[:500],
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "xw" * 9000,
        f"é{d}é",
        f"ũ{d}è",
        long_text,
        long_text[2**20 - 200 : 2**20 + 300],
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), (99, b[::-1]), (99, b[::-1])], 400
    )


def test_splits_oversized_anchor_group_with_many_contexts(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(3)
    passages = ["".join(random_words(rng, 20))[:size] for size in (30, 70)]
    contexts = [
        ["".join(rng.choices("xyz", k=12)) for _ in range(2)] for _ in range(150)
    ]
    rows = [(n, passages[n % 2].join(context)) for n, context in enumerate(contexts)]
    assert_matches_brute_force(spark, rows, 40, max_anchor_bytes=160)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


@pytest.mark.parametrize("size", [1, 6, 11])
def test_short_passages_in_random_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    parts = ["a ", "a ", "a\n", "é ", "é\t ", "seventeen-letters"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(120)]
    texts += ["once " * size, "again " * (size + 1), "to and fro " * 500]
    assert_passages_match_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], size
    )


def test_splits_oversized_anchor_group_with_many_whitespace_variants(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(4)
    passages = [random_words(rng, count) for count in (11, 20)]
    word_lists = [
        [*random_words(rng, 3), *passages[n % 2], *random_words(rng, 3)]
        for n in range(100)
    ]
    texts = [
        "".join(word + rng.choice([" ", "\n", "  "]) for word in words)
        for words in word_lists
    ]
    assert_passages_match_brute_force(
        spark, [*enumerate(texts)], 12, min_bytes=200, max_anchor_bytes=800
    )


def test_empty_input_has_no_passages(spark):
    assert_passages_match_brute_force(spark, [], 51)


def test_passages_of_over_fifty_words_are_reported_even_if_too_short_to_remove(
    spark, tmp_path
):
    rng = random.Random(5)
    over_limit, at_limit = (
        " ".join(word[:5] for word in random_words(rng, count)) for count in (51, 50)
    )
    texts = [
        f"one {over_limit} two",
        f"three\n{over_limit}",
        f"four {at_limit} five",
        f"six {at_limit} seven",
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_bytes"
    )
    assert_same_rows(
        result, [(0, 0, len(over_limit)), (1, 0, len(over_limit)), (2, 0, 0), (3, 0, 0)]
    )


def test_repeated_passages_query_matches_brute_force(spark):
    rows = read_document_rows("sf0.001")
    passage_byte_counts = [
        sum(span["end"] - span["start"] for span in spans)
        for spans in brute_force_passages(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            num_spans,
            hashlib.sha256(retained).hexdigest(),
            passage_bytes,
        )
        for (doc_id, size, num_spans, retained), passage_bytes in zip(
            brute_force(rows, 400), passage_byte_counts
        )
    ]
    assert_same_rows(repeated_passages(spark, get_test_data_dir("sf0.001")), expected)
