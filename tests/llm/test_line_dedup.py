import collections
import random

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    read_document_rows,
)
from tests.support import assert_same_rows, get_test_data_dir
from tradetally.llm.line_dedup import RepeatThresholds, remove_repeated_lines
from tradetally.llm.queries import deduplicated_lines


def brute_force(rows, thresholds=RepeatThresholds()):
    first_ends = {}
    counts = collections.Counter(
        line for _, text in set(rows) for line in text.split("\n")
    )
    frequent_lines = {
        (line,)
        for line, count in counts.items()
        if thresholds.occurrences and count >= thresholds.occurrences
    }
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for size in range(1, thresholds.lines + 1):
            for window in zip(*(non_blank_indices[offset:] for offset in range(size))):
                content = tuple(lines[index] for index in window)
                first_end = first_ends.setdefault(content, (doc_id, window[-1]))
                is_long = (
                    size == thresholds.lines
                    or len("".join(content)) >= thresholds.characters
                )
                if (doc_id, window[0]) > first_end and (
                    is_long or content in frequent_lines
                ):
                    removed.update(range(window[0], window[-1] + 1))
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), len(removed)


def run_line_dedup(spark, rows, thresholds=RepeatThresholds()):
    return remove_repeated_lines(make_documents_df(spark, rows), thresholds).select(
        "doc_id", "text", "n_lines_removed"
    )


@pytest.mark.parametrize(
    "least",
    [
        RepeatThresholds(1),
        RepeatThresholds(3),
        RepeatThresholds(5),
        RepeatThresholds(4, characters=5),
    ],
)
def test_removes_duplicate_spans_even_if_fingerprint_first_occurs_elsewhere(
    spark, least
):
    rng = random.Random(least.lines)
    lines = ["", " ", *"abcd", "four", "fünf!"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(150)
    ]
    assert_same_rows(run_line_dedup(spark, rows, least), brute_force(rows, least))


def test_keeps_first_occurrence_and_spans_below_threshold(spark):
    rows = [
        (2, "new\na\n\nb\nc\nd\nend"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nx"),
        (4, "z\n" * 7),
        (None, "p\nq\nr"),
    ]
    rows += [(5, "p\nq\nr"), (1, "a\nb\nc\nd")]
    expected = [
        (2, "new\nend", 5),
        (1, "a\nb\nc\nd", 0),
        (3, "a\nb\nx", 0),
        (4, "z\n" * 3, 4),
        (None, "p\nq\nr", 0),
    ]
    assert_same_rows(
        run_line_dedup(spark, rows), [*expected, (5, "", 3), (1, "a\nb\nc\nd", 0)]
    )


def test_removes_long_duplicate_line_and_adjacent_matching_lines(spark):
    long_line = "é" * 200
    below_threshold = "é" * 199
    rows = [
        (1, f"a\n{long_line}\nb"),
        (2, f"x\n{long_line}\nb\ny"),
        (3, f"a\n{long_line}\nz"),
        (4, below_threshold),
        (5, below_threshold),
    ]
    expected = [
        (1, rows[0][1], 0),
        (2, "x\ny", 2),
        (3, "z", 2),
        (4, below_threshold, 0),
        (5, below_threshold, 0),
    ]
    assert_same_rows(run_line_dedup(spark, rows), expected)


def test_keeps_only_first_occurrence_of_frequent_short_line(spark):
    rows = [(doc_id, f"top {doc_id}\nShare\n\nend {doc_id}") for doc_id in range(10)]
    expected = [
        (*rows[0], 0),
        *((doc_id, f"top {doc_id}\n\nend {doc_id}", 1) for doc_id in range(1, 10)),
    ]
    infrequent_rows = [
        (doc_id, f"Yes.\nend {doc_id}") for doc_id in [*range(10, 19), 18]
    ]

    result = remove_repeated_lines(
        make_documents_df(spark, rows + infrequent_rows)
    ).select("doc_id", "text", "n_lines_removed")

    assert_same_rows(result, [*expected, *((*row, 0) for row in infrequent_rows)])


def test_long_text_matches_brute_force(spark):
    rows = [
        (
            1,
            "\n".join(
                str(index % 7 if index % 50 < 9 else index) for index in range(50_000)
            ),
        )
    ]
    assert_same_rows(run_line_dedup(spark, rows), brute_force(rows))


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    result = remove_repeated_lines(docs)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        *CONFLICTING_COLUMNS,
        "n_lines_removed",
    ]
    assert_same_rows(result.drop("n_lines_removed"), docs)
    assert run_line_dedup(spark, []).collect() == []


def test_query_matches_brute_force(spark):
    expected = brute_force(
        read_document_rows("sf0.01"), RepeatThresholds(occurrences=10)
    )
    assert_same_rows(deduplicated_lines(spark, get_test_data_dir("sf0.01")), expected)
