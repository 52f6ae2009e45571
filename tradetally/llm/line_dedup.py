"""Line-level deduplication, using winnowing to remove runs of lines that occurred earlier in the corpus.

A *window* is a run of lines long enough to count as a duplicate. The minimum line hash of each window is a fingerprint,
so two copies of such a run are guaranteed to share one (Schleimer, Wilkerson and Aiken, 2003). Positions with a shared
fingerprint are extended in both directions to full runs, and each run is compared only with its earliest occurrence,
so even a footer on a third of all pages needs no all-pairs comparison. Boilerplate may be shorter than a window, so
individual lines are also counted, and a frequent line is treated as a single-line run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.llm.arrays import gaps_between, let, span_length, total_length
from tradetally.llm.documents import DOC_KEY, key_documents, with_marked_spans
from tradetally.operators.joins import join_lookup
from tradetally.sinks.scratch import ScratchSpace


@dataclass(frozen=True)
class RepeatThresholds:
    """Minimum size of a duplicate run: either `lines` lines or `characters` characters.

    If `occurrences` is set, a single line of any length also qualifies once it appears that many times in the corpus.
    """

    lines: int = 3
    characters: int = 200
    occurrences: int | None = None

    def __post_init__(self) -> None:
        if self.lines < 1:
            raise ValueError("a run has at least one line")

    def windows(self, lines: Column) -> Column:
        """Return the qualifying runs of at most `self.lines` lines. Every longer run is a union of these."""

        def meets_threshold(window: Column) -> Column:
            num_chars = F.aggregate(
                window["length"], F.lit(0), lambda total, length: total + length
            )
            return (F.size(window) == self.lines) | (num_chars >= self.characters)

        def get_windows_at(_: Column, offset: Column) -> Column:
            sizes = F.sequence(
                F.lit(1), F.least(F.size(lines) - offset, F.lit(self.lines))
            )
            return F.filter(
                F.transform(sizes, lambda size: F.slice(lines, offset + 1, size)),
                meets_threshold,
            )

        return F.flatten(F.transform(lines, get_windows_at))


def remove_repeated_lines(
    docs: DataFrame,
    thresholds: RepeatThresholds = RepeatThresholds(occurrences=10),
    counter: str = "n_lines_removed",
) -> DataFrame:
    """Remove duplicate runs of lines from each row's `text`, and store the removed line count in column `counter`.

    A line is removed if it is in a run that meets `thresholds` and whose first occurrence ended earlier, either in the
    same document or in one with a smaller doc_id. Lines are split on line feeds and matched exactly by a 64-bit hash.
    Blank lines are ignored when matching and are only removed from inside a removed run.

    Null and empty texts are unchanged. A null doc_id sorts first, ties on doc_id are broken by text hash, and rows
    equal in both are treated as one document and get the same result. Other columns pass through, except that an
    existing `counter` column is overwritten. Texts are never truncated, and empty input produces empty output.
    """
    keyed_docs = key_documents(docs)
    text = F.col("row.text")
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(
            keyed_docs.select(*DOC_KEY, F.inline(_winnow(text, thresholds)))
        )
        runs = scratch.keep(
            _extend_to_windows(
                _filter_repeated_fingerprints(fingerprints, 2), thresholds
            )
        )
        if thresholds.occurrences is not None:
            runs = runs.unionByName(
                _frequent_lines(keyed_docs, thresholds.occurrences, scratch)
            )
        docs_with_spans = with_marked_spans(
            keyed_docs, _filter_later_occurrences(runs), DOC_KEY
        )

    spans = F.col("spans")
    deduplicated_text = F.when(
        F.size(spans) > 0, _remove_line_spans(text, spans)
    ).otherwise(text)
    result = (
        F.col("row")
        .withField("text", deduplicated_text)
        .withField(counter, total_length(spans))
    )
    return docs_with_spans.select(result.alias("row")).select("row.*")


def _non_blank_lines(text: Column) -> Column:
    """Return the `hash`, `number` and `length` of each non-blank line."""

    def to_line_struct(line: Column, number: Column) -> Column:
        line_struct = F.struct(
            F.xxhash64(line).alias("hash"),
            number.alias("number"),
            F.length(line).alias("length"),
        )
        return F.when(line.rlike(r"\S"), line_struct)

    return F.array_compact(F.transform(F.split(text, "\n"), to_line_struct))


def _winnow(text: Column, thresholds: RepeatThresholds) -> Column:
    """Return each distinct window minimum as a `fingerprint`, with the lines its windows can cover as `around`."""

    def select_fingerprints(lines: Column) -> Column:
        def to_fingerprint_struct(position: Column) -> Column:
            start = F.greatest(position - thresholds.lines + 1, F.lit(0))
            context = F.slice(lines, start + 1, position + thresholds.lines - start)
            return F.struct(
                lines[position]["hash"].alias("fingerprint"), context.alias("around")
            )

        indexed_lines = F.transform(
            lines, lambda line, position: line.withField("place", position)
        )
        min_positions = F.transform(
            let(indexed_lines, thresholds.windows),
            lambda window: F.array_min(window)["place"],
        )
        return F.transform(F.array_distinct(min_positions), to_fingerprint_struct)

    return let(_non_blank_lines(text), select_fingerprints)


def _filter_repeated_fingerprints(
    fingerprints: DataFrame, min_occurrences: int
) -> DataFrame:
    repeated = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") >= min_occurrences)
        .drop("count")
    )
    return join_lookup(fingerprints, repeated, ["fingerprint"], "left_semi")


def _extend_to_windows(
    fingerprints: DataFrame, thresholds: RepeatThresholds
) -> DataFrame:
    """Expand each fingerprint to every window in which it is the minimum hash. Longer matches are unions of these."""
    return (
        fingerprints.withColumn("lines", F.explode(thresholds.windows(F.col("around"))))
        .filter(F.array_min("lines.hash") == F.col("fingerprint"))
        .select(
            *DOC_KEY,
            "fingerprint",
            F.xxhash64("lines.hash").alias("run"),
            F.array_min("lines.number").alias("start"),
            (F.array_max("lines.number") + 1).alias("end"),
        )
    )


def _frequent_lines(
    keyed_docs: DataFrame, min_occurrences: int, scratch: ScratchSpace
) -> DataFrame:
    """Return single-line runs for the lines that appear at least `min_occurrences` times. Duplicate rows count once."""
    lines = keyed_docs.select(*DOC_KEY, F.inline(_non_blank_lines(F.col("row.text"))))
    lines = scratch.keep(
        lines.select(*DOC_KEY, "hash", "number")
        .toDF(*DOC_KEY, "fingerprint", "start")
        .distinct()
    )
    frequent = scratch.keep(_filter_repeated_fingerprints(lines, min_occurrences))
    return frequent.withColumns(
        {"run": F.xxhash64(F.array("fingerprint")), "end": F.col("start") + 1}
    )


def _filter_later_occurrences(runs: DataFrame) -> DataFrame:
    def get_position(line_col: str) -> Column:
        return F.struct(*DOC_KEY, F.col(line_col).alias("line"))

    join_keys = ["fingerprint", "run"]
    earliest = runs.groupBy(*join_keys).agg(
        F.min(get_position("end")).alias("first_end")
    )
    return join_lookup(runs, earliest, join_keys, "inner").filter(
        get_position("start") >= F.col("first_end")
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        gaps = gaps_between(spans, F.size(lines))
        return F.flatten(
            F.transform(
                gaps, lambda gap: F.slice(lines, gap["start"] + 1, span_length(gap))
            )
        )

    return F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")
