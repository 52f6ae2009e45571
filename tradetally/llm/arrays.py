"""Per-row array column expressions. None is quadratic in practice, so they are safe for very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_totals(values: Column) -> Column:
    """Return inclusive prefix sums, computed in blocks because each append copies the array."""

    def prefix_sums(array: Column, initial: Column) -> Column:
        return F.aggregate(
            array,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(array: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(
            block_starts, lambda start: F.slice(array, start, _SCAN_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(block_totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    prefix_sums(block, offset), 2, _SCAN_BLOCK
                ),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones. A span is a struct whose first fields are `start` and `end`.

    Any other fields come from the first span in each merged group. With starts and ends sorted separately, a new
    group begins exactly where a start is greater than the previous end.
    """

    def merge(ordered: Column, ends: Column) -> Column:
        boundaries = F.transform(
            ordered,
            lambda span, i: F.when((i == 0) | (span["start"] > F.get(ends, i - 1)), i),
        )

        def merge_groups(offsets: Column) -> Column:
            def merge_group(offset: Column, i: Column) -> Column:
                return ordered[offset].withField(
                    "end", ends[F.coalesce(F.get(offsets, i + 1), F.size(ends)) - 1]
                )

            return F.transform(offsets, merge_group)

        return let(F.array_compact(boundaries), merge_groups)

    return let(
        F.sort_array(spans),
        lambda ordered: let(F.sort_array(ordered["end"]), lambda e: merge(ordered, e)),
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the n + 1 gaps in 0 .. `length` before, between and after n sorted, disjoint spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def span_length(span: Column) -> Column:
    return span["end"] - span["start"]


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span_length(span)
    )
