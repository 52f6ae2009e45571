"""Exact substring deduplication across a corpus, using run-length indexes.

A corpus is too large to index in one task, so it is partitioned such that equal substrings land in the same small
index. Each *window* of `min_bytes` has an *anchor* (a minimizer): the minimum hash of its fixed-length substrings.
Equal windows have equal anchors. A *piece* is the text covered by consecutive windows that share an anchor; it is
*periodic* if it contains that anchor twice, and so may match itself. The first shuffle carries only hashes: anchors
that occur once are dropped, and identical pieces are counted and deduplicated into one *variant*. The variants of an
anchor are then indexed together, and their matching statistics identify the repeats. A skewed anchor whose variants
exceed the index size limit is split recursively using longer substrings, up to the full window.

Repeated *passages* are found the same way, with windows of words instead of bytes. There are few enough words that
the windows of an anchor's variants can be compared by hash.
"""

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.llm.arrays import gaps_between, let, span_length
from tradetally.llm.documents import with_marked_spans
from tradetally.llm.run_index import MAX_SYMBOLS, RunLengthIndex
from tradetally.llm.text_buffers import (
    sliding_uint64,
    flatten_to_bytes,
    offsets_from_sizes,
    positions_in_runs,
    slices_by_size,
    split_batches_by_size,
    hash_spans,
    find_true_runs,
)
from tradetally.operators.joins import broadcast_if_small, join_lookup
from tradetally.sinks.scratch import ScratchSpace

# Texts have a two-column key: (id, hash) for a document, (anchor, hash) for a variant.
_TEXT_KEY = ["text_id", "text_hash"]
_VARIANT_KEY = ["anchor", "piece"]
_PIECE_COLUMNS = [*_TEXT_KEY, "offset", "size", "periodic", *_VARIANT_KEY]

_INDEX_BYTES = 1 << 18
_WINDOWS_PER_STEP = 1 << 20
_WORD_BATCH_BYTES = 1 << 19
_PIECES_PER_BATCH = 50_000
_REFINEMENT_FACTOR = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _SearchStrategy(NamedTuple):
    """A window size in bytes or words, with functions to `cut` texts into pieces and `match` windows across variants."""

    window: int
    cut: Callable[[int, int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    match: Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_anchor_bytes: int = 2_000_000,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings, returning doc_id, `n_bytes`, the removed UTF-8 byte `spans` and the `kept` bytes.

    A byte is removed if it is part of a substring of `min_bytes` that also starts at another position, including
    within the same document and overlapping itself. Every occurrence is removed, including the first. `kept` is binary
    because a span may end mid-character. Null texts are treated as empty. Each row is a separate document regardless
    of doc_id, so duplicate rows count as repeats of each other. Texts are never truncated, other columns are ignored,
    and empty input yields empty output. `max_anchor_bytes` limits the size of one index and does not affect the result.

    Setting `passage_words` adds a `passages` column: the input byte spans covered by repeated word n-grams of that
    length, ignoring differences in spacing. Words are split on ASCII whitespace. This reports copied text that is too
    short in bytes to be removed, and does not affect the other columns.
    """
    if not 0 < 4 * min_bytes <= max_anchor_bytes <= MAX_SYMBOLS:
        raise ValueError(f"need 0 < 4 * min_bytes <= max_anchor_bytes <= {MAX_SYMBOLS}")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    texts = docs.select(
        "doc_id",
        F.xxhash64("doc_id").alias("text_id"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )

    def with_repeated_spans(df: DataFrame, search: _SearchStrategy) -> DataFrame:
        with ScratchSpace(docs.sparkSession) as scratch:
            ranges = _repeated_ranges(
                texts,
                search,
                search.window - search.window // 4,
                max_anchor_bytes,
                scratch,
            )
            return with_marked_spans(df, ranges, _TEXT_KEY)

    marked_df, extra_columns = texts, []
    if passage_words is not None:
        word_search = _SearchStrategy(
            passage_words, _split_into_word_pieces, _repeated_words
        )
        marked_df = with_repeated_spans(texts, word_search).withColumnRenamed(
            "spans", "passages"
        )
        extra_columns = ["passages"]
    marked_df = with_repeated_spans(
        marked_df, _SearchStrategy(min_bytes, _split_into_byte_pieces, _repeated_bytes)
    )

    gaps = gaps_between(F.col("spans"), F.length("data"))
    # String concatenation does not validate the encoding, so arbitrary bytes survive the casts unchanged.
    parts = let(
        F.col("data"),
        lambda data: F.transform(
            gaps, lambda gap: data.substr(gap["start"] + 1, span_length(gap))
        ),
    )
    retained_bytes = F.array_join(parts.cast("array<string>"), "").cast("binary")
    n_bytes = F.length("data").cast("long")
    return marked_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        retained_bytes.alias("kept"),
        *extra_columns,
    )


def _repeated_ranges(
    texts: DataFrame,
    search: _SearchStrategy,
    reach: int,
    max_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the text key, `start` and `end` of ranges that exactly cover the repeated windows.

    A window's anchor is chosen from `reach` substrings, so a piece contains at most that many windows.
    """
    split_fn = functools.partial(search.cut, search.window, reach)
    piece_schema = "text_id long, text_hash long, offset int, size int, periodic boolean, anchor long, piece long"
    eligible_texts = texts.select(*_TEXT_KEY, "data").filter(
        F.length("data") >= search.window
    )
    pieces = scratch.keep(eligible_texts.mapInArrow(split_fn, piece_schema))
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(_is_repeated_anchor())
        .filter("recurs")
        .select("anchor")
    )
    pieces = scratch.keep(
        join_lookup(pieces, repeated_anchors, ["anchor"], "left_semi")
    )

    first_occurrence = F.min(F.struct(*_TEXT_KEY, "offset", "size", "periodic"))
    variants = pieces.groupBy(*_VARIANT_KEY).agg(
        F.count("*").alias("copies"), first_occurrence.alias("place")
    )
    variants = scratch.keep(variants.select(*_VARIANT_KEY, "copies", "place.*"))
    matches = variants.filter(F.col("copies") > 1).select(
        *_VARIANT_KEY, F.lit(0).alias("start"), F.col("size").alias("end")
    )

    candidates, has_skew = scratch.keep_measured(
        _find_candidate_variants(variants, texts, max_bytes, scratch),
        F.bool_or("crowded"),
    )
    anchor_groups = (
        candidates.filter(~F.col("crowded"))
        .groupBy("anchor")
        .agg(F.collect_list(F.struct("piece", "data")))
    )
    match_fn = functools.partial(_mark_long_matches, search)
    matches = matches.union(
        anchor_groups.mapInArrow(
            match_fn, "anchor long, piece long, start int, end int"
        )
    )
    if has_skew:
        skewed_variants = (
            candidates.filter("crowded")
            .select(*_VARIANT_KEY, "data")
            .toDF(*_TEXT_KEY, "data")
        )
        if reach > 1:
            matches = matches.union(
                _repeated_ranges(
                    skewed_variants,
                    search,
                    max(reach // _REFINEMENT_FACTOR, 1),
                    max_bytes,
                    scratch,
                )
            )
        else:
            # The anchor now hashes the entire window, so its variants differ only in whitespace.
            matches = matches.union(
                skewed_variants.select(*_TEXT_KEY, F.lit(0), F.length("data"))
            )

    absolute_bounds = (
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    )
    return join_lookup(pieces, matches, _VARIANT_KEY, "inner").select(
        *_TEXT_KEY, *absolute_bounds
    )


def _is_repeated_anchor() -> Column:
    """Return an aggregate expression that is true if an anchor occurs more than once across its pieces."""
    return ((F.count("*") > 1) | F.bool_or("periodic")).alias("recurs")


def _find_candidate_variants(
    variants: DataFrame, texts: DataFrame, max_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Fetch `data` for each variant whose anchor repeats among the variants, flagging skewed anchors as `crowded`."""
    is_skewed = F.sum(F.col("size") + 1) > max_bytes
    anchors = variants.groupBy("anchor").agg(
        _is_repeated_anchor(), is_skewed.alias("crowded")
    )
    candidates = join_lookup(
        variants, anchors.filter("recurs"), ["anchor"], "inner"
    ).drop("copies", "periodic", "recurs")
    candidates = broadcast_if_small(*scratch.keep_counted(candidates))
    data = F.col("data").substr(F.col("offset") + 1, F.col("size"))
    return (
        texts.join(candidates, _TEXT_KEY)
        .select(*_VARIANT_KEY, "crowded", data.alias("data"))
        .distinct()
    )


def _split_into_byte_pieces(
    window: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def flush(batch: pa.RecordBatch, pieces: list[tuple]) -> pa.RecordBatch:
        rows, offsets, sizes, periodic, anchors, hashes = (
            np.array(pieces, np.uint64).reshape(-1, 6).view(np.int64).T
        )
        pieces.clear()
        columns = [
            *(batch[name].take(rows) for name in _TEXT_KEY),
            offsets.astype(np.int32),
            sizes.astype(np.int32),
        ]
        return pa.record_batch(
            [*columns, periodic != 0, anchors, hashes], names=_PIECE_COLUMNS
        )

    for batch in batches:
        data, offsets = flatten_to_bytes(batch["data"])
        pieces = []
        for row in range(len(batch)):
            pieces += (
                (row, *piece)
                for piece in _iter_pieces(
                    data[offsets[row] : offsets[row + 1]], window, reach
                )
            )
            if len(pieces) >= _PIECES_PER_BATCH:
                yield flush(batch, pieces)
        yield flush(batch, pieces)


def _iter_pieces(
    text: np.ndarray, window: int, reach: int
) -> Iterator[tuple[int, int, bool, int, int]]:
    """Yield (offset, size, is_periodic, anchor, hash) for each piece. Every window belongs to exactly one piece."""
    for chunk_start in range(0, len(text) - window + 1, _WINDOWS_PER_STEP):
        chunk = text[chunk_start : chunk_start + _WINDOWS_PER_STEP + window - 1]
        hashes = _substring_hashes(chunk, window - reach + 1)
        buffer = memoryview(chunk)
        anchors = _sliding_minima(hashes, reach)
        same_anchor = anchors[1:] == anchors[:-1]
        # If the anchor slides out of the window but the minimum hash is unchanged, it has a second occurrence.
        anchor_repeats = same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
        has_repeats = anchor_repeats.any()
        run_starts = [0, *(np.flatnonzero(~same_anchor) + 1).tolist()]
        for run_start, run_end, anchor in zip(
            run_starts, [*run_starts[1:], len(anchors)], anchors[run_starts].tolist()
        ):
            for start in range(run_start, run_end, reach):
                last = min(start + reach, run_end) - 1
                is_periodic = bool(has_repeats and anchor_repeats[start:last].any())
                piece = buffer[start : last + window]
                yield chunk_start + start, len(
                    piece
                ), is_periodic, anchor, xxhash.xxh3_64_intdigest(piece)


def _split_into_word_pieces(
    window: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces on word boundaries. Every word window belongs to exactly one piece."""
    for batch in split_batches_by_size(batches, "data", _WORD_BATCH_BYTES):
        data, offsets = flatten_to_bytes(batch["data"])
        rows, starts, ends, hashes = _tokenize_words(data, offsets)
        if len(rows) < window:
            continue
        hashes = _extend_hashes(hashes, 1, window - reach + 1)
        anchors = _sliding_minima(hashes, reach)
        rows, within_text = (
            rows[: len(anchors)],
            rows[: len(anchors)] == rows[window - 1 :],
        )
        boundaries = (
            np.flatnonzero((anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])) + 1
        )
        first_windows, run_ends = find_true_runs(within_text, boundaries)
        piece_counts = (run_ends - first_windows - 1) // reach + 1
        first_windows = np.repeat(
            first_windows, piece_counts
        ) + reach * positions_in_runs(piece_counts)
        last_windows = (
            np.minimum(first_windows + reach, np.repeat(run_ends, piece_counts)) - 1
        )
        # An anchor that slides out before the piece's last window must occur again within the piece.
        exit_counts = offsets_from_sizes(hashes[: len(anchors)] == anchors)

        rows, starts, ends, buffer = (
            rows[first_windows],
            starts[first_windows],
            ends[last_windows + window - 1],
            memoryview(data),
        )
        piece_hashes = (
            xxhash.xxh3_64_intdigest(buffer[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        span_columns = [
            (starts - offsets[rows]).astype(np.int32),
            (ends - starts).astype(np.int32),
        ]
        variant_keys = [
            anchors[first_windows].view(np.int64),
            np.fromiter(piece_hashes, np.uint64).view(np.int64),
        ]
        text_keys = [batch[name].take(rows) for name in _TEXT_KEY]
        yield pa.record_batch(
            [
                *text_keys,
                *span_columns,
                exit_counts[last_windows] > exit_counts[first_windows],
                *variant_keys,
            ],
            names=_PIECE_COLUMNS,
        )


def _tokenize_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index, start and end offsets in `data`, and hash."""
    starts, ends = find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), offsets
    )
    rows = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return rows, starts, ends, hash_spans(data, starts, ends)


def _substring_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte substring starting at each position."""
    values, width = (
        (sliding_uint64(text)[: len(text) - 7], 8)
        if length >= 8
        else (text.astype(np.uint64), 1)
    )
    return _extend_hashes(values * _HASH_MULTIPLIER, width, length)


def _extend_hashes(hashes: np.ndarray, width: int, target_width: int) -> np.ndarray:
    """Combine hashes of `width` symbols into hashes of `target_width` symbols by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        left = hashes[:-step]
        hashes = (left ^ (left >> np.uint64(29))) * _HASH_MULTIPLIER + hashes[step:]
        width = width + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _mark_long_matches(
    search: _SearchStrategy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of each variant covered by repeated windows, processing several anchors at a time."""
    for batch in batches:
        anchors, variant_lists = batch.columns
        variants = variant_lists.flatten()
        counts = variant_lists.value_lengths().to_numpy()
        anchors = np.repeat(anchors.to_numpy(), counts)
        group_offsets = offsets_from_sizes(counts)
        symbol_offsets = (
            flatten_to_bytes(variants.field("data"))[1][group_offsets] + group_offsets
        )
        for block in slices_by_size(np.diff(symbol_offsets), _INDEX_BYTES):
            block_start = group_offsets[block.start]
            data, offsets = flatten_to_bytes(
                variants.field("data")[block_start : group_offsets[block.stop]]
            )
            starts, ends = search.match(search.window, data, offsets)
            variant_indices = np.searchsorted(offsets, starts, "right") - 1
            ranges = (
                (bound - offsets[variant_indices]).astype(np.int32)
                for bound in (starts, ends)
            )
            variant_keys = [
                anchors[block_start + variant_indices],
                variants.field("piece").take(block_start + variant_indices),
            ]
            yield pa.record_batch(
                [*variant_keys, *ranges], names=[*_VARIANT_KEY, "start", "end"]
            )


def _repeated_bytes(
    window: int, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets in `data` of the ranges covered by repeated byte windows."""
    run_starts, run_ends = find_true_runs(
        RunLengthIndex(data, offsets).matching_statistics() >= window, offsets
    )
    return run_starts, run_ends - 1 + window


def _repeated_words(
    window: int, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets in `data` of repeated word windows. Each text must contain at least one window."""
    rows, starts, ends, hashes = _tokenize_words(data, offsets)
    hashes = _extend_hashes(hashes, 1, window)
    within_text = rows[: len(hashes)] == rows[window - 1 :]
    _, inverse, counts = np.unique(
        hashes[within_text], return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[np.flatnonzero(within_text)] = counts[inverse] > 1
    run_starts, run_ends = find_true_runs(is_repeated, np.searchsorted(starts, offsets))
    return starts[run_starts], ends[run_ends + window - 2]
