"""Byte-level BPE using recursive queries in an embedded DuckDB instance per task. No shuffle is required.

Each distinct word in a partition is exploded into one row per byte. Each iteration joins the rows to the merge table
and merges each word's leftmost lowest-rank pair; a word is done when none of its pairs is in the table. Decoding
joins token IDs to the vocabulary and concatenates the bytes in order.
"""

import base64
import heapq
import itertools
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.llm.text_buffers import (
    to_binary_array,
    flatten_to_bytes,
    offsets_from_sizes,
    positions_in_runs,
    slices_by_size,
)
from tradetally.llm.word_cache import (
    ID_TYPE,
    SPLIT_PATTERN,
    WordCache,
    concat_by_offsets,
)

Ranks = dict[bytes, int]

# Each row holds the token at bytes [start, stop) of a word and the next token. A pair's rank is also the ID of the
# merged token. `choice` bit-packs rank, start and stop, so its minimum selects the leftmost lowest-rank pair.
MERGE_PAIRS_SQL = """
    WITH RECURSIVE state(word, start, stop, token, following, done) AS (
        SELECT word, start, start + 1, token, following, false FROM byte_rows
        UNION ALL (
            WITH active AS NOT MATERIALIZED (SELECT * FROM state WHERE NOT done),
            choices AS (
                SELECT word, min((rank::BIGINT << 32) + (start << 16) + stop) AS choice
                FROM active JOIN merges ON pair = (token::BIGINT << 32) + following
                GROUP BY word
            ),
            best AS (
                SELECT word, (choice >> 32)::INT AS merged, (choice >> 16 & 65535)::INT AS left_start,
                    (choice & 65535)::INT AS right_start
                FROM choices
            )
            SELECT word, if(start = right_start, left_start, start), stop, if(start = right_start, merged, token),
                if(stop = left_start, merged, following), merged IS NULL
            FROM active LEFT JOIN best USING (word)
            WHERE start IS DISTINCT FROM left_start
        )
    )
    SELECT word, start, token FROM state WHERE done
"""

# Individual tokens may not be valid UTF-8, so concatenate them as hex strings.
CONCATENATE_TOKENS_SQL = """
    SELECT text, unhex(string_agg(digits, '' ORDER BY position)) AS bytes, count(*) AS num_known
    FROM id_rows JOIN vocabulary USING (token)
    GROUP BY text
"""

# Each iteration merges one pair, so the recursion is quadratic in word length. Longer words use a heap instead.
MAX_RECURSIVE_BYTES = 512
_TEXT_BYTES_PER_STEP = 4 << 20
_ROWS_PER_QUERY = 200_000
_NO_TOKEN = -1


def read_ranks(path: Path | str) -> Ranks:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    df: DataFrame, ranks: Ranks, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Encode each text as packed little-endian uint32 token IDs, adding or replacing `output_col`.

    There are no special tokens. Null and empty texts produce no IDs, and invalid UTF-8 is replaced with U+FFFD. Rows
    are encoded independently and without truncation, so duplicate rows and other columns are preserved, and empty
    input gives empty output. Among pairs of equal rank, the leftmost is merged first. Letter and digit classes follow
    the Unicode version of the installed `regex` package.
    """
    _validate_byte_coverage(ranks)
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect() as conn:
            yield from _Encoder(conn, broadcast_ranks.value).encode_batches(batches)

    return df.withColumn(output_col, encode_partition(F.make_valid_utf8(text_col)))


def decode(
    df: DataFrame, ranks: Ranks, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode each row's token IDs to bytes, adding or replacing `output_col`.

    Null input decodes to empty bytes. A row with an out-of-vocabulary ID decodes to null.
    """
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect() as conn:
            yield from map(_Decoder(conn, broadcast_ranks.value).decode, batches)

    return df.withColumn(output_col, decode_partition(ids_col))


def round_trip(df: DataFrame, ranks: Ranks, text_col: str = "text") -> DataFrame:
    """Compute `decode(encode(df))` with one Python worker and one database per task instead of two."""
    _validate_byte_coverage(ranks)
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("ids binary, decoded binary")
    def round_trip_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect() as conn:
            decoder = _Decoder(conn, broadcast_ranks.value)
            for ids in _Encoder(conn, broadcast_ranks.value).encode_batches(batches):
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

    result = round_trip_partition(F.make_valid_utf8(text_col))
    return df.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _validate_byte_coverage(ranks: Ranks) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary has a token for every byte")


def _connect() -> duckdb.DuckDBPyConnection:
    """Open an in-memory database limited to the task's single core. Its queries are small enough never to spill."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


class _Decoder:
    def __init__(self, conn: duckdb.DuckDBPyConnection, ranks: Ranks):
        self._database = conn
        vocabulary = {
            "token": pa.array(ranks.values(), pa.uint32()),
            "digits": map(bytes.hex, ranks),
        }
        conn.from_arrow(pa.table(vocabulary)).create("vocabulary")

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(ids)
        tokens = data.view(ID_TYPE)
        ends = offsets[1:] // ID_TYPE.itemsize
        unknown_counts = np.diff(ends, prepend=0)
        parts = [[] for _ in ends]
        for start in range(0, len(tokens), _ROWS_PER_QUERY):
            chunk = tokens[start : start + _ROWS_PER_QUERY]
            counts = np.diff(np.clip(ends - start, 0, len(chunk)), prepend=0)
            text_ids = np.repeat(np.arange(len(ids), dtype="i4"), counts)
            positions = np.arange(len(chunk), dtype="i4")
            self._database.register(
                "id_rows",
                pa.table({"text": text_ids, "position": positions, "token": chunk}),
            )
            for text_id, decoded, num_known in self._database.execute(
                CONCATENATE_TOKENS_SQL
            ).fetchall():
                parts[text_id].append(decoded)
                unknown_counts[text_id] -= num_known
        return pa.array(
            [
                None if count else b"".join(part)
                for part, count in zip(parts, unknown_counts)
            ],
            pa.binary(),
        )


class _Encoder:
    def __init__(self, conn: duckdb.DuckDBPyConnection, ranks: Ranks):
        self._database, self._ranks = conn, ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            ((ranks[token[:split_idx]] << 32) + ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        pairs, merge_ranks = np.array(merges, np.int64).reshape(-1, 2).T
        conn.from_arrow(pa.table({"pair": pairs, "rank": merge_ranks})).create("merges")

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(self._encode)
        for texts in batches:
            chunks = slices_by_size(
                np.diff(flatten_to_bytes(texts)[1]), _TEXT_BYTES_PER_STEP
            )
            yield from (cache.encode(texts[chunk]) for chunk in chunks)

    def _encode(self, texts: pa.Array) -> pa.Array:
        matches = [self._split(text) for text in texts.to_pylist()]
        words = pa.array(
            itertools.chain.from_iterable(matches), pa.string()
        ).dictionary_encode()
        chunks = slices_by_size(
            np.diff(flatten_to_bytes(words.dictionary)[1]), _ROWS_PER_QUERY
        )
        ids = pa.concat_arrays(
            [self._encode_words(words.dictionary[chunk]) for chunk in chunks]
        )
        return concat_by_offsets(
            ids.take(words.indices),
            offsets_from_sizes(np.fromiter(map(len, matches), np.int64)),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(words)
        sizes = np.diff(offsets)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = _NO_TOKEN
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        positions = positions_in_runs(sizes).astype(np.int32)
        byte_rows = pa.table(
            {
                "word": word_ids,
                "start": positions,
                "token": tokens,
                "following": next_tokens,
            }
        )
        self._database.register(
            "byte_rows", byte_rows.filter(sizes[word_ids] <= MAX_RECURSIVE_BYTES)
        )
        merged = self._database.execute(MERGE_PAIRS_SQL).fetchnumpy()

        token_by_offset = np.full(len(data), _NO_TOKEN, np.int32)
        token_by_offset[offsets[merged["word"]] + merged["start"]] = merged["token"]
        for word_id in np.flatnonzero(sizes > MAX_RECURSIVE_BYTES):
            span = slice(offsets[word_id], offsets[word_id + 1])
            token_by_offset[span] = _merge_with_heap(data[span].tobytes(), self._ranks)
        token_starts = np.flatnonzero(token_by_offset != _NO_TOKEN)
        return to_binary_array(
            token_by_offset[token_starts].astype(ID_TYPE),
            np.searchsorted(token_starts, offsets),
        )


def _merge_with_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Apply the same merges as `MERGE_PAIRS_SQL`, in the same order, in O(n log n) time.

    Return the ID of the token starting at each byte offset, or `_NO_TOKEN` where none starts.
    """
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap = []

    def push_pair(boundary: int) -> None:
        if 0 < boundary < len(word):
            start = start_by_stop[boundary]
            stop = stop_by_start[boundary]
            if word[start:stop] in ranks:
                heapq.heappush(heap, (ranks[word[start:stop]], start, boundary, stop))

    for boundary in range(len(word)):
        push_pair(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == boundary and stop_by_start.get(boundary) == stop:
            stop_by_start[start], start_by_stop[stop] = stop_by_start.pop(
                boundary
            ), start_by_stop.pop(boundary)
            push_pair(start)
            push_pair(stop)
    return [
        (
            ranks[word[start : stop_by_start[start]]]
            if start in stop_by_start
            else _NO_TOKEN
        )
        for start in range(len(word))
    ]
