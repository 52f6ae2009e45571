"""Pack tokenised examples into training sequences using vector bin packing, without a shuffle.

Each sequence has limits on tokens, segments and loss tokens. Sequences are filled one at a time by choosing, among
the pieces that fit, the one whose demand vector has the largest weighted dot product with the remaining capacity
(Panigrahy, Talwar, Uyeda and Wieder, 2011), so a sequence low on loss capacity favours prompt-heavy examples.
Each task packs its own partition in pools of a few megabytes, which leaves one partially filled sequence per pool.
"""

import functools
import json
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradetally.llm.memory import (
    configure_arrow_batch_size,
    release_memory,
    iter_and_release_memory,
)
from tradetally.llm.text_buffers import (
    to_binary_array,
    flatten_to_bytes,
    offsets_from_sizes,
    slices_by_size,
)
from tradetally.llm.word_cache import ID_TYPE, WordCache

_COUNTS = ("start", "length", "loss_tokens", "sequence_id", "offset", "doc_tokens")
PIECES_SCHEMA = (
    f"doc_id long, {', '.join(f'{name} long' for name in _COUNTS)}, ids binary"
)

_POOL_TEXT_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_SEQUENCE_BITS = 32


class SequenceLimits(NamedTuple):
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def pack_examples(
    examples_df: DataFrame,
    tokenizer_path: Path | str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    min_cut: int | None = None,
) -> DataFrame:
    """Tokenise and pack examples, returning one row per piece with its assigned `sequence_id` and `offset`.

    An example consists of the tokens of `prompt_col` (if given), then `text`, then `eos_token_id`. Only the prompt is
    excluded from the loss, so `loss_tokens` counts a piece's trailing tokens. `ids` holds `length` token ids, from
    index `start` of the example, as little-endian unsigned 32-bit integers. Sequence ids are not consecutive.

    An example is split only if it exceeds a limit on its own or, when `min_cut` is set, to fill a gap of at least that
    many tokens where no whole piece fits. Null texts and prompts are treated as empty, special token strings are
    encoded as plain text, and ties are broken by ascending doc_id. Rows with a null or duplicate doc_id are packed too.
    Long texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    if min(limits) < 1:
        raise ValueError("every limit must allow at least 1")
    configure_arrow_batch_size(examples_df.sparkSession)
    tokenizer_json = examples_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in batches:
            encode = encode or _build_encoder(tokenizer_json.value)
            release_memory()
            sizes = sum(
                np.diff(flatten_to_bytes(batch[column])[1])
                for column in ("prompt", "text")
            )
            for pool in (
                batch[row_slice]
                for row_slice in slices_by_size(sizes, _POOL_TEXT_BYTES)
            ):
                encoded = encode(pa.concat_arrays([pool["prompt"], pool["text"]]))
                prompt_ids = encoded[: len(pool)]
                text_ids = encoded[len(pool) :]
                ids = pc.binary_join_element_wise(prompt_ids, text_ids, eos_bytes, b"")
                placements = np.array(
                    list(
                        place_pieces(
                            _count_tokens(ids),
                            _count_tokens(prompt_ids),
                            limits,
                            min_cut,
                        )
                    ),
                    np.int64,
                )
                placements[:, 4] += next_sequence_id
                next_sequence_id = placements[-1, 4] + 1
                yield _build_pieces_batch(pool["doc_id"], ids, placements)

    prompt = F.make_valid_utf8(prompt_col) if prompt_col else F.lit("")
    columns = [
        F.col("doc_id").cast("long"),
        prompt.alias("prompt"),
        F.make_valid_utf8("text").alias("text"),
    ]
    # Sort so that packing is deterministic across task retries.
    sorted_df = examples_df.select(*columns).sortWithinPartitions(
        "doc_id", "text", "prompt"
    )
    return sorted_df.mapInArrow(
        lambda batches: iter_and_release_memory(pack_partition(batches)), PIECES_SCHEMA
    )


def place_pieces(
    lengths: np.ndarray,
    prompt_lengths: np.ndarray,
    limits: SequenceLimits,
    min_cut: int | None,
) -> Iterator[tuple[int, ...]]:
    """Pack one pool, yielding (example, start, length, loss tokens, sequence, offset) in sequence and offset order."""
    pieces = [
        (example_index, *piece)
        for example_index, (length, prompt_length) in enumerate(
            zip(lengths.tolist(), prompt_lengths.tolist())
        )
        for piece in _split_to_limits(length, prompt_length, limits)
    ]
    example_indices, starts, tokens, loss_tokens = np.array(pieces, np.int64).T.copy()
    # Weight each dimension by its mean demand, with demand and remaining capacity both normalised by the limit.
    token_weight, segment_weight, loss_weight = [
        tokens.mean(),
        1,
        loss_tokens.mean(),
    ] / np.array(limits, float) ** 3
    is_pending = np.ones(len(pieces), bool)
    num_pending = len(pieces)
    sequence_id = 0

    while num_pending:
        token_capacity, segment_capacity, loss_capacity = limits
        while num_pending and token_capacity and segment_capacity:
            scores = tokens * (token_weight * token_capacity) + loss_tokens * (
                loss_weight * loss_capacity
            )
            scores = (scores + segment_weight * segment_capacity) * is_pending
            fits = (
                (tokens <= token_capacity) & (loss_tokens <= loss_capacity) & is_pending
            )
            best = (scores * fits).argmax()
            if fits[best]:
                length, loss_length = int(tokens[best]), int(loss_tokens[best])
                is_pending[best], num_pending = False, num_pending - 1
            else:
                best = scores.argmax()
                length, loss_length = _longest_fitting_prefix(
                    int(tokens[best]),
                    int(loss_tokens[best]),
                    token_capacity,
                    loss_capacity,
                )
                if min_cut is None or length < max(min_cut, 1):
                    break
            yield example_indices[best], starts[
                best
            ], length, loss_length, sequence_id, limits.tokens - token_capacity
            starts[best], tokens[best], loss_tokens[best] = (
                starts[best] + length,
                tokens[best] - length,
                loss_tokens[best] - loss_length,
            )
            token_capacity = token_capacity - length
            segment_capacity = segment_capacity - 1
            loss_capacity = loss_capacity - loss_length
        sequence_id += 1


def _longest_fitting_prefix(
    tokens: int, loss_tokens: int, token_capacity: int, loss_capacity: int
) -> tuple[int, int]:
    """Return the token and loss token counts of a piece's longest prefix that fits the remaining capacity."""
    prompt_length = tokens - loss_tokens
    length = min(tokens, token_capacity, prompt_length + loss_capacity)
    return length, max(length - prompt_length, 0)


def _split_to_limits(
    tokens: int, prompt_length: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    start = 0
    while start < tokens:
        length, loss_length = _longest_fitting_prefix(
            tokens - start,
            tokens - max(start, prompt_length),
            limits.tokens,
            limits.loss_tokens,
        )
        yield start, length, loss_length
        start += length


def _count_tokens(ids: pa.Array) -> np.ndarray:
    return np.diff(flatten_to_bytes(ids)[1]) // ID_TYPE.itemsize


def _build_pieces_batch(
    doc_ids: pa.Array, ids: pa.Array, placements: np.ndarray
) -> pa.RecordBatch:
    data, offsets = flatten_to_bytes(ids)
    example_indices, starts, lengths = placements.T[:3]
    flat_ids = data.view(ID_TYPE)
    flat_starts = offsets[example_indices] // ID_TYPE.itemsize + starts
    piece_tokens = np.concatenate(
        [
            flat_ids[start : start + length]
            for start, length in zip(flat_starts.tolist(), lengths.tolist())
        ]
    )
    columns = [
        doc_ids.take(example_indices),
        *placements.T[1:],
        _count_tokens(ids)[example_indices],
        to_binary_array(piece_tokens, offsets_from_sizes(lengths)),
    ]
    return pa.record_batch(columns, names=["doc_id", *_COUNTS, "ids"])


def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts to token ids, cached per word for plain byte-level tokenizers."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        config["normalizer"] is None
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        and all(token["special"] for token in config["added_tokens"])
    ):
        return WordCache(
            functools.partial(_encode_texts, tokenizer, _WORDS_PER_CALL)
        ).encode
    return functools.partial(_encode_texts, tokenizer, 1)


def _encode_texts(tokenizer: Tokenizer, per_call: int, texts: pa.Array) -> pa.Array:
    """Encode texts in batches of `per_call`, passed as pre-tokenised words so that each is encoded independently."""
    texts = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
    ids = []
    counts = []
    for start in range(0, len(texts), per_call):
        batch = texts[start : start + per_call]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return to_binary_array(
        np.concatenate(ids), offsets_from_sizes(np.concatenate(counts))
    )
