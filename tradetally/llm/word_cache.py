"""Word-level tokenization cache that encodes each distinct word once per partition."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tradetally.llm.text_buffers import to_binary_array, flatten_to_bytes

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Token ids are packed into binary values, in the format that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")

_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class WordCache:
    """Per-word cache around a slow `encode` function that maps an array of texts to token ids.

    The tokenizer must pre-tokenize with SPLIT_PATTERN. Texts are split into words only at guaranteed match
    boundaries of that pattern, so caching does not change the token ids.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = 1_000_000
    ):
        self._encode, self._capacity = encode, capacity
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. A null text yields no tokens."""
        data, offsets = flatten_to_bytes(texts)
        boundaries = _word_boundaries(data, offsets)
        num_cached = len(self._words)
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        words, ids = encoded.dictionary, self._ids
        if len(words) > num_cached:
            ids = pa.concat_arrays(
                [ids, self._encode(words[num_cached:].cast(pa.string()))]
            )
        self._words, self._ids = words[: self._capacity], ids[: self._capacity]
        return concat_by_offsets(
            ids.take(encoded.indices[num_cached:]), np.searchsorted(boundaries, offsets)
        )


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    data, byte_offsets = flatten_to_bytes(parts)
    return to_binary_array(data, byte_offsets[offsets])


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at text boundaries, at spaces and line feeds after non-whitespace, and at commas and periods
    after a lowercase ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    ambiguous = np.flatnonzero(is_boundary[1:-1] & (previous >= 0x80)) + 1
    is_boundary[ambiguous] = ~np.isin(
        data[ambiguous - 2].astype(np.int32) << 8 | data[ambiguous - 1],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_boundary[1:-1] |= (
        ((current == ord(",")) | (current == ord(".")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
