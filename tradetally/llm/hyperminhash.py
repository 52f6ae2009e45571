"""Batch computation of word shingles and their HyperMinHash sketches (Yu and Weber, 2017).

Each shingle is hashed into one of 256 buckets, and each bucket stores its minimum hash as a 16-bit floating-point
number: the leading zero count and the ten bits after the first set bit. This is a quarter the size of a 64-bit MinHash.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tradetally.llm.text_buffers import (
    flatten_to_bytes,
    splitmix64,
    offsets_from_sizes,
    positions_in_runs,
    hash_spans,
    find_true_runs,
)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_TYPE = np.dtype("<u2")

# Number of hash bits that a double can represent exactly.
_HASH_BITS = 53
# The order in which each empty bucket probes for a non-empty bucket to copy.
_DENSIFICATION_ORDER = np.argsort(
    splitmix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=0
).astype(np.uint8)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build the set of `width`-word shingles for each text.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words yields one
        shingle, or none if it has no words.
        """
        data, byte_offsets = flatten_to_bytes(texts)
        data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
            np.uint8
        ) * np.uint8(ord("a") - ord("A"))
        starts, ends = find_true_runs(
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), byte_offsets
        )
        word_offsets = np.searchsorted(starts, byte_offsets)
        num_words = np.diff(word_offsets)
        word_hashes = np.insert(
            hash_spans(data, starts, ends), np.repeat(word_offsets[1:], width - 1), 0
        )

        windows = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for position in range(width):
            windows = splitmix64(
                windows + word_hashes[position : position + len(windows)]
            )
        counts = np.where(num_words > 0, np.maximum(num_words - width + 1, 1), 0)
        text_starts = word_offsets[:-1] + (width - 1) * np.arange(len(texts))
        hashes = windows[np.repeat(text_starts, counts) + positions_in_runs(counts)]
        offsets = offsets_from_sizes(counts)

        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_indices = _find_run_starts(hashes, offsets)
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    def common_sizes(self, text: int, other_indices: np.ndarray) -> np.ndarray:
        """Count the shingles that a text shares with each text in `other_indices`. All sets must be non-empty."""
        query_hashes = self[text]
        other_hashes = np.concatenate([self[index] for index in other_indices])
        is_common = (
            query_hashes.take(np.searchsorted(query_hashes, other_hashes), mode="clip")
            == other_hashes
        )
        return np.add.reduceat(
            is_common,
            offsets_from_sizes(self.sizes[other_indices])[:-1],
            dtype=np.int64,
        )

    def registers(self) -> np.ndarray:
        """Return one row of BUCKETS registers per text, where 0 marks an empty bucket."""
        buckets = self.hashes >> np.uint64(64 - BUCKET_BITS)
        min_indices = _find_run_starts(buckets, self.offsets)
        remaining_bits = (
            self.hashes[min_indices] << np.uint64(BUCKET_BITS)
        ) >> np.uint64(64 - _HASH_BITS)
        fraction, bit_length = np.frexp(
            (remaining_bits | np.uint64(1)).astype(np.float64)
        )
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers = np.zeros((len(self.sizes), BUCKETS), REGISTER_TYPE)
        text_indices = np.repeat(
            np.arange(len(registers)),
            np.diff(np.searchsorted(min_indices, self.offsets)),
        )
        registers[text_indices, buckets[min_indices]] = (
            _HASH_BITS - bit_length + 1
        ) << MANTISSA_BITS | mantissa
        return registers


def _find_run_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices where the value changes or a new text begins."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return np.flatnonzero(is_run_start[:-1])


class JaccardEstimator:
    """Estimates Jaccard similarity from sketches, correcting for the expected number of random register collisions."""

    def __init__(self, registers: np.ndarray, sizes: np.ndarray):
        self._registers = registers
        prob_no_hash_below = np.exp(
            -np.outer(sizes / BUCKETS, 0.5 ** np.arange(_HASH_BITS + 1))
        )
        self._chance_of_zero_count = np.diff(prob_no_hash_below, axis=1)

    def between(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        query_registers = self._registers[index]
        other_registers = self._registers[other_indices]
        num_used = np.count_nonzero(query_registers | other_registers, axis=1)
        num_equal = num_used - np.count_nonzero(
            query_registers != other_registers, axis=1
        )
        prob_same_zeros = (
            self._chance_of_zero_count[other_indices]
            @ self._chance_of_zero_count[index]
        )
        return np.maximum(
            num_equal - BUCKETS * prob_same_zeros / (1 << MANTISSA_BITS), 0
        ) / np.maximum(num_used, 1)


def estimate_lower_bound(similarity: float) -> float:
    """Return `similarity` minus seven standard errors. Such a pair is estimated lower with probability below 1e-9."""
    return similarity - 7 * math.sqrt(
        max(similarity * (1 - similarity), 0.05) / BUCKETS
    )


def registers_per_band(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at `similarity` is at most `max_miss_rate`."""
    valid_sizes = (
        rows
        for rows in range(1, BUCKETS + 1)
        if (1 - similarity**rows) ** (BUCKETS // rows) <= max_miss_rate
    )
    return max(valid_sizes, default=1)


def band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of `rows_per_band` registers.

    Short texts leave buckets empty and would all collide on those. Densification fills each empty bucket from the
    first non-empty register in its own random probe order, which keeps the collision probability equal to the
    similarity (Shrivastava, 2017).
    """
    densified = registers.astype(np.uint64)
    text_indices, buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(text_indices):
            break
        fill_values = registers[text_indices, source_buckets[buckets]]
        densified[text_indices, buckets] = fill_values
        text_indices = text_indices[fill_values == 0]
        buckets = buckets[fill_values == 0]
    num_bands = BUCKETS // rows_per_band
    keys = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = splitmix64(keys + densified[:, row * num_bands : (row + 1) * num_bands])
    return keys.view(np.int64)
