"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics over short texts.

The index uses constant space per run of equal symbols in the BWT, so it is compact when the texts are repetitive.
The suffix array is sampled only at run boundaries (Gagie, Navarro and Prezza, 2018).
"""

import numpy as np

from tradetally.llm.text_buffers import sliding_uint64, offsets_from_sizes

# Sorting packs two ranks and a position into 64 bits. Each text also takes one symbol for its terminator.
_RANK_BITS = 21
MAX_SYMBOLS = (1 << _RANK_BITS) - 256


class RunLengthIndex:
    """Index of the texts in `data` delimited by `offsets`. Unique terminators prevent matches from spanning texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        num_texts = len(self._sizes)
        if len(data) + num_texts > MAX_SYMBOLS:
            raise ValueError("too much text for one index")
        self._terminators = offsets[1:] + np.arange(num_texts)
        self._text = np.insert(data, offsets[1:], 0)
        symbols = self._text.astype(np.int64) + num_texts
        symbols[self._terminators] = np.arange(num_texts)

        suffix_array = _suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self._heads = np.flatnonzero(np.diff(bwt, prepend=-1))
        self._tails = np.append(self._heads[1:], len(bwt)) - 1
        self._head_samples, self._tail_samples = (
            suffix_array[self._heads],
            suffix_array[self._tails],
        )
        # LF mapping moves each run as a contiguous block, with the blocks ordered by symbol.
        self._landing_order = _stable_argsort(bwt[self._heads])[0]
        self._shifts = -self._heads
        self._shifts[self._landing_order] += offsets_from_sizes(
            (self._tails + 1 - self._heads)[self._landing_order]
        )[:-1]

    @property
    def num_runs(self) -> int:
        return len(self._heads)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte position, the length of the longest substring starting there that also occurs elsewhere.

        All texts are traversed backwards in lockstep using LF mapping. The longest match is always with the previous
        or next suffix in sorted order. Within a run, that neighbour stays adjacent and the match grows by one; at a
        run boundary, the new neighbour comes from the suffix array samples.
        """
        head_lcp, tail_lcp = self._matches_at_run_ends()
        longest_first = np.argsort(-self._sizes, kind="stable")
        active_counts = np.searchsorted(
            -self._sizes[longest_first], -np.arange(self._sizes.max())
        )
        # Terminators sort first, so the traversal of text i starts at row i.
        rows = longest_first
        positions = self._offsets[1:][longest_first]
        prev_lcp = next_lcp = np.zeros(len(rows), np.int64)
        lengths = np.empty(self._offsets[-1], np.int64)
        for num_active in active_counts:
            rows = rows[:num_active]
            positions = positions[:num_active] - 1
            runs = np.searchsorted(self._tails, rows)
            prev_lcp = np.where(
                rows == self._heads[runs], head_lcp[runs], prev_lcp[:num_active] + 1
            )
            next_lcp = np.where(
                rows == self._tails[runs], tail_lcp[runs], next_lcp[:num_active] + 1
            )
            rows = rows + self._shifts[runs]
            lengths[positions] = np.maximum(prev_lcp, next_lcp)
        return lengths

    def _matches_at_run_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return longest common prefix (LCP) lengths at run boundaries after one LF step.

        Each run's head is compared with the previous row, and its tail with the next row.
        """
        prev_runs = self._landing_order[:-1]
        next_runs = self._landing_order[1:]
        head_lcp, tail_lcp = np.zeros((2, self.num_runs), np.int64)
        samples = (self._tail_samples[prev_runs], self._head_samples[next_runs])
        head_lcp[next_runs] = tail_lcp[prev_runs] = self._common_lengths(
            *((sample - 1) % len(self._text) for sample in samples)
        )
        return head_lcp, tail_lcp

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        remaining = np.repeat(self._terminators, self._sizes + 1) - np.arange(
            len(self._text)
        )
        limits = np.minimum(remaining[left], remaining[right])
        windows = sliding_uint64(self._text)
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            diff_bits = windows[left[active] + offset] ^ windows[right[active] + offset]
            lengths[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            offset += 8
            active = active[(diff_bits == 0) & (limits[active] > offset)]
        return np.minimum(lengths, limits)


def _stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys. Sorting packed values is several times faster than `argsort`."""
    packed = np.sort(keys << _RANK_BITS | np.arange(len(keys)))
    return packed & ((1 << _RANK_BITS) - 1), packed >> _RANK_BITS


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, ranking prefixes of length 2k from pairs of length-k ranks."""
    ranks, prefix_length = symbols.copy(), 1
    while True:
        pairs = ranks << _RANK_BITS
        pairs[:-prefix_length] |= ranks[prefix_length:]
        order, pairs = _stable_argsort(pairs)
        sorted_ranks = offsets_from_sizes(pairs[1:] != pairs[:-1])
        if sorted_ranks[-1] == len(symbols) - 1:
            return order
        ranks[order] = sorted_ranks
        prefix_length *= 2
