"""Utilities for treating Arrow text columns as flat byte buffers, so NumPy calls are vectorized across texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `flatten_to_bytes`. `offsets` are measured in elements of `data`, which may be wider than a byte."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized element gets its own slice."""
    offsets, start = offsets_from_sizes(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `column` to limit task memory usage on long texts."""
    for batch in batches:
        for row_slice in slices_by_size(
            np.diff(flatten_to_bytes(batch[column])[1]), max_bytes
        ):
            yield batch[row_slice]


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: the start offset of each run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(size)` for each size."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values in `mask`, split at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = values + _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 through `len(data)`, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Optimized for large numbers of short spans, such as words."""
    windows = sliding_uint64(data)
    sizes = ends - starts
    hashes = (
        splitmix64(windows[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _GOLDEN_RATIO
    )
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        block_counts = (sizes[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, block_counts)
        block_offsets = 8 * (positions_in_runs(block_counts) + 1)
        blocks = (
            windows[starts[span_indices] + block_offsets]
            & _LOW_BYTES[np.minimum(sizes[span_indices] - block_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            splitmix64(blocks ^ splitmix64(block_offsets.astype(np.uint64))),
            offsets_from_sizes(block_counts)[:-1],
        )
    return hashes
