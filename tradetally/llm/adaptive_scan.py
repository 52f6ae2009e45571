"""Top-k maximum inner product search over a list of vectors, using adaptive dimension sampling.

After a random rotation, any d of D coordinates account for roughly d / D of the squared distance between two vectors.
The partial distance over the leading column blocks therefore serves as a hypothesis test of whether a candidate beats
the query's current k-th best, and most candidates are pruned before their other blocks are read (Gao and Long, 2023).
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tradetally.llm.text_buffers import positions_in_runs

BLOCK_DIMENSIONS = 32
# Each test wrongly prunes a true neighbour with a probability of about 0.1%.
STANDARD_ERRORS = 3.0

_ROUNDING_TOLERANCE = 1e-5
_QUERIES_PER_STEP = 256
_MAX_CANDIDATES_PER_STEP = 512
_VALUES_PER_STEP = 1 << 20


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, truncating or zero-padding each to `dimensions`."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)
    return (vectors / norms[:, None]).astype(np.float32), norms


@dataclass(frozen=True)
class RotatedVectors:
    """Original vectors, along with their rotated unit vectors stored in contiguous column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, rotation: np.ndarray) -> Self:
        originals = as_matrix(rows["embedding"], len(rotation))
        unit_vectors, norms = normalize_vectors(originals)
        block_starts = range(0, len(rotation), BLOCK_DIMENSIONS)
        blocks = [
            unit_vectors @ rotation[:, start : start + BLOCK_DIMENSIONS]
            for start in block_starts
        ]
        return cls(rows["vec_id"].to_numpy(), originals, norms, blocks)

    def __getitem__(self, rows: slice) -> Self:
        return type(self)(
            self.ids[rows],
            self.originals[rows],
            self.norms[rows],
            [b[rows] for b in self.blocks],
        )


def scan_top_k(
    queries: RotatedVectors,
    min_scores: np.ndarray,
    candidates: RotatedVectors,
    k: int,
    exact: bool = False,
) -> pa.Table:
    """Return query_id, vec_id and score for each query's top `k` candidates that meet its minimum score.

    Self-matches are excluded. With `exact`, a candidate is pruned only if its partial distance alone rules it out.
    """
    dimensions = queries.originals.shape[1]
    scanned_dims = np.cumsum([block.shape[1] for block in queries.blocks])
    fraction_bounds = [
        1.0 if exact else _distance_fraction_bound(count, dimensions)
        for count in scanned_dims.tolist()
    ]
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(min_scores), _QUERIES_PER_STEP):
        batch = slice(start, start + _QUERIES_PER_STEP)
        results.append(
            _find_top_k(
                queries[batch], min_scores[batch].copy(), candidates, k, fraction_bounds
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _distance_fraction_bound(scanned_dims: int, dimensions: int) -> float:
    """Return an upper confidence bound on the fraction of squared distance in `scanned_dims` rotated coordinates.

    The fraction follows a Beta distribution.
    """
    mean = scanned_dims / dimensions
    return min(
        mean + STANDARD_ERRORS * math.sqrt(2 * mean * (1 - mean) / (dimensions + 2)),
        1.0,
    )


def _find_top_k(
    queries: RotatedVectors,
    min_scores: np.ndarray,
    candidates: RotatedVectors,
    k: int,
    fraction_bounds: list[float],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan candidates in batches of increasing size, raising `min_scores` in place after each batch."""
    query_idx, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    start = 0
    batch_size = _MAX_CANDIDATES_PER_STEP if np.isfinite(min_scores).all() else 2 * k
    while start < len(candidates.ids):
        batch = candidates[start : start + batch_size]
        start = start + batch_size
        batch_size = min(2 * batch_size, _MAX_CANDIDATES_PER_STEP)
        left, right = _prune_candidates(queries, min_scores, batch, fraction_bounds)
        query_idx, ids = np.append(query_idx, left), np.append(ids, batch.ids[right])
        scores = np.append(
            scores, _inner_products(queries.originals, left, batch.originals, right)
        )

        order = np.lexsort((ids, -scores, query_idx))
        order = order[scores[order] >= min_scores[query_idx[order]]]
        ranks = positions_in_runs(np.bincount(query_idx[order], minlength=1))
        kth_idx = order[ranks == k - 1]
        min_scores[query_idx[kth_idx]] = scores[kth_idx]
        query_idx, ids, scores = (
            column[order[ranks < k]] for column in (query_idx, ids, scores)
        )
    return queries.ids[query_idx], ids, scores


def _prune_candidates(
    queries: RotatedVectors,
    min_scores: np.ndarray,
    candidates: RotatedVectors,
    fraction_bounds: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass the distance test after every block."""
    # A pair meets the minimum score if and only if the squared distance between its unit vectors is within this radius.
    radii = np.clip(
        2 - 2 * np.outer(min_scores / queries.norms, 1 / candidates.norms), -1, 1e6
    ).astype(np.float32)
    query_block = queries.blocks[0]
    cand_block = candidates.blocks[0]
    distances = (
        (query_block**2).sum(axis=1)[:, None]
        + (cand_block**2).sum(axis=1)
        - 2 * query_block @ cand_block.T
    )
    active = (distances <= fraction_bounds[0] * radii + _ROUNDING_TOLERANCE) & (
        queries.ids[:, None] != candidates.ids
    )
    (left, right), distances, radii = (
        np.nonzero(active),
        distances[active],
        radii[active],
    )
    for query_block, cand_block, fraction_bound in zip(
        queries.blocks[1:], candidates.blocks[1:], fraction_bounds[1:]
    ):
        differences = query_block.take(left, axis=0) - cand_block.take(right, axis=0)
        distances += np.einsum("ij,ij->i", differences, differences)
        active = np.flatnonzero(
            distances <= fraction_bound * radii + _ROUNDING_TOLERANCE
        )
        left = left[active]
        right = right[active]
        distances = distances[active]
        radii = radii[active]
    return left, right


def _inner_products(
    queries: np.ndarray, left: np.ndarray, candidates: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's inner product, summing strictly in coordinate order so identical vectors tie exactly."""
    scores = np.empty(len(left))
    batch_size = max(_VALUES_PER_STEP // queries.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            queries[left[batch]] * candidates[right[batch]], axis=1
        )[:, -1]
    return scores + 0.0
