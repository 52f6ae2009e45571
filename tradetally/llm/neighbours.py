"""Approximate maximum inner product search using an inverted file (IVF) index and adaptive dimension scanning.

Each vector is assigned to the inverted list of its nearest centroid. A query first probes its few nearest lists, then
uses its k-th best score as a pruning threshold for the remaining probes. The number of probes is calibrated to reach
the target recall against the exact neighbours of a sample of queries. Both the lists and the queries routed to them
are split into partitions, so task memory stays bounded even if one list holds a third of the vectors.

Inputs need `vec_id` and `embedding` columns; other columns are ignored. Rows with a null id are dropped, as are vectors
that are null, zero or contain a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically greatest vector. Shorter vectors are treated as zero-padded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.llm.adaptive_scan import (
    RotatedVectors,
    as_matrix,
    normalize_vectors,
    scan_top_k,
)
from tradetally.sinks.scratch import ScratchSpace

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLED_PER_LIST = 32
_KMEANS_ITERATIONS = 8
_ROWS_PER_STEP = 1024
_INITIAL_PROBE_FRACTION = 0.125


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of `size` valid vectors. `rows` holds the vec_id, embedding and `list` id of each."""

    rows: DataFrame
    size: int
    centres: np.ndarray
    rotation: np.ndarray


def build_index(
    vectors_df: DataFrame, max_sample_values: int = 1 << 24, seed: int = 0
) -> VectorIndex:
    """Index all valid vectors into about sqrt(n) / 2 inverted lists.

    Centroids are fitted on a hash-based sample of at most `max_sample_values` coordinates in total. If the sample is
    too small for that many lists, the index uses fewer, longer lists, which slows search but does not reduce recall.
    """
    spark = vectors_df.sparkSession
    rng = np.random.default_rng(seed)
    with ScratchSpace(spark) as scratch:
        shape = F.struct(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1)))
        valid_df, (size, dimensions) = scratch.keep_measured(
            _clean_vectors(vectors_df), shape
        )
        sample_size = min(
            math.ceil(math.sqrt(size) / 2) * _SAMPLED_PER_LIST,
            max_sample_values // dimensions,
        )
        sample = as_matrix(
            _sample(valid_df, size, sample_size)["embedding"], dimensions
        )
        centroids = _fit_centroids(normalize_vectors(sample)[0], rng)
        index_df = ScratchSpace.until_exit(spark).keep(
            valid_df.withColumn("list", _nearest_lists(centroids, 0, 1)[0])
        )
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0].astype(
        np.float32
    )
    return VectorIndex(index_df, size, centroids, rotation)


def search(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    recall: float = 0.97,
    max_sample_queries: int = 200,
    part_rows: int = 4096,
) -> DataFrame:
    """Return up to `k` top matches per query as query_id, `rank` (1-based), vec_id and `score`.

    The score is the exact inner product in double precision, with ties broken by ascending vec_id. The row with the
    query's own id is excluded. Up to `max_sample_queries` queries are searched by brute force to estimate the number
    of probes needed to reach `recall`. The result is empty if there are no queries or the index is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    scratch = ScratchSpace.until_exit(queries_df.sparkSession)
    queries_df, num_queries = scratch.keep_counted(_clean_vectors(queries_df))
    list_sizes = _list_sizes(index.rows, len(index.centres))
    num_probes = _estimate_num_probes(
        index, _sample(queries_df, num_queries, max_sample_queries), k, recall
    )
    # Even a query that probes the shortest lists needs k candidates besides itself.
    num_probes = min(
        max(
            num_probes, 1 + int(np.searchsorted(np.cumsum(np.sort(list_sizes)), k + 1))
        ),
        len(list_sizes),
    )
    initial_probes = math.ceil(num_probes * _INITIAL_PROBE_FRACTION)

    def probe_lists(df: DataFrame, start: int, stop: int) -> DataFrame:
        routed_df = scratch.keep(
            df.withColumn("list", _nearest_lists(index.centres, start, stop))
        )
        return _scan_lists(
            index,
            list_sizes,
            routed_df.withColumn("list", F.explode("list")),
            k,
            part_rows,
        )

    initial_df = scratch.keep(
        _rank_top_k(
            probe_lists(
                queries_df.withColumn("floor", F.lit(-math.inf)), 0, initial_probes
            ),
            k,
        )
    )
    if initial_probes == num_probes:
        return initial_df
    thresholds_df = initial_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
    )
    remaining_df = probe_lists(
        queries_df.join(thresholds_df, "vec_id", "left").fillna({"floor": -math.inf}),
        initial_probes,
        num_probes,
    )
    return _rank_top_k(initial_df.drop("rank").union(remaining_df), k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _sample(df: DataFrame, num_rows: int, limit: int) -> pa.Table:
    """Collect the rows with the smallest id hashes, pre-filtering to about twice `limit` before sorting."""
    unit_hash = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 52)) / (1 << 52)
    return (
        df.filter(unit_hash * num_rows <= 2 * limit + 20)
        .orderBy(unit_hash, "vec_id")
        .limit(max(limit, 1))
        .toArrow()
    )


def _fit_centroids(unit_vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit centroids with spherical k-means, dropping empty clusters."""
    if not len(unit_vectors):
        return np.ones((1, unit_vectors.shape[1]), np.float32)
    centroids = rng.choice(
        unit_vectors, math.ceil(len(unit_vectors) / _SAMPLED_PER_LIST), replace=False
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _rank_lists(unit_vectors, centroids, 1)[:, 0]
        sums = np.zeros(centroids.shape)
        np.add.at(sums, assignments, unit_vectors)
        centroids = normalize_vectors(sums[np.unique(assignments)])[0]
    return centroids


def _rank_lists(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the ids of the `count` nearest lists for each vector, nearest first."""
    ranked = np.empty((len(unit_vectors), count), np.int32)
    for start in range(0, len(unit_vectors), _ROWS_PER_STEP):
        distances = -(unit_vectors[start : start + _ROWS_PER_STEP] @ centroids.T)
        nearest = (
            distances.argmin(axis=1, keepdims=True)
            if count == 1
            else distances.argsort(axis=1, kind="stable")
        )
        ranked[start : start + _ROWS_PER_STEP] = nearest[:, :count]
    return ranked


def _nearest_lists(centroids: np.ndarray, start: int, stop: int) -> Column:
    @F.arrow_udf("array<int>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        list_ids = _rank_lists(
            normalize_vectors(as_matrix(vectors, centroids.shape[1]))[0],
            centroids,
            stop,
        )[:, start:]
        return pa.ListArray.from_arrays(
            list_ids.shape[1] * np.arange(len(list_ids) + 1), list_ids.ravel()
        )

    return find_nearest("embedding")


def _list_sizes(df: DataFrame, num_lists: int) -> np.ndarray:
    counts = df.groupBy("list").count().toArrow()
    return np.bincount(counts["list"].to_numpy(), counts["count"].to_numpy(), num_lists)


def _estimate_num_probes(
    index: VectorIndex, sample_queries: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many lists to probe to reach `recall`, using the sample queries' exact neighbours."""
    rotation = index.rotation
    queries = RotatedVectors.of(sample_queries.sort_by("vec_id"), index.rotation)

    def scan_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by("vec_id") for batch in batches):
            candidates = RotatedVectors.of(batch, rotation)
            matches = scan_top_k(
                queries, np.full(len(queries.ids), -np.inf), candidates, k, exact=True
            )
            list_ids = batch["list"].take(
                np.searchsorted(candidates.ids, matches["vec_id"])
            )
            yield from matches.append_column("list", list_ids).to_batches()

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(scan_brute_force, f"{_MATCHES_SCHEMA}, list int"), k
    ).toArrow()
    if not ground_truth.num_rows:
        return 1
    probe_order = _rank_lists(
        normalize_vectors(queries.originals)[0], index.centres, len(index.centres)
    )
    ranks = probe_order.argsort(axis=1)[
        np.searchsorted(queries.ids, ground_truth["query_id"]), ground_truth["list"]
    ]
    return 1 + int(np.quantile(ranks, recall, method="higher"))


def _scan_lists(
    index: VectorIndex,
    list_sizes: np.ndarray,
    probes_df: DataFrame,
    k: int,
    part_rows: int,
) -> DataFrame:
    """Scan every pair of query partition and vector partition within each inverted list."""
    rotation = index.rotation

    def scan_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        thresholds = queries["floor"].to_numpy()
        return scan_top_k(
            RotatedVectors.of(queries, rotation),
            thresholds,
            RotatedVectors.of(candidates, rotation),
            k,
        )

    part_counts = np.ceil(
        np.stack([list_sizes, _list_sizes(probes_df, len(list_sizes))]) / part_rows
    ).astype(np.int64)
    list_ids = np.flatnonzero(part_counts.all(axis=0)).astype(np.int32)
    parts_per_list = pa.table(
        {
            "list": list_ids,
            "row_parts": part_counts[0, list_ids],
            "query_parts": part_counts[1, list_ids],
        }
    )
    parts_per_list = F.broadcast(probes_df.sparkSession.createDataFrame(parts_per_list))

    def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
        return (
            df.join(parts_per_list, "list")
            .withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), salt_col))
            .withColumn(
                replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
            )
            .groupBy("list", "row_parts", "query_parts")
        )

    tiles = group_by_tile(probes_df, "query_parts", "row_parts").cogroup(
        group_by_tile(index.rows, "row_parts", "query_parts")
    )
    return tiles.applyInArrow(scan_tile, _MATCHES_SCHEMA)


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select(
        "query_id", rank.alias("rank"), *matches_df.columns[1:]
    ).filter(F.col("rank") <= k)
