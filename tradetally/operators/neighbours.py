"""Approximate nearest neighbours by cosine similarity, using locality-sensitive hashing (LSH) and NN-descent.

Each iteration compares a vector with the others in its random-hyperplane LSH cell and with its neighbours' neighbours.
Comparisons run in buckets of bounded size, so an iteration's cost is linear in the number of vectors. The number of
iterations depends on measured recall: a sample of vectors is searched exactly, and iteration continues until nearly
all of their neighbours are matched. Structured data needs one or two iterations.
"""

import functools
import itertools
import logging
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tradetally.operators.joins import join_lookup
from tradetally.operators.order_statistics import top_rows
from tradetally.operators.selection import empty_dataframe
from tradetally.schemas import DOUBLE, STRING, schema
from tradetally.sinks.scratch import ScratchSpace, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_MATCHES = schema(id=STRING, neighbour=STRING, similarity=DOUBLE)
# Sample size for the exact search, enough to estimate recall to within about 0.01.
_NUM_EVAL_VECTORS = 400
# Retain this multiple of `k` neighbours per vector to generate more neighbour-of-neighbour candidates.
_REVERSE_NEIGHBOUR_FACTOR = 3


def nearest_by_cosine(
    vectors: DataFrame,
    dimensions: int,
    k: int,
    *,
    tolerance: float = 0.02,
    target_recall: float = 0.96,
    cell_size: int = 512,
) -> DataFrame:
    """Return `k` neighbours per string `id`, each as `neighbour` with its exact `similarity` and 1-based `rank`.

    Vectors are sparse, given by `axes` (0-based) and `values`, and must be nonzero. At least about `target_recall`
    of the returned rows are within `tolerance` of the true similarity at their rank.
    """
    spark = vectors.sparkSession
    num_candidates = _REVERSE_NEIGHBOUR_FACTOR * k
    with ScratchSpace(spark) as scratch:
        vectors, num_vectors = scratch.keep_counted(
            vectors.select("id", "axes", "values")
        )
        neighbours = _rank_matches(empty_dataframe(spark, _MATCHES), num_candidates)
        if num_vectors < 2:
            return neighbours
        ground_truth, num_expected = scratch.keep_counted(
            _sample_ground_truth(vectors, dimensions, k)
        )
        centroid = _compute_centroid(vectors, dimensions, num_vectors)
        num_bits = max(math.ceil(math.log2(num_vectors / cell_size)), 0)
        for iteration in itertools.count():
            planes = np.random.default_rng(iteration).normal(
                size=(math.ceil(4 * 1.5**iteration), dimensions, num_bits)
            )
            assignments = _assign_lsh_buckets(
                vectors, centroid, planes, cell_size, iteration
            )
            assignments = assignments.union(
                _assign_neighbourhood_buckets(neighbours, num_candidates)
                if iteration
                else _assign_random_buckets(vectors, num_vectors, cell_size)
            )
            candidates, metrics = _match_within_buckets(
                assignments, vectors, dimensions, num_candidates
            )
            neighbours = scratch.keep(
                _rank_matches(
                    neighbours.drop("rank")
                    .union(candidates)
                    .dropDuplicates(["id", "neighbour"]),
                    num_candidates,
                )
            )
            log.info(
                "round %d seated %d vectors and compared %d pairs",
                iteration,
                metrics.get["seats"],
                metrics.get["pairs"],
            )
            matched = neighbours.join(ground_truth, ["id", "rank"]).filter(
                F.col("similarity") >= F.col("best") - tolerance
            )
            if matched.count() >= target_recall * num_expected:
                return materialize(neighbours.filter(F.col("rank") <= k))


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_rows(matches, ["id"], [F.desc("similarity"), "neighbour"], k)


def _normalized_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    matrix = np.zeros((rows.num_rows, dimensions))
    row_idx = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows["axes"]))
    matrix[row_idx, np.asarray(pc.list_flatten(rows["axes"]))] = pc.list_flatten(
        rows["values"]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, dimensions: int, k: int
) -> pa.RecordBatch:
    """Return each query vector's `k` + 1 most similar candidates, minus any self-match."""
    similarity = (
        _normalized_matrix(queries, dimensions)
        @ _normalized_matrix(candidates, dimensions).T
    )
    limit = min(k + 1, candidates.num_rows)
    query_idx = np.repeat(np.arange(queries.num_rows), limit)
    candidate_idx = np.argpartition(-similarity, limit - 1, axis=1)[:, :limit].ravel()
    ids = queries["id"].take(query_idx)
    neighbours = candidates["id"].take(candidate_idx)
    matches = pa.record_batch(
        [ids, neighbours, similarity[query_idx, candidate_idx]], _MATCHES.names
    )
    return matches.filter(pc.not_equal(ids, neighbours))


def _sample_ground_truth(vectors: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Compute the true similarity (`best`) at each `rank` for a sample of the vectors by brute-force search."""
    (sample,) = (
        vectors.orderBy(F.xxhash64("id"), "id")
        .limit(_NUM_EVAL_VECTORS)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )

    def compare_with_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_top_k_matches(sample, batch, dimensions, k) for batch in batches)

    return _rank_matches(vectors.mapInArrow(compare_with_sample, _MATCHES), k).select(
        "id", "rank", F.col("similarity").alias("best")
    )


def _compute_centroid(
    vectors: DataFrame, dimensions: int, num_vectors: int
) -> np.ndarray:
    """Return the mean of the normalized vectors. Hyperplanes through it split even highly correlated vectors evenly."""
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x))
    entries = vectors.withColumn("norm", norm).select(
        "norm", F.inline(F.arrays_zip("axes", "values"))
    )
    sums = entries.groupBy("axes").agg(F.sum(F.col("values") / F.col("norm"))).toArrow()
    return np.bincount(sums[0], sums[1], dimensions) / num_vectors


def _assign_lsh_buckets(
    vectors: DataFrame,
    centroid: np.ndarray,
    planes: np.ndarray,
    cell_size: int,
    seed: int,
) -> DataFrame:
    """Assign each `id` to one bucket (`meeting`) per set of hyperplanes, salting oversized cells into several buckets."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _normalized_matrix(batch, len(centroid)) - centroid
            num_bits = planes.shape[2]
            for table_idx, normals in enumerate(planes):
                cells = (table_idx << num_bits) + (centred @ normals > 0) @ (
                    1 << np.arange(num_bits)
                )
                yield pa.record_batch({"id": batch["id"], "cell": cells})

    hashed = vectors.mapInArrow(hash_vectors, "id string, cell long")
    salt_counts = hashed.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * cell_size)).alias("parts")
    )
    salt = F.pmod(F.xxhash64("id", "cell", F.lit(seed)), "parts")
    return join_lookup(hashed, salt_counts, ["cell"]).select(
        "id", F.xxhash64("cell", salt).alias("meeting")
    )


def _assign_random_buckets(
    vectors: DataFrame, num_vectors: int, cell_size: int
) -> DataFrame:
    """Assign buckets by ID hash so that even a vector that is alone in its LSH cells gets initial neighbours."""
    return vectors.select(
        "id", F.pmod(F.xxhash64("id"), F.lit(math.ceil(num_vectors / cell_size)))
    )


def _assign_neighbourhood_buckets(neighbours: DataFrame, limit: int) -> DataFrame:
    """Build one bucket per vector, holding its neighbours and its `limit` nearest reverse neighbours."""
    reverse_neighbours = top_rows(
        neighbours, ["neighbour"], [F.desc("similarity"), "id"], limit
    )
    return (
        neighbours.select("neighbour", F.xxhash64("id"))
        .union(reverse_neighbours.select("id", F.xxhash64("neighbour")))
        .distinct()
    )


def _match_within_buckets(
    assignments: DataFrame, vectors: DataFrame, dimensions: int, k: int
) -> tuple[DataFrame, Observation]:
    """Return the top matches in each bucket, and metrics counting the assignments (`seats`) and compared `pairs`."""
    metrics = Observation()
    bucket_size = F.size("members").cast("long")
    members = F.collect_list(F.struct(*vectors.columns)).alias("members")
    buckets = (
        join_lookup(assignments, vectors, ["id"], "inner")
        .groupBy("meeting")
        .agg(members)
    )
    buckets = buckets.observe(
        metrics,
        F.sum(bucket_size).alias("seats"),
        F.sum(bucket_size * bucket_size).alias("pairs"),
    )
    return (
        buckets.mapInArrow(
            functools.partial(_compare_bucket_members, dimensions, k), _MATCHES
        ),
        metrics,
    )


def _compare_bucket_members(
    dimensions: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket in batch["members"]:
            members = pa.RecordBatch.from_struct_array(bucket.values)
            yield _top_k_matches(members, members, dimensions, k)
