"""Near-duplicate document detection with HyperMinHash locality-sensitive hashing (LSH).

Candidates are generated by banding, filtered by estimated similarity and verified against the full shingle sets.
The result is the connected components of the similarity graph. The full list of pairs is never materialized, since
a group of n duplicates needs only n - 1 edges:

1. Documents with the same shingle set are collapsed into one *node*. Nodes that match on a band share a *bucket*.
2. Each node is grouped with the most central node of its buckets in a *tile*, a bounded set of texts compared by one
   task. This connects a large group of near-duplicates in linear time.
3. In buckets that still span several components, a node is pruned if too few of its shingles occur outside its
   component to reach the threshold. This eliminates buckets caused by shared boilerplate.
4. Components still connected through buckets form a *region*. Large regions are randomly partitioned into tiles and
   pruned again for as long as that shrinks them. A final set of tiles covers every remaining pair of different
   components, so no edge is missed.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tradetally.llm import hyperminhash
from tradetally.llm.documents import DOC_KEY, key_documents
from tradetally.llm.hyperminhash import BUCKETS, JaccardEstimator, ShingleSets
from tradetally.llm.memory import configure_arrow_batch_size
from tradetally.llm.text_buffers import split_batches_by_size
from tradetally.operators.components import connected_components
from tradetally.operators.joins import broadcast_if_small, join_lookup
from tradetally.sinks.scratch import ScratchSpace, materialize

MAX_LINKS_PER_TASK = 1_000_000
_TEXT_BYTES_PER_STEP = 1 << 20
# Up to this many blocks outside a region's largest component, comparing all pairs is cheaper than random tiling first.
_SMALL_REGION_BLOCKS = 8
# Random tiling continues while each iteration leaves at most this fraction of the nodes outside the largest components.
_SHRINK_RATIO_THRESHOLD = 0.9
# Node columns passed to each tile in addition to the text.
_TILE_NODE_COLUMNS = ["node", "component", "centrality"]
_BUCKET_LIST = ArrayType(LongType())


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if the Jaccard similarity of their word shingles reaches `threshold`.

    LSH bands are sized for a false negative rate of `miss_chance` at the threshold, and far less for more similar
    pairs. `block_shingles` limits the amount of text in a tile and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-8
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need at least one word in a shingle, and a threshold above 0 and at most 1"
            )

    def allows(
        self, intersection_size: np.ndarray | Column, total_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether two sets whose sizes sum to `total_size` meet the Jaccard threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * ratio.denominator
            >= (total_size - intersection_size) * ratio.numerator
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's DOC_KEY, `n_shingles`, `component_id` (the minimum doc_id in its group) and `kept`.

    `kept` flags the first document of each group in DOC_KEY order, with null IDs last. A text that is null or has no
    words forms its own group. Identical rows are duplicates of each other and get the same result. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    keyed_docs = key_documents(docs.select("doc_id", "text")).select(
        *DOC_KEY, "row.text"
    )
    schema = (
        keyed_docs.select(*DOC_KEY)
        .schema.add("n_shingles", "long")
        .add("digest", "binary")
        .add("buckets", _BUCKET_LIST)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), *DOC_KEY)
    earliest = F.min("first").alias("first")
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.keep(
            keyed_docs.mapInArrow(
                functools.partial(_compute_sketches, similarity), schema
            )
        )
        nodes = scratch.keep(_build_nodes(sketches.withColumn("first", sort_key)))
        canonical_docs = nodes.filter(F.col("copies") > 1).select("digest", "first")

        candidates, count = scratch.keep_counted(_find_candidates(nodes))
        if count:
            node_keys = broadcast_if_small(candidates.select("first.*", "node"), count)
            texts = (
                join_lookup(keyed_docs, node_keys, DOC_KEY, "inner")
                .select("node", "text")
                .dropDuplicates(["node"])
            )
            clustered = _ComponentFinder(
                scratch.keep(texts), similarity, scratch
            ).components(candidates)
            resolved = join_lookup(
                clustered.drop("first"),
                clustered.groupBy("component").agg(earliest),
                ["component"],
            )
            canonical_docs = (
                canonical_docs.union(resolved.select("digest", "first"))
                .groupBy("digest")
                .agg(earliest)
            )

        canonical_key = F.coalesce("first", sort_key)
        result_cols = [
            canonical_key["doc_id"].alias("component_id"),
            (sort_key == canonical_key).alias("kept"),
        ]
        return materialize(
            join_lookup(sketches, canonical_docs, ["digest"]).select(
                *DOC_KEY, "n_shingles", *result_cols
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per group from `near_duplicate_groups`. Ties between duplicate rows are broken arbitrarily."""
    key_counts = (
        near_duplicate_groups(docs, similarity).groupBy(*DOC_KEY, "kept").count()
    )
    duplicate_keys = key_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop(
        "count"
    )
    counts = F.struct(F.count("*").alias("all"), F.count_if("kept").alias("repeated"))
    duplicate_keys, counts = ScratchSpace.until_exit(docs.sparkSession).keep_measured(
        duplicate_keys, counts
    )
    flagged_docs = join_lookup(
        key_documents(docs), broadcast_if_small(duplicate_keys, counts["all"]), DOC_KEY
    )
    deduplicated = flagged_docs.filter(F.isnull("kept"))
    if counts["repeated"]:
        deduplicated = deduplicated.union(
            flagged_docs.filter("kept").dropDuplicates(DOC_KEY)
        )
    return deduplicated.select("row.*")


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size, `digest` and LSH `buckets` of each text's shingle set."""
    rows_per_band = hyperminhash.registers_per_band(
        similarity.threshold, similarity.miss_chance
    )
    for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_STEP):
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        digests = pa.array(
            [xxhash.xxh3_128_digest(sets[row]) for row in range(len(batch))]
        )
        keys = hyperminhash.band_keys(sets.registers(), rows_per_band)
        buckets = pa.ListArray.from_arrays(
            keys.shape[1] * np.arange(len(keys) + 1), keys.ravel()
        )
        columns = [*batch.select(DOC_KEY).columns, sets.sizes, digests, buckets]
        yield pa.record_batch(
            columns, names=[*DOC_KEY, "n_shingles", "digest", "buckets"]
        )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a `node` ID to each distinct non-empty shingle set, with its `first` document and number of `copies`."""
    sketch = F.min(F.struct("first", "n_shingles", "buckets")).alias("sketch")
    distinct = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), sketch)
    )
    return distinct.select(
        F.monotonically_increasing_id().alias("node"), "digest", "copies", "sketch.*"
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with only their shared `buckets`, whose sizes sum to `centrality`."""
    members = _explode_buckets(nodes).select("node", "bucket")
    shared = join_lookup(
        members,
        members.groupBy("bucket").count().filter(F.col("count") > 1),
        ["bucket"],
        "inner",
    )
    scored = shared.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    return scored.join(nodes.drop("buckets", "copies"), "node").withColumn(
        "component", F.col("node")
    )


@dataclass(frozen=True)
class _ComponentFinder:
    """Finds connected components among the nodes that share a bucket. `texts` has one `text` per candidate `node`."""

    texts: DataFrame
    similarity: SimilarityConfig
    scratch: ScratchSpace

    def components(self, nodes: DataFrame) -> DataFrame:
        """Label each node with its connected `component`. Each input node starts in its own component."""
        nodes = self.scratch.keep(
            _relabel_components(nodes, self._link(self._tiles_around_centres(nodes)))
        )
        active_nodes, prev_minor_count = nodes, math.inf
        for iteration in itertools.count():
            active_nodes, count = self._unsettled(active_nodes)
            if not count:
                return nodes
            stats = F.struct(F.max("minor"), F.count_if(~F.col("is_main")))
            regions, (max_minor_blocks, minor_count) = self.scratch.keep_measured(
                self._in_regions(active_nodes), stats
            )
            if (
                max_minor_blocks <= _SMALL_REGION_BLOCKS
                or minor_count > _SHRINK_RATIO_THRESHOLD * prev_minor_count
            ):
                return _relabel_components(
                    nodes, self._link(_tiles_across_components(regions))
                )
            new_labels, prev_minor_count = (
                self._link(_random_tiles(regions, iteration)),
                minor_count,
            )
            nodes, active_nodes = (
                self.scratch.keep(_relabel_components(df, new_labels))
                for df in (nodes, active_nodes)
            )

    def _unsettled(self, nodes: DataFrame) -> tuple[DataFrame, int]:
        """Return the nodes that may still have an edge to another component, and their count."""
        mixed_nodes, count = self.scratch.keep_counted(
            self._in_mixed_buckets(nodes, F.col("n_shingles"))
        )
        if not count:
            return mixed_nodes, 0
        candidates = self.scratch.keep(
            mixed_nodes.join(self._foreign_shingles(mixed_nodes, count), "node")
        )
        return self.scratch.keep_counted(
            self._in_mixed_buckets(candidates, F.col("foreign"))
        )

    def _blocks(self, count: Column, num_shingles: Column) -> Column:
        """Return the number of blocks needed for `count` nodes with `num_shingles` shingles in total."""
        return F.least(
            F.ceil((num_shingles + BUCKETS * count) / self.similarity.block_shingles),
            count,
        )

    def _tiles_around_centres(self, nodes: DataFrame) -> DataFrame:
        """Assign each node to a tile with the most central node of its buckets.

        The original of many edited copies shares the most buckets with the most nodes, so it becomes their centre.
        """
        members = _explode_buckets(nodes)
        centres = members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node")).alias("centre")
        )
        candidate_centres = join_lookup(members, centres, ["bucket"], "inner")
        best_centres = candidate_centres.groupBy(*_TILE_NODE_COLUMNS, "n_shingles").agg(
            F.max("centre").alias("centre")
        )
        neighbours = self.scratch.keep(
            best_centres.filter(F.col("node") != F.col("centre.node"))
        )

        neighbours = neighbours.withColumns(
            {
                "host": F.col("centre.node"),
                "host_centrality": F.col("centre.centrality"),
            }
        )
        num_blocks = self._blocks(F.count("*"), F.sum("n_shingles")).alias("blocks")
        centre_stats = neighbours.groupBy("host").agg(
            num_blocks, F.max("host_centrality").alias("centrality")
        )
        assigned = join_lookup(
            neighbours, centre_stats.select("host", "blocks"), ["host"]
        )
        assigned = assigned.select(
            *_TILE_NODE_COLUMNS,
            "host",
            F.pmod(F.xxhash64("node"), "blocks").alias("block"),
        )
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        assigned = assigned.union(
            centre_stats.select("host", "host", "centrality", "host", all_blocks)
        )
        return assigned.select(
            *_TILE_NODE_COLUMNS, F.xxhash64("host", "block").alias("tile")
        )

    def _in_mixed_buckets(self, nodes: DataFrame, max_overlap: Column) -> DataFrame:
        """Return the nodes in multi-component buckets that could match a member with `max_overlap` shared shingles.

        Each node keeps only those `buckets`, and `neighbours` holds the minimum component ID of each one.
        """
        members = _explode_buckets(nodes)
        bucket_stats = members.groupBy("bucket").agg(
            F.min("component").alias("least"),
            F.max("component").alias("greatest"),
            F.min("n_shingles").alias("fewest"),
        )
        can_match = self.similarity.allows(
            max_overlap, F.col("n_shingles") + F.greatest("fewest", max_overlap)
        )
        return (
            join_lookup(
                members,
                bucket_stats.filter(F.col("least") != F.col("greatest")),
                ["bucket"],
                "inner",
            )
            .filter(can_match)
            .groupBy(*_TILE_NODE_COLUMNS, "n_shingles")
            .agg(
                F.collect_list("bucket").alias("buckets"),
                F.collect_set("least").alias("neighbours"),
            )
        )

    def _foreign_shingles(self, nodes: DataFrame, count: int) -> DataFrame:
        """Count each node's shingles that also occur in another component as `foreign`, omitting nodes with none."""
        width = self.similarity.shingle_words

        def extract_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_STEP):
                sets = ShingleSets.of(batch["text"], width)
                shingles = pa.ListArray.from_arrays(
                    sets.offsets, sets.hashes.view(np.int64)
                )
                yield batch.drop_columns("text").append_column("shingles", shingles)

        texts = self.texts.join(
            broadcast_if_small(nodes.select("node", "component"), count), "node"
        )
        shingle_arrays = texts.mapInArrow(
            extract_shingles, "node long, component long, shingles array<long>"
        )
        shingles = shingle_arrays.select(
            "node", "component", F.explode("shingles").alias("shingle")
        )
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("component") != F.max("component")).alias("mixed")
        )
        shared_shingles = join_lookup(
            shingles, shingle_flags.filter("mixed"), ["shingle"], "left_semi"
        )
        return shared_shingles.groupBy("node").agg(F.count("*").alias("foreign"))

    def _in_regions(self, nodes: DataFrame) -> DataFrame:
        """Add each node's `region`, an `is_main` flag for membership of the region's largest component, and the number
        of blocks needed for that component (`main`) and for the rest of the region (`minor`).
        """
        edges = nodes.select(
            F.col("component").alias("src"), F.explode("neighbours").alias("dst")
        )
        nodes = join_lookup(
            nodes,
            _label_components(edges, self.scratch).toDF("component", "region"),
            ["component"],
        )

        sizes = nodes.groupBy("region", "component").agg(
            F.count("*").alias("count"), F.sum("n_shingles").alias("size")
        )
        largest = F.max(F.struct("count", "size", "component"))
        regions = sizes.groupBy("region").agg(
            largest["component"].alias("largest"),
            self._blocks(largest["count"], largest["size"]).alias("main"),
            self._blocks(
                F.sum("count") - largest["count"], F.sum("size") - largest["size"]
            ).alias("minor"),
        )
        is_main = (F.col("component") == F.col("largest")).alias("is_main")
        return join_lookup(nodes, regions, ["region"]).select(
            *_TILE_NODE_COLUMNS, "region", is_main, "main", "minor"
        )

    def _link(self, tile_nodes: DataFrame) -> DataFrame:
        """Compare the nodes within each tile and return a new `label` for each `component` that matches another."""
        similarity = self.similarity

        def find_edges(tile: pa.Table) -> pa.Table:
            edges = np.array(list(_spanning_links(tile, similarity)), np.int64).reshape(
                -1, 2
            )
            return pa.table(list(edges.T), names=["src", "dst"])

        edges = (
            tile_nodes.join(self.texts, "node")
            .groupBy("tile")
            .applyInArrow(find_edges, "src long, dst long")
        )
        return _label_components(edges, self.scratch).toDF("component", "label")


def _relabel_components(nodes: DataFrame, new_labels: DataFrame) -> DataFrame:
    joined = join_lookup(nodes, new_labels, ["component"])
    return joined.withColumn("component", F.coalesce("label", "component")).drop(
        "label"
    )


def _random_tiles(regions: DataFrame, seed: int) -> DataFrame:
    block = F.pmod(F.xxhash64("node", F.lit(seed)), F.col("main") + F.col("minor"))
    return regions.filter(F.col("minor") > 0).select(
        *_TILE_NODE_COLUMNS, F.xxhash64("region", block).alias("tile")
    )


def _tiles_across_components(regions: DataFrame) -> DataFrame:
    """Create a tile for each pair of blocks in a region, except where both belong to the largest component.

    Comparing a few remaining nodes with a very large component therefore costs only one pass over that component.
    """
    is_main = F.col("is_main")
    minor = F.col("minor")
    main = F.col("main")
    node_hash = F.xxhash64("node")
    block = F.when(is_main, minor + F.pmod(node_hash, main)).otherwise(
        F.pmod(node_hash, minor)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_main, minor).otherwise(minor + main) - 1
    )
    tile = F.xxhash64(
        "region", F.least(block, "other"), F.greatest(block, "other")
    ).alias("tile")
    return (
        regions.filter(minor > 0)
        .withColumn("other", F.explode(paired_blocks))
        .select(*_TILE_NODE_COLUMNS, tile)
    )


def _spanning_links(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the tile's components, connecting those with matching texts."""
    tile = tile.sort_by([("centrality", "descending")])
    sets = ShingleSets.of(tile["text"].combine_chunks(), similarity.shingle_words)
    labels = tile["component"].to_numpy().copy()
    sizes = sets.sizes
    estimator = JaccardEstimator(sets.registers(), sizes)
    min_estimate = hyperminhash.estimate_lower_bound(similarity.threshold)
    for i in range(len(labels) - 1):
        is_candidate = (labels != labels[i]) & similarity.allows(
            np.minimum(sizes, sizes[i]), sizes + sizes[i]
        )
        candidates = i + np.flatnonzero(is_candidate[i:])
        if len(candidates):
            candidates = candidates[estimator.between(i, candidates) >= min_estimate]
        if len(candidates):
            matches = candidates[
                similarity.allows(
                    sets.common_sizes(i, candidates), sizes[candidates] + sizes[i]
                )
            ]
            matched_labels = np.unique(labels[matches])
            yield from ((labels[i], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[i]


def _label_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the component `label` of each `node` in `edges`. Graphs that fit in one task avoid iterative joins."""
    edges, count = scratch.keep_counted(edges)
    if count > MAX_LINKS_PER_TASK:
        return connected_components(edges).select("node", "label")
    labels = edges.coalesce(1).mapInArrow(_union_find, "node long, label long")
    return broadcast_if_small(*scratch.keep_counted(labels))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch([nodes, nodes[parents]], names=["node", "label"])
