"""Connected and strongly connected components.

Both algorithms run to convergence, with no limit on path length. Nodes are ordered by hash rather than by name, so
a long chain converges in a logarithmic number of iterations regardless of how its nodes are named.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.operators.graphs import (
    IndexedGraph,
    relabel_edges,
    with_reverse_edges,
    compose_labels,
    with_endpoint_labels,
)
from tradetally.operators.joins import broadcast_if_small, join_lookup
from tradetally.sinks.scratch import ScratchSpace, materialize

_STEPS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with a `label` that identifies its connected component.

    Each iteration contracts every node into the minimum nearby node and drops the resulting self-loops,
    shrinking the graph by a constant factor (Boegeholz, Brand and Todor, 2020).
    """
    endpoints = ("src", "dst")
    with ScratchSpace(edges.sparkSession) as scratch:
        edges, label_maps = scratch.keep(edges.select(*endpoints)), []
        for seed in itertools.count():
            hashed_endpoints = (
                F.struct(
                    F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("node")
                )
                for endpoint in endpoints
            )
            min_node = F.min(F.least(*hashed_endpoints))["node"]
            min_neighbours = (
                with_reverse_edges(edges)
                .groupBy(F.col("src").alias("node"))
                .agg(min_node.alias("label"))
            )
            label_maps.append(
                scratch.keep(compose_labels([min_neighbours, min_neighbours]))
            )
            contracted = relabel_edges(edges, label_maps[-1]).filter(
                F.col("src") != F.col("dst")
            )
            edges, num_edges = scratch.keep_counted(
                contracted.select(
                    F.least(*endpoints).alias("src"),
                    F.greatest(*endpoints).alias("dst"),
                ).distinct()
            )
            if not num_edges:
                return materialize(compose_labels(label_maps))


def strong_components(edges: DataFrame) -> DataFrame:
    """Return `node` and a `label` that identifies its strongly connected component.

    Every node on a cycle with other nodes is included; the rest are either omitted or given a unique label.
    Each iteration finds every node's minimum upstream and downstream node. If the two are equal, that node is the
    component label. Edges whose endpoints differ in either minimum cannot be on a cycle and are dropped, which
    splits the remaining graph.
    """
    is_resolved = F.col("label.upstream") == F.col("label.downstream")
    with ScratchSpace(edges.sparkSession) as scratch:
        graph = IndexedGraph(
            edges.select("src", "dst").filter(F.col("src") != F.col("dst")), scratch
        )
        edges, num_edges = scratch.keep_counted(graph.edges)
        components = edges.toDF("node", "label").limit(0)
        while num_edges:
            edges, num_edges = scratch.keep_counted(_trim_sources_and_sinks(edges))
            if num_edges:
                labels = _propagate_min_labels(edges, scratch)
                components = components.union(
                    labels.filter(is_resolved).select("node", "label.upstream")
                )
                unresolved_edges = with_endpoint_labels(
                    edges, labels.filter(~is_resolved)
                )
                same_label_edges = unresolved_edges.filter(
                    F.col("src_label") == F.col("dst_label")
                )
                edges, num_edges = scratch.keep_counted(
                    same_label_edges.select("src", "dst")
                )
        return graph.with_names(components)


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of nodes with zero in-degree or zero out-degree."""
    internal_nodes = (
        with_reverse_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg((F.bool_or("forward") & ~F.bool_and("forward")).alias("label"))
        .filter("label")
    )
    return with_endpoint_labels(edges, internal_nodes).select("src", "dst")


def _propagate_min_labels(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Propagate the minimum node ID along the edges in both directions at once, until convergence."""
    join_keys = ["forward", "node"]
    # Add a self-loop to every node so that a single join both propagates and retains values.
    self_loops = with_reverse_edges(edges).select("src", "src").distinct()
    adjacency = broadcast_if_small(
        *scratch.keep_counted(
            with_reverse_edges(edges.union(self_loops)).withColumnRenamed("src", "node")
        )
    )
    forward = F.col("forward")
    min_node = F.col("lowest")
    is_self_loop = F.col("node") == F.col("dst")

    labels = adjacency.filter(is_self_loop).select(
        *join_keys, F.col("node").alias("lowest")
    )
    changed = True
    while changed:
        for _ in range(_STEPS_PER_CHECKPOINT):
            labels = (
                join_lookup(labels, adjacency, join_keys, "inner")
                .groupBy(forward, F.col("dst").alias("node"))
                .agg(
                    F.min(min_node).alias("lowest"),
                    F.min(F.when(is_self_loop, min_node)).alias("before"),
                )
            )
        checkpointed, changed = scratch.keep_measured(
            labels, F.count_if(min_node != F.col("before"))
        )
        # Pointer jumping: anything that reaches a node's minimum also reaches the node. This doubles the distance covered.
        pointers = checkpointed.select(forward, F.col("node").alias("via"), min_node)
        labels = join_lookup(
            checkpointed.select(*join_keys, min_node.alias("via")),
            pointers,
            ["forward", "via"],
        )

    def min_node_where(condition: Column) -> Column:
        return F.min(F.when(condition, min_node))

    label = F.struct(
        min_node_where(forward).alias("upstream"),
        min_node_where(~forward).alias("downstream"),
    )
    return checkpointed.groupBy("node").agg(label.alias("label"))
