"""Louvain community detection for weighted graphs (Blondel, Guillaume, Lambiotte and Lefebvre, 2008)."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.operators.components import connected_components
from tradetally.operators.graph_blocks import Block, GraphBlocks, Message
from tradetally.operators.graphs import (
    IndexedGraph,
    relabel_edges,
    with_reverse_edges,
    compose_labels,
)
from tradetally.operators.joins import join_lookup
from tradetally.sinks.scratch import ScratchSpace

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Added to each connected component's total weight to avoid splitting small, isolated components.
_BACKGROUND_WEIGHT = 100
# Minimum gain for a move, as a fraction of the node's degree. Well above floating-point error.
_MIN_GAIN = 1e-9
# After this many sweeps, moves are too sparse to conflict, so throttling all of them only slows convergence.
_MAX_PARALLEL_SWEEPS = 40
_SWEEPS_PER_CHECKPOINT = 5
_HASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each `node` with its community `label`, given undirected edges with `src`, `dst` and `weight`.

    Nodes move to the neighbouring community with the highest modularity gain until no move improves modularity.
    Each community is then contracted into one node, and the process repeats until nothing merges. Modularity is
    computed per connected component, so unrelated nodes never affect a component's communities.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        graph = IndexedGraph(edges.select("src", "dst", "weight"), scratch)
        level_edges, num_edges = scratch.keep_counted(
            _sum_edge_weights(with_reverse_edges(graph.edges))
        )
        degrees = level_edges.groupBy(F.col("src").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        components = degrees.join(
            connected_components(level_edges.filter(F.col("src") <= F.col("dst"))),
            "node",
        )
        totals = components.groupBy("label").agg(
            (F.sum("degree") + _BACKGROUND_WEIGHT).alias("total")
        )
        nodes, labels_by_level = join_lookup(components, totals, ["label"]), []
        while True:
            nodes = scratch.keep(nodes.select("node", "degree", "total"))
            labels, any_moved = _run_local_moving(
                nodes,
                level_edges.filter(F.col("src") != F.col("dst")),
                num_edges,
                scratch,
            )
            labels_by_level.append(labels)
            if not any_moved:
                return graph.with_names(compose_labels(labels_by_level))
            inter_community_edges = relabel_edges(level_edges, labels).filter(
                F.col("src") != F.col("dst")
            )
            level_edges, num_edges = scratch.keep_counted(
                _sum_edge_weights(inter_community_edges)
            )
            members = nodes.join(labels, "node")
            communities = members.groupBy(F.col("label").alias("node"), "total").agg(
                F.sum("degree").alias("degree")
            )
            nodes = communities.join(
                level_edges.select(F.col("src").alias("node")).distinct(), "node"
            )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )


def _run_local_moving(
    nodes: DataFrame, edges: DataFrame, num_edges: int, scratch: ScratchSpace
) -> tuple[DataFrame, bool]:
    """Run the local moving phase to convergence, and return the labels and whether any node found a better community.

    Edges stay in their blocks; each sweep shuffles only labels and community degrees. Convergence is confirmed by
    a full sweep over all nodes.
    """
    move_step = (_move_nodes, ("node", "degree", "total", "source", "target", "weight"))
    sweep_steps = [
        (_send_neighbour_labels, ("wanted", "num_wanted")),
        move_step,
        (_sum_community_degrees, ()),
    ] * _SWEEPS_PER_CHECKPOINT
    init_steps = [
        (_init_singleton_communities, ("node", "degree")),
        (_sum_community_degrees, ()),
    ]
    with GraphBlocks(nodes, edges, num_edges, scratch) as blocks:
        messages, sweeps_needed = blocks.advance(
            None, init_steps + sweep_steps, "sweeps_needed"
        )
        while not sweeps_needed:
            messages, sweeps_needed = blocks.advance(
                messages, sweep_steps, "sweeps_needed"
            )
        return blocks.values(messages, "label", "long"), sweeps_needed > 1


def _init_singleton_communities(block: Block) -> Iterator[Message]:
    num_nodes = len(block["node"])
    yield from block.keep(
        sweeps=np.array([0]),
        all_chose=np.array([False]),
        late_moves=np.zeros(num_nodes, np.int32),
    )
    yield from _send_partial_degrees(block, block["node"], np.ones(num_nodes, bool))


def _send_partial_degrees(
    block: Block, label: np.ndarray, is_active: np.ndarray
) -> Iterator[Message]:
    """Send each community's partial degree sum to the block that owns its label, and the active node count to all."""
    labels, lengths, label_index = block.by_block(label)
    yield from block.keep(
        labels=labels, place=_downcast_indices(label_index), restless=is_active
    )
    yield from block.deal("reported", labels, lengths)
    yield from block.deal(
        "reported_degree", np.bincount(label_index, block["degree"]), lengths
    )
    yield from (
        (block_id, "census", np.array([is_active.sum(), len(is_active)]))
        for block_id in range(block.count)
    )


def _carry_state(block: Block, *extra_keys: str) -> Iterator[Message]:
    return block.keep(
        **{
            key: block[key]
            for key in (
                "labels",
                "place",
                "restless",
                "sweeps",
                "late_moves",
                *extra_keys,
            )
        }
    )


def _sum_community_degrees(block: Block) -> Iterator[Message]:
    """Sum partial degrees per community, return the totals to the sending blocks and check for convergence."""
    community = np.unique(block["reported"], return_inverse=True)[1]
    degrees = np.bincount(community, block["reported_degree"])[community]
    yield from block.deal(
        "label_degree", degrees, list(map(len, block.received["reported"].values()))
    )
    num_active, num_nodes = block["census"].reshape(-1, 2).sum(axis=0)
    has_converged = block["all_chose"][0] and not num_active
    yield from block.keep(restless_share=num_active / max(num_nodes, 1))
    yield from block.keep(sweeps_needed=block["sweeps"][0] * has_converged)
    if has_converged:
        yield from block.keep(label=block["labels"][block["place"]])
    yield from _carry_state(block)


def _send_neighbour_labels(block: Block) -> Iterator[Message]:
    """Send each block the community labels, community degrees and active flags of its target nodes."""
    yield from _carry_state(block, "label_degree", "restless_share", "sweeps_needed")
    if not block["sweeps_needed"][0]:
        degrees = block["label_degree"]
        for block_id, _, requested_nodes in block.deal(
            "wanted", block["wanted"], block["num_wanted"]
        ):
            label_indices, candidate_indices = np.unique(
                block["place"][requested_nodes], return_inverse=True
            )
            yield block_id, "options", block["labels"][label_indices]
            yield block_id, "option_degree", degrees[label_indices]
            yield block_id, "target_option", _downcast_indices(candidate_indices)
            yield block_id, "target_restless", block["restless"][requested_nodes]


def _move_nodes(block: Block) -> Iterator[Message]:
    """Move a pseudorandom sample of the active nodes, i.e. those with a better community available.

    Sampling prevents simultaneous moves from oscillating forever. In early sweeps, the move probability decays with
    each sweep, and once few nodes are active, only they and their neighbours are re-evaluated. In later sweeps, all
    nodes are evaluated, and each node backs off according to its own move count.
    """
    node = block["node"]
    label = block["labels"][block["place"]]
    sweep = int(block["sweeps"][0])
    if block["sweeps_needed"][0]:
        yield from block.keep(
            sweeps=block["sweeps"],
            all_chose=np.array([True]),
            late_moves=block["late_moves"],
        )
        yield from _send_partial_degrees(block, label, block["restless"])
        return

    is_late_sweep = sweep >= _MAX_PARALLEL_SWEEPS
    is_full_sweep = is_late_sweep or not 0 < block["restless_share"][0] < 0.05
    edge_mask = slice(None)
    if not is_full_sweep:
        frontier = block["restless"].copy()
        frontier[block["source"][block["target_restless"][block["target"]]]] = True
        edge_mask = frontier[block["source"]]
    best_label = _best_labels(block, label, edge_mask)
    move_probability = (
        1 / (1 + block["late_moves"] / 4) if is_late_sweep else 0.8 / (1 + sweep / 40)
    )
    should_move = (best_label != label) & (
        _xxhash64(node, sweep) % (1 << 30) < (1 << 30) * move_probability
    )
    late_moves = block["late_moves"] + (should_move & is_late_sweep)
    yield from block.keep(
        sweeps=np.array([sweep + 1]),
        all_chose=np.array([is_full_sweep]),
        late_moves=late_moves,
    )
    yield from _send_partial_degrees(
        block, np.where(should_move, best_label, label), best_label != label
    )


def _best_labels(
    block: Block, label: np.ndarray, edge_mask: np.ndarray | slice
) -> np.ndarray:
    """Return each node's highest-gain community among its own and those adjacent via the selected edges.

    Ties are broken by label hash.
    """
    candidates, inverse = np.unique(block["options"], return_inverse=True)
    candidate_degree = np.zeros(len(candidates))
    candidate_degree[inverse] = block["option_degree"]
    offsets = np.cumsum([0, *map(len, block.received["options"].values())])
    received_indices = block.received["target_option"].values()
    target_candidate = np.concatenate(
        [
            inverse[offset:][indices]
            for offset, indices in zip(offsets, received_indices)
        ]
    )

    pairs = (
        block["source"][edge_mask].astype(np.int64) << 32
        | target_candidate[block["target"][edge_mask]]
    )
    order = np.argsort(pairs, kind="stable")
    group_starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    weight = np.add.reduceat(block["weight"][edge_mask][order], group_starts)
    pairs = pairs[order[group_starts]]
    source = pairs >> 32
    candidate = pairs & 0xFFFFFFFF

    degree = block["degree"]
    total = block["total"]
    is_current = candidates[candidate] == label[source]
    other_members_degree = block["label_degree"][block["place"]] - degree
    current_gain = (
        np.bincount(source[is_current], weight[is_current], len(label))
        - degree * other_members_degree / total
    )
    gain = (
        weight
        - degree[source] * candidate_degree[candidate] / total[source]
        - degree[source] * _MIN_GAIN
    )
    is_improving = ~is_current & (gain >= current_gain[source])
    movable_nodes = np.unique(source[is_improving])
    source = np.concatenate([source[is_improving], movable_nodes])
    eligible_labels = np.concatenate(
        [candidates[candidate[is_improving]], label[movable_nodes]]
    )
    order = np.lexsort(
        (
            _xxhash64(eligible_labels),
            np.concatenate([gain[is_improving], current_gain[movable_nodes]]),
            source,
        )
    )
    best_indices = order[np.flatnonzero(np.diff(source[order], append=-1))]
    best_label = label.copy()
    best_label[source[best_indices]] = eligible_labels[best_indices]
    return best_label


def _downcast_indices(indices: np.ndarray) -> np.ndarray:
    return indices.astype(np.min_scalar_type(indices.max(initial=0)))


def _xxhash64(numbers: np.ndarray, salt: int | None = None) -> np.ndarray:
    """Hash 64-bit integers, followed by an optional 32-bit salt, with XXH64. Results match `F.xxhash64`."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _HASH_PRIMES)

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << np.uint64(bits) | values >> np.uint64(64 - bits)

    def avalanche(values: np.ndarray) -> np.ndarray:
        values = (values ^ values >> np.uint64(33)) * prime2
        values = (values ^ values >> np.uint64(29)) * prime3
        return values ^ values >> np.uint64(32)

    acc = (prime5 + np.uint64(42 + 8)) ^ rotate_left(
        numbers.view(np.uint64) * prime2, 31
    ) * prime1
    hashes = avalanche(rotate_left(acc, 27) * prime1 + prime4)
    if salt is not None:
        acc = (hashes + prime5 + np.uint64(4)) ^ np.array([salt], np.uint64) * prime1
        hashes = avalanche(rotate_left(acc, 23) * prime2 + prime3)
    return hashes.view(np.int64)
