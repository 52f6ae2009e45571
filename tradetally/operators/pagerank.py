"""Weighted PageRank with a guaranteed error bound on every score."""

import math
import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.operators.graph_blocks import Block, GraphBlocks, Message
from tradetally.operators.graphs import IndexedGraph
from tradetally.sinks.scratch import ScratchSpace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS_PER_CHECKPOINT = 10
_STEP_INPUTS = ("node", "source", "target", "weight", "num_targets", "wanted")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Return each `node` with its `score`, given edges with `src`, `dst` and a positive `weight`. Scores sum to 1.

    Dangling nodes distribute their score uniformly over all nodes. That only rescales the solution of
    mass = 1 + damping * inflow, so supersteps need no global sum and scores are normalized once at the end. Mass
    increases monotonically, and once no node's delta in a superstep exceeds `tolerance`, every score is within
    that relative error.

    Edges stay in their blocks. Each superstep propagates the previous one's deltas as one sum per target node and
    source block, rounded down to a precision of about a millionth of the tolerance.
    """
    precision = 2.0 ** (
        math.floor(math.log2(max(tolerance, sys.float_info.epsilon))) - 20
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        graph = IndexedGraph(edges.select("src", "dst", "weight"), scratch)
        update_steps = [
            (lambda block: _update_scores(block, damping, precision), _STEP_INPUTS)
        ] * _STEPS_PER_CHECKPOINT
        init_step = (
            lambda block: _init_scores(block, damping, precision),
            _STEP_INPUTS,
        )
        with GraphBlocks(
            graph.nodes, *scratch.keep_counted(graph.edges), scratch
        ) as blocks:
            messages, max_delta = blocks.advance(
                None, [init_step, *update_steps], "gain"
            )
            while max_delta and max_delta > tolerance:
                messages, max_delta = blocks.advance(messages, update_steps, "gain")
            masses = blocks.values(messages, "mass", "double")
        total_mass = masses.agg(F.sum("mass")).first()[0]
        return graph.with_names(
            masses.select("node", (F.col("mass") / F.lit(total_mass)).alias("score"))
        )


def _update_scores(block: Block, damping: float, precision: float) -> Iterator[Message]:
    partial_sums = [
        byte_planes.reshape(8, -1).T.copy().view(np.float64).ravel()
        for byte_planes in block.received["inflow"].values()
    ]
    delta = np.bincount(
        block["wanted"], np.concatenate(partial_sums), len(block["node"])
    )
    yield from block.keep(mass=block["mass"] + delta, gain=np.max(delta, initial=0))
    yield from _send_contributions(block, delta, damping, precision)


def _init_scores(block: Block, damping: float, precision: float) -> Iterator[Message]:
    mass = np.ones(len(block["node"]))
    yield from block.keep(mass=mass)
    yield from _send_contributions(block, mass, damping, precision)


def _send_contributions(
    block: Block, delta: np.ndarray, damping: float, precision: float
) -> Iterator[Message]:
    source_idx = block["source"]
    weight = np.fmax(block["weight"], 0.0)
    out_weight = np.bincount(source_idx, weight, len(delta))
    transition_prob = weight / np.where(out_weight > 0, out_weight, 1.0)[source_idx]
    contributions = (
        np.floor(
            np.bincount(
                block["target"], (damping * delta)[source_idx] * transition_prob
            )
            / precision
        )
        * precision
    )
    # As deltas shrink, more of their low-order bytes are zero. Splitting them into byte planes makes those compress well.
    for receiver, name, partial_sums in block.deal(
        "inflow", contributions, block["num_targets"]
    ):
        yield receiver, name, partial_sums.view(np.uint8).reshape(-1, 8).T.ravel()
