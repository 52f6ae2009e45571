"""A block-partitioned graph whose edges stay in place across supersteps, so only arrays of node values are shuffled.

Nodes are partitioned into *blocks* by ID, and each block holds the outgoing edges of its nodes. A block's *targets*
are the distinct destination nodes of those edges. Blocks exchange their target lists once; after that, values are
sent in the same order, without node IDs.
"""

import collections
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.sinks.scratch import ScratchSpace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds on the mean edges per block: enough to justify a task's overhead, and few enough to fit in its memory.
MIN_BLOCK_EDGES = 50_000
MAX_BLOCK_EDGES = 2_000_000

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "name": pa.string(),
        "dtype": pa.string(),
        "data": pa.binary(),
        "figure": pa.float64(),
    }
)
_MESSAGE_DDL = (
    "block int, sender int, name string, dtype string, data binary, figure double"
)

# (destination block ID, array name, array)
Message = tuple[int, str, np.ndarray]


class Block:
    """The named arrays stored in or received by one of `count` blocks."""

    def __init__(self, block_id: int, count: int, *message_tables: pa.Table):
        self.number, self.count = block_id, count
        self.received: dict[str, dict[int, np.ndarray]] = collections.defaultdict(dict)
        for row in sorted(
            (row for table in message_tables for row in table.to_pylist()),
            key=lambda row: row["sender"],
        ):
            self.received[row["name"]][row["sender"]] = np.frombuffer(
                row["data"], row["dtype"]
            )

    def __getitem__(self, name: str) -> np.ndarray:
        """Return the arrays called `name`, concatenated in sender order."""
        arrays = list(self.received[name].values())
        return arrays[0] if len(arrays) == 1 else np.concatenate(arrays)

    def keep(self, **arrays: np.ndarray) -> Iterator[Message]:
        return ((self.number, name, values) for name, values in arrays.items())

    def deal(
        self, name: str, values: np.ndarray, lengths: Sequence[int]
    ) -> Iterator[Message]:
        """Scatter `values` across the blocks as consecutive slices of the given `lengths`."""
        return (
            (block, name, chunk)
            for block, chunk in enumerate(np.split(values, np.cumsum(lengths)[:-1]))
        )

    def by_block(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct nodes sorted by block, the count per block, and each input node's index in that order."""
        unique_nodes, inverse = np.unique(nodes, return_inverse=True)
        block_ids = (unique_nodes >> 8) % self.count
        order = np.argsort(block_ids, kind="stable")
        return (
            unique_nodes[order],
            np.bincount(block_ids, minlength=self.count),
            np.argsort(order)[inverse],
        )


# A function that computes a block's outgoing messages, and the names of the static arrays it reads.
Superstep = tuple[Callable[[Block], Iterable[Message]], Sequence[str]]


class GraphBlocks:
    """Context manager that caches the `edges` (`src`, `dst`, `weight`) of an `IndexedGraph` in blocks.

    Each block holds these static arrays:

    - One per column of `nodes`, sorted by `node`.
    - `weight`, `source`, `target`: each edge's weight, index into the block's nodes, and index into its targets.
    - `num_targets`: the number of targets in each destination block.
    - `wanted`: the indices of the local nodes that each block targets, concatenated in block order.
    - `num_wanted`: the number of `wanted` entries for each block.
    """

    def __init__(
        self, nodes: DataFrame, edges: DataFrame, num_edges: int, scratch: ScratchSpace
    ):
        parallelism = min(
            scratch.spark.sparkContext.defaultParallelism, num_edges // MIN_BLOCK_EDGES
        )
        self._count = num_blocks = max(
            parallelism, math.ceil(num_edges / MAX_BLOCK_EDGES), 1
        )
        self._scratch = scratch

        def pack(key: tuple, block_nodes: pa.Table, block_edges: pa.Table) -> pa.Table:
            block = Block(key[0].as_py(), num_blocks)
            block_nodes = block_nodes.filter(
                block_nodes["node"].is_valid()
            ).drop_columns("block")
            return _serialize_messages(
                block, _pack_block(block, block_nodes, block_edges)
            )

        def with_block_id(rows: DataFrame, node_col: str) -> DataFrame:
            return rows.withColumn(
                "block",
                F.pmod(F.shiftright(node_col, 8), F.lit(num_blocks)).cast("int"),
            )

        # Add a placeholder row with a null node to each block so that empty blocks are created too.
        placeholders = scratch.spark.range(num_blocks, numPartitions=1).select(
            F.col("id").cast("int").alias("block")
        )
        nodes = with_block_id(nodes, "node").unionByName(
            placeholders, allowMissingColumns=True
        )
        edges = with_block_id(
            edges.select("src", "dst", F.col("weight").cast("double")), "src"
        )
        cogrouped = (
            self._dealt(nodes)
            .groupBy("block")
            .cogroup(self._dealt(edges).groupBy("block"))
        )
        packed = self._apply(
            cogrouped.applyInArrow(pack, _MESSAGE_DDL), [_index_requested_nodes]
        )
        self._fixed = (
            self._dealt(scratch.keep(packed))
            .sortWithinPartitions("block", "name")
            .persist()
        )
        self._fixed.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fixed.unpersist()

    def advance(
        self, messages: DataFrame | None, steps: Sequence[Superstep], metric_name: str
    ) -> tuple[DataFrame, float]:
        """Run the supersteps and return the last one's messages and the maximum scalar it sent as `metric_name`."""
        if messages is None:
            block_ids = self._scratch.spark.range(self._count, numPartitions=1).select(
                F.col("id").alias("block")
            )
            messages = block_ids.to(self._fixed.schema)
        # A single block only sends messages to itself, so no shuffle is needed between supersteps.
        for stage in [steps] if self._count == 1 else [[step] for step in steps]:
            names = sorted({name for _, input_names in stage for name in input_names})
            messages = self._apply(messages, [step_fn for step_fn, _ in stage], names)
        return self._scratch.keep_measured(
            messages, F.max(F.when(F.col("name") == metric_name, F.col("figure")))
        )

    def values(self, messages: DataFrame, name: str, data_type: str) -> DataFrame:
        """Return each `node` with its value from the array called `name`."""
        num_blocks = self._count

        def unpack(
            key: tuple, static_table: pa.Table, message_table: pa.Table
        ) -> pa.Table:
            block = Block(key[0].as_py(), num_blocks, static_table, message_table)
            return pa.table({"node": block["node"], name: block[name]})

        cogrouped = self._beside_fixed(messages.filter(F.col("name") == name), ["node"])
        return self._scratch.keep(
            cogrouped.applyInArrow(unpack, f"node long, {name} {data_type}")
        )

    def _apply(
        self,
        messages: DataFrame,
        step_fns: Sequence[Callable],
        names: Sequence[str] = (),
    ) -> DataFrame:
        num_blocks = self._count

        def run_steps(
            key: tuple, static_table: pa.Table, message_table: pa.Table
        ) -> pa.Table:
            message_table = (
                message_table
                if message_table["name"].null_count == 0
                else message_table.slice(0, 0)
            )
            for step_fn in step_fns:
                block = Block(key[0].as_py(), num_blocks, static_table, message_table)
                message_table = _serialize_messages(block, step_fn(block))
            return message_table

        if names:
            return self._beside_fixed(messages, names).applyInArrow(
                run_steps, _MESSAGE_DDL
            )
        grouped = self._dealt(messages).groupBy("block")
        return grouped.applyInArrow(
            lambda key, table: run_steps(key, table.slice(0, 0), table), _MESSAGE_DDL
        )

    def _beside_fixed(self, messages: DataFrame, names: Sequence[str]):
        static_arrays = self._fixed.filter(F.col("name").isin(*names))
        return static_arrays.groupBy("block").cogroup(
            self._dealt(messages).groupBy("block")
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._count, "block")


def _serialize_messages(block: Block, messages: Iterable[Message]) -> pa.Table:
    rows = [
        (
            receiver,
            block.number,
            name,
            values.dtype.str,
            values.tobytes(),
            None if values.ndim else float(values),
        )
        for receiver, name, values in messages
    ]
    return pa.table(list(map(list, zip(*rows))), schema=_MESSAGE_ARROW_SCHEMA)


def _pack_block(block: Block, nodes: pa.Table, edges: pa.Table) -> Iterator[Message]:
    nodes = nodes.sort_by("node")
    source_idx = np.searchsorted(nodes["node"].to_numpy(), edges["src"].to_numpy())
    targets, num_targets, target_idx = block.by_block(edges["dst"].to_numpy())
    order = np.argsort(source_idx * len(targets) + target_idx)
    yield from block.keep(
        **{name: nodes[name].to_numpy() for name in nodes.column_names}
    )
    yield from block.keep(
        source=source_idx[order].astype(np.int32),
        target=target_idx[order].astype(np.int32),
    )
    yield from block.keep(
        weight=edges["weight"].to_numpy()[order], num_targets=num_targets
    )
    yield from block.deal("wanted", targets, num_targets)


def _index_requested_nodes(block: Block) -> Iterator[Message]:
    requested_nodes = block.received.pop("wanted").values()
    yield from block.keep(**{name: block[name] for name in block.received})
    indices = np.searchsorted(
        block["node"], np.concatenate(list(requested_nodes))
    ).astype(np.int32)
    yield from block.keep(
        wanted=indices, num_wanted=np.array([len(nodes) for nodes in requested_nodes])
    )
