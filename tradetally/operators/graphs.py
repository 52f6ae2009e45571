"""Shared helpers for the graph algorithms. Edges have `src` and `dst` columns; label mappings have `node` and `label`."""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetally.operators.joins import join_lookup
from tradetally.sinks.scratch import ScratchSpace, materialize


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with `forward` marking the original."""
    both_directions = F.stack(
        F.lit(2), "src", "dst", F.lit(True), "dst", "src", F.lit(False)
    )
    return edges.select(
        both_directions.alias("src", "dst", "forward"),
        *edges.drop("src", "dst").columns,
    )


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `src_label` and `dst_label`, dropping edges with an unlabelled endpoint."""
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.select(
            F.col("node").alias(endpoint), F.col("label").alias(f"{endpoint}_label")
        )
        edges = join_lookup(edges, endpoint_labels, [endpoint], "inner")
    return edges


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    labelled = with_endpoint_labels(edges, labels).drop("src", "dst")
    return labelled.withColumnsRenamed({"src_label": "src", "dst_label": "dst"})


def compose_labels(label_maps: list[DataFrame]) -> DataFrame:
    """Compose successive label mappings, where the labels of one are the nodes of the next."""

    def compose(acc: DataFrame, label_map: DataFrame) -> DataFrame:
        final_labels = acc.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        return join_lookup(label_map, final_labels, ["label"]).select(
            "node", F.coalesce("final", "label").alias("label")
        )

    return functools.reduce(compose, reversed(label_maps))


def summarize_groups(labels: DataFrame) -> DataFrame:
    """Return one row per `label`, with its `smallest` node and its `size`."""
    return labels.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )


class IndexedGraph:
    """A graph whose `nodes` and `edges` use 64-bit IDs instead of names, making each iteration cheaper.

    An ID is the hash of the name, with the low byte replaced by a counter that resolves rare collisions in the
    remaining bytes. IDs are therefore unique, pseudorandomly ordered, and deterministic across runs.
    """

    def __init__(self, edges: DataFrame, scratch: ScratchSpace):
        hash_prefix = F.xxhash64("node").bitwiseAND(~0xFF)
        node_id = hash_prefix + (
            F.row_number().over(Window.partitionBy(hash_prefix).orderBy("node")) - 1
        )
        names = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        self._numbers = scratch.keep(names.withColumn("label", node_id))
        self.nodes = self._numbers.select(F.col("label").alias("node"))
        self.edges = relabel_edges(edges, self._numbers)

    def with_names(self, rows: DataFrame) -> DataFrame:
        """Map each `node` ID back to its name and materialize the result so that it outlives the scratch space."""
        names = self._numbers.toDF("name", "node")
        return materialize(
            rows.join(names, "node").withColumn("node", F.col("name")).drop("name")
        )
