"""Connected components by iterative graph contraction.

Each iteration shuffles the edges by node, and every task labels the components of its local edges.
Where tasks label a node differently, those labels form the edges of the next, smaller graph. Labels
are chosen by a hash that is reseeded each iteration, so even a long chain shrinks geometrically
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstrata.operators.lookup import lookup_join
from popstrata.workspace import checkpoint, measure

# Arrow batches a task processes at once, to bound memory. The next iteration merges across chunks.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node.

    The component ID is an arbitrary node in the component. Edges are undirected, and those with a
    null endpoint are ignored.
    """
    edges = (
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(src_col, dst_col)
        .toDF("node", "other")
    )
    levels = []
    for level in count():
        local_labels = checkpoint(_label_local_components(edges, seed=level))
        labels = measure(
            local_labels.groupBy("node").agg(
                F.min("label").alias("component"),
                (F.min("label") != F.max("label")).alias("is_disputed"),
            ),
            flag=F.col("is_disputed"),
        )
        levels.append(labels.frame.select("node", "component"))
        if not labels.flagged_count:
            break
        # A node has one label per task that processed it, so this join has no skewed keys.
        edges = (
            local_labels.join(labels.frame.filter("is_disputed"), "node")
            .filter(F.col("label") != F.col("component"))
            .select(F.col("label").alias("node"), F.col("component").alias("other"))
            .distinct()
        )

    components = levels.pop()
    for finer_labels in reversed(levels):
        merged = lookup_join(
            finer_labels, components.toDF("component", "coarser"), ["component"]
        )
        components = merged.select(
            "node", F.coalesce("coarser", "component").alias("component")
        )
    return components


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node`` and ``label``, the node with the lowest hash in its task-local component."""

    def find_component_roots(
        num_nodes: int, src: np.ndarray, dst: np.ndarray
    ) -> np.ndarray:
        parents = np.arange(num_nodes)
        while (parents[src] != parents[dst]).any():
            roots = parents[src], parents[dst]
            np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        return parents

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(table["node"].chunks + table["other"].chunks)
            encoded = endpoints.dictionary_encode()
            hashes = np.empty(len(encoded.dictionary), np.int64)
            hashes[encoded.indices] = np.concatenate(
                [table["node_hash"], table["other_hash"]]
            )
            hash_order = np.argsort(hashes)
            nodes = encoded.dictionary.take(hash_order)
            roots = find_component_roots(
                len(nodes), *np.split(np.argsort(hash_order)[encoded.indices], 2)
            )
            yield pa.record_batch([nodes, nodes.take(roots)], names=["node", "label"])

    def hash_column(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column).alias(f"{column}_hash")

    node_type = edges.schema["node"].dataType.simpleString()
    symmetric_edges = F.stack(F.lit(2), "node", "other", "other", "node").alias(
        "node", "other"
    )
    # Rebalancing co-locates a node's edges but lets Spark split those of a high-degree node.
    return (
        edges.select(symmetric_edges)
        .hint("rebalance", "node")
        .select("node", "other", hash_column("node"), hash_column("other"))
        .mapInArrow(label_batches, f"node {node_type}, label {node_type}")
    )
