"""Flatten and roll up a parent-child hierarchy of any depth, handling orphans and cycles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrata.operators.lookup import lookup_join
from popstrata.workspace import MeasuredCheckpoint, measure, side_by_side, spill


def ancestor_paths(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Compute the ancestor path of every node, given one row per node.

    Returns ``node_col``, ``path`` (the node, then its ancestors in the table, nearest first, without
    duplicates) and ``walk_end``: 'root' for a null parent, 'orphan' for a missing one, or 'cycle'
    for one already visited.

    Most nodes are leaves, which need only a single join to their parent's completed path.
    """
    initial_paths = _init_paths(nodes, node_col, parent_col)
    return _extend_paths(
        initial_paths, _parent_paths(nodes, node_col, parent_col), node_col
    ).drop("next")


def subtree_sums(
    nodes: DataFrame,
    node_col: str,
    parent_col: str,
    amounts: DataFrame,
    sum_by_node: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, MeasuredCheckpoint]:
    """Roll up each node's ``amounts`` to all its ancestors. ``sum_by_node`` sums by ``node_col``.

    Returns the sums, including each node's own amount, and the nodes on cycles, with ``cycle`` set
    to the cycle's smallest node. Sums for nodes on a cycle are undefined; all others are exact.

    Uses pointer jumping: after k iterations a node holds the sum of 2^k levels and points 2^k levels
    up. The transitive closure is never built, and a depth of a million takes twenty iterations.
    """
    node_ids = nodes.select(F.col(node_col).alias("_up"))
    edges = nodes.select(
        node_col, F.col(parent_col).alias("_up"), F.col(node_col).alias("cycle")
    )
    # Keep only the paths that still point to an existing ancestor.
    paths = measure(lookup_join(edges, node_ids, ["_up"], "semi"), store=spill)
    sums = spill(amounts)

    def propagate_sums() -> DataFrame:
        pointers = paths.narrowed(paths.frame.select(node_col, "_up"))
        propagated = lookup_join(sums, pointers, [node_col], "inner").withColumn(
            node_col, F.col("_up")
        )
        return spill(sum_by_node(sums.unionByName(propagated.drop("_up"))))

    def double_paths() -> MeasuredCheckpoint:
        current = paths.frame.select(node_col, "_up", "cycle")
        joined = lookup_join(
            current,
            paths.narrowed(current.toDF("_up", "_further", "_met")),
            ["_up"],
            "inner",
        )
        min_node = F.least("cycle", "_met")
        min_changed = F.col("_met") < F.col("cycle")
        extended = joined.select(node_col, "_further", min_node, min_changed).toDF(
            *current.columns, "_is_news"
        )
        return measure(extended, flag=F.col("_is_news"), store=spill)

    endpoint_count = None
    while paths.row_count:
        # Once doubling stops reducing the distinct endpoints, they are exactly the nodes on cycles.
        previous_count = endpoint_count
        endpoint_count = paths.frame.select("_up").distinct().count()
        if endpoint_count == previous_count and not paths.flagged_count:
            break
        sums, paths = side_by_side(nodes.sparkSession, [propagate_sums, double_paths])
    cycle_nodes = paths.frame.select(F.col("_up").alias(node_col)).distinct()
    return sums, measure(
        paths.frame.join(cycle_nodes, node_col, "semi").select(node_col, "cycle")
    )


def _parent_paths(
    nodes: DataFrame, node_col: str, parent_col: str
) -> MeasuredCheckpoint:
    """Compute :func:`ancestor_paths` for non-leaf nodes only.

    Each iteration extends an incomplete path with the path of its next node, doubling its length,
    so a depth of a thousand takes ten joins.
    """
    parents = nodes.join(
        nodes.select(F.col(parent_col).alias(node_col)).distinct(), node_col, "semi"
    )
    is_incomplete = F.isnull("walk_end")
    paths = measure(_init_paths(parents, node_col, parent_col), flag=is_incomplete)
    while paths.flagged_count:
        paths = measure(_extend_paths(paths.frame, paths, node_col), flag=is_incomplete)
    return paths


def _init_paths(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    walk_end = F.when(F.isnull(parent_col), "root").when(
        F.col(parent_col) == F.col(node_col), "cycle"
    )
    paths = nodes.select(node_col, F.array(node_col), parent_col, walk_end)
    return paths.toDF(node_col, "path", "next", "walk_end")


def _extend_paths(
    paths: DataFrame, known_paths: MeasuredCheckpoint, node_col: str
) -> DataFrame:
    """Extend each incomplete path with its ``next`` node's path from ``known_paths``."""
    path_struct = F.struct("path", "next", "walk_end")
    suffixes = known_paths.frame.select(node_col, path_struct).toDF("reached", "onward")
    # A completed path joins on its own node, which leaves it unchanged and avoids key skew.
    join_key = F.when(F.isnull("walk_end"), F.col("next")).otherwise(F.col(node_col))
    joined = lookup_join(
        paths.withColumn("reached", join_key),
        known_paths.narrowed(suffixes),
        ["reached"],
    )
    # Every node after the first repeat is also a repeat, so deduplicating truncates the path there.
    path = F.coalesce(F.array_distinct(F.concat("path", "onward.path")), "path")
    walk_end = (
        F.when(F.isnotnull("walk_end"), F.col("walk_end"))
        .when(F.isnull("onward"), "orphan")
        .when(F.array_contains("path", F.col("onward.next")), "cycle")
        .otherwise(F.col("onward.walk_end"))
    )
    return joined.withColumn("path", path).select(
        node_col, "path", "onward.next", walk_end.alias("walk_end")
    )
