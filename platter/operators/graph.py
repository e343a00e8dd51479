"""Connected components by hooking and pointer jumping.

In each round every node hooks onto its smallest neighbour, the resulting trees are flattened by
pointer jumping, and each tree becomes one node of a smaller graph. Whole runs of a chain collapse
per round, so the number of rounds grows with the logarithm of the graph, not with its longest
path. Each round's tables are stored in the session's shared folder, which keeps plans short and
survives the loss of an executor, and are removed at the end; the loop ends when no edge is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platter.session import finished, stored


def connected_components(edges: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """``(node, component)`` for every node on an edge; component is the smallest node reachable.

    Edges have no direction and may repeat; an edge from a node to itself only names the node, and
    edges with a null end are ignored.
    """
    return finished(lambda: _components(edges, left_col, right_col), "components")


def _components(edges: DataFrame, left_col: str, right_col: str) -> DataFrame:
    pairs = edges.select(F.col(left_col).alias("_a"), F.col(right_col).alias("_b")).dropna()
    labels = pairs.select(F.explode(F.array("_a", "_b")).alias("node")).distinct().withColumn("component", F.col("node"))
    labels = stored(labels, "labels")
    open_edges = _between(pairs)
    while not open_edges.isEmpty():
        parents = _flattened(_smallest_neighbour(open_edges))
        labels = stored(_relabelled(labels, "component", parents), "labels")
        open_edges = _between(_relabelled(_relabelled(open_edges, "_a", parents), "_b", parents))
    return labels


def _between(pairs: DataFrame) -> DataFrame:
    """The distinct edges that join two different nodes."""
    ordered = pairs.where("_a <> _b").select(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b"))
    return stored(ordered.distinct(), "edges")


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each node that has a smaller neighbour, with the smallest one as its parent."""
    return stored(edges.groupBy(F.col("_b").alias("_child")).agg(F.min("_a").alias("_parent")), "parents")


def _flattened(parents: DataFrame) -> DataFrame:
    """Point every node at the root of its tree, halving the depth each time."""
    while True:
        above = parents.select(F.col("_child").alias("_parent"), F.col("_parent").alias("_above"))
        jumped = parents.join(above, "_parent", "left").select(
            "_child", F.coalesce("_above", "_parent").alias("_parent"), F.col("_above").isNotNull().alias("_moved")
        )
        jumped = stored(jumped, "parents")
        parents = jumped.drop("_moved")
        if jumped.where("_moved").isEmpty():
            return parents


def _relabelled(df: DataFrame, col: str, parents: DataFrame) -> DataFrame:
    joined = df.join(parents, df[col] == parents["_child"], "left")
    return joined.withColumn(col, F.coalesce("_parent", col)).drop("_child", "_parent")


def membership_components(members: DataFrame, links: DataFrame, member_col: str, group_col: str) -> DataFrame:
    """``(member, component_id, component_size)``; component_id is the smallest member id in it.

    ``members`` lists every member (isolated ones form a component alone); ``links`` holds
    ``(member, group)`` pairs. Members are adjacent when they share a group; each group adds one
    edge per member, to its smallest member, never all pairs.
    """
    first = links.groupBy(group_col).agg(F.min(member_col).alias("_first"))
    found = connected_components(links.join(first, group_col), member_col, "_first")
    labels = members.select(member_col).join(found, F.col(member_col) == F.col("node"), "left")
    labels = labels.select(member_col, F.coalesce("component", member_col).alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "component_id").select(member_col, "component_id", "component_size")
