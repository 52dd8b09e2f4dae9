"""Relational views of the node table: edges, leaves, families, paths and summaries.

The tree is a table keyed by ``path`` with ``node_id``/``parent_id`` links,
so every walk is an equi-join or an aggregation over exploded path prefixes
(at most K + 1 rows per node).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.display import node_fill_color, node_label, path_hash, type_color
from ..functions.render import prefix_paths
from .prune import tree_leaves


def parent_edges(nodes: DataFrame) -> DataFrame:
    """One edge per non-root node: ``child_id``, ``parent_id`` and the child's colour."""
    return nodes.where(F.col("depth") > 0).select(
        F.col("node_id").alias("child_id"),
        "parent_id",
        type_color("profile_type").alias("color"),
    )


def leaves(nodes: DataFrame) -> DataFrame:
    """Non-root nodes without children: ``node_id``, ``depth``, ``profile_type``."""
    return tree_leaves(nodes).select("node_id", "depth", "profile_type")


def child_summary(nodes: DataFrame) -> DataFrame:
    """Per parent of at least one leaf: child count, whether all are leaves, sorted distinct child types."""
    leaf_ids = tree_leaves(nodes).select("node_id").withColumn("_leaf", F.lit(True))
    children = (
        nodes.where(F.col("depth") > 0)
        .join(leaf_ids, "node_id", "left")
        .withColumn("_leaf", F.coalesce("_leaf", F.lit(False)))
    )
    return (
        children.groupBy("parent_id")
        .agg(
            F.count(F.lit(1)).alias("children"),
            F.bool_and("_leaf").alias("all_leaves"),
            F.bool_or("_leaf").alias("_any_leaf"),
            F.array_sort(F.collect_set("profile_type")).alias("child_types"),
        )
        .where("_any_leaf")
        .select("parent_id", "children", "all_leaves", "child_types")
    )


def leaf_paths(tree: DataFrame) -> DataFrame:
    """For each non-root leaf: one row per node from the root (step 0) down to the leaf."""
    steps = tree_leaves(tree).select(
        F.col("node_id").alias("leaf_id"),
        F.posexplode(prefix_paths("path", "depth")).alias("step", "path"),
    )
    on_path = tree.select("path", "node_id", "key")
    return steps.join(on_path, "path").select("leaf_id", F.col("step").cast("int").alias("step"), "node_id", "key")


def layer_row_number(nodes: DataFrame) -> DataFrame:
    """Position of each non-root node within its layer, from 1, in node order.

    Node ids are consecutive within a depth, so the position is the id minus
    the layer's smallest id plus 1; the per-depth minimum has at most K rows.
    """
    firsts = nodes.groupBy("depth").agg(F.min("node_id").alias("_first"))
    return (
        nodes.where(F.col("depth") > 0)
        .join(F.broadcast(firsts), "depth")
        .select("path", "depth", (F.col("node_id") - F.col("_first") + 1).cast("int").alias("layer_row"))
    )


def node_colors(nodes: DataFrame) -> DataFrame:
    """``node_id`` and ``fillcolor`` per node."""
    return nodes.select("node_id", node_fill_color("depth", "profile_type").alias("fillcolor"))


def node_labels(nodes: DataFrame) -> DataFrame:
    """``node_id`` and the multi-line display ``label`` per node."""
    return nodes.select(
        "node_id",
        node_label(F.col("node_id"), F.col("key"), F.col("hit_percentage"), F.col("refusal_percentage"),
                   F.col("total_count"), F.col("depth")).alias("label"),
    )


def node_hashes(nodes: DataFrame, feature_names: list[str] | tuple[str, ...]) -> DataFrame:
    """``node_id`` and the stable ``path_hash`` per node."""
    return nodes.select("node_id", path_hash(feature_names, F.col("path"), F.col("depth")).alias("path_hash"))


def tree_summary(stages: dict[str, DataFrame], profiles: DataFrame | None = None) -> DataFrame:
    """Node counts per stage and depth; profile rows count at their number of features."""
    parts = [df.groupBy("depth").count().withColumn("stage", F.lit(name)) for name, df in stages.items()]
    if profiles is not None:
        parts.append(
            profiles.groupBy(F.size("features").cast("int").alias("depth")).count().withColumn("stage", F.lit("profiles"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("depth").cast("int").alias("depth"), F.col("count").cast("bigint").alias("nodes"))

