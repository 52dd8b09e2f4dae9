"""Pruning the node table without iteration.

Pruning repeats two rules until neither applies: remove every ``inbetween``
leaf, and remove all children of a node of depth >= m when every child is a
leaf of that node's type.  A rule that applies keeps applying until its nodes
are gone, so the fixpoint can be stated directly:

* live: the node or one of its descendants is decisive (chance or risk);
* uniform: live, and all live nodes of its subtree, itself included, share one type;
* collapsible: uniform with depth >= m;
* pruned tree: live nodes whose parent is not collapsible;
* profiles: collapsible nodes whose parent is not collapsible;
* filtered tree: profiles and their ancestors.

Each definition is an aggregation over exploded path prefixes (at most K + 1
rows per node) followed by equi-joins on the path, so the work is a fixed
number of shuffles whatever the tree's shape.  Statistics are never
recomputed: the outputs are subsets of the node table's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.render import parent_path, prefix_paths
from ..functions.stats import is_decisive


def ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Distinct paths of the given nodes and all their ancestors, root included."""
    return nodes.select(F.explode(prefix_paths("path", "depth")).alias("path")).distinct()


def live_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes that are decisive or have a decisive descendant.

    This is also the fixpoint of the first rule alone (drop ``inbetween``
    leaves, cascading upward); the root stays only when some node is decisive.
    """
    decisive = nodes.where(is_decisive("profile_type"))
    return nodes.join(ancestor_paths(decisive), "path", "left_semi")


def collapsible_paths(live: DataFrame, min_depth: int) -> DataFrame:
    """Paths of live nodes of depth >= ``min_depth`` whose live subtree has one type."""
    exploded = live.select(
        F.explode(
            F.filter(prefix_paths("path", "depth"), lambda p: F.size(p) >= F.lit(min_depth))
        ).alias("path"),
        "profile_type",
    )
    return (
        exploded.groupBy("path")
        .agg(F.min("profile_type").alias("_lo"), F.max("profile_type").alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select("path")
    )


def _without_collapsible_parent(candidates: DataFrame, collapsible: DataFrame) -> DataFrame:
    blocked = collapsible.select(F.col("path").alias("_parent_path"))
    keyed = candidates.withColumn("_parent_path", parent_path("path", "depth"))
    return keyed.join(blocked, "_parent_path", "left_anti").drop("_parent_path")


def prune_tree(nodes: DataFrame, min_depth: int) -> DataFrame:
    """The pruned tree: live nodes whose parent is not collapsible (root kept when live)."""
    live = live_nodes(nodes)
    return _without_collapsible_parent(live, collapsible_paths(live, min_depth))


def profile_nodes(nodes: DataFrame, min_depth: int) -> DataFrame:
    """Collapsible nodes whose parent is not collapsible: the leaves that become profiles."""
    live = live_nodes(nodes)
    collapsible = collapsible_paths(live, min_depth)
    return _without_collapsible_parent(live.join(collapsible, "path", "left_semi"), collapsible)


def tree_leaves(tree: DataFrame) -> DataFrame:
    """Non-root nodes of ``tree`` that are no node's parent.

    Parent ids repeat once per child (the root's once per first-level
    group), so they are made distinct first: a partially aggregated shuffle
    whose partitioning the anti join reuses.
    """
    parents = tree.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("node_id")).distinct()
    return tree.where(F.col("depth") > 0).join(parents, "node_id", "left_anti")


def filter_min_depth(pruned: DataFrame, min_depth: int) -> DataFrame:
    """Remove leaves shallower than ``min_depth`` and every ancestor left without children.

    In a pruned tree the leaves of depth >= m are exactly the profiles, so
    this keeps those leaves and their ancestors, root included.
    """
    deep_leaves = tree_leaves(pruned).where(F.col("depth") >= F.lit(min_depth))
    return pruned.join(ancestor_paths(deep_leaves), "path", "left_semi")


def collapse_uniform(nodes: DataFrame, min_depth: int) -> DataFrame:
    """The second rule alone: drop the subtree below a node of depth >= m that is all one type.

    A node goes exactly when a proper ancestor of depth >= m has every node
    of its subtree, ``inbetween`` ones included, of that ancestor's type.
    """
    exploded = nodes.select(
        F.explode(
            F.filter(prefix_paths("path", "depth"), lambda p: F.size(p) >= F.lit(min_depth))
        ).alias("path"),
        "profile_type",
    )
    uniform = (
        exploded.groupBy("path")
        .agg(F.min("profile_type").alias("_lo"), F.max("profile_type").alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select("path")
    )
    # A node is removed when any proper ancestor is uniform; the highest such
    # ancestor's children are all uniform too, so checking the parent suffices.
    return _without_collapsible_parent(nodes, uniform)
