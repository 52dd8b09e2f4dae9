"""Merkle manifest of a dataset: one digest for each row, each group and the whole, and a proof for every row.

The rows of a group are the leaves of a tree in which 16 neighbours make a node of the next level; the
groups' own digests are the leaves of one more tree.  Digests are SHA-256 in lower-case hex, and a node is
the digest of its children's digests, put together as text.

Only every second level is kept.  A proof needs the siblings on all levels, so the aligned subtree of 256
stored nodes around it is worked out again, gives the siblings of all its members and is dropped.  No task
holds more than one such subtree at a time, and siblings of higher levels are handed down once per subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.llm.storage import stored
from cohortree.session import with_sequential_id

RUN = 16
#: Stored nodes in a subtree: two levels of runs.
SUBTREE = RUN * RUN
#: Groups are sent to every task as long as their names and places take so many bytes.
MAX_BROADCAST_BYTES = 16_000_000
SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*columns: Column | str) -> Column:
    """Digest of a row: of each value ``-`` if it is null, else its UTF-8 length, a colon and the value."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def folded(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def sibling_digest(siblings: Column | str) -> Column:
    """Digest of all siblings, level by level from the leaf to the root and from left to right."""
    return F.sha2(_joined(F.transform(siblings, lambda s: F.concat(s["before"], s["after"]))), 256)


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row per subtree of ``nodes`` (``tree, place, size, node`` and others): its members in order, and the digests of its runs."""
    member = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "size")])
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("block")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(member)).alias("members"))
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("members") - 1) / RUN).cast("int")), lambda i: F.sha2(
        _joined(F.slice(F.col("members.node"), i * RUN + 1, RUN)), 256))
    return blocks.withColumn("runs", runs)


def _level_up(nodes: DataFrame) -> DataFrame:
    """The next stored level: one node per subtree.  A tree with one node left keeps it as it is."""
    top = F.when(F.col("size") == 1, F.col("members")[0]["node"]).when(F.col("size") <= RUN, F.col("runs")[0]).otherwise(F.sha2(_joined("runs"), 256))
    return _subtrees(nodes.select("tree", "place", "size", "node")).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / SUBTREE).alias("size"), top.alias("node"))


def _neighbours(digests: Column, place: Column) -> Column:
    """The digests before and after ``place`` in its run of 16."""
    start, own = F.floor(place / RUN).cast("int") * RUN, place % RUN
    return F.struct(_joined(F.slice(digests, start + 1, own)).alias("before"), _joined(F.slice(digests, place + 2, RUN - 1 - own)).alias("after"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the stored levels above them, up to that with one node per tree."""
    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        levels.append(stored(_level_up(levels[-1]), "tree_level"))
        largest = -(-largest // SUBTREE)
    return levels


def _with_siblings(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level's nodes with their siblings up to the root; ``above`` has those of each whole ``tree``."""
    above = levels[-1].select("tree", "place").join(above, "tree")
    for i, nodes in reversed(list(enumerate(levels[:-1]))):
        blocks = _subtrees(nodes).join(above.withColumnRenamed("place", "block"), ["tree", "block"])
        own = (F.col("place") % SUBTREE).cast("int")
        rows = blocks.select("*", F.inline("members")).select(
            *[c for c in nodes.columns if c != "size"], *[c for c in above.columns if c not in ("tree", "place", "siblings")],
            F.concat(
                F.when(F.col("size") > 1, F.array(_neighbours(F.col("members.node"), own))).otherwise(F.array().cast(SIBLINGS)),
                F.when(F.col("size") > RUN, F.array(_neighbours(F.col("runs"), F.floor(own / RUN).cast("int")))).otherwise(F.array().cast(SIBLINGS)),
                "siblings").alias("siblings"))
        above = rows if i == 0 else stored(rows.drop("node"), "siblings")
    return above if len(levels) > 1 else levels[0].drop("size").join(above.drop("place"), "tree")


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the groups' trees and of the tree over the groups, and the digest of everything (None without rows)."""

    rows: list[DataFrame]
    groups: list[DataFrame]
    root: str | None

    def proofs(self) -> DataFrame:
        """Every row with its columns, ``leaf``, ``subroot`` of its group, ``root`` and ``siblings``.

        ``siblings`` lists, from the leaf to the root, the digests before and after the row's
        node in its run; both are empty for a run of one.  ``folded`` takes them back to the root.
        """
        top = self.groups[-1].select("tree", F.array().cast(SIBLINGS).alias("siblings"))
        groups = _with_siblings(self.groups, top).select(F.col("place").alias("tree"), F.col("node").alias("subroot"), "siblings")
        rows = _with_siblings(self.rows, stored(groups, "group_siblings"))
        return rows.select(F.col("node").alias("leaf"), "row.*", "subroot", F.lit(self.root).alias("root"), "siblings")


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str) -> Manifest:
    """Manifest of ``rows``: trees by ``group`` (text) over the digests in ``leaf``, ascending by ``order``.

    Null groups and null keys are values of their own and come first.  Rows with equal keys are ordered by
    digest, so the result does not depend on how the table is stored; equal rows are separate leaves.  All columns but
    ``leaf`` are kept for the proofs.  An empty table has no root and no proofs.
    """
    kept = rows.select(F.col(leaf).alias("node"), F.struct(*[c for c in rows.columns if c != leaf]).alias("row"))
    placed = with_sequential_id(stored(kept, "leaves"), [F.col(f"row.{group}"), F.col(f"row.{order}"), F.col("node")], "at")
    groups = stored(placed.groupBy(F.col(f"row.{group}").alias("name")).agg(F.min("at").alias("first"), F.count("*").alias("size")), "groups")
    groups = stored(with_sequential_id(groups, ["first"], "tree"), "numbered_groups")
    total = groups.agg(F.sum(F.coalesce(F.octet_length("name"), F.lit(0)) + 32)).first()[0] or 0
    small = F.broadcast(groups) if total <= MAX_BROADCAST_BYTES else groups
    leaves = placed.join(small, F.col(f"row.{group}").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("at") - F.col("first")).alias("place"), "size", "node", "row")
    levels = _levels(stored(leaves, "tree_leaves"))
    count = groups.count()
    tops = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("size"), "node")
    over = _levels(stored(tops, "subroots"))
    root = over[-1].select("node").first()
    return Manifest(levels, over, root and root["node"])
