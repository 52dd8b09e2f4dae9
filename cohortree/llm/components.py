"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.storage import stored

#: Rows of (node, least neighbour) that are sent to every task instead of being shuffled: about 20 MB.
MAX_BROADCAST_ROWS = 1_000_000


def _relinked(links: DataFrame, keep_node: bool) -> DataFrame:
    """Link each neighbour of a node to the node's least neighbour (or the node itself, if that is less)."""
    least = stored(links.groupBy("node").agg(F.min("other").alias("least")), "least")
    if least.count() <= MAX_BROADCAST_ROWS:
        least = F.broadcast(least)
    else:
        links = links.hint("merge")  # both sides are stored rows: hot nodes are split by the skew join
    joined = links.join(least, "node").withColumn("least", F.least("node", "least"))
    moved = joined.where("other > node OR other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    if keep_node:
        moved = moved.union(joined.select("node", F.col("least").alias("other")))
    return moved.where("node <> other")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two long columns); the component is its smallest node.

    Each round links larger neighbours to the least neighbour, then smaller ones.
    The links turn into one star per component in a logarithmic number of
    rounds; none of them is gathered in one place.  Self-links and repeated
    links count once; an empty table gives an empty result.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node <> other").distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links.select("node", F.col("other").alias("component")).union(
                links.select("other", "other").distinct())
        before = state
        both = links.union(links.select("other", "node"))
        larger = _relinked(both, keep_node=False).where("node > other").distinct()
        links = stored(_relinked(stored(larger, "larger"), keep_node=True).distinct(), "links")
