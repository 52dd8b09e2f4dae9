"""Loop-free pruning against a direct, iterative model of the two pruning rules.

The model removes inbetween leaves and collapses uniform families one round
at a time until nothing changes, then applies the depth filter leaf by leaf;
the Spark operators must give the same node sets on random trees.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortree.operators import export, prune
from cohortree.operators.hierarchy import child_summary, leaves

TYPES = ("chance", "risk", "inbetween")


def random_tree(rng: random.Random) -> dict[tuple, str]:
    """Random prefix tree: path -> type; the root is inbetween."""
    depth_limit = rng.randint(1, 5)
    nodes = {(): "inbetween"}
    frontier = [()]
    while frontier:
        path = frontier.pop()
        if len(path) >= depth_limit:
            continue
        for value in range(rng.randint(0, 3)):
            child = path + (rng.choice(["a", "b", None, "c"]) if value == 0 else f"v{value}",)
            if child in nodes:
                continue
            nodes[child] = rng.choices(TYPES, weights=(2, 2, 3))[0]
            frontier.append(child)
    return nodes


def children_of(tree: set[tuple]) -> dict[tuple, list[tuple]]:
    out: dict[tuple, list[tuple]] = {p: [] for p in tree}
    for p in tree:
        if p:
            out[p[:-1]].append(p)
    return out


def iterative_prune(types: dict[tuple, str], m: int) -> set[tuple]:
    tree = set(types)
    changed = True
    while changed:
        changed = False
        kids = children_of(tree)
        for p in [p for p in tree if not kids[p] and types[p] == "inbetween"]:
            tree.discard(p)
            changed = True
        kids = children_of(tree)
        parents = {p[:-1] for p in tree if p and not kids[p]}
        for parent in parents:
            if len(parent) < m:
                continue
            family = kids[parent]
            if any(kids[c] for c in family):
                continue
            if {types[c] for c in family} == {types[parent]}:
                for c in family:
                    tree.discard(c)
                changed = True
    return tree


def depth_filter(tree: set[tuple], m: int) -> set[tuple]:
    tree = set(tree)
    kids = children_of(tree)
    shallow = [p for p in tree if p and not kids[p] and len(p) < m]
    for leaf in shallow:
        for i in range(len(leaf), -1, -1):
            node = leaf[:i]
            if node in tree and not children_of(tree)[node]:
                tree.discard(node)
    return tree


def as_node_table(spark, types: dict[tuple, str]):
    ordered = sorted(types, key=lambda p: (len(p), [(v is not None, v or "") for v in p]))
    ids = {p: i for i, p in enumerate(ordered)}
    rows = [
        (ids[p], ids[p[:-1]] if p else None, len(p), list(p), p[-1] if p else "all applications", types[p], 1)
        for p in ordered
    ]
    schema = ("node_id bigint, parent_id bigint, depth int, path array<string>, key string, "
              "profile_type string, total_count bigint")
    return spark.createDataFrame(rows, schema), ids


def paths(df) -> set[tuple]:
    return {tuple(r.path) for r in df.select("path").collect()}


@pytest.mark.parametrize("seed", range(12))
def test_pruning_matches_iterative_rules(spark, seed):
    rng = random.Random(seed)
    types = random_tree(rng)
    m = rng.randint(1, 4)
    nodes, _ = as_node_table(spark, types)
    pruned_model = iterative_prune(types, m)
    filtered_model = depth_filter(pruned_model, m)
    kids = children_of(filtered_model)
    profiles_model = {p for p in filtered_model if p and not kids[p]}

    pruned = prune.prune_tree(nodes, m)
    assert paths(pruned) == pruned_model
    filtered = prune.filter_min_depth(pruned, m)
    assert paths(filtered) == filtered_model
    assert paths(prune.profile_nodes(nodes, m)) == profiles_model
    assert paths(prune.tree_leaves(filtered)) == profiles_model


@pytest.mark.parametrize("seed", range(4))
def test_single_rules_and_idempotence(spark, seed):
    rng = random.Random(100 + seed)
    types = random_tree(rng)
    m = rng.randint(1, 3)
    nodes, _ = as_node_table(spark, types)
    live = prune.live_nodes(nodes)
    decisive = [p for p, t in types.items() if t != "inbetween"]
    assert paths(live) == {p[:i] for p in decisive for i in range(len(p) + 1)}
    pruned = prune.prune_tree(nodes, m)
    assert paths(prune.prune_tree(pruned, m)) == paths(pruned)


def test_views_of_a_small_tree(spark):
    types = {(): "inbetween", ("a",): "risk", ("a", "x"): "risk", ("a", "y"): "chance", ("b",): "inbetween"}
    nodes, ids = as_node_table(spark, types)
    assert {r.node_id for r in leaves(nodes).collect()} == {ids[("a", "x")], ids[("a", "y")], ids[("b",)]}
    summary = {r.parent_id: (r.children, r.all_leaves, list(r.child_types)) for r in child_summary(nodes).collect()}
    assert summary == {0: (2, False, ["inbetween", "risk"]), ids[("a",)]: (2, True, ["chance", "risk"])}
    features = export.export_profiles(nodes.withColumns({
        "hit_percentage": F.lit(50.0), "refusal_percentage": F.lit(0.0),
        "hit_counts": F.create_map().cast("map<string,bigint>"),
    }), ["f1", "f2"])
    assert [dict(r.features) for r in features.orderBy("profile_id").collect()] == [
        {"f1": "b"}, {"f1": "a", "f2": "x"}, {"f1": "a", "f2": "y"}
    ]
