"""Golden results of the small hand-built case table."""

from __future__ import annotations

import pytest
from fixtures import TINY_CONFIG, tiny_cases
from pyspark.sql import functions as F
from cohortree.plans.profile_run import run_tree


@pytest.fixture(scope="module")
def tiny_run(spark):
    cases = tiny_cases(spark)
    return cases, run_tree(cases, TINY_CONFIG)


def test_stage_sizes(tiny_run):
    _, run = tiny_run
    assert run.nodes.count() == 29
    assert run.pruned.count() == 14
    assert run.filtered.count() == 13


def test_profiles(tiny_run):
    _, run = tiny_run
    rows = run.profiles.orderBy("profile_id").collect()
    got = [
        (r.profile_id, r.node_id, "/".join(r.features[f] for f in TINY_CONFIG.features[: len(r.features)]),
         r.type, r.size, r.hit_percentage, r.refusal_percentage)
        for r in rows
    ]
    assert got == [
        (0, 6, "A/x", "risk", 20, 0.65, 0.5),
        (1, 7, "A/y", "risk", 20, 0.6, 0.0),
        (2, 14, "B/x/p", "chance", 10, 0.1, 0.2),
        (3, 15, "B/x/q", "risk", 10, 0.6, 0.6),
        (4, 16, "C/x/p", "risk", 20, 0.9, 0.0),
        (5, 26, "C/x/q/2", "risk", 10, 0.6, 0.0),
    ]


def test_integer_keys_order_numerically(tiny_run):
    _, run = tiny_run
    keys = [r.key for r in run.nodes.where(F.col("depth") == 4).orderBy("node_id").collect()]
    assert keys[:2] == ["2", "10"]


def test_parent_links_and_root(tiny_run):
    _, run = tiny_run
    root = run.nodes.where("depth = 0").collect()
    assert len(root) == 1
    assert root[0].node_id == 0 and root[0].parent_id is None and root[0].total_count == 128
    assert root[0].key == "all applications" and root[0].profile_type == "inbetween"
    orphans = run.nodes.alias("c").join(
        run.nodes.alias("p"), F.col("c.parent_id") == F.col("p.node_id"), "left_anti"
    ).where("c.depth > 0")
    assert orphans.count() == 0


def test_function_interface_gives_the_same_profiles(spark, tiny_run):
    from cohortree import api
    cases, run = tiny_run
    nodes, params = api.build_tree(cases, ["f1", "f2", "f3", "f4"], 10, 20, 50, 10, min_depth_required=2)
    assert params["minimal_groupsize"] == 10 and params["features_ordered"] == ["f1", "f2", "f3", "f4"]
    pruned = api.prune_tree(nodes, min_depth_required=2)
    filtered = api.filter_leaves_under_minimum_depth(pruned, min_depth_required=2)
    profiles = api.export_profiles(filtered, ["f1", "f2", "f3", "f4"])
    cols = ["profile_id", "node_id", "type", "size"]
    assert [tuple(r) for r in profiles.select(*cols).orderBy("profile_id").collect()] == \
        [tuple(r) for r in run.profiles.select(*cols).orderBy("profile_id").collect()]
