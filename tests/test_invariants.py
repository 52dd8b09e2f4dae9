"""Laws every profile run must satisfy, checked on the table copy with NULLs and repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortree.plans import analysis, jobs
from cohortree.plans.profile_run import run_tree


@pytest.fixture(scope="module")
def odd_run(spark, data_root):
    cases = spark.read.parquet(os.path.join(data_root, "odd", "profile_cases.parquet"))
    return cases, run_tree(cases, jobs.STANDARD)


def test_profiles_are_decisive_large_deep_and_prefix_free(odd_run):
    _, run = odd_run
    rows = run.profiles.collect()
    assert rows, "the odd tables should give profiles"
    for r in rows:
        assert r.type in ("chance", "risk")
        assert r.size >= jobs.STANDARD.min_group_size
        assert jobs.STANDARD.min_depth <= len(r.features) <= len(jobs.STANDARD.features)
    keys = [tuple(r.features[f] for f in jobs.STANDARD.features[: len(r.features)]) for r in rows]
    as_set = set(keys)
    assert len(as_set) == len(keys)
    for key in keys:
        for i in range(1, len(key)):
            assert key[:i] not in as_set


def test_profile_ids_follow_node_order(odd_run):
    _, run = odd_run
    rows = run.profiles.orderBy("profile_id").collect()
    assert [r.profile_id for r in rows] == list(range(len(rows)))
    assert [r.node_id for r in rows] == sorted(r.node_id for r in rows)


def test_training_cases_match_their_profile_sizes(odd_run):
    cases, run = odd_run
    audit = analysis.match_training_cases(cases, run.profiles, jobs.STANDARD_FEATURES)
    assert audit.where(F.col("matched") != F.col("size")).count() == 0


def test_no_orphans_and_children_never_larger(odd_run):
    _, run = odd_run
    nodes = run.nodes
    joined = nodes.alias("c").join(nodes.alias("p"), F.col("c.parent_id") == F.col("p.node_id"))
    assert joined.count() == nodes.count() - 1
    assert joined.where("c.total_count > p.total_count").count() == 0
    assert joined.where("c.depth != p.depth + 1").count() == 0


def test_prefix_rollup_children_add_up(spark, data_root):
    groups = jobs.prefix_rollup(spark, os.path.join(data_root, "odd"))
    child = groups.where("depth > 1").select(
        F.slice("path", 1, F.col("depth") - 1).alias("parent"), F.col("size").alias("s"))
    sums = child.groupBy("parent").agg(F.sum("s").alias("total"))
    parents = groups.select(F.col("path").alias("parent"), "size")
    assert sums.join(parents, "parent").where("total != size").count() == 0


def test_segment_group_tables_equal_separate_group_tables(spark, data_root):
    import datetime as dt

    from compare import spark_rows

    from cohortree.operators import tree
    cases = spark.read.parquet(os.path.join(data_root, "odd", "profile_cases.parquet"))

    def inside(a, b):
        return (F.col("decided_on") > F.lit(a)) & (F.col("decided_on") <= F.lit(b))

    windows = {"early": inside(dt.date(2019, 1, 1), dt.date(2022, 6, 30)),
               "late": inside(dt.date(2021, 1, 1), dt.date(2025, 3, 31)),
               "none": inside(dt.date(1990, 1, 1), dt.date(1990, 12, 31))}
    together = tree.segment_group_tables(cases, jobs.STANDARD, windows)
    for name, condition in windows.items():
        separate = tree.group_table(cases.where(condition), jobs.STANDARD)
        assert spark_rows(together[name]) == spark_rows(separate.select(*together[name].columns))


@pytest.mark.parametrize("advisory", ["64k", "64m"])
def test_sequential_ids_over_many_or_merged_ranges(spark, advisory):
    from cohortree.session import materialize, with_sequential_id
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, advisory)
    try:
        rows = materialize(spark.range(0, 200000, numPartitions=11).select(
            (F.col("id") * 7919 % 200000).alias("k"), F.lit("x").alias("v")))
        out = with_sequential_id(rows, ["k"], "i", start=5)
        assert out.where(F.col("i") != F.col("k") + 5).count() == 0
        assert out.count() == 200000
    finally:
        spark.conf.set(key, before)
