"""Edge cases of building, labelling, exporting and matching."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortree.config import ProfileConfig
from cohortree.operators import tree
from cohortree.plans.profile_run import generate_profiles, run_tree

BASE = dict(chance_max_hit_pct=10, chance_max_refusal_pct=20, risk_min_hit_pct=50, min_group_size=5, min_depth=1)
SCHEMA = "case_id bigint, f1 string, f2 string, hit boolean, refused int"


def cfg(**changes) -> ProfileConfig:
    settings = dict(BASE, features=("f1", "f2"))
    settings.update(changes)
    return ProfileConfig(**settings)


def group(spark, f1, f2, flags, start=0):
    """Rows (case_id, f1, f2, hit, refused) from a list of (hit, refused) pairs."""
    return spark.createDataFrame([(start + i, f1, f2, h, r) for i, (h, r) in enumerate(flags)], SCHEMA)


def test_no_rows_gives_root_and_typed_empty_profiles(spark):
    cases = spark.createDataFrame([], SCHEMA)
    run = run_tree(cases, cfg())
    root = run.nodes.collect()
    assert len(root) == 1 and root[0].total_count == 0 and root[0].depth == 0
    assert run.profiles.count() == 0
    assert run.profiles.schema.simpleString() == (
        "struct<profile_id:bigint,node_id:bigint,features:map<string,string>,type:string,size:bigint,"
        "hit_percentage:double,refusal_percentage:double,hit_counts:map<string,bigint>>"
    )


def test_all_groups_too_small_gives_root_only(spark):
    cases = group(spark, "a", "x", [(True, 0)] * 4)
    run = run_tree(cases, cfg())
    assert run.nodes.count() == 1
    assert run.pruned.count() == 0 and run.profiles.count() == 0


def test_all_inbetween_gives_no_profiles(spark):
    cases = group(spark, "a", "x", [(True, 0)] * 3 + [(False, 0)] * 7)
    run = run_tree(cases, cfg())
    assert run.nodes.where("profile_type != 'inbetween'").count() == 0
    assert run.pruned.count() == 0 and run.profiles.count() == 0


def test_min_depth_above_feature_count(spark):
    cases = group(spark, "a", "x", [(True, 0)] * 10)
    assert run_tree(cases, cfg(min_depth=3)).profiles.count() == 0


def test_rates_ignore_null_flags(spark):
    flags = [(True, 0)] + [(False, 0)] * 4 + [(None, None)] * 5
    nodes = tree.build_tree(group(spark, "a", "x", flags), cfg())
    node = nodes.where("depth = 1").first()
    assert node.total_count == 10 and node.hit_percentage == pytest.approx(20.0)
    assert node.refusal_percentage == 0.0


def test_all_null_hit_flags_give_null_rate_and_inbetween(spark):
    nodes = tree.build_tree(group(spark, "a", "x", [(None, 0)] * 6), cfg())
    node = nodes.where("depth = 1").first()
    assert node.hit_percentage is None and node.profile_type == "inbetween"


def test_all_null_refusals_with_high_hit_rate_is_risk(spark):
    flags = [(True, None)] * 6 + [(False, None)] * 4
    node = tree.build_tree(group(spark, "a", "x", flags), cfg()).where("depth = 1").first()
    assert node.refusal_percentage is None and node.profile_type == "risk"


def test_overlapping_thresholds_prefer_chance(spark):
    flags = [(True, 0)] + [(False, 0)] * 9
    node = tree.build_tree(group(spark, "a", "x", flags), cfg(chance_max_hit_pct=20, risk_min_hit_pct=5)).where("depth = 1").first()
    assert node.profile_type == "chance"


def test_floating_point_bound_is_exact(spark):
    # 7 hits in 1,000 is 0.007, which is above 0.7 / 100 in doubles.
    flags = [(True, 0)] * 7 + [(False, 0)] * 993
    node = tree.build_tree(group(spark, "a", "x", flags), cfg(chance_max_hit_pct=0.7)).where("depth = 1").first()
    assert node.profile_type == "inbetween"


def test_boolean_and_special_text_keys(spark):
    schema = "case_id bigint, f1 string, f2 boolean, hit boolean, refused int"
    rows = []
    for key in ("a/b", "a", 'q"uote', "ünï", "a/b "):
        for flag in (True, False):
            rows += [(len(rows), key, flag, True, 0) for _ in range(5)]
    nodes = tree.build_tree(spark.createDataFrame(rows, schema), cfg())
    assert {r.key for r in nodes.where("depth = 2").collect()} == {"True", "False"}
    assert nodes.where("depth = 1").count() == 5
    assert nodes.select("path").distinct().count() == nodes.count()


@pytest.mark.parametrize("bad", [
    dict(features=("f1", "f1")),
    dict(features=("f1", "missing")),
    dict(features=("f1", "amount")),
    dict(features=("f1", "day")),
    dict(features=("f1", "node_id")),
    dict(chance_max_hit_pct=120),
    dict(min_group_size=0),
    dict(min_depth=0),
])
def test_bad_settings_fail_before_any_job(spark, bad):
    def boom(value):
        raise AssertionError("a job ran before the settings were checked")

    schema = "case_id bigint, f1 string, f2 string, amount double, day date, node_id int, hit boolean, refused int"
    cases = spark.createDataFrame([], schema).withColumn("f1", F.udf(boom, StringType())("f1"))
    with pytest.raises(ValueError):
        settings = dict(BASE, features=("f1", "f2"))
        settings.update(bad)
        config = ProfileConfig(**settings)
        generate_profiles(cases, None, config, "cases")


def test_shuffle_partitioning_does_not_change_results(spark):
    cases = group(spark, "a", "x", [(True, 0)] * 6).unionByName(group(spark, "b", "y", [(False, 0)] * 8, 100))
    first = sorted(map(tuple, tree.build_tree(cases, cfg()).select("node_id", "path").collect()))
    again = sorted(map(tuple, tree.build_tree(cases.repartition(7), cfg()).select("node_id", "path").collect()))
    assert first == again
