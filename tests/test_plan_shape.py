"""Physical plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

import os

from cohortree.operators import cases as case_ops
from cohortree.operators import tree
from cohortree.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tree_statistics_read_the_cases_once(spark, data_root):
    cases = spark.read.parquet(os.path.join(data_root, "sf0.001", "profile_cases.parquet"))
    plan = plan_text(tree.labelled_groups(cases, jobs.STANDARD))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Expand" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_configured_columns(spark, data_root):
    cases = spark.read.parquet(os.path.join(data_root, "sf0.001", "profile_cases.parquet"))
    plan = plan_text(tree.labelled_groups(cases, jobs.STANDARD))
    assert "case_id" not in plan and "decided_on" not in plan


def test_lookback_filter_reaches_the_scan(spark, data_root):
    cases = spark.read.parquet(os.path.join(data_root, "sf0.001", "profile_cases.parquet"))
    plan = plan_text(case_ops.lookback_window(cases, "2025-01-01", 5))
    assert "PushedFilters: [IsNotNull(decided_on), GreaterThan(decided_on,2020-01-01)" in plan


def test_matching_broadcasts_profiles_and_keeps_cases_in_place(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = plan_text(jobs.match_profiles(spark, folder))
    assert "BroadcastHashJoin" in plan
    # The only exchange of the applications is the one that collapses copies.
    assert plan.count("Exchange hashpartitioning") == 1
