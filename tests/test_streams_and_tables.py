"""Versioned tables, decision upserts and the two streams, including restarts."""

from __future__ import annotations

import os

import pytest
from compare import spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortree.operators import cases as case_ops
from cohortree.plans import analysis, jobs
from cohortree.sources import tables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_versions_commit_last_and_dataset_version_is_the_largest(spark, tmp_path):
    root = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    assert tables.write_versioned(df, root, "first") == 0
    assert tables.write_versioned(df.withColumn("v", F.lit("b")), root, "second") == 1
    # A write that never committed: data folder present, no history record.
    df.withColumn("v", F.lit("lost")).write.parquet(f"{root}/v000002-unfinished/data")
    assert tables.read_versioned(spark, root).first().v == "b"
    assert tables.read_versioned(spark, root, 0).first().v == "a"
    history = spark.createDataFrame([(0,), (2,), (1,)], "version bigint")
    assert tables.dataset_version(history).first().version == 2


def test_empty_profile_table_round_trip_keeps_types(spark, tmp_path):
    from cohortree.plans.profile_run import generate_profiles
    cases = spark.createDataFrame([], "case_id bigint, " + ", ".join(
        f"{f} {t}" for f, t in [("nationality", "string"), ("purpose", "string"), ("post_code", "string"),
                                ("age_band", "string"), ("first_application", "boolean"),
                                ("previous_issued", "int"), ("sex", "string"), ("hit", "boolean"), ("refused", "int")]
    ) + ", " + ", ".join(f"src_{k} boolean" for k in range(1, 9)))
    out = generate_profiles(cases, None, jobs.STANDARD, "cases", output_root=str(tmp_path / "p"), dataset_version=3)
    assert out.count() == 0
    assert [f.name for f in out.schema.fields][-4:] == [
        "dcv_creation_datetime", "dcv_parameter_set", "dcv_dataset", "dcv_dataset_version"]
    assert out.schema["features"].dataType.simpleString() == "map<string,string>"


def test_decision_upsert_is_idempotent(spark, small, tmp_path):
    apps = spark.read.parquet(f"{small}/applications.parquet")
    updates = spark.read.parquet(f"{small}/application_updates.parquet")
    root = str(tmp_path / "apps")
    first = spark_rows(analysis.upsert_decisions(apps, updates, root).select("application_id", "decision", "decided_at", "changes"))
    again = spark_rows(analysis.upsert_decisions(apps, updates, root).select("application_id", "decision", "decided_at", "changes"))
    assert first == again
    direct = spark_rows(case_ops.current_decisions(apps, updates).select("application_id", "decision", "decided_at", "changes"))
    assert first == direct
    # Changes applied in two halves give the same table as all at once.
    split_root = str(tmp_path / "apps_split")
    ordered = updates.orderBy("change_id")
    n = updates.count()
    analysis.upsert_decisions(apps, ordered.limit(n // 2), split_root)
    halves = spark_rows(analysis.upsert_decisions(apps, updates, split_root).select(
        "application_id", "decision", "decided_at", "changes"))
    assert halves == first


def _split_by(df, column, parts, folder):
    """Write ``df`` as ``parts`` files in ``column`` order (oldest first)."""
    ordered = df.withColumn("_rank", F.ntile(parts).over(Window.orderBy(column)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ordered.where(F.col("_rank") == i).drop("_rank").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_load_cases_from_catalog_or_path(spark, small):
    path = f"{small}/profile_cases.parquet"
    spark.read.parquet(path).createOrReplaceTempView("cases_view")
    by_name = tables.load_cases(spark, "cases_view", ["case_id", "nationality"])
    by_path = tables.load_cases(spark, path, ["case_id", "nationality"])
    assert by_name.columns == ["case_id", "nationality"]
    assert spark_rows(by_name) == spark_rows(by_path)
    # A plain view has no version history.
    assert tables.catalog_history(spark, "cases_view") is None


def test_failed_profile_run_leaves_the_earlier_table_current(spark, small, tmp_path):
    from pyspark.sql.types import StringType

    from cohortree.plans.profile_run import generate_profiles
    root = str(tmp_path / "profiles")
    cases = spark.read.parquet(f"{small}/profile_cases.parquet")
    first = generate_profiles(cases, None, jobs.STANDARD, "cases", output_root=root, dataset_version=1)
    expected = spark_rows(first.drop("dcv_creation_datetime"))

    def fail(value):
        raise RuntimeError("stopped on purpose in the middle of the run")

    broken = cases.withColumn("sex", F.udf(fail, StringType())("sex"))
    with pytest.raises(Exception):
        generate_profiles(broken, None, jobs.STANDARD, "cases", output_root=root, dataset_version=2)
    current = tables.read_versioned(spark, root)
    assert spark_rows(current.drop("dcv_creation_datetime")) == expected
    assert tables.latest_version(tables.table_history(spark, root)) == 0


def test_prepared_cases_are_recorded_as_new_versions(spark, small, tmp_path):
    from cohortree.plans import analysis as plans_analysis
    apps = spark.read.parquet(f"{small}/applications.parquet")
    updates = spark.read.parquet(f"{small}/application_updates.parquet")
    reports = spark.read.parquet(f"{small}/partner_hits.parquet")
    root = str(tmp_path / "cases")
    first = plans_analysis.prepare_case_table(apps, updates, reports, jobs.STANDARD_FEATURES,
                                              jobs.PREPARE_START, jobs.PREPARE_END, root)
    plans_analysis.prepare_case_table(apps, updates, reports, jobs.STANDARD_FEATURES,
                                      jobs.PREPARE_START, jobs.PREPARE_END, root)
    history = tables.table_history(spark, root)
    assert sorted(r.version for r in history.collect()) == [0, 1]
    assert tables.dataset_version(history).first().version == 1
    assert spark_rows(tables.read_versioned(spark, root, 0)) == spark_rows(first)
    assert first.select("case_id").distinct().count() == first.count()
