"""Jobs whose output format is free: checked by their laws and against brute force."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortree.functions.display import fixed3
from cohortree.operators import triage
from cohortree.plans import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_path_hash_laws(spark, odd):
    hashes = jobs.path_hash(spark, odd)
    nodes = jobs.build_tree(spark, odd)
    assert hashes.where(F.col("path_hash").isNull()).count() == 0
    assert hashes.select("path_hash").distinct().count() == nodes.count()
    again = jobs.path_hash(spark, odd).withColumnRenamed("path_hash", "again")
    assert hashes.join(again, "node_id").where("path_hash != again").count() == 0


def test_path_hash_depends_on_path_alone(spark):
    from cohortree.functions.display import path_hash
    df = spark.createDataFrame([(["a", None], 2), (["a", "NULL"], 2), (["a", "null"], 2), ([], 0)],
                               "path array<string>, depth int")
    out = [r.h for r in df.select(path_hash(["f1", "f2"], F.col("path"), F.col("depth")).alias("h")).collect()]
    assert len(set(out)) == 4


def test_three_decimal_rounding_uses_the_exact_double(spark):
    # 1.5625 is exactly halfway and rounds to even; 0.0005 and 1.0005 are not
    # exactly representable and round by their true binary value.
    df = spark.createDataFrame([(1.5625,), (0.0005,), (1.0005,), (2.5e-4,), (None,)], "x double")
    got = [r.t for r in df.select(fixed3("x").alias("t")).collect()]
    assert got == [f"{1.5625:.3f}", f"{0.0005:.3f}", f"{1.0005:.3f}", f"{2.5e-4:.3f}", "NULL"]
    assert got[0] == "1.562"


def test_three_decimal_rounding_on_rates_and_midpoints(spark):
    values = [k / n * 100 for n in range(1, 120) for k in range(n + 1)]
    values += [(k + 0.5) / 1000 for k in range(0, 100000, 37)] + [-0.0004, -1.5625, 99.9995]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", fixed3("x").alias("t")).collect()
    assert [r.t for r in rows] == [f"{r.x:.3f}" for r in rows]


def test_source_matching_against_brute_force(spark, odd):
    apps = spark.read.parquet(f"{odd}/applications.parquet")
    reports = spark.read.parquet(f"{odd}/partner_hits.parquet")
    got = {r.application_id: tuple(r[f"src_{k}"] for k in range(1, 9))
           for r in triage.source_matching(apps, reports).collect()}
    app_rows = {r.application_id: (r.applicant_id, r.submitted_at)
                for r in apps.select("application_id", "applicant_id", "submitted_at").collect()}
    first: dict[tuple, object] = {}
    for r in reports.select("application_id", "source_no", "reported_at").collect():
        if r.application_id not in app_rows:
            continue
        key = (app_rows[r.application_id][0], r.source_no)
        if key not in first or r.reported_at < first[key]:
            first[key] = r.reported_at
    want = {
        app: tuple((applicant, k) in first and first[(applicant, k)] <= submitted for k in range(1, 9))
        for app, (applicant, submitted) in app_rows.items()
    }
    assert got == want


def test_tracks(spark):
    matched = spark.createDataFrame(
        [(1, None, "inbetween"), (2, 7, "chance"), (3, 8, "risk"), (4, 7, "chance"), (5, 8, "risk")],
        "application_id bigint, profile_id bigint, profile_type string",
    )
    flags = {k: [False] * 8 for k in range(1, 6)}
    flags[4] = [True, True] + [False] * 6
    flags[5] = [True] + [False] * 7
    sources = spark.createDataFrame(
        [(k, 0, *v, sum(v)) for k, v in flags.items()],
        "application_id bigint, applicant_id bigint, " + ", ".join(f"src_{k} boolean" for k in range(1, 9))
        + ", sources_matched int",
    )
    got = {r.application_id: (r.score, r.track) for r in triage.assign_track(matched, sources).collect()}
    assert got == {1: (0.0, "regular"), 2: (-1.0, "fast"), 3: (2.0, "intensive"),
                   4: (1.0, "regular"), 5: (3.0, "intensive")}


def test_descriptions_cover_every_profile(spark, odd):
    described = jobs.profile_descriptions(spark, odd)
    profiles = jobs.export_profiles(spark, odd)
    assert described.count() == profiles.count()
    assert described.where(F.col("description").isNull()).count() == 0
    assert described.join(profiles.select("profile_id"), "profile_id", "left_anti").count() == 0


def test_generate_profiles_stamps_every_row(spark, odd):
    out = jobs.generate_profiles(spark, odd)
    stamps = out.select("dcv_creation_datetime", "dcv_parameter_set", "dcv_dataset", "dcv_dataset_version").distinct().collect()
    assert len(stamps) == 1
    history_max = spark.read.parquet(f"{odd}/case_table_history.parquet").agg(F.max("version")).first()[0]
    assert stamps[0].dcv_dataset_version == history_max and stamps[0].dcv_dataset == "profile_cases"
    import json
    params = json.loads(stamps[0].dcv_parameter_set)
    assert params["minimal_groupsize"] == 20 and params["min_depth_required"] == 3
    assert params["features_ordered"][0] == "nationality"


def test_command_line_writes_a_job_result(spark, data_root, tmp_path):
    from cohortree.__main__ import job_names, main
    assert {"build_tree", "generate_profiles", "match_profiles_stream"} <= set(job_names())
    out = str(tmp_path / "version")
    main(["dataset_version", os.path.join(data_root, "sf0.001"), "--out", out])
    history = spark.read.parquet(os.path.join(data_root, "sf0.001", "case_table_history.parquet"))
    assert spark.read.parquet(out).first().version == history.agg(F.max("version")).first()[0]
