"""Results do not depend on the session's time zone, shuffle partition count or ANSI mode."""

from __future__ import annotations

import os

import pytest
from compare import duckdb_connection, duckdb_rows, spark_rows

from cohortree.plans import jobs, reference_sql


@pytest.fixture
def other_settings(spark):
    keys = ["spark.sql.session.timeZone", "spark.sql.shuffle.partitions", "spark.sql.ansi.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["build_tree", "post_approval_hits", "prepare_cases", "match_trend"])
def test_same_results_under_other_settings(other_settings, data_root, name):
    folder = os.path.join(data_root, "odd")
    got = spark_rows(getattr(jobs, name)(other_settings, folder))
    assert got == duckdb_rows(duckdb_connection(folder), reference_sql.BY_QUERY[name])[1]
