"""Every standard job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from compare import duckdb_connection, duckdb_rows, spark_rows

from cohortree.plans import jobs, reference_sql

# The small copy with NULLs, repeated rows and repeated keys checks every job;
# the smallest scale checks the jobs again on clean data.
ALL = sorted(reference_sql.BY_QUERY)
CLEAN = ["build_tree", "export_profiles", "prepare_cases", "match_profiles", "apply_decision_updates"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


def _check(spark, folder, name, connections):
    con = connections.setdefault(folder, duckdb_connection(folder))
    df = getattr(jobs, name)(spark, folder)
    got = spark_rows(df)
    columns, want = duckdb_rows(con, reference_sql.BY_QUERY[name])
    assert df.columns == columns
    assert got == want


@pytest.mark.parametrize("name", ALL)
def test_odd_tables(spark, data_root, connections, name):
    _check(spark, os.path.join(data_root, "odd"), name, connections)


@pytest.mark.parametrize("name", CLEAN)
def test_smallest_scale(spark, data_root, connections, name):
    _check(spark, os.path.join(data_root, "sf0.001"), name, connections)
