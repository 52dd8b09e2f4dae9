"""Workload, reversal and report checks against SQL and against each other."""

from __future__ import annotations

import os

import pytest
from compare import duckdb_connection, duckdb_rows, spark_rows

from cohortree.plans import jobs, workload
from cohortree.sources.tables import read_versioned


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize(("name", "sql"), [
    ("refusal_reversals", workload.REFUSAL_REVERSALS), ("post_workload", workload.POST_WORKLOAD), ("partner_report_check", workload.PARTNER_REPORT_CHECK)])
def test_reports_equal_sql(spark, data_root, scale, name, sql):
    folder = os.path.join(data_root, scale)
    found = getattr(workload, name)(spark, folder)
    columns, want = duckdb_rows(duckdb_connection(folder), sql)
    assert found.columns == columns
    assert spark_rows(found) == want


def test_counting_reports_are_those_behind_the_hit_flags(spark, data_root):
    folder = os.path.join(data_root, "odd")
    checked = workload.partner_report_check(spark, folder)
    counting = {r[0] for r in checked.where("status = 'counts'").select("application_id").collect()}
    assert counting == {r[0] for r in jobs.post_approval_hits(spark, folder).where("hit").select("application_id").collect()}
    quarantined = read_versioned(spark, f"{jobs.output_root(spark, folder)}/quarantined_reports")
    assert quarantined.count() == checked.where("status <> 'counts'").count() > 0
