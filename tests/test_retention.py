"""Erasing expired applications: the log, what remains, repeated and stopped runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import duckdb_connection, duckdb_rows, spark_rows

from cohortree.plans import jobs, retention
from cohortree.sources import tables


def _remaining(spark, root):
    return {name: tables.read_versioned_part(spark, root, name) for name in retention.REMOVED}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_log_equals_sql_and_rows_add_up(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    log = retention.erase_expired(spark, folder)
    columns, want = duckdb_rows(duckdb_connection(folder), retention.ERASE_EXPIRED)
    assert log.columns == columns
    assert spark_rows(log) == want
    removed = {name: sum(r[c] for r in log.collect()) for name, c in retention.REMOVED.items()}
    assert all(removed.values())
    for name, rows in _remaining(spark, f"{jobs.output_root(spark, folder)}/retained").items():
        before = tables.read_table(spark, folder, name)
        assert rows.schema == before.schema
        assert rows.count() + removed[name] == before.count()
        assert rows.exceptAll(before).isEmpty()


def test_case_preparation_is_unchanged_and_a_second_run_removes_nothing(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    retention.erase_expired(spark, folder)
    for name, rows in _remaining(spark, f"{jobs.output_root(spark, folder)}/retained").items():
        rows.write.parquet(tables.table_path(str(tmp_path), name))
    assert spark_rows(jobs.prepare_cases(spark, str(tmp_path))) == spark_rows(jobs.prepare_cases(spark, folder))
    assert retention.erase_expired(spark, str(tmp_path)).isEmpty()


#: Made-up applications: expired on the last day, decided a day later, reopened, moved into the past by a change, open, without id.
DAY = dt.date(2020, 7, 1)
APPLICATIONS = [(1, dt.datetime(2020, 7, 1, 23, 59)), (1, dt.datetime(2020, 7, 1, 23, 59)), (2, dt.datetime(2020, 7, 2)), (3, dt.datetime(2019, 1, 1)),
                (4, dt.datetime(2024, 1, 1)), (5, None), (None, dt.datetime(2019, 1, 1))]
CHANGES = [(1, 3, None), (2, 4, dt.datetime(2019, 5, 5)), (2, 4, dt.datetime(2019, 5, 5)), (3, 9, dt.datetime(2019, 1, 1))]
REPORTS = [(10, 1), (10, 1), (11, 1), (12, 3), (13, 99), (14, None)]


def _made_up(spark):
    apps = spark.createDataFrame([(i, "issued", d) for i, d in APPLICATIONS], "application_id long, decision string, decided_at timestamp")
    changes = spark.createDataFrame([(c, i, dt.datetime(2021, 1, 1), "refused", d) for c, i, d in CHANGES],
                                    "change_id long, application_id long, changed_at timestamp, decision string, decided_at timestamp")
    return {"applications": apps, "application_updates": changes, "partner_hits": spark.createDataFrame(REPORTS, "hit_id long, application_id long")}


def test_odd_rows(spark, tmp_path):
    data = _made_up(spark)
    expired = retention.expired_applications(data["applications"], data["application_updates"], DAY)
    log = retention.erase_applications(data, expired, str(tmp_path / "t"))
    assert spark_rows(log) == [(1, 2, 0, 3), (4, 1, 2, 0)]
    left = _remaining(spark, str(tmp_path / "t"))
    assert sorted(r[0] or 0 for r in left["applications"].collect()) == [0, 2, 3, 5]
    assert sorted(r["change_id"] for r in left["application_updates"].collect()) == [1, 3]
    assert sorted(r["hit_id"] for r in left["partner_hits"].collect()) == [12, 13, 14]


def test_a_stopped_run_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    data, root = _made_up(spark), str(tmp_path / "t")
    expired = retention.expired_applications(data["applications"], data["application_updates"], DAY)
    with monkeypatch.context() as patch:
        def stop():
            raise RuntimeError("stopped")
        patch.setattr(tables.getpass, "getuser", stop)  # called after the data is written and before the commit
        with pytest.raises(RuntimeError, match="stopped"):
            retention.erase_applications(data, expired, root)
    assert tables.current_location(spark, root) is None
    assert retention.erase_applications(data, expired, root).count() == 2
    assert tables.read_versioned_part(spark, root, "applications").count() == 4
