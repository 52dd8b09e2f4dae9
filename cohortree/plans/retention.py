"""Erasing personal data whose retention period has ended.

An application expires a fixed time after its current decision.  It leaves together with
its partner reports and decision changes; what stays behind is a log of ids and row counts.

The remaining rows of the three tables and the log form one version of a versioned table
and become visible with one commit record.  A run that stops before that record changes
nothing for readers, and running it again gives the same tables.  The input tables and
earlier versions still hold the erased rows: whoever owns them has to delete those files
after the commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.maps import utc_date
from ..operators.cases import current_decisions
from ..session import materialize
from ..sources.tables import read_table, read_versioned, write_versioned
from .jobs import PREPARE_START, output_root

#: The tables that hold data of an application, and the log's column for the rows removed from each.
REMOVED = {"applications": "application_rows", "application_updates": "change_rows", "partner_hits": "report_rows"}


def expired_applications(applications: DataFrame, updates: DataFrame, last_day: dt.date) -> DataFrame:
    """``application_id`` of each application whose current decision was made on or before ``last_day`` (UTC).

    Applications without a current decision date never expire, however old they are.
    """
    current = current_decisions(applications.select("application_id", "decision", "decided_at"), updates)
    return current.where(F.col("application_id").isNotNull() & (utc_date("decided_at") <= F.lit(last_day))).select("application_id")


def erase_applications(tables: dict[str, DataFrame], expired: DataFrame, root: str) -> DataFrame:
    """Write ``tables`` without the rows of ``expired`` applications as the next version at ``root``; returns the log.

    ``tables`` maps each name in ``REMOVED`` to its rows.  The log has one row per expired
    application with the rows removed from each table, repeated rows included.  Rows
    without an application id, or with the id of an unknown application, stay.
    Read a remaining table with ``read_versioned_part(spark, root, name)``.
    """
    expired = materialize(expired)  # the log and all tables must agree on who leaves
    # Rows are counted per application before they meet the log, so an application with very many reports is one row there.
    log = expired
    for name, column in REMOVED.items():
        log = log.join(tables[name].groupBy("application_id").agg(F.count("*").alias(column)), "application_id", "left")
    log = log.select("application_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in REMOVED.values()])
    remaining = {name: tables[name].join(expired, "application_id", "left_anti").select(*tables[name].columns) for name in REMOVED}
    version = write_versioned(log, root, "ERASE", parts=remaining)
    return read_versioned(expired.sparkSession, root, version)


def erase_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase applications decided before the five-year window of case preparation; returns the erasure log."""
    tables = {name: read_table(spark, data_dir, name) for name in REMOVED}
    expired = expired_applications(tables["applications"], tables["application_updates"], PREPARE_START)
    return erase_applications(tables, expired, f"{output_root(spark, data_dir)}/retained")


ERASE_EXPIRED = f"""WITH last AS (
  SELECT application_id, arg_max(struct_pack(at := decided_at), (changed_at, change_id)) AS now FROM application_updates GROUP BY application_id
),
expired AS (
  SELECT DISTINCT application_id FROM applications a LEFT JOIN last USING (application_id)
  WHERE CAST((CASE WHEN now IS NULL THEN a.decided_at ELSE now.at END) AT TIME ZONE 'UTC' AS DATE) <= DATE '{PREPARE_START}'
)
SELECT application_id, {", ".join(f"(SELECT count(*) FROM {name} t WHERE t.application_id = expired.application_id) AS {column}" for name, column in REMOVED.items())}
FROM expired"""
