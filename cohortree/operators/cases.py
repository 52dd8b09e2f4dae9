"""Preparing the case table from raw applications, decisions and partner reports.

* ``lookback_window`` keeps the cases of the last years before a date.
* ``current_decisions`` merges the decision change feed into the applications.
* ``post_approval_flags`` turns partner reports on events after a decision into
  hit flags per source.
* ``prepare_cases`` combines them into the flat case table the profile job reads.

Partner reports are pre-aggregated to one row per application before they
meet the applications, so an application with very many reports costs one row
in the join, and repeated reports count once by construction.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.maps import utc_date

ISSUED = "issued"
REFUSED = "refused"
DEFAULT_SOURCES = {k: f"src_{k}" for k in range(1, 9)}


def years_before(day: dt.date, years: int) -> dt.date:
    """The same calendar day ``years`` earlier (29 February becomes 28 February)."""
    year = day.year - years
    return day.replace(year=year, day=min(day.day, calendar.monthrange(year, day.month)[1]))


def as_date(value: str | dt.date) -> dt.date:
    """A date from a date or an ISO ``YYYY-MM-DD`` string."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_window(df: DataFrame, date_col: str, start_exclusive: dt.date, end_inclusive: dt.date) -> DataFrame:
    """Rows with ``start_exclusive < date_col <= end_inclusive``; literal bounds reach the scan."""
    return df.where((F.col(date_col) > F.lit(start_exclusive)) & (F.col(date_col) <= F.lit(end_inclusive)))


def lookback_window(cases: DataFrame, as_of: str | dt.date, years: int = 5,
                    date_col: str = "decided_on") -> DataFrame:
    """Cases decided in the ``years`` years up to ``as_of``: start exclusive, ``as_of`` inclusive."""
    end = as_date(as_of)
    return date_window(cases, date_col, years_before(end, years), end)


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies."""
    return df.dropDuplicates([key])


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per change (``application_id``, ``change_id``, ``_c``); repeated change rows collapse.

    ``_c`` is a struct ordered by ``changed_at`` then ``change_id`` that carries
    the new ``decision`` and ``decided_at``.
    """
    order = F.struct("changed_at", "change_id", "decision", "decided_at")
    return updates.groupBy("application_id", "change_id").agg(F.max(order).alias("_c"))


def initial_state(applications: DataFrame) -> DataFrame:
    """Applications, one row each, before any change is applied."""
    return distinct_by_key(applications, "application_id").withColumns({
        "changes": F.lit(0).cast("bigint"),
        "_last_change": F.lit(None).cast("struct<changed_at:timestamp,change_id:bigint>"),
    })


def merge_changes(state: DataFrame, updates: DataFrame,
                  applied: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of decision changes to an application state; returns (new state, newly applied changes).

    For each application the change with the latest ``changed_at`` (ties:
    largest ``change_id``) replaces ``decision`` and ``decided_at``, NULLs
    included (a reopened decision), unless the state already holds a later
    change.  Changes already in ``applied`` (``application_id``, ``change_id``)
    and changes naming no application are skipped, so applying the same
    changes again changes nothing; ``changes`` counts distinct applied changes.
    """
    per_change = distinct_changes(updates)
    if applied is not None:
        per_change = per_change.join(applied.select("change_id"), "change_id", "left_anti")
    # The left join from the state ignores changes naming no application;
    # only the log of applied changes needs them filtered out explicitly.
    latest = per_change.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("_new_changes"),
        F.max("_c").alias("_latest"),
    )
    merged = state.join(latest, "application_id", "left")
    incoming = F.struct(F.col("_latest.changed_at").alias("changed_at"), F.col("_latest.change_id").alias("change_id"))
    newer = F.col("_latest").isNotNull() & (F.col("_last_change").isNull() | (incoming > F.col("_last_change")))
    new_state = merged.withColumns({
        "decision": F.when(newer, F.col("_latest.decision")).otherwise(F.col("decision")),
        "decided_at": F.when(newer, F.col("_latest.decided_at")).otherwise(F.col("decided_at")),
        "_last_change": F.when(newer, incoming).otherwise(F.col("_last_change")),
        "changes": (F.col("changes") + F.coalesce(F.col("_new_changes"), F.lit(0))).cast("bigint"),
    }).drop("_latest", "_new_changes")
    applied_now = per_change.join(state.select("application_id"), "application_id", "left_semi")
    return new_state, applied_now.select("application_id", "change_id")


def current_decisions(applications: DataFrame, updates: DataFrame) -> DataFrame:
    """Applications, one row each, with ``decision`` and ``decided_at`` replaced by their latest change.

    Changes naming no application are dropped; ``changes`` counts the
    distinct changes applied (0 if none).  All other columns are kept.
    """
    state, _ = merge_changes(initial_state(applications), updates)
    return state.drop("_last_change")


def report_dates(reports: DataFrame, sources: dict[int, str] = DEFAULT_SOURCES) -> DataFrame:
    """Per application: the latest event date over all reports and per source.

    Reports without an event date never count and are dropped here.
    """
    aggs = [F.max("event_on").alias("_last_any")]
    aggs += [F.max(F.when(F.col("source_no") == k, F.col("event_on"))).alias(f"_last_{k}") for k in sources]
    return reports.where(F.col("event_on").isNotNull()).groupBy("application_id").agg(*aggs)


def post_approval_flags(decided: DataFrame, reports: DataFrame,
                        sources: dict[int, str] = DEFAULT_SOURCES) -> DataFrame:
    """Add ``hit`` and one flag per source to applications with a decision.

    ``decided`` needs ``application_id``, ``decision`` and ``decided_on`` (a
    date).  A report counts when its event date is strictly after
    ``decided_on``; only issued applications can have a hit, refused ones get
    all flags false.  A source flag is true when a counting report has that
    source; ``hit`` when any report counts.
    """
    dates = report_dates(reports, sources)
    joined = decided.join(dates, "application_id", "left")
    issued = F.col("decision") == F.lit(ISSUED)

    def after(c: str):
        return issued & F.coalesce(F.col(c) > F.col("decided_on"), F.lit(False))

    flags = {"hit": after("_last_any")}
    flags.update({name: after(f"_last_{k}") for k, name in sources.items()})
    return joined.withColumns(flags).drop("_last_any", *[f"_last_{k}" for k in sources])


def prepare_cases(current: DataFrame, reports: DataFrame, features: list[str] | tuple[str, ...],
                  start_exclusive: dt.date, end_inclusive: dt.date,
                  sources: dict[int, str] = DEFAULT_SOURCES) -> DataFrame:
    """The flat case table: decided applications of the window with outcome and source flags.

    ``current`` holds applications with their current decision (one row per
    application).  Features are copied unchanged; ``refused`` is 1 for a
    refusal and 0 for an issue.
    """
    decided = (
        current.where(F.col("decision").isin(ISSUED, REFUSED))
        .withColumn("decided_on", utc_date("decided_at"))
    )
    decided = date_window(decided, "decided_on", start_exclusive, end_inclusive)
    flagged = post_approval_flags(
        decided.select("application_id", "decision", "decided_on", *features), reports, sources
    )
    return flagged.select(
        F.col("application_id").alias("case_id"),
        "decided_on",
        *features,
        "hit",
        F.when(F.col("decision") == F.lit(REFUSED), 1).otherwise(0).cast("int").alias("refused"),
        *sources.values(),
    )
