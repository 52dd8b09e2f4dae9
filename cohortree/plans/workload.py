"""Reports on the applications themselves: office workload, refusals that did not stand, and faulty partner reports.

None of them uses profiles.  The SQL beside each job states its result in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.maps import utc_date
from ..operators.cases import ISSUED, REFUSED, distinct_by_key
from ..sources.tables import read_table, write_versioned
from .jobs import output_root

GROUPINGS = ("nationality", "sex", "age_band", "post_code")
DAY = 86_400_000_000  # microseconds


def refusal_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often refusals are later overturned, and after how many days, by nationality, sex, age band and deciding office."""
    apps = distinct_by_key(read_table(spark, data_dir, "applications").where(F.col("decision") == REFUSED), "application_id")
    changes = read_table(spark, data_dir, "application_updates").groupBy("application_id").agg(
        F.max_by(F.struct("decision", "changed_at"), F.struct("changed_at", "change_id")).alias("last"))
    days = (F.unix_micros("last.changed_at") - F.unix_micros("decided_at")).cast("decimal(38,0)")
    overturned = F.coalesce(F.col("last.decision") == ISSUED, F.lit(False))
    groups = apps.join(changes, "application_id", "left").select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("grouping"), F.col(c).alias("value")) for c in GROUPINGS])).alias("group"),
        F.col("last").isNotNull().alias("changed"), overturned.alias("overturned"), F.when(overturned, days).alias("days"))
    return groups.groupBy("group").agg(
        F.count("*").alias("refused"), F.count_if("changed").alias("changed"), F.count_if("overturned").alias("overturned"),
        (F.count_if("overturned") / F.count("*")).alias("overturned_share"),
        (F.sum("days").cast("double") / F.count("days") / DAY).alias("mean_days"),
    ).select("group.grouping", "group.value", "refused", "changed", "overturned", "overturned_share", "mean_days")


REFUSAL_REVERSALS = f"""WITH apps AS (SELECT DISTINCT ON (application_id) * FROM applications WHERE decision = 'refused'),
last AS (
  SELECT application_id, arg_max(COALESCE(decision, ''), (changed_at, change_id)) AS now, max(changed_at) AS changed_at
  FROM application_updates GROUP BY application_id
),
rows AS (
  SELECT apps.*, last.now, CASE WHEN last.now = 'issued' THEN (epoch_us(last.changed_at) - epoch_us(apps.decided_at)) END AS micros
  FROM apps LEFT JOIN last USING (application_id)
)
{" UNION ALL ".join(f'''SELECT '{c}' AS grouping, {c} AS value, count(*) AS refused, count(now) AS changed, count(*) FILTER (now = 'issued') AS overturned,
  count(*) FILTER (now = 'issued') / count(*) AS overturned_share, CAST(sum(micros) AS DOUBLE) / count(micros) / {DAY} AS mean_days
FROM rows GROUP BY {c}''' for c in GROUPINGS)}"""


def post_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications received, decided and still open per deciding office and month, and the median handling time in days."""
    apps = distinct_by_key(read_table(spark, data_dir, "applications").select("application_id", "post_code", "submitted_at", "decided_at"), "application_id")
    month = lambda c: F.trunc(utc_date(F.col(c)), "month")
    apps = apps.select("post_code", month("submitted_at").alias("start"), month("decided_at").alias("stop"), (
        (F.unix_micros("decided_at") - F.unix_micros("submitted_at")) / DAY).alias("days"))
    # One row per thing that happened; an application is closed in the month of its decision, but not before it came in.
    closed = F.when(F.col("stop").isNotNull(), F.greatest("start", "stop"))
    event = lambda month, received, decided, closed: F.struct(
        month.alias("month"), F.lit(received).alias("received"), F.lit(decided).alias("decided"), F.lit(closed).alias("closed"), F.when(F.lit(decided == 1), F.col("days")).alias("days"))
    events = apps.select("post_code", F.inline(F.array(event(F.col("start"), 1, 0, 0), event(F.col("stop"), 0, 1, 0), event(closed, 0, 0, 1)))).where("month IS NOT NULL")
    totals = events.groupBy("post_code", "month").agg(*[F.sum(c).alias(c) for c in ("received", "decided", "closed")], F.median("days").alias("median_days"))
    span = totals.where("received + decided > 0").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = totals.select("post_code").distinct().join(F.broadcast(span)).select(
        "post_code", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    so_far = Window.partitionBy("post_code").orderBy("month")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return months.join(totals, ["post_code", "month"], "left").select(
        "post_code", "month", count("received").alias("received"), count("decided").alias("decided"),
        F.sum(count("received") - count("closed")).over(so_far).alias("open_at_end"), "median_days")


POST_WORKLOAD = f"""WITH apps AS (
  SELECT post_code, submitted_at AT TIME ZONE 'UTC' AS s, decided_at AT TIME ZONE 'UTC' AS d
  FROM (SELECT DISTINCT ON (application_id) * FROM applications)
),
span AS (SELECT date_trunc('month', min(least(s, d))) AS first, date_trunc('month', max(greatest(s, d))) AS last FROM apps),
months AS (
  SELECT post_code, CAST(m AS DATE) AS month, m AS begins, m + INTERVAL 1 MONTH AS ends
  FROM (SELECT DISTINCT post_code FROM apps), (SELECT unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS m FROM span)
)
SELECT post_code, month, count(*) FILTER (s >= begins AND s < ends) AS received, count(*) FILTER (d >= begins AND d < ends) AS decided,
  count(*) FILTER (s < ends AND (d IS NULL OR d >= ends)) AS open_at_end,
  median((epoch_us(d) - epoch_us(s)) / {DAY}) FILTER (d >= begins AND d < ends) AS median_days
FROM months JOIN apps USING (post_code) GROUP BY post_code, month"""


def partner_report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which partner reports count against an application, and why others do not; those go to the table ``quarantined_reports``."""
    reports = distinct_by_key(read_table(spark, data_dir, "partner_hits").select("hit_id", "application_id", "source_no", "event_on"), "hit_id")
    apps = distinct_by_key(read_table(spark, data_dir, "applications").select("application_id", "decision", "decided_at"), "application_id")
    agencies = distinct_by_key(read_table(spark, data_dir, "hit_sources").select("source_no", "agency"), "source_no")
    status = (
        F.when(F.col("known").isNull(), "unknown_application").when(~F.col("decision").eqNullSafe(F.lit(ISSUED)), "not_issued")
        .when(F.col("decided_at").isNull(), "no_decision_date").when(F.col("event_on").isNull(), "no_event_date")
        .when(F.col("event_on") <= utc_date(F.col("decided_at")), "not_after_approval").otherwise("counts"))
    checked = reports.join(apps.withColumn("known", F.lit(True)), "application_id", "left").join(agencies, "source_no", "left").select(
        "hit_id", "application_id", "source_no", "agency", status.alias("status"))
    write_versioned(checked.where("status <> 'counts'"), f"{output_root(spark, data_dir)}/quarantined_reports", "CHECK")
    return checked


PARTNER_REPORT_CHECK = """SELECT hit_id, r.application_id, r.source_no, agency, CASE
  WHEN a.application_id IS NULL THEN 'unknown_application' WHEN decision IS DISTINCT FROM 'issued' THEN 'not_issued'
  WHEN decided_at IS NULL THEN 'no_decision_date' WHEN event_on IS NULL THEN 'no_event_date'
  WHEN event_on <= CAST(decided_at AT TIME ZONE 'UTC' AS DATE) THEN 'not_after_approval' ELSE 'counts' END AS status
FROM (SELECT DISTINCT ON (hit_id) * FROM partner_hits) r
LEFT JOIN (SELECT DISTINCT ON (application_id) * FROM applications) a USING (application_id)
LEFT JOIN hit_sources s ON r.source_no = s.source_no"""
