"""Known results on a case table derived from the commerce tables.

The view plants outcomes by integer arithmetic on order keys so that all
three labels occur; the expected counts were computed independently.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortree.config import ProfileConfig
from cohortree.plans.profile_run import run_tree

CASES_SQL = """
WITH base AS (
  SELECT o_orderkey AS case_id,
         CAST(o_orderdate AS DATE) AS decided_on,
         r_name AS region,
         c_mktsegment AS segment,
         o_orderstatus AS status,
         o_orderpriority IN ('1-URGENT', '2-HIGH') AS urgent,
         CASE WHEN o_totalprice < 250000 THEN 2 ELSE 10 END AS price_band,
         CASE WHEN month(o_orderdate) <= 6 THEN 'H1' ELSE 'H2' END AS half_year,
         CASE WHEN c_acctbal < 4500 THEN 'low' ELSE 'high' END AS balance,
         (o_orderkey * 2654435761) % 1000003 % 100 AS u,
         (o_orderkey * 2246822519) % 1000033 % 100 AS v
  FROM orders
  JOIN customer ON o_custkey = c_custkey
  JOIN nation ON c_nationkey = n_nationkey
  JOIN region ON n_regionkey = r_regionkey
), flagged AS (
  SELECT *,
         u < CASE WHEN segment = 'MACHINERY' THEN 65
                  WHEN segment = 'BUILDING' THEN 2
                  WHEN segment = 'AUTOMOBILE' AND urgent THEN 55
                  ELSE 20 END AS hit,
         v < CASE WHEN segment = 'BUILDING' THEN 5 ELSE 30 END AS refused
  FROM base
)
SELECT case_id, decided_on, region, segment, status, urgent, price_band, half_year, balance,
       hit, refused,
       hit AND case_id % 8 = 0 AS src_1, hit AND case_id % 8 = 1 AS src_2,
       hit AND case_id % 8 = 2 AS src_3, hit AND case_id % 8 = 3 AS src_4,
       hit AND case_id % 8 = 4 AS src_5, hit AND case_id % 8 = 5 AS src_6,
       hit AND case_id % 8 = 6 AS src_7, hit AND case_id % 8 = 7 AS src_8
FROM flagged
"""

FEATURES = ("region", "segment", "status", "urgent", "price_band", "half_year", "balance")


def commerce_cases(spark, folder):
    for name in ("orders", "customer", "nation", "region"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).createOrReplaceTempView(name)
    return spark.sql(CASES_SQL)


def config(n: int, m: int) -> ProfileConfig:
    return ProfileConfig(features=FEATURES, chance_max_hit_pct=10, chance_max_refusal_pct=20, risk_min_hit_pct=50,
                         min_group_size=n, min_depth=m, source_cols=tuple(f"src_{k}" for k in range(1, 9)))


def test_layer_and_source_counts(spark, data_root):
    cases = commerce_cases(spark, os.path.join(data_root, "sf0.01"))
    run = run_tree(cases, config(10, 3))
    per_depth = [r["count"] for r in run.nodes.groupBy("depth").count().orderBy("depth").collect()]
    assert per_depth == [1, 5, 25, 75, 150, 300, 599, 862]
    profile_depths = [r["count"] for r in run.profiles.groupBy(F.size("features").alias("d")).count().orderBy("d").collect()]
    assert profile_depths == [25, 11, 14, 21, 38]
    totals = cases.agg(F.count_if("hit"), F.count_if("refused"), *[F.count_if(f"src_{k}") for k in range(1, 9)]).first()
    assert list(totals) == [4247, 3740, 511, 516, 529, 569, 551, 506, 515, 550]


def test_lookback_and_post_approval_counts(spark, data_root):
    from cohortree.operators import cases as case_ops
    folder = os.path.join(data_root, "sf0.01")
    cases = commerce_cases(spark, folder)
    assert case_ops.lookback_window(cases, "2001-08-01", 5).count() == 11443
    events = (
        spark.read.parquet(os.path.join(folder, "lineitem.parquet"))
        .where(F.col("l_returnflag") == "R")
        .select(F.col("l_orderkey").alias("application_id"), F.col("l_shipdate").cast("date").alias("event_on"),
                F.col("l_linenumber").alias("source_no"))
    )
    assert events.count() == 20046
    decided = cases.select(
        F.col("case_id").alias("application_id"),
        F.when(F.col("refused"), "refused").otherwise("issued").alias("decision"),
        "decided_on",
    )
    flagged = case_ops.post_approval_flags(decided, events)
    assert flagged.where("hit").count() == 5180
    assert flagged.where("decision = 'refused' AND hit").count() == 0
