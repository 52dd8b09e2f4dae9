"""Small hand-built inputs for the tree tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortree.config import ProfileConfig

# Golden fixture: (f1, f2, f3, f4, rows, hits, refusals).  Each line expands to
# `rows` cases; the first `hits` have hit true, the first `refusals` refused true.
TINY_LINES = [
    ("A", "x", "p", 2, 10, 8, 5),
    ("A", "x", "p", 10, 10, 5, 5),
    ("A", "y", "p", 2, 10, 9, 0),
    ("A", "y", "q", 2, 10, 3, 0),
    ("B", "x", "p", 2, 10, 1, 2),
    ("B", "x", "q", 2, 10, 6, 6),
    ("C", "x", "p", 2, 20, 18, 0),
    ("C", "x", "q", 2, 10, 6, 0),
    ("C", "x", "q", 10, 10, 2, 0),
    ("D", "x", "p", 2, 9, 0, 0),
    ("D", "y", "p", 2, 9, 0, 0),
    ("E", "x", "p", 2, 10, 0, 5),
]
TINY_SCHEMA = "case_id bigint, f1 string, f2 string, f3 string, f4 int, hit boolean, refused boolean"
TINY_CONFIG = ProfileConfig(
    features=("f1", "f2", "f3", "f4"),
    chance_max_hit_pct=10,
    chance_max_refusal_pct=20,
    risk_min_hit_pct=50,
    min_group_size=10,
    min_depth=2,
)


def tiny_cases(spark: SparkSession) -> DataFrame:
    rows = []
    for f1, f2, f3, f4, n, hits, refusals in TINY_LINES:
        for i in range(n):
            rows.append((len(rows), f1, f2, f3, f4, i < hits, i < refusals))
    return spark.createDataFrame(rows, TINY_SCHEMA)
