"""Merkle proofs against a plain tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortree.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of runs of 16, and for each leaf the digests before and after it on every level."""
    siblings, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(places):
            start = place // 16 * 16
            siblings[i].append(("".join(level[start:place]), "".join(level[place + 1:start + 16])))
            places[i] = place // 16
        level = [sha(*level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], siblings


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1, 2], [4100, 1, 256, 257, 300], [1] * 20])
def test_proofs_equal_a_plain_tree(spark, sizes):
    names = [None, "", *[f"é{i:02}" for i in range(len(sizes))]][:len(sizes)]
    rows = [(name, i - 2, sha(f"{name} {i}")) for name, size in zip(names, sizes, strict=True) for i in range(size)]
    found = merkle.build_manifest(spark.createDataFrame(rows, "source string, key long, leaf string").repartition(5), "source", "key", "leaf").proofs()
    got = {(r["source"], r["key"]): r for r in found.withColumn("folded", merkle.folded("leaf", "siblings")).withColumn(
        "other", merkle.folded(F.lit("x"), "siblings")).withColumn("digest", merkle.sibling_digest("siblings")).collect()}
    trees = [plain_tree([leaf for source, _, leaf in rows if source == name]) for name in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    assert len(got) == len(rows)
    for name, (subroot, siblings), up in zip(names, trees, above, strict=True):
        for i, own in enumerate(siblings):
            r = got[name, i - 2]
            assert (r["subroot"], r["root"], r["folded"]) == (subroot, root, root)
            assert [tuple(s) for s in r["siblings"]] == own + up
            assert r["digest"] == sha(*[x for pair in own + up for x in pair])
            assert r["other"] != root


def test_row_digest(spark):
    rows = spark.createDataFrame([(None, "é", 1), (-7, "", None)], "a long, b string, c int")
    assert {r[0] for r in rows.select(merkle.digest("a", "b", "c")).collect()} == {sha("-2:é1:1"), sha("2:-70:-")}


def test_repeated_rows_and_null_keys(spark):
    rows = [("s", None, "b"), ("s", None, "a"), ("s", 1, "c"), ("s", 1, "c")]
    schema = "source string, key long, leaf string"
    both = [merkle.build_manifest(spark.createDataFrame(x, schema), "source", "key", "leaf") for x in (rows, rows[::-1])]
    assert both[0].root == both[1].root == sha("a", "b", "c", "c")
    assert both[0].proofs().count() == 4


def test_empty_table(spark):
    manifest = merkle.build_manifest(spark.createDataFrame([], "source string, key long, leaf string"), "source", "key", "leaf")
    assert manifest.root is None and manifest.proofs().count() == 0
