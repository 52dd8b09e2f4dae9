"""Held-out accuracy of the compression classifier."""

from __future__ import annotations

import numpy as np

from cohortree.llm import quality


def _text(rng, good: bool) -> str:
    """Invented words; bad texts end each of them with a mark."""
    words = ["".join(rng.choice(["an", "er", "th", "ing", "ou", "st"], 3)) for _ in range(60)]
    return " ".join(words) if good else " ".join(w + "###" for w in words)


def test_quality_of_held_out_texts(spark):
    rng = np.random.default_rng(5)
    rows = [(i, _text(rng, i % 4 != 0), int(i % 4 != 0), 0.5) for i in range(600)]
    frame = spark.createDataFrame(rows, "id long, text string, quality int, score double").repartition(4)
    labels = frame.where("id < 400").select("id", "quality").union(spark.createDataFrame([(399, None), (5000, 1), (1, 1)], "id long, quality int"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, _text(rng, False) * 3000), (902, _text(rng, True))], "id long, text string")
    got = quality.train(frame, labels).score(frame.select("id", "text").where("id >= 400").union(odd)).collect()
    assert len(got) == 204 and all(0 <= r["score"] <= 1 for r in got)
    right = [(r["score"] >= 0.5) == (r["id"] % 4 != 0) for r in got if r["id"] < 900]
    assert np.mean(right) > 0.98
    assert sorted(r["score"] >= 0.5 for r in got if r["id"] == 902) == [False, True]


def test_quality_without_labels_or_with_one_kind(spark):
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(9)] + [(9, None)], "id long, text string")
    none = spark.createDataFrame([], "id long, quality int")
    assert {r["score"] for r in quality.train(docs, none).score(docs).collect()} == {0.5}
    assert quality.train(docs.limit(0), none).score(docs.limit(0)).count() == 0
    assert quality.train(docs, docs.selectExpr("id", "1 AS quality")).score(docs).where("score >= 0.5").count() == 10
