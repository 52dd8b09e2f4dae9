"""Vector links against brute force, and held-out accuracy of the toxicity model."""

from __future__ import annotations

import numpy as np
import pytest
from test_near_duplicates import plain_components

from cohortree.llm import toxicity, vector_links


@pytest.mark.parametrize("interval", [7, 2048])
def test_vector_links_equal_brute_force(spark, monkeypatch, interval):
    monkeypatch.setattr(vector_links, "INTERVAL_VECTORS", interval)
    monkeypatch.setattr(vector_links, "LEAF_VECTORS", 3)
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(12, 5)) for v in v + rng.normal(size=(8, 5)) * 0.25]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 5, [float("nan")] * 5, [1.0, None, 2.0, 1.0, 1.0], [float("inf"), 1.0, 1.0, 1.0, 1.0], [1.0, 2.0], [2.0, 4.0], [1e200] * 5, [1e-200] * 5]
    labels = [None if i % 23 == 0 else i % 2 for i in range(len(vectors))]
    labels[-4] = labels[-3] = labels[-2] = labels[-1] = 1
    rows = [(i - 30, labels[i], v, 1) for i, v in enumerate(vectors)]
    got = {r["id"]: (r["links"], r["component"]) for r in vector_links.near_duplicate_vectors(
        spark.createDataFrame(rows, "id long, label int, vector array<double>, links int").repartition(4), 0.93).collect()}

    def unit(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units = {i: unit(v) for i, _, v, _ in rows}
    links = [(a, b) for a, x in units.items() for b, y in units.items() if a < b and x is not None and y is not None
             and len(x) == len(y) and labels[a + 30] == labels[b + 30] is not None and x @ y >= 0.93]
    parts = plain_components(units, links)
    assert len(links) > 50
    assert got == {i: (sum(i in p for p in links), parts[i]) for i in units}


def test_vector_links_of_an_empty_table(spark):
    assert vector_links.near_duplicate_vectors(spark.createDataFrame([], "id long, label int, vector array<float>"), 0.93).count() == 0


def test_toxicity_of_held_out_texts(spark):
    rng = np.random.default_rng(6)
    # Invented words; the bad ones mark toxic texts.
    plain, bad = [f"w{i}" for i in range(400)], [f"bad{i}" for i in range(6)]
    rows = []
    for i in range(600):
        words, toxic = rng.choice(plain, 60).tolist(), int(i % 5 == 0)
        if toxic:
            words[5], words[30] = rng.choice(bad).upper() + "!", rng.choice(bad)
        rows.append((i, " ".join(words), toxic, 0.5))
    frame = spark.createDataFrame(rows, "id long, text string, toxic int, score double")
    labels = frame.where("id < 400").select("id", "toxic").union(spark.createDataFrame([(399, None), (5000, 1)], "id long, toxic int"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "bad1 " * 50_000), (902, "w1")], "id long, text string")
    got = toxicity.train(frame, labels).score(frame.select("id", "text").where("id >= 400").union(odd)).collect()
    scores = {r["id"]: r["score"] for r in got if r["id"] < 900}
    assert {i: s >= 0.7 for i, s in scores.items()} == {i: i % 5 == 0 for i in range(400, 600)}
    assert sorted((r["id"], r["score"] >= 0.7) for r in got if r["id"] >= 900) == [(900, False), (901, False), (902, False), (902, True)]


def test_rare_and_ordinary_words_count(spark):
    # Invented words: each marks texts of one kind, and none occurs in more than two of them.
    rows = [(i, " ".join([f"{'bad' if i % 2 else 'good'}{i // 4}"] * 5 + ["filler"] * 5), i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "id long, text string, toxic int")
    probes = spark.createDataFrame([(1, "bad7 filler"), (2, "filler filler"), (3, "good7 filler")], "id long, text string")
    bad, neutral, good = (r["score"] for r in toxicity.train(frame, frame.select("id", "toxic")).score(probes).orderBy("id").collect())
    assert bad > neutral > good


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "id long, text string")
    none = spark.createDataFrame([], "id long, toxic int")
    assert [r["score"] for r in toxicity.train(docs, none).score(docs).collect()] == [0.5, 0.5]
    assert toxicity.train(docs.limit(0), none).score(docs.limit(0)).count() == 0
