"""Stages of the corpus pipeline on rows whose ids are repeated or null."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import numpy as np
import pytest


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Invented texts, labels and benchmark item.
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, " ".join(f"item{i}" for i in range(14))), (2, "clean"), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def _rows(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_toxic_rows(spark, folder):
    rng = np.random.default_rng(2)
    text = lambda bad: " ".join([*rng.choice([f"w{i}" for i in range(50)], 30), *(["awful"] * 3 if bad else [])])
    clean, toxic = [(None, text(False)), (900, text(False)), (900, text(False))], [(None, text(True)), (900, text(True))]
    got = _rows(corpus_pipeline.drop_toxic(spark, _docs(spark, [(i, text(i % 2)) for i in range(200)] + clean + toxic), folder))
    assert all(got[row] == 1 for row in clean) and not any(got[row] for row in toxic)


def test_near_duplicate_rows(spark, folder):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    docs = _docs(spark, [(5, one), (5, one), (None, one), (7, one), (None, two), (None, two), (5, three)])
    assert _rows(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == Counter([(5, one), (None, two), (5, three)])


def test_contaminated_rows(spark, folder):
    leak = "see " + " ".join(f"item{i}" for i in range(14))
    docs = _docs(spark, [(None, leak), (1, leak), (1, "clean"), (None, "clean"), (None, None)])
    assert _rows(corpus_pipeline.drop_contaminated(spark, docs, folder)) == Counter([(1, "clean"), (None, "clean"), (None, None)])


def test_redacted_rows(spark, folder):
    docs = _docs(spark, [(1, "write to jo@example.org now")] * 3 + [(None, "write to jo@example.org now"), (1, "nothing")])
    want = "write to <EMAIL> now"
    assert _rows(corpus_pipeline.redact_personal_data(spark, docs, folder)) == Counter({(1, want): 3, (None, want): 1, (1, "nothing"): 1})


def test_encoded_rows(spark, folder):
    rows = [(1, "one rareword"), (1, "another oddword here"), (None, "third strangeword"), (None, None)]
    got = _rows(corpus_pipeline.encode_texts(spark, _docs(spark, rows), folder))
    assert got == Counter([(i, text or "") for i, text in rows])


def test_columns_with_the_names_of_helpers(spark, folder):
    # Invented contact data.  The input's own column of that name is no key.
    docs = spark.createDataFrame([(i, "write to jo@example.org now", 7, "x") for i in range(3)], "doc_id long, text string, _row int, _spans string")
    got = corpus_pipeline.redact_personal_data(spark, corpus_pipeline.drop_contaminated(spark, docs, folder), folder)
    assert got.columns[:4] == docs.columns
    assert sorted(r[:4] for r in got.collect()) == [(i, "write to <EMAIL> now", 7, "x") for i in range(3)]


def test_whole_run_leaves_only_stage_results(spark, folder, tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice([f"w{k}" for k in range(900)], 40))) for i in range(60)]
    spark.createDataFrame(rows + [(61, rows[5][1])], "doc_id long, text string").write.parquet(f"{tmp_path}/in/documents.parquet")
    spark.range(60).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(f"{tmp_path}/in/labels.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/in/benchmark.parquet")
    monkeypatch.setattr("cohortree.llm.storage.shared_dir", lambda _: str(tmp_path / "shared"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:3] + [("same", lambda _, docs, __: docs)])
    got = _rows(corpus_pipeline.run(spark, f"{tmp_path}/in").select("doc_id", "text"))
    assert got == Counter(rows)
    assert sorted(p.name for p in (tmp_path / "shared").glob("*/*")) == ["benchmark_decontamination", "near_duplicates", "toxicity"]
