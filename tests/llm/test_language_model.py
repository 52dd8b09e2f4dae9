"""The language model's base scores against plain counts, and its gain on held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from cohortree.llm import language_model


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("common_words", [0, 1_000_000])
def test_scores(spark, monkeypatch, common_words):
    monkeypatch.setattr(language_model, "MAX_COMMON_WORDS", common_words)
    monkeypatch.setattr(language_model, "STEP_TOKENS", 1024)  # enough gradient steps for so little text
    rng = np.random.default_rng(9)
    # Invented texts in two vocabularies that never mix, so earlier words tell much about the next one.
    words = [[f"{side}{i}" for i in range(30)] for side in ("Ab", "é")]
    rows = [(i, " ".join(rng.choice(words[i % 2], 80)), "x") for i in range(6000)]
    rows += [(9000, None, "x"), (9001, "", "x"), (9002, "\n new\x1cword  AB1\t", "x"), (9003, "ab1 " * 30_000, "x")]
    docs = spark.createDataFrame(rows, "id long, text string, score string").repartition(3)
    got = {r["id"]: r for r in language_model.score_texts(docs, docs.where("id < 5900")).collect()}
    counts = Counter(t for i, text, _ in rows if i < 5900 for t in _tokens(text))
    total = sum(counts.values())
    assert len(got) == len(rows)
    for i, text, _ in rows:
        own = _tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9) and r["score"] < 0
    held_out = [r for i, r in got.items() if 5900 <= i < 6000]
    assert sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out) > 0.15


def test_probabilities_of_all_words_add_up():
    rng = np.random.default_rng(1)
    tree, weights = language_model.word_tree(rng.random(500) ** 4 + 0.01), rng.normal(size=4096).astype(np.float32)
    contexts = language_model._contexts(language_model.tokens_of([b"a b c", b"", b"d"]))
    assert contexts.shape == (4, 7)
    for context in contexts.T:
        logs = language_model.log_probabilities(tree, weights, np.repeat(context[:, None], 500, axis=1), np.arange(500))
        assert np.exp(logs).sum() == pytest.approx(1, rel=1e-4)


def test_earlier_words_tell_rare_words_apart(spark):
    # Invented pairs: each second word follows only its own first word, and all are equally rare.
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"a{k} b{k}ing" for k in rng.integers(0, 300, 40))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(3)
    got = language_model.score_texts(docs, docs.where("id < 2900")).where("id >= 2900").collect()
    assert sum(r["score"] - r["base_score"] for r in got) / sum(r["n_tokens"] for r in got) > 0.6


def test_scores_of_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert language_model.score_texts(none, none).count() == 0
    docs = spark.createDataFrame([(1, "some text")], "id long, text string")
    assert [r["n_known"] for r in language_model.score_texts(docs, none).collect()] == [0]


def test_scores_do_not_depend_on_how_texts_are_dealt_to_tasks(spark):
    # Invented texts of a hundred words.
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"w{k}" for k in (rng.random(50) ** 2 * 100).astype(int))) for i in range(600)]
    docs = spark.createDataFrame(rows, "id long, text string")
    one, many = ({r["id"]: r["score"] for r in language_model.score_texts(docs, docs.repartition(n)).collect()} for n in (1, 4))
    assert one == pytest.approx(many, rel=1e-4)


def test_few_choices_lead_to_a_word():
    mass = 1e7 / np.arange(1, 300_001)  # frequencies as in natural text
    tree = language_model.word_tree(mass)
    at, steps = np.arange(len(mass)), np.zeros(len(mass))
    for _ in range(20):
        going = at != len(mass)  # the first class, after all words, is the root
        steps, at = steps + going, np.where(going, tree.parent[at] + len(mass), at)
    assert (at == len(mass)).all() and steps @ mass / mass.sum() < 4.5


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_hashes_are_found_from_their_leading_bits(n):
    rng = np.random.default_rng(n)
    common = np.unique(np.concatenate([rng.integers(0, 2**64, n, np.uint64), np.array([1, 2**64 - 1], np.uint64)[:n]]))
    words = language_model.Words(common, language_model._starts(common), np.zeros(0, np.int32), 16)
    asked = np.concatenate([common, rng.integers(0, 2**64, 5000, np.uint64), np.array([0, 1, 2, 2**64 - 2, 2**64 - 1], np.uint64)])
    place = {h: i for i, h in enumerate(common.tolist())}
    assert language_model._common_place(words, asked).tolist() == [place.get(h, len(common)) for h in asked.tolist()]


def test_tokens_are_taken_once_and_by_class():
    rng = np.random.default_rng(4)
    tree, leaves = language_model.word_tree(rng.random(3000) ** 4 + 0.01), rng.integers(0, 3000, 20_000)
    contexts = np.stack([np.arange(20_000, dtype=np.uint64)] * 4)
    places, found, taken = (np.concatenate(x, axis=-1) for x in zip(*language_model._steps(tree, contexts, leaves), strict=True))
    assert (np.sort(places) == np.arange(20_000)).all() and (found == places).all() and (taken == leaves[places]).all()
    assert (np.diff(tree.parent[taken]) >= 0).all()
