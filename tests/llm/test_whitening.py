"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from cohortree.llm import whitening


@pytest.mark.parametrize(("size", "wanted"), [(1, 1), (5, 3), (64, 32), (30, 40)])
def test_components_equal_a_full_decomposition(size, wanted):
    a = np.random.default_rng(size).normal(size=(size, 3 * size)) * np.exp(np.arange(size) / size * 5)[:, None]
    matrix = a @ a.T
    values, axes = whitening.leading_components(matrix, wanted)
    want, vectors = np.linalg.eigh(matrix)
    wanted = min(size, wanted)
    assert np.allclose(values, want[::-1][:wanted], rtol=1e-8, atol=0)
    assert np.allclose(np.abs((axes * vectors[:, ::-1][:, :wanted]).sum(axis=0)), 1, atol=1e-10)


def test_equal_eigenvalues_and_directions_without_variance():
    values, axes = whitening.leading_components(np.diag([3.0] * 20 + [1.0] * 9 + [0.0] * 3), 32)
    assert np.allclose(values, [3.0] * 20 + [1.0] * 9)
    assert np.allclose(axes.T @ axes, np.eye(29))
    assert len(whitening.leading_components(np.zeros((4, 4)), 2)[0]) == 0


def test_inertia_counts():
    matrix = np.diag([1.0, 2.0, 3.0])
    assert [whitening.eigenvalues_below(matrix, x) for x in (0.5, 1.5, 2.5, 9)] == [0, 1, 2, 3]


def _plain(x: np.ndarray, wanted: int) -> tuple[np.ndarray, list[int]]:
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    off = len(x) * x.astype(object) - x.sum(axis=0)
    return np.abs(centred @ axes[:, ::-1][:, :wanted] / np.sqrt(values[::-1][:wanted])), (off * off).sum(axis=1).tolist()


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_whitened_rows(spark, scale):
    vectors = (np.random.default_rng(3).normal(size=(200, 6)) * [5, 4, 3, 2, 1, 1] * scale).tolist()
    vectors += [vectors[0]] * 3
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, 0.5) for i, v in enumerate(vectors + odd)]
    got = whitening.whiten(spark.createDataFrame(rows, "id long, vector array<double>, whitened double").repartition(4), 4).orderBy("id").collect()
    want, deviations = _plain(np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000, 4)
    assert [r["id"] for r in got] == list(range(203)) and {r["n"] for r in got} == {203}
    assert [r["deviation"] for r in got] == [d if d < 1 << 63 else None for d in deviations]
    assert np.allclose(np.abs([r["whitened"] for r in got]), want, atol=1e-8)
    assert 0 < sum(got[0]["explained"]) < 1 and got[0]["identity_error"] < 1e-9


def test_tables_without_variance_or_rows(spark):
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "id long, vector array<double>"), 2).collect()
    assert [(r["deviation"], r["whitened"]) for r in same] == [(0, [])] * 3
    assert whitening.whiten(spark.createDataFrame([(1, None)], "id long, vector array<double>"), 2).count() == 0
