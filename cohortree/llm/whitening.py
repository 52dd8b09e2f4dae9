"""Whitening of embeddings on their leading principal components.

Tasks add up exact sums and then centred products, so the driver gets one covariance matrix, whose size
depends on the number of dimensions alone.  Its eigenvectors are found by contour integration: the
spectrum is cut into slices, and on a circle around each slice the shifted matrix ``z - V`` is solved at a
few complex points.  The weighted sum of the solutions keeps what lies inside the slice, and a
Rayleigh-Ritz step extracts the eigenpairs.  Counts of negative pivots (the inertia of ``V - s``) say how many
eigenvalues each slice holds, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.storage import stored

#: Entries become whole numbers: so many steps per unit, moved up by the offset.
STEPS, OFFSET = 64, 1_000_000
#: Eigenvalues in a slice at most, unless they are equal to double precision.
SLICE = 12
POINTS, MAX_ROUNDS, TOLERANCE = 8, 30, 1e-14
#: Components whose share of the variance is smaller are directions without any, up to rounding.
LEAST_SHARE = 1e-13


def eigenvalues_below(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than ``bound``: its shifted form has so many negative pivots."""
    rest, count, tiny = matrix - bound * np.eye(len(matrix)), 0, np.finfo(float).eps * max(np.abs(matrix).max(), 1e-300)
    while len(rest):
        pivot = rest[0, 0] if abs(rest[0, 0]) > tiny else -tiny
        count += pivot < 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:] / pivot)
    return count


def spectrum_slices(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals, each with its number of eigenvalues, that together hold the ``wanted`` largest ones."""
    radius = np.abs(matrix).sum(axis=1).max() * (1 + 1e-9) + 1e-300  # no eigenvalue is larger
    width, open_slices, done = radius * 1e-13, [(-radius, radius, 0, len(matrix))], []
    while open_slices:
        low, high, below, up_to = open_slices.pop()
        if up_to == below or up_to <= len(matrix) - wanted:
            continue
        if up_to - below <= SLICE or high - low < width:
            done.append((low, high, up_to - below))
            continue
        middle = (low + high) / 2
        count = eigenvalues_below(matrix, middle)
        open_slices += [(low, middle, below, count), (middle, high, count, up_to)]
    return done


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Orthonormal basis of the eigenvectors for the ``count`` eigenvalues between ``low`` and ``high``."""
    n, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    basis = np.random.default_rng(n).normal(size=(n, min(n, 2 * count + 4)))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)  # the upper half of the circle; the lower one mirrors it
    solvers = [np.linalg.inv((centre + radius * turn) * np.eye(n) - matrix) for turn in turns]
    for _ in range(MAX_ROUNDS):
        projected = sum(w / 2 * radius * (turn * (solver @ basis)).real for w, turn, solver in zip(weights, turns, solvers, strict=True))
        frame, size, _ = np.linalg.svd(projected, full_matrices=False)
        frame = frame[:, size > size[0] * 1e-14]
        values, mix = np.linalg.eigh(frame.T @ matrix @ frame)
        basis = frame @ mix
        inside = np.argsort(np.abs(values - centre))[:count]
        found = basis[:, inside]
        left = np.abs(matrix @ found - found * values[inside]).max()
        if left <= TOLERANCE * np.abs(matrix).max() * n:
            break
    return found


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Directions without variance are left out, so there can be fewer than ``wanted``.
    """
    parts = [eigenpairs_within(matrix, *part) for part in spectrum_slices(matrix, min(wanted, len(matrix)))]
    if not parts or not matrix.any():
        return np.zeros(0), np.zeros((len(matrix), 0))
    frame = np.linalg.qr(np.concatenate(parts, axis=1))[0]  # slices are found apart from each other
    values, mix = np.linalg.eigh(frame.T @ matrix @ frame)
    order = np.argsort(-values)[:wanted]
    order = order[values[order] > LEAST_SHARE * np.trace(matrix)]
    return values[order], (frame @ mix)[:, order]


class Fit(NamedTuple):
    """Number of vectors, exact sums per dimension, whole part and rest of the means, and the whitening axes."""

    n: int
    sums: np.ndarray
    whole: np.ndarray
    rest: np.ndarray
    axes: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """``sum((n * x - sums) ** 2)`` of each row, exactly; None where that exceeds a long."""
        largest = int(np.abs(x - self.whole).max(initial=0)) + 1
        if self.n * largest * self.n * largest * max(x.shape[1], 1) < 1 << 62:
            off = self.n * (x - self.whole) - (self.sums - self.n * self.whole)
            return (off * off).sum(axis=1).tolist()
        off = x.astype(object) * self.n - self.sums.astype(object)
        return [total if total < 1 << 63 else None for total in (int(sum(v * v for v in row)) for row in off)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, products) -> np.ndarray:
    """The sum over all rows of the square matrix that ``products`` makes of a batch.  Its lines are added up in different tasks."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = products(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([line.tobytes() for line in total], pa.binary())], names=["line", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                totals[line] = totals.get(line, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=["line", "sums"])

    schema = "line int, sums binary"
    lines = rows.select("x").mapInArrow(partial, schema).repartition("line").mapInArrow(add, schema).toArrow().sort_by("line")
    return np.array([np.frombuffer(s) for s in lines["sums"].to_pylist()])


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error`` for each usable row of ``vectors`` (``id``, ``vector``).

    Entries ``c`` count as the whole number ``floor(64 * c) + 1000000``.  ``whitened`` holds the centred row on the
    leading ``components`` (fewer if there is no more variance), each scaled to variance 1, and
    ``explained`` their shares of the variance.  ``deviation`` is the exact sum of ``(n * x - sum) ** 2`` over the dimensions, null beyond a
    long.  ``identity_error`` is the largest entry of the whitened rows' covariance less the identity.

    Vectors that are null, empty or hold null, non-finite or immensely large entries (over 10**15) are left out,
    and so are those of another length than most.  Repeated rows count as often as they occur.
    """
    number = lambda c: F.isnotnull(c) & ~F.isnan(c) & (F.abs(c) <= 1e15)
    whole = F.transform("vector", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET)
    rows = stored(vectors.where(F.coalesce(F.forall("vector", number), F.lit(False)) & (F.size("vector") > 0)).select("id", whole.alias("x")), "whole_vectors")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"id {dict(rows.dtypes)['id']}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = length
    rows = rows.where(F.size("x") == size)
    totals = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()
    exact = [int(r["total"]) for r in totals]
    means = np.array([total // n for total in exact])
    fit = Fit(n, np.array(exact, object), means, np.array([total % n / n for total in exact]), np.zeros((size, 0)))
    covariance = _summed(rows, lambda x: (c := fit.centred(x)).T @ c) / n
    values, axes = leading_components((covariance + covariance.T) / 2, components)
    fit = fit._replace(axes=axes / np.sqrt(values))
    error = np.abs(_summed(rows, lambda x: (w := fit.centred(x) @ fit.axes).T @ w) / n - np.eye(len(values))).max(initial=0.0) if len(values) else 0.0
    explained = (values / np.trace(covariance)).tolist() if len(values) else []

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.float64())
        for batch in batches:
            x, rows = _matrix(batch.column(1)), batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n] * rows, pa.int64()), pa.array(fit.deviations(x), pa.int64()), pa.array((fit.centred(x) @ fit.axes).tolist(), lists),
                pa.array([explained] * rows, lists), pa.array([error] * rows, pa.float64())], names=["id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("id", "x").mapInArrow(project, schema)
