"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length 1, so a cosine of at least ``c`` means a distance of at
most ``sqrt(2 - 2c)`` (epsilon).  They are sorted by their grid cells of
width epsilon on the leading principal dimensions and cut into intervals.  Two
intervals are joined unless their boxes are further apart than epsilon; a task
then splits its two intervals in halves again and again, skips distant halves and
compares what is left exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.components import connected_components
from cohortree.llm.storage import stored

AXES = 8
INTERVAL_VECTORS, LEAF_VECTORS = 2048, 256
INTERVALS = ("interval long, label string, size int, low array<double>, high array<double>, "
             "ids binary, copies binary, vectors binary, places binary")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # neither squares too large nor too small
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of dimensions, per vector size."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        for size in np.unique(sizes).tolist():
            unit = _unit(_matrix(batch.column(0).filter(pa.array(sizes == size)), size))
            sums[size] = sums.get(size, 0) + unit.T @ unit
    for size, total in sums.items():
        row, col = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(row), size, np.int32)), pa.array(row.astype(np.int32)), pa.array(col.astype(np.int32)), pa.array(total.ravel())],
            names=["size", "row", "col", "total"])


def leading_axes(classes: DataFrame) -> dict[int, np.ndarray]:
    """The leading principal axes of all vectors, per vector size; the driver gets one matrix per size."""
    sums = classes.select("vector", "size").mapInArrow(_moments, "size int, row int, col int, total double")
    table = sums.groupBy("size", "row", "col").agg(F.sum("total").alias("total")).toPandas()
    axes = {}
    for size, part in table.groupby("size"):
        matrix = np.zeros((size, size))
        matrix[part["row"], part["col"]] = part["total"]
        axes[int(size)] = np.linalg.eigh(matrix)[1][:, ::-1][:, :AXES]
    return axes


def _grid_cells(axes: dict[int, np.ndarray], epsilon: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, cells = batch.column(batch.schema.get_field_index("size")).to_numpy(), np.zeros((batch.num_rows, AXES), np.int32)
            vectors = batch.column(batch.schema.get_field_index("vector"))
            for size in np.unique(sizes).tolist():
                own = sizes == size
                places = _unit(_matrix(vectors.filter(pa.array(own)), size)) @ axes[size]
                cells[own, :places.shape[1]] = np.floor(places / epsilon)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))], names=[*batch.schema.names, "cell"])
    return run


def _intervals(axes: dict[int, np.ndarray]):
    """Cut the sorted rows of a partition into intervals of one label and size."""
    numbers, raw = pa.list_(pa.float64()), pa.binary()
    schema = pa.schema(list(zip(
        [x.split()[0] for x in INTERVALS.split(", ")], [pa.int64(), pa.string(), pa.int32(), numbers, numbers, raw, raw, raw, raw], strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            labels, sizes = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            start = 0
            while start < len(labels):
                end = start + 1
                while end < min(len(labels), start + INTERVAL_VECTORS) and (labels[end], sizes[end]) == (labels[start], sizes[start]):
                    end += 1
                part, size = batch.slice(start, end - start), sizes[start]
                vectors = _matrix(part.column(4), size)
                places = _unit(vectors) @ axes[size]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (
                    number, str(labels[start]), size, places.min(0).tolist(), places.max(0).tolist(),
                    part.column(0).to_numpy().astype("<i8").tobytes(), part.column(3).to_numpy().astype("<i8").tobytes(),
                    vectors.tobytes(), places.tobytes()), strict=True))], schema)
                number, start = number + 1, end
    return run


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Distance between the boxes around two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(np.sqrt(gap @ gap))


def joined_intervals(a: tuple, b: tuple, same: bool, epsilon: float, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs with a cosine of at least ``least``; ``a`` and ``b`` are (unit vectors, places, positions)."""
    if _apart(a[1], b[1]) > epsilon:
        return
    if max(len(a[2]), len(b[2])) <= LEAF_VECTORS:
        i, j = np.nonzero(a[0] @ b[0].T >= least)
        if same:
            i, j = i[i < j], j[i < j]
        yield a[2][i], b[2][j]
        return
    halves = [[tuple(x[:len(s[2]) // 2] for x in s), tuple(x[len(s[2]) // 2:] for x in s)] if len(s[2]) > LEAF_VECTORS else [s] for s in (a, b)]
    for i, left in enumerate(halves[0]):
        for j, right in enumerate(halves[1]):
            if not same or i <= j:
                yield from joined_intervals(left, right, same and i == j, epsilon, least)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the links ``a``-``b`` connect it to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _compare(epsilon: float, least: float):
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["interval", "size", "ids", "copies", "vectors", "places"]).to_pylist(), key=lambda r: r["interval"])
        sides, offset = [], 0
        for r in rows:
            unit = _unit(np.frombuffer(r["vectors"]).reshape(-1, r["size"]))
            sides.append((unit, np.frombuffer(r["places"]).reshape(len(unit), -1), np.arange(offset, offset + len(unit))))
            offset += len(unit)
        pairs = list(joined_intervals(sides[0], sides[-1], len(rows) == 1, epsilon * (1 + 1e-9), least))
        a, b = (np.concatenate([np.zeros(0, np.int64), *(p[k] for p in pairs)]) for k in (0, 1))
        ids, copies = (np.concatenate([np.frombuffer(r[c], "<i8") for r in rows]) for c in ("ids", "copies"))
        links = np.bincount(a, copies[b], offset).astype(np.int64) + np.bincount(b, copies[a], offset).astype(np.int64)
        linked = np.flatnonzero(links)
        return pa.table({"first_id": ids[linked], "links": links[linked], "other_id": ids[forest(offset, a, b)[linked]]})
    return run


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """``id, links, component`` for each row of ``vectors`` (``id`` long, ``label``, ``vector`` array).

    Rows are compared when their labels are equal and not null and their vectors have the
    same length.  ``links`` counts the other rows with a cosine of at least
    ``min_cosine``; ``component`` is the smallest id reachable by links.  Vectors that
    are null, empty, zero or hold null or non-finite numbers link with nothing.
    Equal vectors of a label are compared once and counted as often as they occur.
    """
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    number = lambda x: F.isnotnull(x) & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("vector", number) & F.exists("vector", lambda x: x != 0), F.lit(False))
    key = F.when(usable, F.concat_ws(":", F.xxhash64("vector").cast("string"), F.xxhash64(F.lit(1), "vector").cast("string")))
    rows = stored(vectors.select("id", "label", "vector", key.alias("key")), "vectors")
    classes = stored(
        rows.where("key IS NOT NULL").groupBy("label", "key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vector_classes")
    plain = classes.select("first_id", F.col("label").cast("string").alias("label"), F.size("vector").alias("size"), "copies", "vector")
    axes = leading_axes(plain)
    schema = f"first_id long, label string, size int, copies long, vector {dict(classes.dtypes)['vector']}, cell array<int>"
    ordered = stored(plain.mapInArrow(_grid_cells(axes, epsilon), schema), "grid_cells").repartitionByRange("label", "size", "cell", "first_id")
    intervals = stored(ordered.sortWithinPartitions("label", "size", "cell", "first_id").mapInArrow(_intervals(axes), INTERVALS), "intervals")

    box = intervals.select("interval", "label", "size", "low", "high")
    other = box.select(F.col("interval").alias("other"), "label", "size", F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    gap = F.aggregate(
        F.zip_with(F.arrays_zip("low", "high"), F.arrays_zip("other_low", "other_high"), lambda a, b: F.greatest(
            F.lit(0.0), a["low"] - b["other_high"], b["other_low"] - a["high"])), F.lit(0.0), lambda total, x: total + x * x)
    pairs = stored(box.join(other, ["label", "size"]).where((F.col("interval") <= F.col("other")) & (gap <= (epsilon * (1 + 1e-9)) ** 2))
                   .select(F.col("interval").alias("a"), F.col("other").alias("b")), "interval_pairs")
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("interval"))
    found = stored(
        sides.join(intervals.drop("label", "low", "high"), "interval").groupBy("a", "b")
        .applyInArrow(_compare(epsilon, min_cosine), "first_id long, links long, other_id long"), "vector_links")

    parts = connected_components(found.select("first_id", "other_id")).withColumnRenamed("node", "first_id")
    totals = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    known = stored(classes.select("label", "key", "first_id", "copies").join(totals, "first_id", "left").join(parts, "first_id", "left").select(
        "label", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first_id").alias("component")), "class_links")
    return rows.join(known, ["label", "key"], "left").select("id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))
