"""Contiguous shards of nearly equal byte size.

Rows are put in key order by range partitioning.  Each partition reports its
total size, the totals are summed up into offsets (one row per partition), and
a row's offset in the whole table decides its shard: the table is cut at equal
byte targets.  No task sees more than its own range of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortree.llm.storage import stored


def _running_totals(size_col: str):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, position = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index(size_col)).to_numpy(zero_copy_only=False)
            ends = before + np.cumsum(sizes, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(ends - sizes),
                 pa.array(np.arange(position, position + len(sizes), dtype=np.int64))],
                names=[*batch.schema.names, "_part", "_before", "_position"],
            )
            if len(sizes):
                before, position = int(ends[-1]), position + len(sizes)
    return number


def assign_shards(rows: DataFrame, order_by: list[str], size_col: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (position in the shard, from 0).

    Shards are contiguous in the order of ``order_by``, which should identify
    rows; rows that tie get neighbouring slots in any order.  ``size_col`` is a
    long without nulls or negative values.  Shard sizes differ from each other by at most twice
    the largest row.  An empty table gives an empty result; with fewer
    rows than shards, some shards stay empty.  Pass keys and sizes, not the
    texts: the rows are written twice on the way.
    """
    rows = stored(rows, "sizes")
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    schema = f"{rows._jdf.schema().toDDL()}, _part int, _before long, _position long"
    ordered = stored(ordered.mapInArrow(_running_totals(size_col), schema), "running_totals")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_part").agg(F.sum(size_col).alias("_size"), F.count("*").alias("_rows")).select(
        "_part",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size_offset"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_row_offset"),
        F.greatest(F.sum("_size").over(everything), F.lit(1)).alias("_total"),
    )
    # One row per partition and one per shard: both bounds are known before the job runs.
    placed = ordered.join(F.broadcast(offsets), "_part").withColumns({
        "_row": F.col("_row_offset") + F.col("_position"),
        "shard": F.least(
            F.lit(shards - 1),
            F.expr(f"(_size_offset + _before) * {shards} div _total"),
        ).cast("int"),
    })
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *[F.col(f"`{c}`") for c in rows.columns], "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(docs: DataFrame, assignment: DataFrame, id_col: str, path: str) -> None:
    """Write ``docs`` as one folder ``shard=N`` per shard, sorted by slot within its files."""
    (
        docs.join(assignment.select(id_col, "shard", "slot"), id_col)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )
