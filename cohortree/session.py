"""Shared folders, materialisation and distributed numbering.

Intermediate tables are cut from their lineage with ``DataFrame.checkpoint``
into the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so a
lost executor costs a recompute of one stage, never of the whole job.  Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; a local session without it gets a
    fresh private folder.  A cluster session without it is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cohortree-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_sequential_id(df: DataFrame, order_by: list, id_col: str, start: int = 0,
                       partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows from ``start`` in ``order_by`` order, without one task.

    The rows are range-partitioned and sorted within partitions, counted per
    partition and numbered as partition offset plus position.  The sort keys
    must identify each row, so the numbering is a total order.  The offset
    table has one row per partition, a bound known before the job runs, so it
    is broadcast.  The sorted rows are materialised first so that counting and
    numbering see the same partitions.  Range partitioning samples ``df`` in
    a job of its own, so ``df`` should be stored rather than costly to compute.
    """
    # Without a fixed count, adaptive execution may merge adjacent ranges of
    # a small input; merged ranges stay in order, so the numbering holds.
    ranged = df.repartitionByRange(*order_by) if partitions is None else df.repartitionByRange(partitions, *order_by)
    sorted_rows = (
        ranged
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    sorted_rows = materialize(sorted_rows)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.lit(start) + F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )
