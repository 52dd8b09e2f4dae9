"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortree.session import shared_dir

_NOTED: ContextVar[list[str] | None] = ContextVar("noted", default=None)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    The result no longer depends on the tasks that computed it, so a lost
    executor costs at most a reread.  Each call takes a new folder below
    ``spark.checkpoint.dir``; clear that folder like any checkpoint folder
    once the results are written, or wrap the work in ``removed_afterwards``,
    which spares tables to ``keep``.
    """
    spark = df.sparkSession
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    if not keep and (noted := _NOTED.get()) is not None:
        noted.append(folder)
    df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes inside the block when it ends.  Nothing may read them later."""
    folders: list[str] = []
    outer = _NOTED.set(folders)
    try:
        yield
    finally:
        _NOTED.reset(outer)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
