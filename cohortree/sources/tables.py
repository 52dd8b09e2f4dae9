"""Reading input tables, resolving the dataset version and writing versioned tables.

Written tables are kept as versions: each write goes to a fresh folder and
becomes visible only when a one-row commit record naming that folder is added
to the table's ``_history``.  A run that stops before its commit leaves the
previous version as the current one; readers never see half a write.  The
history has the columns of a table version log (``version``,
``committed_at``, ``operation``, ``user_name``) plus the data ``location``, so
``dataset_version`` reads it like any other history.  Writers are assumed not
to commit to the same table concurrently.
"""

from __future__ import annotations

import datetime as dt
import getpass
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

HISTORY_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("committed_at", TimestampType(), False),
    StructField("operation", StringType(), False),
    StructField("user_name", StringType(), True),
    StructField("location", StringType(), False),
    StructField("batch_id", LongType(), True),
])


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of parquet tables."""
    return spark.read.parquet(table_path(base, name))


def load_cases(spark: SparkSession, source: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """The case table from a catalog table name or a parquet location, optionally projected.

    Projecting before anything else lets the scan read only the columns the
    run needs.  Nothing is cached: the profile run reads the cases once.
    """
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    return df.select(*columns) if columns else df


def catalog_history(spark: SparkSession, table: str) -> DataFrame | None:
    """The version history of a catalog table whose format records one, else None."""
    try:
        return spark.sql(f"DESCRIBE HISTORY {table}").select(F.col("version").cast("bigint").alias("version"))
    except PySparkException:
        return None


def dataset_version(history: DataFrame) -> DataFrame:
    """One row, ``version``: the largest version in a version history.

    Row order in a history carries no meaning, so the newest version is the
    largest, not the first row read.  Empty history gives NULL.
    """
    return history.agg(F.max("version").cast("bigint").alias("version"))


def latest_version(history: DataFrame) -> int | None:
    """The largest version of a history as a Python value (one aggregated row)."""
    return dataset_version(history).first()["version"]


def _history_path(root: str) -> str:
    return f"{root.rstrip('/')}/_history"


def _has_history(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(_history_path(root))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def table_history(spark: SparkSession, root: str) -> DataFrame:
    """Commit records of a versioned table (empty when nothing is committed yet)."""
    if not _has_history(spark, root):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(_history_path(root))


def current_location(spark: SparkSession, root: str) -> str | None:
    """Data folder of the current version of a versioned table, None before the first commit."""
    row = table_history(spark, root).agg(F.max_by("location", "version").alias("location")).first()
    return None if row is None else row["location"]


def read_versioned(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The current (or a given) version of a versioned table."""
    history = table_history(spark, root)
    if version is not None:
        history = history.where(F.col("version") == version)
    location = history.agg(F.max_by("location", "version").alias("location")).first()["location"]
    if location is None:
        raise FileNotFoundError(f"no committed version of the table at {root}")
    return spark.read.parquet(location)


def write_versioned(df: DataFrame, root: str, operation: str,
                    parts: dict[str, DataFrame] | None = None, batch_id: int | None = None) -> int:
    """Write ``df`` as the next version of the table at ``root`` and commit it.

    ``parts`` optionally writes companion tables into the same version folder
    (read them with ``read_versioned_part``).  ``batch_id`` records the
    stream batch that produced the version.  The data goes to a folder of
    its own first; the commit record is written last, so a stopped run
    leaves the previous version current.  Returns the new version number.
    """
    spark = df.sparkSession
    previous = latest_version(table_history(spark, root))
    version = 0 if previous is None else previous + 1
    location = f"{root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{location}/data")
    for name, part in (parts or {}).items():
        part.write.mode("errorifexists").parquet(f"{location}/{name}")
    try:
        user = getpass.getuser()
    except (KeyError, OSError):
        user = None
    record = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), operation, user, f"{location}/data",
          batch_id)],
        HISTORY_SCHEMA,
    )
    record.coalesce(1).write.mode("append").parquet(_history_path(root))
    return version


def last_batch_id(spark: SparkSession, root: str) -> int | None:
    """The largest stream batch id committed to the table, if any."""
    row = table_history(spark, root).agg(F.max("batch_id").alias("b")).first()
    return None if row is None else row["b"]


def read_versioned_part(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A companion table of the current version, or None before the first commit."""
    location = current_location(spark, root)
    if location is None:
        return None
    return spark.read.parquet(location.rsplit("/", 1)[0] + f"/{name}")
