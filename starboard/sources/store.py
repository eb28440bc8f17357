"""Versioned parquet tables: a rewrite publishes a new version, readers take the latest.

A job that "replaces" a table writes a complete new version folder next to the
old ones and marks it with Spark's ``_SUCCESS`` file; readers pick the newest
finished version.  Nothing is deleted, so a rerun that dies half way leaves the
previous version readable, and a rerun never appends to an earlier result.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path, jvm


def new_version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v={stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table``; return the version's path."""
    path = f"{table.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def finished_folders(spark: SparkSession, table: str, prefix: str) -> Iterator[str]:
    """Names of the finished folders of ``table`` that start with ``prefix``, last name first."""
    fs, root, jvm = _jvm_fs(spark, table)
    if not fs.exists(root):
        return
    names = sorted(
        (status.getPath().getName() for status in fs.listStatus(root)
         if status.isDirectory() and status.getPath().getName().startswith(prefix)),
        reverse=True)
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{name}/_SUCCESS")):
            yield name


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest finished version of ``table``, or None."""
    name = next(finished_folders(spark, table, "v="), None)
    return name and f"{table.rstrip('/')}/{name}"


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no finished version of {table}")
    return spark.read.parquet(path)


def publish_parts(spark: SparkSession, df: DataFrame, table: str, column: str,
                  values: Sequence[str]) -> DataFrame:
    """Like :func:`publish_and_read`, partitioned by ``column``, which has no value but ``values``.

    One value is written after the other.  Spark would sort all rows by ``column`` to write
    them at once, which spills; ``df`` should be cheap to filter by it.
    """
    path = f"{table.rstrip('/')}/{new_version_name()}"
    for value in values:
        part = df.where(F.col(column) == value).drop(column)
        part.write.mode("errorifexists").parquet(f"{path}/{column}={value}")
    fs, done, _ = _jvm_fs(spark, f"{path}/_SUCCESS")
    fs.create(done).close()
    return spark.read.schema(df.schema).parquet(path)


def publish_and_read(spark: SparkSession, df: DataFrame, table: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Materialize ``df`` as a new version and return a DataFrame over it.

    Reading the written table back cuts the lineage: later jobs restart from
    the files, not from the raw inputs, if an executor is lost.  The schema is
    declared, as a partitioned table without rows has no file to take it from.
    """
    return spark.read.schema(df.schema).parquet(publish(df, table, partition_by))
