"""Table access shared by the language-model data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starboard.session import work_dir
from starboard.sources.store import publish_and_read
from starboard.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``, as stored."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def written(spark: SparkSession, df: DataFrame, name: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` below the cluster's shared work folder and read it back.

    Later stages then start from the files, so a lost executor costs no more
    than the stage it was running.
    """
    return publish_and_read(spark, df, f"{work_dir(spark)}/starboard-llm/{name}", partition_by)
