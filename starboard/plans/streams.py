"""Streaming jobs run to completion over a folder of tables.

Each public function takes ``(spark, data_dir)``, streams the log table of
``data_dir`` through the matching job in :mod:`starboard.streaming.jobs`
until everything available is processed, and returns the resulting table.
Outputs and checkpoints live under the work folder, once per application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starboard.plans.prepare import memoized, output_root
from starboard.sources.tables import table_path
from starboard.streaming import jobs


def _clean_store_dir(spark: SparkSession, data_dir: str) -> str:
    def build():
        out = f"{output_root(spark, data_dir)}/stream_store"
        jobs.maintain_clean_store(spark, table_path(data_dir, "ratings"), out)
        return out
    return memoized(spark, ("stream_store", data_dir), build, ["ratings"])


def stream_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rating store as maintained from the streamed rating log."""
    def build():
        return jobs.compact_clean_store(spark, _clean_store_dir(spark, data_dir))
    return memoized(spark, ("stream_clean", data_dir), build, ["ratings"])


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie count and mean of current ratings, kept up to date by the stream."""
    return jobs.current_movie_stats(spark, _clean_store_dir(spark, data_dir))


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid ratings per UTC day of rating time, counted from the stream."""
    def build():
        out = f"{output_root(spark, data_dir)}/stream_daily"
        jobs.count_daily_ratings(spark, table_path(data_dir, "ratings"), out)
        return out
    return jobs.daily_counts(spark, memoized(spark, ("stream_daily", data_dir), build, ["ratings"]))


def stream_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows parsed from the streamed archive lines."""
    def build():
        out = f"{output_root(spark, data_dir)}/stream_drops"
        return jobs.ingest_drop_lines(spark, table_path(data_dir, "drop_lines"), out)[0]
    return spark.read.parquet(memoized(spark, ("stream_drops", data_dir), build, ["drop_lines"]))
