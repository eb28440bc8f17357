"""Positions in a total order over a table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.sources.store import publish_and_read

# Spark's increasing ids hold the partition above this bit and the row's number below it.
_PARTITION_BIT = 33


def with_place(spark: SparkSession, rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """Add ``place``, each row's position from 1 in ``order``, which must leave no ties.

    Rows are sorted in ranges, each range numbers its own, and the ranges before it
    are counted; no task sees more than a range.  The sorted rows are written to
    ``folder``, so that numbers and counts come from the same ranges.
    """
    ranges = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__id", F.monotonically_increasing_id()))
    ranges = publish_and_read(spark, ranges, folder).withColumn(
        "__part", F.shiftright("__id", _PARTITION_BIT))
    counts = ranges.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per range.
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    within = F.col("__id") - F.shiftleft("__part", _PARTITION_BIT)
    return (ranges.join(before, "__part")
            .withColumn("place", F.col("__before") + within + 1)
            .drop("__id", "__part", "__before"))
