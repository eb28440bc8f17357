"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import written


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, as rows ``(node, root)``.

    ``edges`` has the columns ``node`` and ``root``, two long ids that are linked.
    In turn, nodes pass their larger and their smaller neighbours on to the
    smallest one they know, which halves paths each time, until all point at
    one root.  Nodes never gather their neighbours, so a node linked to very
    many others is as many rows, not one large one.  The edges are written after
    every step, which keeps the plan short and survives lost executors.
    """
    edges = written(spark, edges.where("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(),
        "links")
    while True:
        parents = edges.groupBy("node").agg(F.count("*").alias("n"))
        above = edges.select(F.col("root").alias("node")).distinct()
        if parents.where("n > 1").isEmpty() and parents.join(above, "node", "left_semi").isEmpty():
            return edges
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn(
            "low", F.least("low", "node"))
        larger = both.where("root > node").join(lowest, "node").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        edges = larger.where("node != root").distinct()
        lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
        smaller = edges.join(lowest, "node")
        edges = written(spark, smaller.select(F.col("root").alias("node"), F.col("low").alias("root"))
                        .unionByName(smaller.select("node", F.col("low").alias("root")))
                        .where("node != root").distinct(), "links")
