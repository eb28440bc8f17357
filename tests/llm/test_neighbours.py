"""Approximate neighbours against exact ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starboard.llm import neighbours
from starboard.llm.neighbours import greedy_search, name_copies, nearest_neighbours


def test_recall_and_order(spark):
    data = np.random.default_rng(4).standard_normal((600, 16)).astype(np.float32)
    data[100:140] = data[100]
    rows = [(k, x.tolist()) for k, x in enumerate(data)]
    rows += [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(spark, vectors, F.col("vec_id") % 20 == 0).collect()
    exact = data.astype(float) @ data.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = 0
    for query in range(0, 600, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 21))
        assert np.allclose([r[2] for r in own], exact[query, [r[1] for r in own]])
        hits += len({r[1] for r in own} & set(np.lexsort((np.arange(600), -exact[query]))[:20].tolist()))
    assert len(found) == 600 and hits >= 0.9 * 600


@pytest.mark.parametrize("size", [1e-9, 1e6, 1e18])
def test_components_of_any_size_find_all_neighbours(spark, size):
    data = (np.random.default_rng(7).standard_normal((300, 16)) * size).astype(np.float32).astype(float)
    vectors = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(data)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(spark, vectors, F.col("vec_id") % 20 == 0).collect()
    exact = data @ data.T
    np.fill_diagonal(exact, -np.inf)
    hits = sum(r.vec_id in np.argsort(-exact[r.query_id])[:20] for r in found)
    assert len(found) == 300 and hits >= 0.95 * 300


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    data = np.random.default_rng(8).standard_normal((3000, 24))
    vectors = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(data)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(spark, vectors, F.col("vec_id") % 20 == 0).collect()
    exact = data @ data.T
    np.fill_diagonal(exact, -np.inf)
    hits = sum(r.vec_id in np.argsort(-exact[r.query_id])[:20] for r in found)
    assert len(found) == 3000 and hits >= 0.9 * 3000


def test_search_reaches_all_that_the_graph_links(spark):
    line = [(k, [float(k), 1.0]) for k in range(200)]
    vectors = spark.createDataFrame(line, "node long, vector array<float>")
    edges = vectors.where("node < 199").selectExpr(
        "node", "node + 1 AS other", "CAST(node * (node + 1) + 1 AS float) AS score")
    query = vectors.where("node = 192").withColumnRenamed("node", "query")
    found = greedy_search(spark, vectors, edges, query, keep=5).collect()
    assert {r.node for r in found} == {195, 196, 197, 198, 199}


def test_copies_of_one_vector_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(0, 6000, 1, 8).selectExpr("id AS vec_id", """
        CASE WHEN id % 3 = 1 THEN array(0F, 1F) WHEN id % 3000 = 0 THEN array(-0F, 1F)
        ELSE array(CAST(id AS float), 2F) END AS vector""")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        named = name_copies(rows).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    copies = [r for r in named if r.vector[1] == 1]
    assert len(named) == 6000 and len(copies) == 2002
    assert {r.node for r in copies} == {0} and all(r.node == r.vec_id for r in named if r.vector[1] == 2)
    assert len({r.task for r in copies}) > 1
