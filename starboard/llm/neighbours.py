"""Approximate nearest neighbours by inner product.

*Graph.*  NN-descent: a neighbour of a neighbour is likely a neighbour.  Every
vector keeps its best ``DEGREE`` neighbours.  In each round it sends itself to
some vectors that it lists and some that list it; those who meet there are compared
with each other, and whoever finds a better neighbour than its worst one takes
it.  The first lists come from blocks of vectors on the same side of random
planes.  Rounds go on until hardly any list changes.

*Search.*  Greedy: from the best vectors found so far, a query moves on to their
neighbours, until its best ones have all been visited.

Equal vectors are one node of the graph, so thousands of copies cannot fill each
other's lists; results name as many copies as fit.  All steps are joins on vector
ids; the work per vector does not depend on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.llm.tables import written
from starboard.sources.tables import table_path

NEIGHBOURS = 20
DEGREE = 60
# Of its own neighbours, and of those that list it, a vector meets this many a round.
MEETINGS = 25
# The graph is done when a round changes at most this share of its edges.
CHANGED = 0.01
# Best candidates that each vector takes from one meeting.
TAKEN = 6
BLOCKINGS = 8
BLOCK = 1000
WIDTH = 10

EDGES = "node long, other long, score float, new boolean"


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def whole_partition(frames: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    frames = [frame for frame in frames if len(frame)]
    return pd.concat(frames, ignore_index=True) if frames else None


def best_edges(node: np.ndarray, other: np.ndarray, score: np.ndarray, most: int,
               new: np.ndarray | bool = True) -> pd.DataFrame:
    """The ``most`` best different partners of each node; ties go to the smaller id.

    A pair that occurs again keeps its old edge: its score, computed anew, may differ in the last digit.
    """
    new = np.broadcast_to(new, node.shape)
    order = np.lexsort((-score, new, other, node))
    first = np.ones(len(node), dtype=bool)
    first[1:] = (np.diff(node[order]) != 0) | (np.diff(other[order]) != 0)
    order = order[first]
    order = order[np.lexsort((other[order], -score[order], node[order]))]
    place = np.arange(len(order)) - np.searchsorted(node[order], node[order])
    order = order[place < most]
    return pd.DataFrame({"node": node[order], "other": other[order], "score": score[order], "new": new[order]})


def merge_edges(edges: DataFrame, most: int) -> DataFrame:
    """Keep the ``most`` best edges of each node."""
    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = whole_partition(frames)
        if rows is not None:
            yield best_edges(rows.node.values, rows.other.values, rows.score.values, most, rows.new.values)

    return edges.repartition("node").mapInPandas(merge, EDGES)


def coded(vector: np.ndarray, largest: float) -> bytes:
    """A vector's direction in half precision, then its size as a share of ``largest``.

    So components of any size keep their digits, and products of two sizes stay in range.
    """
    size = np.abs(vector).max()
    return (vector / size).astype(np.float16).tobytes() + np.float32(size / largest).tobytes()


def halves(vectors: pd.Series) -> np.ndarray:
    """The rows that :func:`coded` stored, relative to the largest component of all."""
    data = np.frombuffer(b"".join(vectors), dtype=np.uint8).reshape(len(vectors), -1)
    return (data[:, :-4].copy().view(np.float16).astype(np.float32)
            * data[:, -4:].copy().view(np.float32))


def first_edges(nodes: DataFrame, size: int, degree: int) -> DataFrame:
    """Compare vectors within blocks on the same side of random planes, in several ways."""
    planes = max(1, int(np.ceil(np.log2(max(size, 2) / BLOCK))))

    @F.pandas_udf("array<struct<blocking: int, side: long, along: float>>")
    def places(vectors: pd.Series) -> pd.Series:
        data = halves(vectors)
        random = np.random.default_rng(11)
        found = []
        for blocking in range(BLOCKINGS):
            across = data @ random.standard_normal((data.shape[1], planes + 1)).astype(np.float32)
            side = (across[:, :-1] > 0) @ (1 << np.arange(planes))
            found.append([(blocking, int(s), float(a)) for s, a in zip(side, across[:, -1])])
        return pd.Series(list(zip(*found)))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), BLOCK):
                block = frame.iloc[low:low + BLOCK]
                ids, data = block.node.values, halves(block.vector)
                scores = data @ data.T
                scores[ids[:, None] == ids] = -np.inf
                most = min(degree // 2, len(ids) - 1)
                if most:
                    best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                    own = np.take_along_axis(scores, best, axis=1).ravel()
                    found = best_edges(np.repeat(ids, most), ids[best].ravel(), own, most)
                    yield found[found.score > -np.inf]

    order = ["blocking", "side", "along"]
    spread = nodes.select("node", "vector", F.explode(places("vector")).alias("place")).select(
        "node", "vector", "place.*")
    return (spread.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("node", "vector").mapInPandas(compare, EDGES))


def meet(nodes: DataFrame, edges: DataFrame, salt: int) -> DataFrame:
    """Let neighbours of the same vector compare themselves: better edges than they have."""
    drawn = F.xxhash64("node", "other", F.lit(salt))
    listed = Window.partitionBy("node").orderBy(drawn)
    listing = Window.partitionBy("other").orderBy(drawn)
    own = edges.withColumn("k", F.row_number().over(listed)).where(F.col("k") <= MEETINGS)
    reverse = edges.withColumn("k", F.row_number().over(listing)).where(F.col("k") <= MEETINGS)
    visits = own.select(F.col("node").alias("host"), F.col("other").alias("node")).unionByName(
        reverse.select(F.col("other").alias("host"), "node"))
    worst = edges.groupBy("node").agg(F.min("score").alias("worst"))
    guests = visits.join(nodes.join(worst, "node"), "node")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = whole_partition(frames)
        if rows is None:
            return
        starts = np.flatnonzero(np.diff(rows.host.values, prepend=rows.host.values[:1] - 1))
        ends = np.append(starts[1:], len(rows))
        for low in range(0, len(starts), 200):
            start, end = starts[low:low + 200], ends[low:low + 200]
            place = start[:, None] + np.arange((end - start).max())
            there = place < end[:, None]
            place = np.where(there, place, start[:, None])
            first, part = start[0], rows.iloc[start[0]:end[-1]]
            data, ids = halves(part.vector)[place - first], part.node.values[place - first]
            scores = data @ data.transpose(0, 2, 1)
            scores[(ids[:, :, None] == ids[:, None, :]) | ~there[:, None, :]] = -np.inf
            most = min(TAKEN, scores.shape[2])
            best = np.argpartition(-scores, most - 1, axis=2)[:, :, :most]
            found = np.take_along_axis(scores, best, axis=2)
            other = np.take_along_axis(np.broadcast_to(ids[:, None, :], scores.shape), best, axis=2)
            better = (found > part.worst.values[place - first][:, :, None]) & there[:, :, None]
            yield best_edges(np.broadcast_to(ids[:, :, None], found.shape)[better],
                             other[better], found[better], DEGREE)

    return guests.repartition("host").sortWithinPartitions("host").select(
        "host", "node", "vector", "worst").mapInPandas(compare, EDGES)


def neighbour_graph(spark: SparkSession, vectors: DataFrame, degree: int = DEGREE,
                    changed: float = CHANGED) -> DataFrame:
    """The approximate ``degree`` nearest neighbours of each row of ``vectors``.

    Takes ``node`` and ``vector`` (array of float, not all 0) and returns ``node``, ``other``, ``score``,
    where scores are inner products in half precision, relative to the largest component.
    """
    largest = vectors.agg(F.max(F.expr("array_max(transform(vector, x -> abs(x)))"))).first()[0]

    @F.pandas_udf("binary")
    def code(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda x: coded(np.asarray(x, dtype=float), largest))

    nodes = written(spark, vectors.select("node", code("vector").alias("vector")), "vectors")
    edges = written(spark, merge_edges(first_edges(nodes, nodes.count(), degree), degree), "edges")
    for k in count():
        known = edges.withColumn("new", F.lit(False))
        edges = written(spark, merge_edges(known.unionByName(meet(nodes, edges, k)), degree), "edges")
        if edges.where("new").count() <= changed * edges.count():
            return edges.drop("new")


def inner_product(a: str, b: str) -> Column:
    return F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> CAST(x AS double) * CAST(y AS double)), "
                  "0D, (s, x) -> s + x)")


def greedy_search(spark: SparkSession, vectors: DataFrame, edges: DataFrame, queries: DataFrame,
                  width: int = WIDTH, keep: int = 2 * NEIGHBOURS) -> DataFrame:
    """Search the graph for the best partners of ``queries`` (``query``, ``vector``).

    Queries are nodes of the graph and start at their own neighbours.  In each hop
    a query visits the neighbours of up to ``width`` of its ``keep`` best finds, those
    not visited yet, until there are none.  Returns up to ``keep`` rows ``query``, ``node``, ``score`` per query, scored in
    double precision.
    """
    def scored(pairs: DataFrame) -> DataFrame:
        own = queries.withColumnRenamed("vector", "wanted")
        return (pairs.join(vectors, "node").join(own, "query")
                .select("query", "node", inner_product("wanted", "vector").alias("score")))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    start = edges.join(queries.select(F.col("query").alias("node")), "node", "left_semi")
    found = scored(start.select(F.col("node").alias("query"), F.col("other").alias("node"))).withColumn(
        "visited", F.lit(False))
    while True:
        ranked = found.withColumn("k", F.row_number().over(best))
        ranked = ranked.withColumn("open", (F.col("k") <= keep) & ~F.col("visited"))
        turn = F.sum(F.col("open").cast("int")).over(best)
        ranked = written(spark, ranked.withColumn("ahead", F.col("open") & (turn <= width)).drop("open"), "found")
        ahead = ranked.where("ahead").select("query", "node")
        if ahead.isEmpty():
            return ranked.where(F.col("k") <= keep).select("query", "node", "score")
        reached = ahead.join(edges, "node").select("query", F.col("other").alias("node")).distinct()
        new = reached.where("query != node").join(ranked, ["query", "node"], "left_anti")
        seen = ranked.select("query", "node", "score", (F.col("visited") | F.col("ahead")).alias("visited"))
        found = seen.unionByName(scored(new).withColumn("visited", F.lit(False)))


def name_copies(vectors: DataFrame) -> DataFrame:
    """Add ``node``, the smallest ``vec_id`` with an equal ``vector``.

    The hash among the keys makes the join deal rows out anew, so adaptive execution
    can split a vector that very many rows share.
    """
    first = vectors.groupBy("vector").agg(F.min("vec_id").alias("node"))
    keyed = [df.withColumn("hash", F.xxhash64("vector")) for df in (vectors, first)]
    return keyed[0].join(keyed[1], ["hash", "vector"]).select(*vectors.columns, "node")


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, wanted: Column,
                       neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest other rows of each row of ``vectors`` for which ``wanted`` holds.

    Takes ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the inner product in double precision.  Ties go to the smaller id.
    Vectors that are null, zero or not finite take no part.
    """
    vectors = vectors.select("vec_id", F.col("embedding").alias("vector")).where(usable("vector"))
    named = written(spark, name_copies(vectors), "named_vectors")
    nodes = named.where("vec_id = node").select("node", "vector").dropDuplicates(["node"])
    asked = named.where(wanted).select("vec_id", "node")
    queries = nodes.join(asked, "node", "left_semi").withColumnRenamed("node", "query")
    edges = neighbour_graph(spark, nodes)
    found = greedy_search(spark, nodes, edges, queries)
    # A query's own copies are its nearest candidates, as far as its length allows.
    itself = queries.select("query", F.col("query").alias("node"),
                            inner_product("vector", "vector").alias("score"))
    copies = named.select("node", "vec_id").withColumn("k", F.row_number().over(
        Window.partitionBy("node").orderBy("vec_id"))).where(F.col("k") <= neighbours + 1)
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = (found.unionByName(itself).join(copies.drop("k"), "node")
              .withColumn("k", F.row_number().over(nearest)).where(F.col("k") <= neighbours + 1))
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    ranked = asked.join(listed, "query").where("query_id != vec_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of ``embeddings``."""
    return nearest_neighbours(spark, spark.read.parquet(table_path(data_dir, "embeddings")),
                              F.col("vec_id") % 20 == 0)
