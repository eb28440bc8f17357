"""Movie and user effects fitted together by penalised least squares.

The effects minimise the squared errors of ``mu + b_movie + b_user`` over all
pairs plus ``penalty`` times the sum of all squared effects.  Given the movie
effects, each user's is a shrunk mean, so only a system in the movie effects is
left.  It is never built: conjugate gradients need its product with one vector
per step, which is a mean over each user's movies followed by a sum over each
movie's users.  The pairs are stored bucketed by user once, so a step moves
sums per movie between tasks, not pairs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.sources.store import publish_and_read


# One task reads a bucket whole, and sorts it.
BUCKET_ROWS = 1_000_000
# The most that Spark allows by default.
MOST_BUCKETS = 100_000


def _bucketed_by_user(spark: SparkSession, pairs: DataFrame, folder: str) -> str:
    """Store ``pairs`` so that later jobs find each user's rows together; return a table name.

    There are more buckets for more pairs, so that none outgrows a task.
    """
    name = f"pairs_by_user_{uuid.uuid4().hex}"
    buckets = min(MOST_BUCKETS, max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                    -(-pairs.count() // BUCKET_ROWS)))
    (pairs.repartition(buckets, "user_id").write.bucketBy(buckets, "user_id").sortBy("user_id")
     .option("path", f"{folder}/{name}").saveAsTable(name))
    return name


def joint_effects(spark: SparkSession, pairs: DataFrame, mu: float, penalty: float, folder: str,
                  tolerance: float = 1e-8) -> tuple[DataFrame, DataFrame]:
    """``(movie_id, effect)`` and ``(user_id, effect)`` at the minimum.

    ``pairs``: user_id, movie_id, rating, one row per pair.  ``penalty`` must be above 0.
    Steps go on until no prediction can be further than ``tolerance`` from that at the
    exact minimum.  The bound follows from what is left of the movies' equations: each
    movie's effect depends on the others with weights that add up to less than one,
    so errors are at most the largest rest divided by what is missing to one.
    """
    table = _bucketed_by_user(
        spark, pairs.select("user_id", "movie_id", (F.col("rating") - F.lit(mu)).alias("rest")), folder)
    try:
        rows = spark.table(table)
        own = Window.partitionBy("user_id")
        n_user = F.count(F.lit(1)).over(own) + F.lit(penalty)

        def user_mean(value):
            return F.sum(value).over(own) / n_user

        start = publish_and_read(spark, rows.select(
            "movie_id", "rest", user_mean(F.col("rest")).alias("theirs"),
            user_mean(F.lit(1.0)).alias("weight")).groupBy("movie_id").agg(
                (F.count(F.lit(1)) + F.lit(penalty)).alias("n"),
                (F.sum("rest") - F.sum("theirs")).alias("left"), F.sum("weight").alias("weight")),
            f"{folder}/start")
        first = start.agg(F.max(F.col("weight") / F.col("n")), F.max(F.abs(F.col("left") / F.col("n"))),
                          F.sum(F.col("left") ** 2 / F.col("n"))).first()
        missing, worst, size = 1 - (first[0] or 0), first[1] or 0, first[2]
        movies = start.select("movie_id", "n", F.lit(0.0).alias("effect"), "left",
                              (F.col("left") / F.col("n")).alias("step"))
        # A user's effect errs by no more than the worst of their movies'.
        while 2 * worst > tolerance * missing:
            sent = (rows.join(movies.select("movie_id", "step"), "movie_id")
                    .select("movie_id", user_mean(F.col("step")).alias("sent"))
                    .groupBy("movie_id").agg(F.sum("sent").alias("sent")))
            movies = publish_and_read(spark, movies.join(sent, "movie_id").select(
                *movies.columns, (F.col("n") * F.col("step") - F.col("sent")).alias("turned")),
                f"{folder}/movies")
            length = size / movies.agg(F.sum(F.col("step") * F.col("turned"))).first()[0]
            movies = movies.select("movie_id", "n", (F.col("effect") + length * F.col("step")).alias("effect"),
                                   (F.col("left") - length * F.col("turned")).alias("left"), "step")
            before = size
            size, worst = movies.agg(F.sum(F.col("left") ** 2 / F.col("n")),
                                     F.max(F.abs(F.col("left") / F.col("n")))).first()
            movies = movies.withColumn(
                "step", F.col("left") / F.col("n") + F.lit(size / before) * F.col("step"))
        movies = publish_and_read(spark, movies.select("movie_id", "effect"), f"{folder}/movie_effects")
        users = publish_and_read(spark, rows.join(movies, "movie_id").groupBy("user_id").agg(
            (F.sum(F.col("rest") - F.col("effect")) / (F.count(F.lit(1)) + F.lit(penalty)))
            .alias("effect")), f"{folder}/user_effects")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    return movies, users
