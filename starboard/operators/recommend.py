"""Best unrated items of every user, without pairing users with items, and how good they are.

When all users share one ranking of the items, a user's best unrated ones are the
first gaps among the places of what they rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_unrated(users: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """``user_id, position, place``: each user's first ``k`` places not among their own.

    ``rated`` has ``user_id, place``, each pair once; places count from 1 and may run past the
    last item.  A rated place has as many gaps before it as its number among the user's
    places falls short of it, and it shifts every later gap by one.
    """
    own = Window.partitionBy("user_id").orderBy("place")
    gaps = rated.select("user_id", (F.col("place") - F.row_number().over(own)).alias("gaps"))
    shifts = gaps.where(F.col("gaps") < k).groupBy("user_id").agg(
        F.array(*[F.count_if(F.col("gaps") < j) for j in range(1, k + 1)]).alias("shifts"))
    none = F.array_repeat(F.lit(0).cast("long"), k)
    listed = users.select("user_id").join(shifts, "user_id", "left").select(
        "user_id", F.posexplode(F.coalesce("shifts", none)).alias("pos", "shift"))
    return listed.select("user_id", (F.col("pos") + 1).alias("position"),
                         (F.col("pos") + 1 + F.col("shift")).alias("place"))


def list_quality(listed: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """One row ``users, precision, recall, ndcg``: means over the users with relevant items.

    ``listed``: ``user_id, position, place``, at most ``k`` items per user.  ``relevant``:
    ``user_id, place``, each pair once.  Without any users the means are null.
    """
    gain = F.lit(1.0) / F.log2(F.col("position") + 1)
    found = relevant.join(listed, ["user_id", "place"], "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("wanted"), F.count("position").alias("hits"),
        F.coalesce(F.sum(gain), F.lit(0.0)).alias("gain"))
    best = F.expr(f"aggregate(sequence(1, least({k}, wanted)), 0D, (s, p) -> s + 1 / log2(p + 1))")
    return found.agg(F.count(F.lit(1)).alias("users"), F.avg(F.col("hits") / k).alias("precision"),
                     F.avg(F.col("hits") / F.col("wanted")).alias("recall"),
                     F.avg(F.col("gain") / best).alias("ndcg"))
