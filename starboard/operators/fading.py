"""Means over earlier ratings whose weight halves with time, without a window over an item.

The weights of all ratings before a moment are one sum, so they add up in three
levels: ratings within a day, days within a half-life and half-lives.  The upper two are
running sums over totals.  Ratings are dealt out by movie and day once and stay there, so
however often a movie is rated, no window holds more than its ratings of one day.

Within a half-life, weights are relative to its start and lie between 1 and 2.
From one half-life to the next they are divided by a power of two, so times that are
thousands of years apart neither overflow nor lose the mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
HALF_LIFE_DAYS = 365
# Half-lives after which a weight is too small for a double.
VANISHED = 1100


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("w").alias("w"), F.sum("v").alias("v"))


def _before(rows: DataFrame, keys: list[str], order: str, name: str) -> DataFrame:
    """Replace ``w`` and ``v`` by their sums over the rows of the same ``keys`` with a smaller ``order``."""
    earlier = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{name}_{c}") for c in "wv"]
    return rows.select(*[c for c in rows.columns if c not in "wv"], *sums)


def fading_effects(ratings: DataFrame, mu: float) -> DataFrame:
    """``user_id, movie_id, ts_epoch, weight, effect`` for every rating.

    ``weight`` sums the weights of the movie's ratings in earlier seconds, each halved per
    ``HALF_LIFE_DAYS`` passed, and ``effect`` is their weighted mean of ``rating - mu``.  Without
    an earlier rating they are 0 and null.  ``ratings`` should be stored; it is read three times.
    """
    life = HALF_LIFE_DAYS * DAY
    dated = ratings.select("user_id", "movie_id", "ts_epoch", "rating", F.expr(f"ts_epoch DIV {DAY}").alias("day"))

    def weighted(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("w", F.expr(f"pow(2D, ts_epoch % {life} / {life})"))
                .withColumn("v", F.col("w") * (F.col("rating") - F.lit(mu))).drop("rating"))

    lived = weighted(dated).withColumn("life", F.expr(f"ts_epoch DIV {life}"))
    # Each from the ratings: days and half-lives combine to little before they are shuffled.
    days = _totals(lived, "movie_id", "life", "day")
    lives = _totals(lived, "movie_id", "life")

    # Earlier half-lives, relative to the last of them.
    past = Window.partitionBy("movie_id").orderBy("life").rowsBetween(-VANISHED, -1)
    faded = "aggregate(past, 0D, (s, p) -> s + p.{} * pow(2D, p.life - last))"
    lives = (lives.select("movie_id", "life", F.collect_list(F.struct("life", "w", "v")).over(past).alias("past"),
                          F.max("life").over(past).alias("last"))
             .select("movie_id", "life", "last", F.expr(faded.format("w")).alias("old_w"),
                     F.expr(faded.format("v")).alias("old_v")))
    days = _before(days, ["movie_id", "life"], "day", "day").join(lives, ["movie_id", "life"])

    # Dealt out before the weights are added, which would only make the rows longer.
    known = (_before(weighted(dated.repartition("movie_id", "day")), ["movie_id", "day"], "ts_epoch", "second")
             .join(days, ["movie_id", "day"])
             .withColumn("own_w", F.col("second_w") + F.col("day_w"))
             .withColumn("own_v", F.col("second_v") + F.col("day_v"))
             .withColumn("fade", F.coalesce(F.expr("pow(2D, last - life)"), F.lit(0.0)))
             .withColumn("all_w", F.col("own_w") + F.col("fade") * F.col("old_w")))
    effect = (F.when(F.col("own_w") > 0, (F.col("own_v") + F.col("fade") * F.col("old_v")) / F.col("all_w"))
              .when(F.col("old_w") > 0, F.col("old_v") / F.col("old_w")))
    return known.select("user_id", "movie_id", "ts_epoch",
                        F.expr(f"all_w / pow(2D, ts_epoch % {life} / {life})").alias("weight"),
                        effect.alias("effect"))
