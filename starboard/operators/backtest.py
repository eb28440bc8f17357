"""The penalised movie + user model tested year by year on what was known before.

All years are fitted together.  What a year's fit needs of a movie is a sum over earlier
years, so each rating gets its movie's sums for all later years at once.  All ratings
of a user then meet in one task, which fits and scores the user for every year and penalty;
only the summed errors leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.operators.sweep import penalty_grid, squared_errors, tasks_for


def yearly_scores(spark: SparkSession, ratings: DataFrame,
                  grid: list[tuple[int, float]] | None = None) -> DataFrame:
    """One row per tested year: every year with ratings but the first.

    ``ratings`` (user_id, movie_id, rating, year; one row per pair) should be stored.
    Returns ``year, train_n, n, cold_n, mean_rmse`` and ``curve``, an array of
    ``(lambda, rmse)`` over the grid.  Unseen movies and users have the effect 0.
    """
    grid = grid or penalty_grid()
    totals = ratings.groupBy("year").agg(F.count(F.lit(1)), F.sum("rating")).orderBy("year").collect()
    known, n, total = [], 0, 0.0
    for year, count, rated in totals:
        if n:
            known.append((year, n, total / n))
        n, total = n + count, total + rated
    penalties = [lam for _, lam in grid]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(frames)
        if not frames:
            return
        rows = pd.concat(frames)
        user = np.unique(rows.user_id, return_inverse=True)[1]
        rating, year = rows.rating.to_numpy(), rows.year.to_numpy()
        for test, _, mu in known:
            tested = year == test
            if not tested.any():
                continue
            past = (year < test) & np.isin(user, user[tested])
            s, n = rows[f"s_{test}"].to_numpy(), rows[f"n_{test}"].to_numpy()
            fit, scored = ((user[part], rating[part] - mu, s[part] - n[part] * mu, n[part])
                           for part in (past, tested))
            cold = (scored[3] == 0) | ~np.isin(scored[0], fit[0])
            yield pd.DataFrame({"year": test, "lambda": penalties, "n": len(cold), "cold_n": int(cold.sum()),
                                "mean_error": float(np.sum(scored[1] ** 2)),
                                "error": squared_errors(fit, scored, penalties)})

    # Each rating takes part in the tests of its own year and of later ones.
    tasks, movie = tasks_for(ratings), Window.partitionBy("movie_id")
    sums = []
    for test, *_ in known:
        earlier, wanted = F.col("year") < test, F.col("year") <= test
        sums += [F.when(wanted, F.sum(F.when(earlier, F.col("rating")).otherwise(0.0)).over(movie))
                 .otherwise(0.0).alias(f"s_{test}"),
                 F.when(wanted, F.count_if(earlier).over(movie)).otherwise(0).cast("int").alias(f"n_{test}")]
    rows = ratings.repartition(tasks, "movie_id").select("user_id", "rating", "year", *sums)
    errors = rows.repartition(tasks, "user_id").mapInPandas(
        score, "year int, lambda double, n long, cold_n long, mean_error double, error double")
    points = errors.groupBy("year", "lambda").agg(
        *[F.sum(name).alias(name) for name in ("n", "cold_n", "mean_error", "error")])
    # One row per year.
    sizes = F.broadcast(spark.createDataFrame([row[:2] for row in known], "year int, train_n long"))
    return points.groupBy("year").agg(
        F.max("n").alias("n"), F.max("cold_n").alias("cold_n"),
        F.sqrt(F.max("mean_error") / F.max("n")).alias("mean_rmse"),
        F.sort_array(F.collect_list(F.struct("lambda", F.sqrt(F.col("error") / F.col("n")).alias("rmse"))))
        .alias("curve")).join(sizes, "year").select("year", "train_n", "n", "cold_n", "mean_rmse", "curve")


def with_past_penalty(scores: DataFrame) -> DataFrame:
    """Score each year at the penalty that was best the year before, compared at nine decimals.

    Takes the rows of :func:`yearly_scores`; the first of them has no year before it and goes.
    """
    best = F.array_min(F.transform("curve", lambda p: F.struct(F.round(p["rmse"], 9), p["lambda"])))
    # One row per year.
    chosen = F.lag(best["lambda"]).over(Window.orderBy("year"))
    rated = scores.withColumn("lambda", chosen).where(F.col("lambda").isNotNull())
    own = F.filter("curve", lambda p: p["lambda"] == F.col("lambda"))[0]["rmse"]
    return rated.select("year", "train_n", "n", "cold_n", "lambda", "mean_rmse", own.alias("rmse"))
