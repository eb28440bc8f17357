"""Sweeps deal ratings out once to as many tasks as their number needs."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F
from starboard.operators.split import hash_bucket, split_hash
from starboard.plans.prepare import resplit

# Made up: 12 users who rated 8 movies in some of four years.
RATINGS = [(user, movie, 1 + (user * movie + movie) % 9 / 2, 2001 + (user + movie) % 4)
           for user in range(12) for movie in range(8) if (user + 2 * movie) % 5]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _dealt_out(df, key: str) -> set[int]:
    return {int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L, (\d+)\), REPARTITION", _plan(df))}


def test_holdout_counts_few_groups_of_many_ratings(spark):
    pairs = spark.range(40_000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("movie_id"))
    groups = pairs.select(split_hash(1).alias("__h")).select(hash_bucket()).distinct().count()
    assert groups <= 4096


def test_tuning_split_stores_only_the_columns_given(spark, tmp_path):
    rows = spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating double, year int")
    carved = resplit(spark, rows.drop("year"), str(tmp_path), seed=2)
    assert carved.columns == ["user_id", "movie_id", "rating", "split"]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["flagged", "pairs"]
    assert {tuple(r) for r in carved.drop("split").collect()} == {r[:3] for r in RATINGS}
    assert 0 < carved.where("split = 'valid'").count() <= len(RATINGS) // 10 + 4
