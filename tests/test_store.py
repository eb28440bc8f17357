"""Tables are stored and ratings chosen without sorting rows where they are read."""

from __future__ import annotations

from starboard.operators.cleaning import clean_ratings
from starboard.sources.store import latest_version, publish_parts
from starboard.sources.tables import RATINGS_SCHEMA
from starboard.streaming.jobs import _pair_candidates


def _at_the_source(df) -> str:
    """The part of the plan below the last shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.rindex("Exchange"):]


def test_ratings_are_dealt_out_before_they_are_sorted(spark):
    ratings = spark.createDataFrame([], RATINGS_SCHEMA)
    assert "Sort" not in _at_the_source(clean_ratings(ratings))


def test_streamed_ratings_are_dealt_out_before_they_are_sorted(spark):
    ratings = spark.createDataFrame([], RATINGS_SCHEMA)
    assert "Sort" not in _at_the_source(_pair_candidates(ratings))


def test_parts_are_read_back_as_one_table(spark, tmp_path):
    rows = [(1, "a"), (2, "b"), (3, "a")]
    table = spark.createDataFrame(rows, "n int, part string")
    stored = publish_parts(spark, table, f"{tmp_path}/t", "part", ["a", "b", "c"])
    assert sorted(map(tuple, stored.select("n", "part").collect())) == rows
    assert [r.n for r in stored.where("part = 'b'").collect()] == [2]
    assert spark.read.parquet(latest_version(spark, f"{tmp_path}/t")).count() == 3
