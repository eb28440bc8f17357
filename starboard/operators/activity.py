"""Distinct users in any range of dates, from one small summary per date.

A summary is a HyperLogLog sketch: those of several dates merge into the sketch of all
their users together, so no range needs the ratings again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimates have a standard error of 0.8% at this size, 16 KB for a very busy date.
SKETCH_BITS = 14


def daily_users(ratings: DataFrame, date: str = "rating_date") -> DataFrame:
    """``rating_date, users``: a sketch of each date's distinct users."""
    return ratings.groupBy(date).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def users_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row ``users``: how many different users were active from ``first`` to ``last``."""
    rows = summaries.where(F.col("rating_date").between(first, last))
    return rows.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("users"))


def rolling_users(summaries: DataFrame, days: list[int]) -> DataFrame:
    """For each summarised date and each of ``days``, the users of that many days up to it.

    Columns ``rating_date`` and ``users_<n>d``.  Each summary is sent to the dates that it counts for.
    """
    ahead = summaries.select("users", "rating_date", F.explode(
        F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("ahead"))
    sent = ahead.select("users", "ahead", F.date_add("rating_date", F.col("ahead")).alias("rating_date"))
    merged = [F.hll_sketch_estimate(F.expr(f"hll_union_agg(users) FILTER (WHERE ahead < {n})"))
              .alias(f"users_{n}d") for n in days]
    return (sent.join(summaries.select("rating_date"), "rating_date", "left_semi")
            .groupBy("rating_date").agg(*merged))
