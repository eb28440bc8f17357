"""Validation and deduplication of the rating log.

The log carries redeliveries (exact repeats), re-ratings of a pair, missing or
off-scale ratings and missing times.  The clean table keeps, for each
(user, movie), the valid row with the greatest rating time, then the latest
ingest time, then the greatest rating.

Choosing that row is written as ``max(struct(...))`` per pair, for which Spark sorts.
Rows are dealt out by pair first: few repeat, and sorting them where they are read
would spill, as a small piece of a well compressed file holds very many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.functions.stars import is_valid_rating_row, rating_issue

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts_epoch", "ingest_ts"]
PAIR = ["user_id", "movie_id"]


def with_rating_issue(ratings: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check, null for a valid row."""
    return ratings.withColumn("reason", rating_issue(F.col("rating"), F.col("ts_epoch")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows on the star scale with a rating time after the epoch start."""
    return ratings.where(is_valid_rating_row(F.col("rating"), F.col("ts_epoch")))


def quarantine_rows(ratings: DataFrame) -> DataFrame:
    """The rows that fail validation, one row per distinct failing row.

    Grouping on all five columns treats nulls as equal and NaN as equal, so
    ``n`` counts the delivered copies of each failing row.
    """
    failing = with_rating_issue(ratings).where(F.col("reason").isNotNull())
    return (failing.groupBy(*RATING_COLUMNS, "reason")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(*RATING_COLUMNS, "reason", "n"))


def latest_per_pair(candidates: DataFrame, ingest_col: str = "ingest_ts",
                    keys: list[str] | None = None) -> DataFrame:
    """Keep one row per pair: greatest ts_epoch, then ingest time, then rating.

    ``candidates`` must hold only valid rows with columns user_id, movie_id,
    rating, ts_epoch and ``ingest_col``.  The choice is order-independent and
    idempotent, so re-running on the same rows, or with rows repeated, gives
    the same result.
    """
    keys = keys or PAIR
    best = F.max(F.struct(F.col("ts_epoch"), F.col(ingest_col).alias("ingest"),
                          F.col("rating"))).alias("best")
    return (candidates.repartition(*keys).groupBy(*keys).agg(best)
            .select(*keys, F.col("best.rating").alias("rating"),
                    F.col("best.ts_epoch").alias("ts_epoch")))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """The trusted rating set: valid rows only, one per (user, movie), latest wins.

    Orphan movie ids (absent from the catalogue) are kept.
    """
    return latest_per_pair(valid_ratings(ratings).select(*RATING_COLUMNS))


def rating_history(ratings: DataFrame) -> DataFrame:
    """Every state that the clean rating of a pair has been in, with the time it held.

    The clean table at a time is :func:`clean_ratings` of the rows that had arrived by then.
    ``known_from`` is when a state began, ``known_to`` when the next one did (null: it holds).
    Rows that arrive together count together; those that change neither the rating nor
    its time start no new state.
    """
    arrived = valid_ratings(ratings).groupBy(*PAIR, "ingest_ts").agg(
        F.max(F.struct("ts_epoch", "ingest_ts", "rating")).alias("best"))
    pair = Window.partitionBy(*PAIR).orderBy("ingest_ts")
    states = arrived.withColumn("best", F.max("best").over(pair)).select(
        *PAIR, "best.rating", "best.ts_epoch", F.col("ingest_ts").alias("known_from"))
    pair = Window.partitionBy(*PAIR).orderBy("known_from")
    same = [F.lag(c).over(pair).eqNullSafe(F.col(c)) for c in ("rating", "ts_epoch")]
    began = states.withColumn("same", same[0] & same[1]).where("NOT same")
    return began.select(*PAIR, "rating", "ts_epoch", "known_from",
                        F.lead("known_from").over(pair).alias("known_to"))


def merge_rating_candidates(ratings: DataFrame, drop_ratings: DataFrame) -> DataFrame:
    """Upsert parsed archive ratings into the log's valid ratings.

    A delivered row counts as ingested when its archive was received.  The
    merge is a max per pair, so merging the same archive twice, a redelivered
    archive, or archives in any order gives the same table.
    """
    log_rows = valid_ratings(ratings).select(
        *PAIR, "rating", "ts_epoch", F.col("ingest_ts").alias("ingested"))
    drop_rows = drop_ratings.select(
        *PAIR, "rating", "ts_epoch", F.col("received_at").alias("ingested"))
    return latest_per_pair(log_rows.unionByName(drop_rows), ingest_col="ingested")

