"""Edge cases of the operators on tiny inputs built here."""

import math

import pytest
from pyspark.sql import functions as F

from starboard.functions.time import time_parts
from starboard.operators import catalogue as cat
from starboard.operators import distributions as dist
from starboard.operators import drops
from starboard.operators.cleaning import clean_ratings
from starboard.operators.effects import AdditiveModel, predict, rmse
from starboard.operators.profile import nearest_median, top_groups
from starboard.operators.selection import fit_effects
from starboard.operators.split import repair_split, stratified_holdout

RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts_epoch BIGINT, ingest_ts TIMESTAMP"


def test_title_year_parsing(spark):
    movies = spark.createDataFrame([
        (1, '"Quoted" Tale (1999)', "Drama"),
        (2, "\tNight Ferry (Le Bac) (1987) ", "Drama|Comedy"),
        (3, "No Year", None),
        (4, "Tight(1999)", ""),
        (5, "Range (1994-1996)", "A||B|"),
    ], "movie_id BIGINT, raw_title STRING, genres STRING")
    got = {r.movie_id: r for r in cat.parse_catalogue(movies).collect()}
    assert (got[1].title, got[1].release_year) == ('"Quoted" Tale', 1999)
    assert (got[2].title, got[2].release_year) == ("Night Ferry (Le Bac)", 1987)
    for movie in (3, 4, 5):
        assert got[movie].title is None and got[movie].release_year is None
    assert got[3].genre_list is None
    assert got[4].genre_list == [""]
    assert got[5].genre_list == ["A", "", "B", ""]
    genres = sorted((r.movie_id, r.position, r.genre)
                    for r in cat.movie_genres(movies).collect())
    assert (3, 1, None) in genres and (4, 1, "") in genres
    assert [g for m, _, g in genres if m == 5] == ["A", "", "B", ""]


def test_catalogue_issue_codes(spark):
    movies = spark.createDataFrame([
        (1, " Padded (1999)", "Drama| Comedy"),
        (2, "Fine (2001)", "Drama"),
        (3, "", None),
    ], "movie_id BIGINT, raw_title STRING, genres STRING")
    got = {r.movie_id: r.issues for r in cat.catalogue_issues(movies).collect()}
    assert got[1] == ["genre_padded", "title_padded"]
    assert 2 not in got
    assert got[3] == ["genres_missing", "no_year", "title_empty"]


def test_time_parts_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(946684799,), (946684800,)], "ts_epoch BIGINT")
        rows = df.select(*[e.alias(n) for n, e in time_parts("ts_epoch").items()]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [(1999, 12, 23), (2000, 1, 0)]


def test_clean_ratings_latest_wins_and_repeats_collapse(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2005, 1, 1), dt.datetime(2005, 1, 2)
    rows = [
        (1, 10, 3.0, 100, t0), (1, 10, 3.0, 100, t0),   # a redelivered copy
        (1, 10, 4.0, 200, t0), (1, 10, 2.0, 150, t1),   # re-rating; late older row
        (1, 20, 4.25, 100, t0), (1, 20, float("nan"), 300, t0),
        (2, 10, 5.0, 0, t0), (2, 10, None, 50, t0), (2, 10, 1.0, 50, t0),
    ]
    df = spark.createDataFrame(rows, RATING_SCHEMA)
    got = sorted(tuple(r) for r in clean_ratings(df).collect())
    assert got == [(1, 10, 4.0, 200), (2, 10, 1.0, 50)]
    again = sorted(tuple(r) for r in clean_ratings(df.unionByName(df)).collect())
    assert again == got


def test_stratified_split_counts_and_repair(spark):
    # 25 equal ratings form one stratum: ceil(2.5) = 3 rows are held out.
    rows = [(u, 100 + u, 3.0, 1) for u in range(25)]
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts_epoch BIGINT")
    flagged = stratified_holdout(df, p=0.1, seed=1)
    assert flagged.where("held_out").count() == 3
    assert {r.stratum for r in flagged.collect()} == {1}
    # Every user and movie occurs once, so every held-out row is cold.
    split = repair_split(flagged)
    assert split.where("split = 'valid'").count() == 0
    assert {r.cold_reason for r in split.where("held_out").collect()} == {"both"}


def test_split_does_not_depend_on_partitioning(spark):
    rows = [(u % 37, u % 53, float(1 + u % 9) / 2, 1) for u in range(2000)]
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts_epoch BIGINT")
    df = df.dropDuplicates(["user_id", "movie_id"])
    a = {(r.user_id, r.movie_id) for r in stratified_holdout(df).where("held_out").collect()}
    b = {(r.user_id, r.movie_id)
         for r in stratified_holdout(df.repartition(13)).where("held_out").collect()}
    assert a == b and len(a) > 0


def test_top_groups_keep_ties(spark):
    profile = spark.createDataFrame([(1, 3.0, 9), (2, 3.0, 7), (3, 3.0, 7), (4, 3.0, 2)],
                                    "k BIGINT, avg_rating DOUBLE, total_ratings BIGINT")
    top = sorted((r.k, r.rank) for r in top_groups(profile, "k", 2).collect())
    assert top == [(1, 1), (2, 2), (3, 2)]
    bottom = sorted((r.k, r.rank) for r in top_groups(profile, "k", 2, descending=False).collect())
    assert bottom == [(2, 2), (3, 2), (4, 1)]


def test_groups_nearest_the_median(spark):
    # Sizes 1, 2, 4, 6, 8, 9: the median is 5, both 4 and 6 are 1 from it, 2 and 8 are 3 from it.
    sizes = {10: 9, 11: 8, 12: 2, 13: 6, 14: 4, 15: 1}
    profile = spark.createDataFrame([(k, 3.0, n) for k, n in sizes.items()],
                                    "k BIGINT, avg_rating DOUBLE, total_ratings BIGINT")
    for k, expected in [(1, [13]), (3, [11, 13, 14]), (9, [10, 11, 13, 14, 12, 15])]:
        found = sorted(nearest_median(profile, "k", k).collect(), key=lambda r: r.position)
        assert [r.position for r in found] == list(range(1, len(expected) + 1))
        assert [r.k for r in found] == expected
    equal = profile.withColumn("total_ratings", F.lit(5).cast("long"))
    assert sorted(r.k for r in nearest_median(equal, "k", 2).collect()) == [10, 11]
    assert nearest_median(profile.limit(0), "k", 2).count() == 0


def test_histogram_bins(spark):
    values = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4]], "x DOUBLE")
    got = [tuple(r) for r in dist.histogram(values, "x", 3).orderBy("bin").collect()]
    assert got == [(1, -1.0, 1.0, 2), (2, 1.0, 3.0, 2), (3, 3.0, 5.0, 1)]
    flat = spark.createDataFrame([(2.0,), (2.0,)], "x DOUBLE")
    assert [tuple(r) for r in dist.histogram(flat, "x", 10).collect()] == [(1, 2.0, 2.0, 2)]


def test_box_stats_and_outliers(spark):
    rows = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 20]], "g STRING, v DOUBLE")
    counts = dist.value_counts_by(rows, ["g"], "v")
    stats = dist.box_stats(counts, ["g"], "v").collect()[0]
    assert (stats.q1, stats.median, stats.q3) == (2.0, 3.0, 4.0)
    assert (stats.lower, stats.upper, stats.mean, stats.n_out) == (1.0, 4.0, 6.0, 1)
    out = [tuple(r) for r in dist.box_outliers(counts, dist.box_stats(counts, ["g"], "v"),
                                               ["g"], "v").collect()]
    assert out == [("g", 20.0, 1)]


def test_rating_line_parsing(spark):
    import datetime as dt
    # Made-up archive lines covering each kind of damage.
    lines = ["7::10::4.5::946684800", "007\t10\t4\t946684800", " 8 :: 11 ::3.5::946684800\r",
             "", "userId::movieId::rating::timestamp", "9::12::3,5::946684800",
             "9::12::four::946684800", "9::12::4.5", "9::12::4.5::1::2",
             "9::12::7::946684800", "9::12::4.5::2008-09-08T15:24:33", "9::12::4.5::0"]
    df = spark.createDataFrame(
        [("a.zip", "ratings.dat", i + 1, dt.datetime(2008, 1, 1), line)
         for i, line in enumerate(lines)],
        "archive STRING, member STRING, line_no BIGINT, received_at TIMESTAMP, line STRING")
    parsed, rejected = drops.drop_ratings(df)
    got = sorted((r.line_no, r.user_id, r.movie_id, r.rating, r.ts_epoch) for r in parsed.collect())
    assert got == [(1, 7, 10, 4.5, 946684800), (2, 7, 10, 4.0, 946684800),
                   (3, 8, 11, 3.5, 946684800)]
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert 4 not in reasons and sorted(reasons) == list(range(5, 13))
    assert reasons[5] == "bad_user" and reasons[8] == "field_count"
    assert reasons[10] == "bad_rating" and reasons[11] == "bad_time"


def test_catalogue_line_parsing(spark):
    import datetime as dt
    lines = ["1::\"Quoted\" Tale (1999)::Drama", "2::A::B (2001)::C", "3::Short", "x::Bad::Drama"]
    df = spark.createDataFrame(
        [("a.zip", "movies.dat", i + 1, dt.datetime(2008, 1, 1), line)
         for i, line in enumerate(lines)],
        "archive STRING, member STRING, line_no BIGINT, received_at TIMESTAMP, line STRING")
    parsed, rejected = drops.drop_catalogue(df)
    got = {r.movie_id: (r.raw_title, r.genres) for r in parsed.collect()}
    assert got == {1: ('"Quoted" Tale (1999)', "Drama"), 2: ("A", "B (2001)::C"),
                   3: ("Short", "")}
    assert rejected.count() == 1


# Three movies: 10 is Drama and Comedy, 20 is Drama, 30 is Action, Comedy and Drama.
GENRES = {10: ["Drama", "Comedy"], 20: ["Drama"], 30: ["Action", "Comedy", "Drama"]}
TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 2.5), (3, 30, 1.0),
         (4, 10, 4.5)]
VALID = [(1, 30, 2.5), (2, 20, 3.0), (3, 10, 3.5)]


def _rows(spark, pairs, explode):
    rows = [(u, m, r, g) for u, m, r in pairs for g in (GENRES[m] if explode else [None])]
    return spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, genre STRING")


def _extended(train, key, model):
    """``model`` with the effect of ``key`` fitted on what it leaves of the training rows."""
    left = F.col("rating") - F.col("prediction")
    table = fit_effects(predict(train, model), [key], left).select(
        F.col("key").cast("long").alias(key), "effect")
    return AdditiveModel(model.mu, [*model.effects, (key, table)])


def test_unseen_level_makes_rmse_null(spark):
    train = spark.createDataFrame([(1, 3.0), (2, 4.0)], "age INT, rating DOUBLE")
    valid = spark.createDataFrame([(1, 3.5), (3, 4.0)], "age INT, rating DOUBLE")
    model = _extended(train, "age", AdditiveModel(3.5))
    got = rmse(predict(valid, model)).first()
    assert got.rmse is None and got.n_missing == 1 and got.n == 2
