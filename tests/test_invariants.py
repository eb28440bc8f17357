"""Invariants of the split, the features and the models on real and made-up inputs."""

import random

from pyspark.sql import functions as F

from starboard.operators.effects import global_mean
from starboard.operators.features import attach_catalogue, explode_features
from starboard.operators.selection import forward_select
from starboard.plans import profiles
from starboard.plans.prepare import clean_table, prepared_tables
from starboard.sources.tables import read_movies

PAIRS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"


def test_split_is_disjoint_complete_and_warm(spark, data_root):
    folder = f"{data_root}/sf0.01"
    clean = clean_table(spark, folder)
    pairs = prepared_tables(spark, folder).pairs
    assert pairs.count() == clean.count()
    assert pairs.select("user_id", "movie_id").distinct().count() == clean.count()
    assert {r.split for r in pairs.select("split").distinct().collect()} == {"train", "valid"}
    train = pairs.where("split = 'train'")
    valid = pairs.where("split = 'valid'")
    for key in ("user_id", "movie_id"):
        assert valid.join(train.select(key).distinct(), key, "left_anti").count() == 0
    # Held-out rows that were not moved back are exactly the validation rows.
    assert valid.count() == pairs.where("held_out AND cold_reason IS NULL").count()


def test_explode_rows_equal_list_lengths_and_negative_ages_stay(spark, data_root):
    folder = f"{data_root}/sf0.001"
    # Made-up ratings: one given before its movie's release year, so its age
    # is negative; one of a movie missing from the catalogue.
    movies = read_movies(spark, folder)
    some = movies.where("raw_title RLIKE '\\\\([0-9]{4}\\\\) *$'").orderBy("movie_id").first()
    ratings = spark.createDataFrame(
        [(1, some.movie_id, 4.0, 0), (2, some.movie_id, 3.0, 1_600_000_000),
         (3, 10_000_000, 5.0, 1_600_000_000)],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts_epoch BIGINT")
    attached = attach_catalogue(ratings, movies)
    expected = attached.select(F.sum(F.greatest(F.coalesce(F.size("genre_list"), F.lit(1)),
                                                F.lit(1)))).first()[0]
    features = explode_features(attached)
    assert features.count() == expected
    ages = {r.user_id: r.age for r in features.collect()}
    assert ages[1] < 0 and ages[3] is None


def test_selection_recovers_planted_effects(spark):
    # Made-up ratings: a strong movie effect, a weaker user effect, no genre
    # or age effect, and a little noise.
    rnd = random.Random(9)
    movie_effect = {m: rnd.uniform(-1.5, 1.5) for m in range(1, 41)}
    user_effect = {u: rnd.uniform(-0.5, 0.5) for u in range(1, 61)}
    rows = []
    for u in user_effect:
        for m in rnd.sample(sorted(movie_effect), 25):
            rating = 3.0 + movie_effect[m] + user_effect[u] + rnd.gauss(0, 0.2)
            rows.append((rating, u, m, rnd.choice(["Drama", "Comedy"]), rnd.randint(0, 30)))
    rnd.shuffle(rows)
    cut = int(len(rows) * 0.8)
    schema = "rating DOUBLE, user_id BIGINT, movie_id BIGINT, genre STRING, age INT"
    train = spark.createDataFrame(rows[:cut], schema)
    valid = spark.createDataFrame(rows[cut:], schema)
    chosen = forward_select(train, valid, global_mean(train))
    assert (chosen.first, chosen.second) == ("movie_id", "user_id")


def test_approximate_profiles_stay_within_their_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    train = prepared_tables(spark, folder).train().select(
        "user_id", "movie_id", "genre", "age", "rating").toPandas()
    approx = {r.column_name: r.n for r in profiles.approx_distinct_counts(spark, folder).collect()}
    for col in ("user_id", "movie_id", "genre", "age"):
        exact = train[col].dropna().nunique()
        assert abs(approx[col] - exact) <= max(2, 0.04 * exact), col
    quartiles = profiles.approx_movie_quartiles(spark, folder).toPandas()
    by_movie = {m: g.rating.to_numpy() for m, g in train.groupby("movie_id")}
    assert set(quartiles.movie_id) == set(by_movie)
    for row in quartiles.itertuples():
        values = by_movie[row.movie_id]
        n = len(values)
        assert row.n == n
        slack = n / 10_000 + 1
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert q in set(values)
            assert (values <= q).sum() >= p * n - slack
            assert (values < q).sum() <= p * n + slack
