"""Profiles of the training rows: group means, rankings, cohorts and summaries.

Every job here reads the genre-grain training rows prepared once per input
(see ``prepare``), so a rating of a movie with three genre tokens counts three
times, as the analysis profiles it.  Each public function takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.operators import profile as prof
from starboard.operators.features import FEATURE_COLUMNS
from starboard.plans.prepare import TRAIN_VALID_SQL, both_splits, prepared_tables

# How many groups of median size are shown.
MEDIAN_USERS = 30
MEDIAN_MOVIES = 31

TOP_USERS = 35
TOP_MOVIES = 35
TOP_AGES = 15
BOTTOM_AGES = 15

# The time columns profiled by time_profile.
TIME_PARTS = ["rating_year", "rating_month", "rating_hour", "release_year"]

# The columns whose distinct values are counted, in report order.
COUNTED_COLUMNS = ["user_id", "movie_id", "genre", "age"]


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_tables(spark, data_dir).train()


def _profile(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return prof.group_profile(train_rows(spark, data_dir), key)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and training rows per user."""
    return _profile(spark, data_dir, "user_id")


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and training rows per movie."""
    return _profile(spark, data_dir, "movie_id")


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and training rows per genre token (compared exactly)."""
    return _profile(spark, data_dir, "genre")


def age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and training rows per rating age."""
    return _profile(spark, data_dir, "age")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most active users, ties at the boundary kept."""
    return prof.top_groups(user_profile(spark, data_dir), "user_id", TOP_USERS)


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rated movies, ties at the boundary kept."""
    return prof.top_groups(movie_profile(spark, data_dir), "movie_id", TOP_MOVIES)


def top_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating ages with the most rows, ties kept."""
    return prof.top_groups(age_profile(spark, data_dir), "age", TOP_AGES)


def bottom_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating ages with the fewest rows, ties kept."""
    return prof.top_groups(age_profile(spark, data_dir), "age", BOTTOM_AGES,
                           descending=False)


def median_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users whose row counts lie nearest the median: typical ones."""
    return prof.nearest_median(user_profile(spark, data_dir), "user_id", MEDIAN_USERS)


def median_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies whose row counts lie nearest the median: typical ones."""
    return prof.nearest_median(movie_profile(spark, data_dir), "movie_id", MEDIAN_MOVIES)


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups, mean and exact median of rows per user and per movie."""
    rows = train_rows(spark, data_dir)
    parts = [prof.activity_summary(rows, key).select(F.lit(key).alias("key"), "*")
             for key in ["user_id", "movie_id"]]
    return parts[0].unionByName(parts[1]).select(
        "key", F.col("groups").cast("long"), F.col("mean_n").cast("double"),
        F.col("median_n").cast("double"))


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens by row count, most frequent first (ties by token, null last)."""
    return prof.ranked_counts(train_rows(spark, data_dir), "genre").select(
        "genre", F.col("n").cast("long"), "position")


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and exact median of the rating age."""
    return prof.numeric_summary(train_rows(spark, data_dir), "age").select(
        "min_age", "max_age", F.col("median_age").cast("double"), "n", "n_null")


def movie_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (movie, parsed title) pairs in the training rows."""
    return train_rows(spark, data_dir).select("movie_id", "title").distinct()


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per rating value."""
    return prof.value_counts(train_rows(spark, data_dir), "rating")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users, movies, genres and ages; null counts as a value."""
    return prof.distinct_counts(train_rows(spark, data_dir), COUNTED_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null users, movies, genres and ages."""
    return prof.approx_distinct_counts(train_rows(spark, data_dir), COUNTED_COLUMNS)


def approx_movie_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of rating per movie (rank error well under 1%)."""
    return prof.approx_quartiles(train_rows(spark, data_dir), "movie_id", "rating")


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, and how many have no null or NaN in any feature column."""
    return prof.complete_rows(train_rows(spark, data_dir), FEATURE_COLUMNS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the training set at rating grain and at genre grain."""
    prepared = prepared_tables(spark, data_dir)
    rating = prepared.train_pairs().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("rating").alias("stage"), "rows", F.lit(6).alias("columns"))
    genre = prepared.train().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("genre").alias("stage"), "rows", F.lit(len(FEATURE_COLUMNS)).alias("columns"))
    return rating.unionByName(genre).select("stage", F.col("rows").cast("long"),
                                            F.col("columns").cast("int"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first training rows in a fixed total order, numbered from 1."""
    order = [F.col(c).asc_nulls_last() for c in FEATURE_COLUMNS[:2]]
    order.append(F.col("genre").asc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in FEATURE_COLUMNS
              if c not in ("user_id", "movie_id", "genre")]
    head = train_rows(spark, data_dir).select(*FEATURE_COLUMNS).orderBy(*order).limit(n)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")
                           ).select("position", *FEATURE_COLUMNS)


def time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and training rows per rating year, month and hour and per release year.

    The time features are derived for every feature row; this is their
    profile, to show whether when a rating was given or how old the movie was
    shifts the mean, before trying them as effects.
    """
    return prof.parts_profile(train_rows(spark, data_dir), TIME_PARTS).select(
        "part", F.col("value").cast("int"), "avg_rating",
        F.col("total_ratings").cast("long"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: distinct rating pairs, genre-grain rows, users and movies."""
    prepared = prepared_tables(spark, data_dir)
    pairs = prepared.pairs.groupBy("split").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"))
    rows = prepared.features.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    counted = both_splits(spark).join(pairs, "split", "left").join(rows, "split", "left")
    return counted.select("split", *[F.coalesce(name, F.lit(0)).cast("long").alias(name)
                                     for name in ("ratings", "rows", "users", "movies")])


# DuckDB statements of the same rules over the raw tables, used in tests.
def _profile_sql(key: str) -> str:
    return (f"SELECT {key}, avg(rating) AS avg_rating, count(*) AS total_ratings "
            f"FROM train GROUP BY {key}")


USER_PROFILE_SQL = TRAIN_VALID_SQL + _profile_sql("user_id")
MOVIE_PROFILE_SQL = TRAIN_VALID_SQL + _profile_sql("movie_id")
GENRE_PROFILE_SQL = TRAIN_VALID_SQL + _profile_sql("genre")
AGE_PROFILE_SQL = TRAIN_VALID_SQL + _profile_sql("age")


def _ranked_sql(key: str, k: int, descending: bool) -> str:
    cmp = ">" if descending else "<"
    return TRAIN_VALID_SQL + f"""
, prof AS ({_profile_sql(key)})
SELECT a.{key}, a.avg_rating, a.total_ratings,
       (1 + (SELECT count(*) FROM prof b WHERE b.total_ratings {cmp} a.total_ratings))::INTEGER
         AS rank
FROM prof a WHERE rank <= {k}
"""


TOP_USERS_SQL = _ranked_sql("user_id", TOP_USERS, True)
TOP_MOVIES_SQL = _ranked_sql("movie_id", TOP_MOVIES, True)
TOP_AGES_SQL = _ranked_sql("age", TOP_AGES, True)
BOTTOM_AGES_SQL = _ranked_sql("age", BOTTOM_AGES, False)


def _median_sql(key: str, k: int) -> str:
    return TRAIN_VALID_SQL + f"""
, prof AS ({_profile_sql(key)})
, middle AS (SELECT median(total_ratings) AS m FROM prof)
, near AS (SELECT prof.* FROM prof, middle
           ORDER BY abs(total_ratings - m), total_ratings DESC, {key} LIMIT {k})
SELECT {key}, avg_rating, total_ratings,
       (row_number() OVER (ORDER BY total_ratings DESC, {key}))::INTEGER AS position
FROM near
"""


MEDIAN_USERS_SQL = _median_sql("user_id", MEDIAN_USERS)
MEDIAN_MOVIES_SQL = _median_sql("movie_id", MEDIAN_MOVIES)

ACTIVITY_SUMMARY_SQL = TRAIN_VALID_SQL + """
SELECT 'user_id' AS key, count(*) AS groups, avg(c)::DOUBLE AS mean_n,
       median(c)::DOUBLE AS median_n
FROM (SELECT user_id, count(*) AS c FROM train GROUP BY user_id)
UNION ALL
SELECT 'movie_id', count(*), avg(c)::DOUBLE, median(c)::DOUBLE
FROM (SELECT movie_id, count(*) AS c FROM train GROUP BY movie_id)
"""

GENRE_RANKING_SQL = TRAIN_VALID_SQL + """
SELECT genre, n, (row_number() OVER (ORDER BY n DESC, genre ASC NULLS LAST))::INTEGER
  AS position
FROM (SELECT genre, count(*) AS n FROM train GROUP BY genre)
"""

AGE_SUMMARY_SQL = TRAIN_VALID_SQL + """
SELECT min(age) AS min_age, max(age) AS max_age, median(age)::DOUBLE AS median_age,
       count(age) AS n, count(*) - count(age) AS n_null
FROM train
"""

MOVIE_LABELS_SQL = TRAIN_VALID_SQL + "SELECT DISTINCT movie_id, title FROM train"

RATING_DISTRIBUTION_SQL = TRAIN_VALID_SQL + (
    "SELECT rating, count(*) AS n FROM train GROUP BY rating")

DISTINCT_COUNTS_SQL = TRAIN_VALID_SQL + """
SELECT 'user_id' AS column_name, count(DISTINCT user_id) + max((user_id IS NULL)::INT) AS n
FROM train
UNION ALL SELECT 'movie_id', count(DISTINCT movie_id) + max((movie_id IS NULL)::INT) FROM train
UNION ALL SELECT 'genre', count(DISTINCT genre) + max((genre IS NULL)::INT) FROM train
UNION ALL SELECT 'age', count(DISTINCT age) + max((age IS NULL)::INT) FROM train
"""

COMPLETE_ROWS_SQL = TRAIN_VALID_SQL + """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
         AND rating IS NOT NULL AND NOT isnan(rating) AND title IS NOT NULL
         AND release_year IS NOT NULL AND genre IS NOT NULL AND rating_year IS NOT NULL
         AND rating_month IS NOT NULL AND rating_hour IS NOT NULL AND age IS NOT NULL)
         AS complete
FROM train
"""

TABLE_SHAPE_SQL = TRAIN_VALID_SQL + """
SELECT 'rating' AS stage, count(*) AS rows, 6 AS columns FROM pairs WHERE split = 'train'
UNION ALL SELECT 'genre', count(*), 10 FROM train
"""

PREVIEW_ROWS_SQL = TRAIN_VALID_SQL + """
SELECT (row_number() OVER (ORDER BY user_id, movie_id, genre NULLS LAST, rating, title,
        release_year, rating_year, rating_month, rating_hour, age))::INTEGER AS position,
       *
FROM train
ORDER BY position LIMIT 10
"""

TIME_PROFILE_SQL = TRAIN_VALID_SQL + "\nUNION ALL\n".join(
    f"SELECT '{part}' AS part, {part}::INTEGER AS value, avg(rating) AS avg_rating, "
    f"count(*) AS total_ratings FROM train GROUP BY {part}" for part in TIME_PARTS)

SPLIT_SUMMARY_SQL = TRAIN_VALID_SQL + """
SELECT p.split, p.ratings, coalesce(f.rows, 0) AS rows, p.users, p.movies
FROM (SELECT split, count(*) AS ratings, count(DISTINCT user_id) AS users,
             count(DISTINCT movie_id) AS movies FROM pairs GROUP BY split) p
LEFT JOIN (SELECT split, count(*) AS rows FROM features GROUP BY split) f USING (split)
"""
