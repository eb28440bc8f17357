"""Rating-log and catalogue jobs: cleaning, validation, orphans and daily quality.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
``ratings`` and ``movies`` parquet tables, and returns a DataFrame.  Jobs that
produce a table of record (the clean ratings, the quarantine, the parsed
catalogue, the issue list) publish it as a new version under the work folder
and return a DataFrame over the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.functions.stars import is_valid_rating_row, rating_issue
from starboard.functions.time import time_parts, timestamp_utc_date, utc_date, utc_timestamp
from starboard.operators import catalogue as cat
from starboard.operators.activity import daily_users, rolling_users
from starboard.operators.cleaning import (RATING_COLUMNS, quarantine_rows, rating_history,
                                          valid_ratings)
from starboard.operators.duplicates import duplicate_movies as same_titles
from starboard.operators.duplicates import title_words
from starboard.operators.quantiles import quartiles
from starboard.plans.prepare import (TRAIN_VALID_SQL, WHITE_SPACE_CLASS, clean_table,
                                     memoized, output_root)
from starboard.sources.store import publish_and_read
from starboard.sources.tables import read_movies, read_ratings


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings only, one row per (user, movie), the latest rating winning."""
    return clean_table(spark, data_dir)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of failing rating rows with the first failed check and copy count.

    The quarantine is written as a table; the passing and failing row counts
    of the run are kept with it (``counts``), so the law
    ``sum(n) + passing = input rows`` can be checked from the written files.
    """
    def build():
        ratings = read_ratings(spark, data_dir)
        root = output_root(spark, data_dir)
        bad = rating_issue(F.col("rating"), F.col("ts_epoch")).isNotNull()
        publish_and_read(spark, ratings.agg(F.count_if(~bad).alias("passing"),
                                            F.count_if(bad).alias("failing")),
                         f"{root}/quarantine_counts")
        return publish_and_read(spark, quarantine_rows(ratings), f"{root}/quarantine")
    return memoized(spark, ("quarantine", data_dir), build, ["ratings"])


def _movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_movies(spark, data_dir).select("movie_id")


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings whose movie is not in the catalogue, summarized per movie id."""
    clean = clean_table(spark, data_dir)
    orphans = clean.join(_movie_ids(spark, data_dir), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("users"),
        F.min("ts_epoch").alias("first_ts"),
        F.max("ts_epoch").alias("last_ts"))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows whose movie has no clean rating, unchanged."""
    rated = clean_table(spark, data_dir).select("movie_id").distinct()
    return read_movies(spark, data_dir).join(rated, "movie_id", "left_anti").select(
        "movie_id", "raw_title", "genres")


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: rows, exact repeats, invalid rows and valid orphans.

    The log is first collapsed to distinct rows with their copy counts
    (grouping treats nulls and NaNs as equal), which combines map-side; the
    per-day figures are sums over that much smaller table.
    """
    ratings = read_ratings(spark, data_dir)
    copies = (ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
              .withColumn("ingest_date", timestamp_utc_date("ingest_ts")))
    known = _movie_ids(spark, data_dir).withColumn("__known", F.lit(True))
    flagged = copies.join(known, "movie_id", "left")
    valid = is_valid_rating_row(F.col("rating"), F.col("ts_epoch"))
    orphan = valid & F.col("__known").isNull()
    return flagged.groupBy("ingest_date").agg(
        F.sum("c").alias("rows"),
        (F.sum("c") - F.count(F.lit(1))).alias("repeats"),
        F.sum(F.when(~valid, F.col("c")).otherwise(0)).alias("invalid"),
        F.sum(F.when(orphan, F.col("c")).otherwise(0)).alias("orphans"),
    ).select("ingest_date", *[F.col(c).cast("long") for c in
                              ["rows", "repeats", "invalid", "orphans"]])


def rating_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC timestamp, year, month and hour of each clean rating's epoch."""
    clean = clean_table(spark, data_dir)
    parts = time_parts("ts_epoch")
    return clean.select("user_id", "movie_id", utc_timestamp("ts_epoch").alias("rated_at"),
                        *[expr.alias(name) for name, expr in parts.items()])


# ---------------------------------------------------------------- catalogue

def parse_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue, written as a table: trimmed title, release year, genre list."""
    def build():
        parsed = cat.parse_catalogue(read_movies(spark, data_dir))
        return publish_and_read(spark, parsed, f"{output_root(spark, data_dir)}/catalogue")
    return memoized(spark, ("catalogue", data_dir), build, ["movies"])


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue movie and genre token position."""
    return cat.movie_genres(read_movies(spark, data_dir))


def catalogue_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose title or genre text will not parse cleanly, written as a table."""
    def build():
        issues = cat.catalogue_issues(read_movies(spark, data_dir))
        return publish_and_read(spark, issues,
                                f"{output_root(spark, data_dir)}/catalogue_issues")
    return memoized(spark, ("catalogue_issues", data_dir), build, ["movies"])


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of catalogue ids that seem to be one movie: nearly the same title words and year."""
    def build():
        root = output_root(spark, data_dir)
        titles = publish_and_read(spark, title_words(cat.parse_catalogue(read_movies(spark, data_dir))),
                                  f"{root}/title_words")
        return publish_and_read(spark, same_titles(titles), f"{root}/duplicate_movies")
    return memoized(spark, ("duplicate_movies", data_dir), build, ["movies"])


# ----------------------------------------------------------------- activity

def rating_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All past states of the clean rating table, written with the time each held."""
    def build():
        return publish_and_read(spark, rating_history(read_ratings(spark, data_dir)),
                                f"{output_root(spark, data_dir)}/rating_history")
    return memoized(spark, ("rating_history", data_dir), build, ["ratings"])


def user_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mergeable summary of the users active on each UTC date of rating, written once."""
    def build():
        dated = valid_ratings(read_ratings(spark, data_dir)).select(
            "user_id", utc_date("ts_epoch").alias("rating_date"))
        return publish_and_read(spark, daily_users(dated), f"{output_root(spark, data_dir)}/daily_users")
    return memoized(spark, ("daily_users", data_dir), build, ["ratings"])


def active_users_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different users were active on each date, and in the 7 and 30 days up to it."""
    return rolling_users(user_summaries(spark, data_dir), [1, 7, 30])


def rating_gap_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the seconds between two ratings of one user."""
    def build():
        own = Window.partitionBy("user_id").orderBy("ts_epoch")
        gaps = clean_table(spark, data_dir).select((F.lead("ts_epoch").over(own) - F.col("ts_epoch")).alias("gap"))
        root = output_root(spark, data_dir)
        gaps = publish_and_read(spark, gaps.where("gap IS NOT NULL"), f"{root}/rating_gaps")
        found = spark.createDataFrame([quartiles(gaps, "gap")], "n long, min_gap long, q1 double, "
                                      "median double, q3 double, max_gap long")
        return publish_and_read(spark, found, f"{root}/rating_gap_quartiles")
    return memoized(spark, ("rating_gaps", data_dir), build, ["ratings"])


# DuckDB statements of the same rules over the raw tables, used in tests.
CLEAN_RATINGS_SQL = TRAIN_VALID_SQL + "SELECT * FROM clean_ratings"

VALIDATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts_epoch, ingest_ts, reason, count(*) AS n FROM (
  SELECT *, CASE
    WHEN rating IS NULL OR isnan(rating) THEN 'rating_missing'
    WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'rating_off_scale'
    WHEN ts_epoch IS NULL OR ts_epoch <= 0 THEN 'time_missing' END AS reason
  FROM ratings) WHERE reason IS NOT NULL
GROUP BY ALL
"""

ORPHAN_RATINGS_SQL = TRAIN_VALID_SQL + """
SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS users,
       min(ts_epoch) AS first_ts, max(ts_epoch) AS last_ts
FROM clean_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""

UNRATED_MOVIES_SQL = TRAIN_VALID_SQL + """
SELECT movie_id, raw_title, genres FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM clean_ratings)
"""

INGEST_QUALITY_SQL = """
WITH copies AS (
  SELECT user_id, movie_id, rating, ts_epoch, ingest_ts, count(*) AS c,
         CAST(timezone('UTC', ingest_ts::TIMESTAMPTZ) AS DATE) AS ingest_date
  FROM ratings GROUP BY ALL
), flagged AS (
  SELECT *, coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                     AND NOT isnan(rating) AND ts_epoch > 0, false) AS ok,
         movie_id IN (SELECT movie_id FROM movies) AS known
  FROM copies
)
SELECT ingest_date, sum(c)::BIGINT AS rows, (sum(c) - count(*))::BIGINT AS repeats,
       sum(CASE WHEN NOT ok THEN c ELSE 0 END)::BIGINT AS invalid,
       sum(CASE WHEN ok AND NOT known THEN c ELSE 0 END)::BIGINT AS orphans
FROM flagged GROUP BY ingest_date
"""

RATING_TIME_FEATURES_SQL = TRAIN_VALID_SQL + """
SELECT user_id, movie_id, make_timestamp(ts_epoch * 1000000) AS rated_at,
       year(make_timestamp(ts_epoch * 1000000))::INTEGER AS rating_year,
       month(make_timestamp(ts_epoch * 1000000))::INTEGER AS rating_month,
       hour(make_timestamp(ts_epoch * 1000000))::INTEGER AS rating_hour
FROM clean_ratings
"""

PARSE_CATALOGUE_SQL = TRAIN_VALID_SQL + """
SELECT movie_id, title, release_year,
       CASE WHEN genres IS NOT NULL THEN string_split(genres, '|') END AS genre_list
FROM catalogue
"""

MOVIE_GENRES_SQL = """
SELECT movie_id, (generate_subscripts(g, 1))::INTEGER AS position, unnest(g) AS genre
FROM (SELECT movie_id, CASE WHEN genres IS NULL THEN [NULL::VARCHAR]
                            ELSE string_split(genres, '|') END AS g FROM movies)
"""

CATALOGUE_ISSUES_SQL = f"""
WITH t AS (
  SELECT movie_id, raw_title, genres,
         regexp_replace(raw_title, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')
           AS trimmed,
         string_split(genres, '|') AS tokens
  FROM movies
), codes AS (
  SELECT movie_id, list_sort(list_filter([
    CASE WHEN raw_title <> trimmed THEN 'title_padded' END,
    CASE WHEN trimmed = '' THEN 'title_empty' END,
    CASE WHEN NOT regexp_matches(trimmed, '^(.*) \\(([0-9]{{4}})\\)$') THEN 'no_year' END,
    CASE WHEN length(trimmed) > 150 THEN 'title_long' END,
    CASE WHEN genres IS NULL OR genres = '' THEN 'genres_missing' END,
    CASE WHEN genres <> '' AND list_contains(tokens, '') THEN 'genre_empty_token' END,
    CASE WHEN genres <> '' AND len(list_filter(tokens, lambda x: x <> regexp_replace(
      x, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'))) > 0
      THEN 'genre_padded' END
  ], lambda c: c IS NOT NULL)) AS issues
  FROM t
)
SELECT movie_id, issues FROM codes WHERE len(issues) > 0
"""

CLEAN_MOVIE_STATS_SQL = TRAIN_VALID_SQL + """
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM clean_ratings GROUP BY movie_id
"""

DAILY_RATING_COUNTS_SQL = TRAIN_VALID_SQL + """
SELECT CAST(make_timestamp(ts_epoch * 1000000) AS DATE) AS rating_date, count(*) AS n
FROM (SELECT DISTINCT user_id, movie_id, rating, ts_epoch, ingest_ts FROM valid_rows)
GROUP BY rating_date
"""

RATING_GAP_QUARTILES_SQL = TRAIN_VALID_SQL + """
, gaps AS (SELECT lead(ts_epoch) OVER (PARTITION BY user_id ORDER BY ts_epoch) - ts_epoch AS gap
           FROM clean_ratings)
SELECT count(gap) AS n, min(gap) AS min_gap, quantile_cont(gap, 0.25) AS q1,
       quantile_cont(gap, 0.5) AS median, quantile_cont(gap, 0.75) AS q3, max(gap) AS max_gap
FROM gaps WHERE gap IS NOT NULL
"""

# The clean rating at each moment at which a row of its pair arrived, then the changes.
RATING_STORE_HISTORY_SQL = """
WITH valid_rows AS (
  SELECT * FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND NOT isnan(rating) AND ts_epoch > 0
), moments AS (SELECT DISTINCT user_id, movie_id, ingest_ts AS arrived FROM valid_rows
), states AS (
  SELECT m.*, r.rating, r.ts_epoch
  FROM moments m JOIN valid_rows r
    ON r.user_id = m.user_id AND r.movie_id = m.movie_id AND r.ingest_ts <= m.arrived
  QUALIFY row_number() OVER (PARTITION BY m.user_id, m.movie_id, m.arrived
                             ORDER BY r.ts_epoch DESC, r.ingest_ts DESC, r.rating DESC) = 1
), changes AS (
  SELECT * FROM states
  QUALIFY {'r': rating, 't': ts_epoch} IS DISTINCT FROM
          lag({'r': rating, 't': ts_epoch}) OVER (PARTITION BY user_id, movie_id ORDER BY arrived)
)
SELECT user_id, movie_id, rating, ts_epoch, arrived AS known_from,
       lead(arrived) OVER (PARTITION BY user_id, movie_id ORDER BY arrived) AS known_to
FROM changes
"""
