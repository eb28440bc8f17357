"""The shared preparation job: clean ratings, the split and the feature tables.

Almost every report reads the genre-grain training and validation rows, so
they are computed once per input and written as tables (partitioned by
``split``, so a report on training rows prunes the validation files).  The
written tables also cut the lineage: a lost executor recomputes from them, not
from the raw log.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators.cleaning import clean_ratings
from starboard.operators.features import FEATURE_COLUMNS, attach_catalogue, explode_features
from starboard.operators.split import cold_rows, repair_split, stratified_holdout
from starboard.session import work_dir
from starboard.sources.store import publish_and_read, publish_parts
from starboard.sources.tables import read_movies, read_ratings, table_path

# The tables that the split and the models on it are made from.
MODEL_TABLES = ("ratings", "movies")
SPLITS = ("train", "valid")

_LOCK = threading.Lock()
_LOCKS: dict[tuple, threading.RLock] = {}
_MEMO: dict[tuple, object] = {}


@dataclass
class Prepared:
    """Materialized split tables.

    ``pairs``: rating grain, one row per clean rating, with ``split``,
    ``stratum``, ``held_out``, ``cold_reason``, the catalogue columns and the
    parsed ones.  ``features``: genre grain, ``split`` plus the ten feature
    columns.
    """

    pairs: DataFrame
    features: DataFrame

    def train(self) -> DataFrame:
        return self.features.where(F.col("split") == "train")

    def valid(self) -> DataFrame:
        return self.features.where(F.col("split") == "valid")

    def train_pairs(self) -> DataFrame:
        return self.pairs.where(F.col("split") == "train")

    def valid_pairs(self) -> DataFrame:
        return self.pairs.where(F.col("split") == "valid")


def output_root(spark: SparkSession, source: str) -> str:
    """Folder for the tables derived from one input folder."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/starboard/{tag}"


def input_state(spark: SparkSession, paths: list[str]) -> tuple[str, ...]:
    """Name, size and time of every file at or below ``paths``.

    A folder's files come as one text, so a table of many files costs one call.
    """
    jvm, found = spark.sparkContext._jvm, []
    for path in paths:
        at = jvm.org.apache.hadoop.fs.Path(path)
        fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(at):
            continue
        listed = fs.listStatus(at)
        # Reading a file changes its access time only.
        found.append(re.sub(r"access_time=\d+", "", jvm.org.apache.commons.lang3.ArrayUtils.toString(listed)))
        if "isDirectory=true" in found[-1]:
            found += input_state(spark, [f.getPath().toString() for f in listed if f.isDirectory()])
    return tuple(found)


def memoized(spark: SparkSession, key: tuple, build, tables: Sequence[str] | None = None):
    """Compute ``build()`` once per Spark application, key and state of its input files.

    The second part of ``key`` is the input folder and ``tables`` names the tables
    in it that ``build`` reads; by default, all files of the folder count.  Jobs with
    different keys can run at the same time; a second caller of the same one waits
    for its result.
    """
    paths = [table_path(key[1], name) for name in tables] if tables else [key[1]]
    full = (spark.sparkContext.applicationId, *key, input_state(spark, paths))
    with _LOCK:
        own = _LOCKS.setdefault(full, threading.RLock())
    with own:
        if full not in _MEMO:
            _MEMO[full] = build()
        return _MEMO[full]


def both_splits(spark: SparkSession) -> DataFrame:
    """The names of the two splits, for reports that list a split without rows too."""
    return spark.range(1).select(F.explode(F.array(F.lit("train"), F.lit("valid"))).alias("split"))


def prepare_train_valid(spark: SparkSession, clean: DataFrame, movies: DataFrame,
                        out_dir: str, seed: int | str = 1, p: float | str = 0.1) -> Prepared:
    """Split clean ratings, repair cold rows and write both feature tables.

    ``clean`` must be materialized (it is scanned several times).  Writes
    ``<out_dir>/pairs`` and ``<out_dir>/features`` as new versions.
    """
    # The repair reads the flagged rows several times.
    flagged = publish_and_read(spark, stratified_holdout(
        clean.select("user_id", "movie_id", "rating", "ts_epoch"), p=p, seed=seed),
        f"{out_dir}/flagged")
    split = repair_split(flagged)
    pairs = publish_parts(spark, attach_catalogue(split, movies), f"{out_dir}/pairs", "split", SPLITS)
    features = publish_parts(spark, explode_features(pairs, keep=["split"]), f"{out_dir}/features",
                             "split", SPLITS)
    return Prepared(pairs, features)


def resplit(spark: SparkSession, ratings: DataFrame, out_dir: str, seed: int | str,
            p: float | str = 0.1) -> DataFrame:
    """Apply the holdout and repair again to training ``ratings``; adds ``split``.

    Gives fit ('train') and tune ('valid') sets carved from training, e.g. to
    choose a penalty without touching the validation rows.  All columns of
    ``ratings`` are written twice, so pass only those that are needed.
    """
    flagged = publish_and_read(spark, stratified_holdout(ratings, p=p, seed=seed).drop("stratum"),
                               f"{out_dir}/flagged")
    split = repair_split(flagged).drop("held_out", "cold_reason")
    return publish_parts(spark, split, f"{out_dir}/pairs", "split", SPLITS)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings of ``data_dir``, written once per application."""
    def build():
        root = output_root(spark, data_dir)
        return publish_and_read(spark, clean_ratings(read_ratings(spark, data_dir)),
                                f"{root}/clean_ratings")
    return memoized(spark, ("clean", data_dir), build, ["ratings"])


def prepared_tables(spark: SparkSession, data_dir: str) -> Prepared:
    """The split and feature tables of ``data_dir``, prepared once per application."""
    def build():
        return prepare_train_valid(spark, clean_table(spark, data_dir),
                                   read_movies(spark, data_dir),
                                   f"{output_root(spark, data_dir)}/prepared")
    return memoized(spark, ("prepared", data_dir), build, MODEL_TABLES)


# ------------------------------------------------------------ split reports

def stratified_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded holdout flag and stratum of every clean rating, before repair."""
    pairs = prepared_tables(spark, data_dir).pairs
    return pairs.select("user_id", "movie_id", F.col("stratum").cast("int"), "held_out")


def cold_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings moved back to training, with the unseen side."""
    return cold_rows(prepared_tables(spark, data_dir).pairs)


def train_valid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feature tables, genre grain, with the split each row belongs to."""
    features = prepared_tables(spark, data_dir).features
    return features.select("split", *FEATURE_COLUMNS)


# The clean ratings, the seeded split and the genre-grain feature rows as
# DuckDB SQL over the raw ``ratings`` and ``movies`` tables: a slow,
# single-machine statement of the same rules, used to test the jobs above.
# Append a SELECT over ``clean_ratings``, ``holdout``, ``pairs`` or ``features``.
WHITE_SPACE_CLASS = (r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                     r"\x{202F}\x{205F}\x{3000}]")
TRAIN_VALID_SQL = f"""
WITH valid_rows AS (
  SELECT * FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND NOT isnan(rating) AND ts_epoch > 0
), clean_ratings AS (
  SELECT user_id, movie_id, rating, ts_epoch FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY ts_epoch DESC, ingest_ts DESC, rating DESC) AS rn
    FROM valid_rows) WHERE rn = 1
), cuts AS (
  SELECT min(rating) AS lo, max(rating) AS hi, quantile_cont(rating, 0.25) AS q1,
         quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
  FROM clean_ratings
), stratified AS (
  SELECT c.*,
         (1 + CASE WHEN q1 > lo AND q1 < hi AND rating > q1 THEN 1 ELSE 0 END
            + CASE WHEN q2 > lo AND q2 < hi AND q2 <> q1 AND rating > q2 THEN 1 ELSE 0 END
            + CASE WHEN q3 > lo AND q3 < hi AND q3 <> q2 AND rating > q3 THEN 1 ELSE 0 END
         )::INTEGER AS stratum,
         md5('1:' || c.user_id || ':' || c.movie_id) AS h
  FROM clean_ratings c, cuts
), holdout AS (
  SELECT user_id, movie_id, rating, ts_epoch, stratum,
         row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id)
           <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held_out
  FROM stratified
), kept_users AS (
  SELECT DISTINCT user_id FROM holdout WHERE NOT held_out
), kept_movies AS (
  SELECT DISTINCT movie_id FROM holdout WHERE NOT held_out
), pairs AS (
  SELECT h.*,
         CASE WHEN NOT held_out THEN 'train'
              WHEN h.user_id IN (SELECT user_id FROM kept_users)
               AND h.movie_id IN (SELECT movie_id FROM kept_movies) THEN 'valid'
              ELSE 'train' END AS split,
         CASE WHEN NOT held_out THEN NULL
              WHEN h.user_id IN (SELECT user_id FROM kept_users)
               AND h.movie_id IN (SELECT movie_id FROM kept_movies) THEN NULL
              WHEN h.movie_id IN (SELECT movie_id FROM kept_movies) THEN 'user'
              WHEN h.user_id IN (SELECT user_id FROM kept_users) THEN 'movie'
              ELSE 'both' END AS cold_reason
  FROM holdout h
), catalogue AS (
  SELECT movie_id, raw_title, genres, t,
         CASE WHEN regexp_matches(t, '^(.*) \\(([0-9]{{4}})\\)$')
              THEN regexp_replace(regexp_extract(t, '^(.*) \\(([0-9]{{4}})\\)$', 1),
                                  '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')
         END AS title,
         CASE WHEN regexp_matches(t, '^(.*) \\(([0-9]{{4}})\\)$')
              THEN CAST(regexp_extract(t, '^(.*) \\(([0-9]{{4}})\\)$', 2) AS INTEGER)
         END AS release_year
  FROM (SELECT *, regexp_replace(raw_title, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$',
                                 '', 'g') AS t FROM movies)
), features AS (
  SELECT p.split, p.user_id, p.movie_id, p.rating, c.title, c.release_year,
         unnest(CASE WHEN c.genres IS NULL THEN [NULL::VARCHAR]
                     ELSE string_split(c.genres, '|') END) AS genre,
         year(make_timestamp(p.ts_epoch * 1000000))::INTEGER AS rating_year,
         month(make_timestamp(p.ts_epoch * 1000000))::INTEGER AS rating_month,
         hour(make_timestamp(p.ts_epoch * 1000000))::INTEGER AS rating_hour,
         (year(make_timestamp(p.ts_epoch * 1000000)) - c.release_year)::INTEGER AS age
  FROM pairs p LEFT JOIN catalogue c ON p.movie_id = c.movie_id
), train AS (
  SELECT * EXCLUDE (split) FROM features WHERE split = 'train'
), valid AS (
  SELECT * EXCLUDE (split) FROM features WHERE split = 'valid'
)
"""

STRATIFIED_HOLDOUT_SQL = TRAIN_VALID_SQL + (
    "SELECT user_id, movie_id, stratum, held_out FROM holdout")
COLD_ROWS_SQL = TRAIN_VALID_SQL + (
    "SELECT user_id, movie_id, rating, cold_reason AS reason FROM pairs "
    "WHERE cold_reason IS NOT NULL")
PREPARE_TRAIN_VALID_SQL = TRAIN_VALID_SQL + "SELECT * FROM features"
