"""Archive ingest jobs: parse delivered lines, merge them, rebuild the models.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
``ratings``, ``movies``, ``drop_lines`` and ``drop_archives`` parquet tables.  Parsed rows and
quarantined lines are published as tables; the merged rating store and the
updated catalogue are new versions of their tables, so a rerun after a stop
replaces a half-written result instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators import drops
from starboard.operators.catalogue import upsert_catalogue as apply_catalogue
from starboard.operators.cleaning import merge_rating_candidates
from starboard.plans.prepare import (MODEL_TABLES, Prepared, memoized, output_root,
                                     prepare_train_valid)
from starboard.sources.archives import unpacked
from starboard.sources.store import publish_and_read
from starboard.sources.tables import read_drop_lines, read_movies, read_ratings, read_table


def load_drop_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows from the ``ratings.dat`` lines of every delivered archive."""
    def build():
        root = output_root(spark, data_dir)
        parsed, rejected = drops.drop_ratings(read_drop_lines(spark, data_dir))
        publish_and_read(spark, rejected, f"{root}/drop_ratings_quarantine")
        return publish_and_read(spark, parsed, f"{root}/drop_ratings")
    return memoized(spark, ("drop_ratings", data_dir), build, ["drop_lines"])


def load_drop_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows from the ``movies.dat`` lines of every delivered archive."""
    def build():
        root = output_root(spark, data_dir)
        parsed, rejected = drops.drop_catalogue(read_drop_lines(spark, data_dir))
        publish_and_read(spark, rejected, f"{root}/drop_catalogue_quarantine")
        return publish_and_read(spark, parsed, f"{root}/drop_catalogue")
    return memoized(spark, ("drop_catalogue", data_dir), build, ["drop_lines"])


def _unpacked_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines in all whole archives and the problems of damaged ones, unpacked once."""
    def build():
        return publish_and_read(spark, unpacked(read_table(spark, data_dir, "drop_archives")),
                                f"{output_root(spark, data_dir)}/unpacked_archives")
    return memoized(spark, ("unpacked", data_dir), build, ["drop_archives"])


def archive_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All that whole archives hold, in five written tables.

    ``ratings`` and ``movies`` have the parsed lines, ``bad_ratings`` and ``bad_movies`` the
    non-empty lines that do not parse, and ``bad_archives`` the files that could not be
    read whole, each with a reason.
    """
    def build():
        found = _unpacked_archives(spark, data_dir)
        place = ["archive", "member", "line_no", "received_at"]
        base_name = F.element_at(F.split("member", "/"), -1)
        rated = drops.parse_rating_lines(
            found.where(base_name == drops.RATINGS_MEMBER).drop("problem"))
        movies = found.where(base_name == drops.MOVIES_MEMBER).select(
            *place, "line", *drops.catalogue_fields(F.col("line")))
        tables = {
            "ratings": rated.where("reason IS NULL").select(
                *place, "user_id", "movie_id", "rating", "ts_epoch"),
            "bad_ratings": rated.where("reason IS NOT NULL AND reason != 'empty'").select(
                *place, "line", "reason"),
            "movies": movies.where("movie_id IS NOT NULL").drop("line"),
            "bad_movies": movies.where("movie_id IS NULL AND line != ''").select(
                *place, "line", F.lit("bad_movie_id").alias("reason")),
            "bad_archives": found.where("problem IS NOT NULL").select(
                "archive", "received_at", F.col("problem").alias("reason")),
        }
        root = f"{output_root(spark, data_dir)}/archives"
        return {name: publish_and_read(spark, df, f"{root}/{name}") for name, df in tables.items()}
    return memoized(spark, ("archive_tables", data_dir), build, ["drop_archives"])


def ingest_zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows from whole zip archives; what is damaged is set aside with a reason."""
    return archive_tables(spark, data_dir)["ratings"]


def redelivered_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives whose content repeats an earlier archive, with that original."""
    def build():
        found = drops.redelivered_archives(read_drop_lines(spark, data_dir))
        return publish_and_read(spark, found, f"{output_root(spark, data_dir)}/redelivered")
    return memoized(spark, ("redelivered", data_dir), build, ["drop_lines"])


def archive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: line counts, parsed and rejected rating lines, repeat flag."""
    return drops.archive_summary(read_drop_lines(spark, data_dir),
                                 load_drop_ratings(spark, data_dir),
                                 redelivered_archives(spark, data_dir))


def merge_drop_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating store with delivered ratings upserted: one current rating per pair."""
    def build():
        merged = merge_rating_candidates(read_ratings(spark, data_dir),
                                         load_drop_ratings(spark, data_dir))
        return publish_and_read(spark, merged, f"{output_root(spark, data_dir)}/merged_ratings")
    return memoized(spark, ("merged_ratings", data_dir), build, ["ratings", "drop_lines"])


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with delivered lines applied; the latest received text wins."""
    def build():
        updated = apply_catalogue(read_movies(spark, data_dir),
                                  load_drop_catalogue(spark, data_dir))
        return publish_and_read(spark, updated, f"{output_root(spark, data_dir)}/catalogue_updated")
    return memoized(spark, ("catalogue_updated", data_dir), build, ["movies", "drop_lines"])


def refreshed_tables(spark: SparkSession, data_dir: str) -> Prepared:
    """The split and feature tables rebuilt from the merged ratings and catalogue."""
    def build():
        return prepare_train_valid(spark, merge_drop_ratings(spark, data_dir),
                                   upsert_catalogue(spark, data_dir),
                                   f"{output_root(spark, data_dir)}/refreshed")
    return memoized(spark, ("refreshed", data_dir), build, [*MODEL_TABLES, "drop_lines"])


def refresh_after_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-row model comparison rebuilt after applying the delivered archives."""
    from starboard.plans.modeling import report_for
    return report_for(spark, data_dir, refreshed_tables)


# DuckDB statements of the same rules over the raw tables, used in tests.
LOAD_DROP_RATINGS_SQL = r"""
WITH lines AS (
  SELECT archive, line_no, received_at, regexp_replace(line, '\r$', '') AS t
  FROM drop_lines WHERE member = 'ratings.dat'
), fields AS (
  SELECT *, CASE WHEN contains(t, '::') THEN string_split(t, '::')
                 ELSE string_split(t, chr(9)) END AS parts
  FROM lines
), typed AS (
  SELECT archive, line_no, received_at, len(parts) AS n_fields,
         trim(parts[1]) AS u, trim(parts[2]) AS m, trim(parts[3]) AS r, trim(parts[4]) AS e
  FROM fields
)
SELECT archive, line_no, received_at, TRY_CAST(u AS BIGINT) AS user_id,
       TRY_CAST(m AS BIGINT) AS movie_id, TRY_CAST(r AS DOUBLE) AS rating,
       TRY_CAST(e AS BIGINT) AS ts_epoch
FROM typed
WHERE n_fields = 4
  AND regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
  AND regexp_full_match(m, '[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL
  AND regexp_full_match(r, '[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(r AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  AND regexp_full_match(e, '[0-9]+') AND TRY_CAST(e AS BIGINT) > 0
"""

LOAD_DROP_CATALOGUE_SQL = r"""
SELECT archive, line_no, received_at, TRY_CAST(parts[1] AS BIGINT) AS movie_id,
       coalesce(parts[2], '') AS raw_title,
       CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], '::') ELSE '' END AS genres
FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), '::') AS parts
      FROM drop_lines WHERE member = 'movies.dat')
WHERE regexp_full_match(parts[1], '[0-9]+') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL
"""

REDELIVERED_ARCHIVES_SQL = """
WITH content AS (
  SELECT archive, min(received_at) AS r,
         list_sort(list({'m': member, 'n': line_no, 'l': line})) AS c
  FROM drop_lines GROUP BY archive
), earlier AS (
  SELECT a.archive, b.archive AS original,
         row_number() OVER (PARTITION BY a.archive ORDER BY b.r, b.archive) AS k
  FROM content a JOIN content b
    ON a.c = b.c AND (b.r < a.r OR (b.r = a.r AND b.archive < a.archive))
)
SELECT archive, original FROM earlier WHERE k = 1
"""

ARCHIVE_SUMMARY_SQL = f"""
WITH parsed AS ({LOAD_DROP_RATINGS_SQL}),
repeats AS ({REDELIVERED_ARCHIVES_SQL}),
counts AS (
  SELECT archive, min(received_at) AS received_at,
         count(*) FILTER (WHERE member = 'movies.dat') AS movie_lines,
         count(*) FILTER (WHERE member = 'ratings.dat') AS rating_lines,
         count(*) FILTER (WHERE member = 'ratings.dat' AND line <> '') AS non_empty
  FROM drop_lines GROUP BY archive
), ok AS (SELECT archive, count(*) AS parsed FROM parsed GROUP BY archive)
SELECT c.archive, c.received_at, c.movie_lines, c.rating_lines,
       coalesce(ok.parsed, 0) AS parsed, c.non_empty - coalesce(ok.parsed, 0) AS rejected,
       c.archive IN (SELECT archive FROM repeats) AS repeat
FROM counts c LEFT JOIN ok USING (archive)
"""

MERGE_DROP_RATINGS_SQL = f"""
WITH delivered AS ({LOAD_DROP_RATINGS_SQL}),
candidates AS (
  SELECT user_id, movie_id, rating, ts_epoch, ingest_ts AS ingested FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND NOT isnan(rating) AND ts_epoch > 0
  UNION ALL
  SELECT user_id, movie_id, rating, ts_epoch, received_at FROM delivered
)
SELECT user_id, movie_id, rating, ts_epoch FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts_epoch DESC, ingested DESC, rating DESC) AS rn
  FROM candidates) WHERE rn = 1
"""

UPSERT_CATALOGUE_SQL = f"""
WITH delivered AS ({LOAD_DROP_CATALOGUE_SQL}),
candidates AS (
  SELECT movie_id, 0 AS from_drop, NULL AS received_at, NULL AS archive, NULL AS line_no,
         raw_title, genres FROM movies
  UNION ALL
  SELECT movie_id, 1, received_at, archive, line_no, raw_title, genres FROM delivered
)
SELECT movie_id, raw_title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY from_drop DESC,
           received_at DESC NULLS LAST, archive DESC NULLS LAST, line_no DESC NULLS LAST) AS rn
  FROM candidates) WHERE rn = 1
"""
