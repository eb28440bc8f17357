"""The movie catalogue: parsing, genre explode, validation and upserts.

The catalogue is small next to the rating log, so titles are parsed here,
once per movie, and the parsed table is joined to ratings afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.text import (TITLE_YEAR_PATTERN, genre_tokens, title_and_year,
                                      unicode_trim)

LONG_TITLE_CHARS = 150


def parse_catalogue(movies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per movie: trimmed title, release year and genre list.

    Title and year are null when the trimmed raw title is not ``Name (YYYY)``;
    the genre list keeps tokens exactly as written, empty ones included, and is
    null when genres is null.
    """
    title, year = title_and_year(F.col("raw_title"))
    return movies.select(
        "movie_id",
        title.alias("title"),
        year.alias("release_year"),
        genre_tokens("genres").alias("genre_list"),
        *(keep or []))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre token position (1-based).

    Null genres give one row with a null genre at position 1; an empty string
    gives one empty token.
    """
    exploded = movies.select(
        "movie_id", F.posexplode_outer(genre_tokens("genres")).alias("pos", "genre"))
    return exploded.select(
        "movie_id",
        (F.coalesce(F.col("pos"), F.lit(0)) + 1).cast("int").alias("position"),
        "genre")


def catalogue_issues(movies: DataFrame) -> DataFrame:
    """Movies whose title or genre text will not parse cleanly, with sorted issue codes."""
    raw = F.col("raw_title")
    trimmed = unicode_trim(raw)
    genres = F.col("genres")
    tokens = genre_tokens(genres)
    non_empty = genres.isNotNull() & (genres != "")
    checks = [
        ("title_padded", raw != trimmed),
        ("title_empty", trimmed == ""),
        ("no_year", ~trimmed.rlike(TITLE_YEAR_PATTERN)),
        ("title_long", F.char_length(trimmed) > LONG_TITLE_CHARS),
        ("genres_missing", genres.isNull() | (genres == "")),
        ("genre_empty_token", non_empty & F.exists(tokens, lambda t: t == "")),
        ("genre_padded", non_empty & F.exists(tokens, lambda t: t != unicode_trim(t))),
    ]
    codes = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code))
                      for code, cond in checks])
    issues = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return (movies.select("movie_id", issues.alias("issues"))
            .where(F.size("issues") > 0))


def upsert_catalogue(movies: DataFrame, drop_catalogue: DataFrame) -> DataFrame:
    """Apply delivered catalogue rows; the most recently received text wins.

    Order of precedence: any archive row beats the base catalogue, then the
    greatest received_at, archive name and line number.  A max per movie, so
    re-applying the same archives changes nothing.
    """
    base = movies.select(
        "movie_id", F.lit(0).alias("from_drop"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("archive"),
        F.lit(None).cast("long").alias("line_no"), "raw_title", "genres")
    delivered = drop_catalogue.select(
        "movie_id", F.lit(1).alias("from_drop"), "received_at", "archive", "line_no",
        "raw_title", "genres")
    best = F.max(F.struct("from_drop", "received_at", "archive", "line_no",
                          "raw_title", "genres")).alias("best")
    return (base.unionByName(delivered).groupBy("movie_id").agg(best)
            .select("movie_id", "best.raw_title", "best.genres"))
