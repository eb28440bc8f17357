"""Feature rows at the genre grain.

Each rating becomes one row per ``|``-separated genre token of its movie, with
the parsed title and release year, the UTC year, month and hour of the rating
and the rating age (rating year minus release year; negative ages are kept).

Titles are parsed on the catalogue, once per movie, before the join; the
explode and the time arithmetic run in the same stage as the join, with no
extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.time import time_parts
from starboard.operators.catalogue import parse_catalogue

FEATURE_COLUMNS = ["user_id", "movie_id", "rating", "title", "release_year", "genre",
                   "rating_year", "rating_month", "rating_hour", "age"]


def attach_catalogue(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join ratings to the catalogue; ratings of unknown movies survive.

    Adds raw_title and genres plus the parsed title, release_year and
    genre_list.
    """
    parsed = parse_catalogue(movies, keep=["raw_title", "genres"])
    return pairs.join(parsed, "movie_id", "left")


def explode_features(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows from :func:`attach_catalogue` to genre-grain feature rows.

    A null genre list keeps its row with a null genre; empty tokens stay.
    ``keep`` names extra columns to carry through (e.g. ``split``).
    """
    keep = keep or []
    parts = time_parts("ts_epoch")
    exploded = rows.select(
        *keep, "user_id", "movie_id", "rating", "title", "release_year",
        F.explode_outer("genre_list").alias("genre"),
        *[expr.alias(name) for name, expr in parts.items()])
    return exploded.select(
        *keep, *FEATURE_COLUMNS[:-1],
        (F.col("rating_year") - F.col("release_year")).cast("int").alias("age"))
