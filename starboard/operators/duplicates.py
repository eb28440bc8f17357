"""One movie under two ids: pairs of titles with nearly the same words.

Two sets of words that overlap by a given share must have one in common among the few rarest
words of each.  Titles therefore meet only through those, not through words that
thousands of them have, and every pair that meets is then compared in full.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Two titles match when they share this many tenths of all their words.
TENTHS = 8


@F.pandas_udf(StringType())
def plain_letters(texts: pd.Series) -> pd.Series:
    """Lower case without accents: decomposed, and the combining marks dropped."""
    def plain(text: str | None) -> str | None:
        return text and "".join(c for c in unicodedata.normalize("NFD", text.lower())
                                if unicodedata.category(c)[0] != "M")
    return texts.map(plain)


def title_words(catalogue: DataFrame) -> DataFrame:
    """``movie_id, release_year, words``: distinct words outside of parentheses, if there are any."""
    outside = F.regexp_replace("title", r"\([^)]*\)", "")
    words = F.array_distinct(F.regexp_extract_all(plain_letters(outside), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    return (catalogue.where("title IS NOT NULL AND release_year IS NOT NULL")
            .select("movie_id", "release_year", words.alias("words")).where(F.size("words") > 0))


def duplicate_movies(titles: DataFrame) -> DataFrame:
    """``movie_id, duplicate_id, similarity`` of all pairs alike in words and within a year.

    ``titles`` are rows of :func:`title_words`, which should be stored.  The smaller id comes first.
    """
    each = titles.select("movie_id", F.explode("words").alias("word"))
    rarity = each.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = each.join(rarity, "word").groupBy("movie_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "word"))).alias("by_rarity"))
    spare = F.floor(F.size("words") * (10 - TENTHS) / 10).cast("int")
    rare = titles.join(ordered, "movie_id").select(
        "movie_id", "release_year", "words", F.explode(F.slice("by_rarity", 1, spare + 1)).alias("w")).select(
        "movie_id", "release_year", "words", F.col("w.word").alias("word"))
    others = rare.select(F.col("movie_id").alias("duplicate_id"), F.col("words").alias("others"), "word",
                         F.explode(F.sequence(F.col("release_year") - 1, F.col("release_year") + 1))
                         .alias("release_year"))
    shared, fewer = F.size(F.array_intersect("words", "others")), F.size("words") + F.size("others")
    met = rare.join(others, ["word", "release_year"]).where("movie_id < duplicate_id")
    return (met.withColumn("shared", shared).withColumn("all", fewer - F.col("shared"))
            .where(F.col("shared") * 10 >= F.col("all") * TENTHS)
            .select("movie_id", "duplicate_id", (F.col("shared") / F.col("all")).alias("similarity")).distinct())
