"""Delivered archives: parse their text lines and find repeated deliveries.

An archive arrives as two members, ``ratings.dat`` and ``movies.dat``, read
as one row per text line.  Parsing is a pure per-row expression, so it runs in
the scan stage with no shuffle and the same code serves batch and streaming
reads.

``ratings.dat`` lines read ``user::movie::rating::epoch`` (tab-separated when
they hold no ``::``).  A line parses when it has exactly four fields which,
with surrounding spaces removed, are a decimal user id (leading zeros
allowed), a decimal movie id, a plain decimal rating on the half-star scale
and a decimal epoch after 1970-01-01.  Empty lines are skipped; every other
line that fails is quarantined with the first failed check.

``movies.dat`` lines read ``movie::title::genres``; only the first two
separators split, so a title or genres text containing ``::`` keeps the rest,
and a missing field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.functions.stars import on_star_scale

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

# ``\z`` is the very end; ``$`` would also match before a final line break.
_DIGITS = r"^[0-9]+\z"
_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"

PARSED_RATING_COLUMNS = ["archive", "line_no", "received_at", "user_id", "movie_id",
                         "rating", "ts_epoch"]
PARSED_MOVIE_COLUMNS = ["archive", "line_no", "received_at", "movie_id", "raw_title",
                        "genres"]


def _strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def rating_fields(line: Column) -> Column:
    """The fields of a ratings line: split on ``::``, or on tabs when it has none."""
    text = _strip_cr(line)
    return F.when(F.instr(text, "::") > 0, F.split(text, "::", -1)).otherwise(
        F.split(text, "\t", -1))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed columns and a ``reason`` for every ``ratings.dat`` line.

    Adds user_id, movie_id, rating, ts_epoch (null unless the line parses),
    ``reason`` (null for a parsed line, 'empty' for an empty line, else the
    first failed check) and keeps the input columns.
    """
    fields = rating_fields(F.col("line"))
    n = F.size(fields)
    part = [F.trim(F.get(fields, i)) for i in range(4)]
    user = F.when(part[0].rlike(_DIGITS), part[0].try_cast("long"))
    movie = F.when(part[1].rlike(_DIGITS), part[1].try_cast("long"))
    rating_text_ok = part[2].rlike(_PLAIN_DECIMAL)
    rating = F.when(rating_text_ok, part[2].try_cast("double"))
    epoch = F.when(part[3].rlike(_DIGITS), part[3].try_cast("long"))
    reason = (F.when(F.col("line") == "", F.lit("empty"))
              .when(n != 4, F.lit("field_count"))
              .when(user.isNull(), F.lit("bad_user"))
              .when(movie.isNull(), F.lit("bad_movie"))
              .when(~F.coalesce(on_star_scale(rating), F.lit(False)), F.lit("bad_rating"))
              .when(F.coalesce(epoch <= 0, F.lit(True)), F.lit("bad_time")))
    typed = lines.select("*", reason.alias("reason"), user.alias("__u"), movie.alias("__m"),
                         rating.alias("__r"), epoch.alias("__e"))
    ok = F.col("reason").isNull()
    return typed.select(
        *lines.columns, "reason",
        F.when(ok, F.col("__u")).alias("user_id"),
        F.when(ok, F.col("__m")).alias("movie_id"),
        F.when(ok, F.col("__r")).alias("rating"),
        F.when(ok, F.col("__e")).alias("ts_epoch"))


def drop_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)`` from delivered lines of any member.

    ``parsed`` holds one typed row per valid ``ratings.dat`` line; the
    quarantine holds archive, line_no, received_at, line and reason for every
    non-empty line that does not parse.
    """
    rated = parse_rating_lines(lines.where(F.col("member") == RATINGS_MEMBER))
    parsed = rated.where(F.col("reason").isNull()).select(*PARSED_RATING_COLUMNS)
    rejected = rated.where(F.col("reason").isNotNull() & (F.col("reason") != "empty")).select(
        "archive", "line_no", "received_at", "line", "reason")
    return parsed, rejected


def catalogue_fields(line: Column) -> list[Column]:
    """``movie_id, raw_title, genres`` of a ``movies.dat`` line.

    Only the first two ``::`` split; a missing field is the empty string and
    ``movie_id`` is null unless the first field is a decimal integer.
    """
    parts = F.split(_strip_cr(line), "::", 3)
    first = F.get(parts, 0)
    return [F.when(first.rlike(_DIGITS), first.try_cast("long")).alias("movie_id"),
            F.coalesce(F.get(parts, 1), F.lit("")).alias("raw_title"),
            F.coalesce(F.get(parts, 2), F.lit("")).alias("genres")]


def drop_catalogue(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)`` of ``movies.dat`` lines.

    A line is kept when its first field is a decimal integer; fields are
    otherwise copied exactly, quotes and white space included.
    """
    movies = lines.where(F.col("member") == MOVIES_MEMBER)
    typed = movies.select("archive", "line_no", "received_at", "line",
                          *catalogue_fields(F.col("line")))
    parsed = typed.where(F.col("movie_id").isNotNull()).select(*PARSED_MOVIE_COLUMNS)
    rejected = typed.where(F.col("movie_id").isNull()).select(
        "archive", "line_no", "received_at", "line", F.lit("bad_movie_id").alias("reason"))
    return parsed, rejected


def _row_hash(seed: int) -> Column:
    """A 64-bit hash of one content row, widened so sums cannot overflow."""
    return F.xxhash64(F.lit(seed), "member", "line_no", "line").cast("decimal(38,0)")


def redelivered_archives(lines: DataFrame) -> DataFrame:
    """``archive, original`` for each archive whose content repeats an earlier one.

    The content of an archive is its set of ``(member, line_no, line)`` rows.
    Each archive is summarized by its row count and two order-independent
    128-bit fingerprints, one aggregate that combines map-side; archives
    sharing a summary are candidates, and the earliest of each (by
    received_at, then name) is the original.  Every candidate is then checked
    row by row against that original, so the answer is exact, not probable.
    """
    summary = lines.groupBy("archive").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(_row_hash(17)).alias("h1"),
        F.sum(_row_hash(91)).alias("h2"))
    first = F.min(F.struct("received_at", "archive"))
    per_print = summary.groupBy("rows", "h1", "h2").agg(
        first.alias("__first"), F.count(F.lit(1)).alias("copies"))
    candidates = (summary.join(per_print.where(F.col("copies") > 1), ["rows", "h1", "h2"])
                  .where(F.col("archive") != F.col("__first.archive"))
                  .select("archive", F.col("__first.archive").alias("original"), "rows"))
    content = lines.select("archive", "member", "line_no", "line")
    mine = content.join(candidates.select("archive", "original", "rows"), "archive")
    originals = candidates.select(F.col("original").alias("archive")).distinct()
    theirs = (content.join(originals, "archive", "left_semi")
              .select(F.col("archive").alias("original"), "member", "line_no", "line"))
    matched = (mine.join(theirs, ["original", "member", "line_no", "line"])
               .groupBy("archive", "original", "rows")
               .agg(F.count(F.lit(1)).alias("matched")))
    return matched.where(F.col("matched") == F.col("rows")).select("archive", "original")


def archive_summary(lines: DataFrame, parsed: DataFrame, repeats: DataFrame) -> DataFrame:
    """Per archive: arrival, line counts per member, parsed and rejected rating lines.

    ``parsed`` are the rows of :func:`drop_ratings`, ``repeats`` the rows of
    :func:`redelivered_archives`.
    """
    rating_line = F.col("member") == RATINGS_MEMBER
    counts = lines.groupBy("archive").agg(
        F.min("received_at").alias("received_at"),
        F.count_if(F.col("member") == MOVIES_MEMBER).alias("movie_lines"),
        F.count_if(rating_line).alias("rating_lines"),
        F.count_if(rating_line & (F.col("line") != "")).alias("__non_empty"))
    ok = parsed.groupBy("archive").agg(F.count(F.lit(1)).alias("parsed"))
    flags = repeats.select("archive", F.lit(True).alias("repeat"))
    return (counts.join(ok, "archive", "left").join(flags, "archive", "left")
            .select("archive", "received_at",
                    F.col("movie_lines").cast("long"), F.col("rating_lines").cast("long"),
                    F.coalesce(F.col("parsed"), F.lit(0)).cast("long").alias("parsed"),
                    (F.col("__non_empty") - F.coalesce(F.col("parsed"), F.lit(0)))
                    .cast("long").alias("rejected"),
                    F.coalesce(F.col("repeat"), F.lit(False)).alias("repeat")))
