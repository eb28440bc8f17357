"""Seeded stratified holdout and cold-row repair.

The holdout is stratified on the rating's quartile interval: the rating is cut
at its exact quartiles (linear interpolation) into right-closed intervals, the
first also holding the minimum, with equal cut points merged.  In a stratum of
n rows the ceil(p*n) rows with the smallest ``md5('<seed>:<user>:<movie>')``
(ties by user, then movie) are held out.  The choice depends only on the keys,
so it is the same whatever the partitioning or the engine.

Exact per-stratum ranking would normally be a window per stratum, which sends
every row through at most four tasks.  Instead the rows are counted per
(stratum, hash prefix); running totals on that small table find the one
boundary prefix per stratum, only the rows of that prefix are ranked, and the
k-th smallest hash becomes a per-stratum threshold.  The final pass is a
map-only comparison against a broadcast of at most one row per stratum: no
shuffle of the rating rows at all.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["user_id", "movie_id"]
BUCKET_DIGITS = 3


def split_hash(seed: int | str, keys: list[str] | None = None) -> Column:
    """Lower-case hex md5 of ``'<seed>:<key1>:<key2>'``."""
    keys = keys or PAIR
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))


def quartile_breaks(df: DataFrame, col: str = "rating") -> list[float]:
    """Distinct cut points: minimum, the three exact quartiles and maximum.

    ``percentile`` keeps a value-to-count map per partial aggregate, which is
    tiny for a rating on a fixed scale; only five scalars reach the driver.
    """
    row = df.agg(F.min(col).alias("lo"),
                 F.percentile(F.col(col), [0.25, 0.5, 0.75]).alias("q"),
                 F.max(col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    return sorted({float(row["lo"]), *map(float, row["q"]), float(row["hi"])})


def stratum_of(col: Column, breaks: list[float]) -> Column:
    """1-based right-closed interval number of ``col`` between ``breaks``."""
    inner = breaks[1:-1]
    expr = F.lit(1)
    for b in inner:
        expr = expr + F.when(col > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def _ceil_fraction(n: Column, p: float | str | Decimal) -> Column:
    """ceil(p * n) in exact integer arithmetic (p read as a decimal)."""
    frac = Fraction(Decimal(str(p)))
    scaled = n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)
    return ((scaled - F.pmod(scaled, F.lit(frac.denominator))) / frac.denominator).cast("long")


def hash_bucket(prefix_len: int = BUCKET_DIGITS) -> Column:
    """The first digits of the hash ``__h``.

    There must be far fewer buckets than a task has rows: else counting them
    shuffles nearly a row for each rating.
    """
    return F.substring("__h", 1, prefix_len)


def stratified_holdout(df: DataFrame, p: float | str = 0.1, seed: int | str = 1,
                       value: str = "rating", keys: list[str] | None = None,
                       prefix_len: int = BUCKET_DIGITS) -> DataFrame:
    """Add ``stratum`` and ``held_out`` to every row of ``df``.

    ``keys`` must identify rows (user_id, movie_id by default).  ``df`` is read
    three times, so pass a materialized table.  ``prefix_len`` hex digits of
    the hash bucket the rows; the boundary bucket of each stratum holds about
    n / 16**prefix_len rows and is the only set that is sorted.
    """
    keys = keys or PAIR
    breaks = quartile_breaks(df, value)
    keyed = (df.withColumn("stratum", stratum_of(F.col(value), breaks) if breaks else F.lit(1))
             .withColumn("__h", split_hash(seed, keys))
             .withColumn("__bucket", hash_bucket(prefix_len)))

    hist = keyed.groupBy("stratum", "__bucket").agg(F.count(F.lit(1)).alias("cnt"))
    by_stratum = Window.partitionBy("stratum")
    running = Window.partitionBy("stratum").orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = (hist.withColumn("total", F.sum("cnt").over(by_stratum))
           .withColumn("k", _ceil_fraction(F.col("total"), p))
           .withColumn("upto", F.sum("cnt").over(running))
           .withColumn("before", F.col("upto") - F.col("cnt")))
    boundary = (cum.where((F.col("before") < F.col("k")) & (F.col("k") <= F.col("upto")))
                .select("stratum", "__bucket", (F.col("k") - F.col("before")).alias("need")))

    # At most one boundary bucket per stratum: a proven-small broadcast.
    order = Window.partitionBy("stratum").orderBy("__h", *keys)
    thresholds = (keyed.join(F.broadcast(boundary), ["stratum", "__bucket"])
                  .withColumn("__rn", F.row_number().over(order))
                  .where(F.col("__rn") == F.col("need"))
                  .select("stratum", F.struct(F.col("__h"), *[F.col(k) for k in keys])
                          .alias("__threshold")))

    mine = F.struct(F.col("__h"), *[F.col(k) for k in keys])
    return (keyed.join(F.broadcast(thresholds), "stratum", "left")
            .withColumn("held_out", F.coalesce(mine <= F.col("__threshold"), F.lit(False)))
            .drop("__h", "__bucket", "__threshold"))


def repair_split(flagged: DataFrame) -> DataFrame:
    """Turn a holdout flag into ``split``, moving cold held-out rows back to training.

    A held-out row stays in validation only if its user and its movie both
    occur among the rows not held out (one pass against training as it stood
    before repair).  Adds ``split`` ('train'/'valid') and ``cold_reason``
    ('user', 'movie', 'both', or null for rows that were not moved).
    """
    kept = flagged.where(~F.col("held_out"))
    users = kept.select("user_id").distinct().withColumn("__user_seen", F.lit(True))
    movies = kept.select("movie_id").distinct().withColumn("__movie_seen", F.lit(True))
    held = (flagged.where(F.col("held_out"))
            .join(users, "user_id", "left")
            .join(movies, "movie_id", "left"))
    user_seen = F.coalesce(F.col("__user_seen"), F.lit(False))
    movie_seen = F.coalesce(F.col("__movie_seen"), F.lit(False))
    reason = (F.when(user_seen & movie_seen, F.lit(None).cast("string"))
              .when(movie_seen, F.lit("user"))
              .when(user_seen, F.lit("movie"))
              .otherwise(F.lit("both")))
    held = (held.withColumn("cold_reason", reason)
            .withColumn("split", F.when(F.col("cold_reason").isNull(), F.lit("valid"))
                        .otherwise(F.lit("train")))
            .drop("__user_seen", "__movie_seen"))
    kept = (kept.withColumn("cold_reason", F.lit(None).cast("string"))
            .withColumn("split", F.lit("train")))
    return kept.unionByName(held)


def cold_rows(split: DataFrame) -> DataFrame:
    """Held-out rows returned to training, with why: 'user', 'movie' or 'both'."""
    return (split.where(F.col("cold_reason").isNotNull())
            .select("user_id", "movie_id", "rating", F.col("cold_reason").alias("reason")))
