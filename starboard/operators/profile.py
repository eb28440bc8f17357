"""Group profiles, rankings, cohorts and summaries over feature rows.

Rankings never put every group into one task: "top k with ties" is decided
from the distribution of group sizes (one row per distinct size), which is
tiny, and position slices use a bounded top-k (``orderBy().limit()``), where
each task keeps its first rows and one task merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_profile(rows: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """``key, avg_rating, total_ratings`` per key value; a null key is its own group."""
    return rows.groupBy(key).agg(F.avg(value).alias("avg_rating"),
                                 F.count(F.lit(1)).alias("total_ratings"))


def parts_profile(rows: DataFrame, parts: list[str], value: str = "rating") -> DataFrame:
    """``part, value, avg_rating, total_ratings`` for each column in ``parts``.

    Every row is tagged once per part and one aggregation profiles all parts,
    so the rows are read once however many parts there are; the aggregate
    combines map-side, so the shuffle carries one row per distinct value and
    task.  The part columns must share a type; a null value is its own group.
    """
    tags = F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).alias("value"))
                     for p in parts])
    tagged = rows.select(F.col(value).alias("__v"), F.explode(tags).alias("__t"))
    return (tagged.groupBy(F.col("__t.part").alias("part"), F.col("__t.value").alias("value"))
            .agg(F.avg("__v").alias("avg_rating"), F.count(F.lit(1)).alias("total_ratings")))


def size_ranks(profile: DataFrame, k: int, descending: bool = True,
               size: str = "total_ratings") -> DataFrame:
    """Sizes whose competition rank is at most ``k``: ``size, rank``.

    rank(size) = 1 + number of groups with strictly larger (or, ascending,
    smaller) size.  Computed on the distinct sizes, so ties at the boundary are
    all kept and at most ``k`` sizes survive.
    """
    sizes = profile.groupBy(size).agg(F.count(F.lit(1)).alias("groups"))
    order = F.col(size).desc() if descending else F.col(size).asc()
    # The k smallest/largest sizes are the only ones that can have rank <= k.
    candidates = sizes.orderBy(order).limit(k)
    running = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (candidates.withColumn("before", F.coalesce(F.sum("groups").over(running), F.lit(0)))
            .select(size, (F.col("before") + 1).cast("int").alias("rank"))
            .where(F.col("rank") <= k))


def top_groups(profile: DataFrame, key: str, k: int, descending: bool = True) -> DataFrame:
    """Groups whose rank by size is at most ``k``, ties kept: key, avg_rating, total_ratings, rank."""
    ranks = size_ranks(profile, k, descending)
    # At most k distinct sizes: a broadcast of proven size.
    return (profile.join(F.broadcast(ranks), "total_ratings")
            .select(key, "avg_rating", "total_ratings", "rank"))


def nearest_median(profile: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` groups whose size lies nearest the median size, numbered from 1.

    The median of an even number of sizes is the mean of the two in the middle.  Ties in
    distance go to the larger group, then to the smaller key; positions run from
    the largest group down, ties by key.
    """
    median = profile.agg(F.percentile("total_ratings", 0.5)).first()[0]
    by_size = [F.col("total_ratings").desc(), F.col(key).asc_nulls_first()]
    # A top-k: each task keeps its k best, one task merges them.
    near = profile.orderBy(F.abs(F.col("total_ratings") - F.lit(median)), *by_size).limit(k)
    return near.select(key, "avg_rating", "total_ratings",
                       F.row_number().over(Window.orderBy(*by_size)).cast("int").alias("position"))


def cohort_rows(rows: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``cohort`` (null matching null)."""
    keys = cohort.select(F.col(key).alias("__k")).distinct()
    return rows.join(keys, rows[key].eqNullSafe(keys["__k"]), "left_semi")


def value_counts(rows: DataFrame, col: str) -> DataFrame:
    """``col, n``: rows per distinct value."""
    return rows.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def activity_summary(rows: DataFrame, key: str) -> DataFrame:
    """Number of groups, mean and exact median of the rows per group."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(F.count(F.lit(1)).alias("groups"),
                      F.avg("c").alias("mean_n"),
                      F.percentile(F.col("c"), 0.5).alias("median_n"))


def ranked_counts(rows: DataFrame, key: str) -> DataFrame:
    """``key, n, position``: position 1 for the largest count, ties by key (nulls last).

    The input here is a key with few values (e.g. genre tokens); the
    position needs one ordered pass over the per-key counts.
    """
    counts = value_counts(rows, key)
    order = [F.col("n").desc(), F.col(key).asc_nulls_last()]
    return counts.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def distinct_counts(rows: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, n`` per column: exact distinct values, null counted once.

    One pass: each column's distinct values are projected to a tagged key,
    deduplicated by a single shuffle, then counted per column.
    """
    tagged = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in cols])).alias("t")).select("t.*")
    counted = (tagged.distinct().groupBy("column_name")
               .agg(F.count(F.lit(1)).alias("n")))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return counted.orderBy(order).select("column_name", F.col("n").cast("long"))


def approx_distinct_counts(rows: DataFrame, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """``column_name, n``: HyperLogLog++ estimates of distinct non-null values."""
    agg = rows.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n"))
        for c in cols])).alias("t")).select("t.*")


def complete_rows(rows: DataFrame, cols: list[str]) -> DataFrame:
    """``rows, complete``: rows with no null (and no NaN in floating columns)."""
    dtypes = dict(rows.dtypes)
    ok = F.lit(True)
    for c in cols:
        term = F.col(c).isNotNull()
        if dtypes[c] in ("double", "float"):
            term = term & ~F.isnan(F.col(c))
        ok = ok & term
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("complete"))


def numeric_summary(rows: DataFrame, col: str) -> DataFrame:
    """Min, max and exact median of ``col`` over non-null values, with counts."""
    return rows.agg(
        F.min(col).cast("int").alias(f"min_{col}"),
        F.max(col).cast("int").alias(f"max_{col}"),
        F.percentile(F.col(col), 0.5).alias(f"median_{col}"),
        F.count(col).alias("n"),
        F.count_if(F.col(col).isNull()).alias("n_null"))


def approx_quartiles(rows: DataFrame, key: str, value: str = "rating",
                     accuracy: int = 10_000) -> DataFrame:
    """``key, n, q1, median, q3`` per group from a mergeable quantile sketch.

    ``percentile_approx`` returns observed values with rank error at most
    ``n / accuracy``; its sketches combine map-side, so a hot group is never
    gathered into one task as raw rows.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select(key, F.col("n").cast("long"),
                    F.col("__q")[0].cast("double").alias("q1"),
                    F.col("__q")[1].cast("double").alias("median"),
                    F.col("__q")[2].cast("double").alias("q3")))
