"""Distribution tables behind charts: histograms and box-plot statistics.

Histogram bins follow the classic chart layout: with B bins over values from
``min`` to ``max`` the width is ``w = (max - min) / (B - 1)`` and bin ``j``
is the right-closed interval ``((j - 0.5) w, (j + 0.5) w]`` centred on
``j * w``; a value within ``1e-8 w`` of an edge counts as on it.  The rows
run from the bin holding the minimum (numbered 1) to the bin holding the
maximum, empty bins included.

Box statistics use exact type-7 quantiles computed from value counts: the
rows of each group are first collapsed to ``(group, value, count)``, which
combines map-side and is tiny for values on a fixed scale, so even a group
holding a third of all rows costs one small aggregate, not one hot task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_TOLERANCE = 1e-8
WHISKER_COEF = 1.5


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """``bin, lo, hi, n``: how many rows of ``values`` fall in each bin of ``col``.

    Only the minimum and maximum reach the driver; the binning is one
    aggregate over the values, and empty bins come from a generated range.
    """
    spark = values.sparkSession
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                       F.count(col).alias("n")).first()
    lo, hi, total = stats["lo"], stats["hi"], stats["n"]
    if lo is None:
        return spark.createDataFrame([], "bin INT, lo DOUBLE, hi DOUBLE, n BIGINT")
    lo, hi = float(lo), float(hi)
    if bins <= 1 or hi == lo:
        return spark.createDataFrame([(1, lo, lo, int(total))],
                                     "bin INT, lo DOUBLE, hi DOUBLE, n BIGINT")
    width = (hi - lo) / (bins - 1)

    def centre(x: float) -> int:
        return math.ceil(x / width - 0.5 - EDGE_TOLERANCE)

    first, last = centre(lo), centre(hi)
    j = F.ceil(F.col(col).cast("double") / F.lit(width) - F.lit(0.5 + EDGE_TOLERANCE))
    counts = (values.where(F.col(col).isNotNull())
              .groupBy(j.alias("j")).agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(first, last + 1).select(F.col("id").alias("j"))
    return (grid.join(counts, "j", "left")
            .select((F.col("j") - F.lit(first) + 1).cast("int").alias("bin"),
                    ((F.col("j") - F.lit(0.5)) * F.lit(width)).alias("lo"),
                    ((F.col("j") + F.lit(0.5)) * F.lit(width)).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def value_counts_by(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``groups..., value, cnt``: rows per group and value."""
    return rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))


def box_stats(counts: DataFrame, groups: list[str], value: str,
              coef: float = WHISKER_COEF) -> DataFrame:
    """Box-plot statistics per group from value counts (see :func:`value_counts_by`).

    Returns ``groups..., n, mean, q1, median, q3, lower, upper, n_out``:
    quartiles by linear interpolation between order statistics, whiskers at
    the most extreme observed values within ``coef`` IQRs of the box, and the
    number of rows outside the whiskers.
    """
    v, c = F.col(value), F.col("cnt")
    quart = (counts.groupBy(*groups).agg(
        F.sum(c).alias("n"),
        (F.sum(v * c) / F.sum(c)).alias("mean"),
        F.percentile(v, [0.25, 0.5, 0.75], c).alias("__q"))
        .select(*groups, "n", "mean",
                F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                F.col("__q")[2].alias("q3")))
    fences = quart.select(*groups, (F.col("q1") - coef * (F.col("q3") - F.col("q1")))
                          .alias("__lo"),
                          (F.col("q3") + coef * (F.col("q3") - F.col("q1"))).alias("__hi"))
    # The whiskers are the extreme values inside the fences, so the values
    # outside the whiskers are exactly those outside the fences.
    outside = (v < F.col("__lo")) | (v > F.col("__hi"))
    whiskers = (_null_safe_join(counts, fences, groups).groupBy(*groups).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("lower"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("upper"),
        F.sum(F.when(outside, c).otherwise(0)).cast("long").alias("n_out")))
    return (_null_safe_join(quart, whiskers, groups)
            .select(*groups, F.col("n").cast("long"), "mean", "q1", "median", "q3",
                    "lower", "upper", "n_out"))


def box_outliers(counts: DataFrame, stats: DataFrame, groups: list[str],
                 value: str) -> DataFrame:
    """``groups..., value, n``: values beyond a group's whiskers, with their row counts."""
    v = F.col(value)
    joined = _null_safe_join(counts, stats.select(*groups, "lower", "upper"), groups)
    return (joined.where((v < F.col("lower")) | (v > F.col("upper")))
            .select(*groups, value, F.col("cnt").cast("long").alias("n")))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` with null matching null, one copy of each key kept."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner").drop(*[f"__r_{k}" for k in keys])
