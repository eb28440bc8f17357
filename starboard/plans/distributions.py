"""Chart tables over the training rows: histograms and cohort distributions.

Cohorts are the key sets of the profile rankings and slices: the most active
users, a near-median slice of users, the most rated movies, a near-median
slice of movies, and the most and least frequent rating ages.  A cohort's
rows are the training rows whose key is in its set (null matching null),
fetched with a semi-join against the small key set, never a collected list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators import distributions as dist
from starboard.plans import profiles
from starboard.plans.prepare import MODEL_TABLES, memoized, output_root
from starboard.sources.store import publish_and_read

COUNT_BINS = {"user_id": 30, "movie_id": 10}
MEAN_BINS = {"user_id": 20, "movie_id": 20, "genre": 5}

# Cohort name, the job giving its key set, and the key column, in report order.
COHORTS = [
    ("top_users", profiles.top_users, "user_id"),
    ("median_users", profiles.median_users, "user_id"),
    ("top_movies", profiles.top_movies, "movie_id"),
    ("median_movies", profiles.median_movies, "movie_id"),
    ("top_ages", profiles.top_ages, "age"),
    ("bottom_ages", profiles.bottom_ages, "age"),
]


def _charts(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for chart, table in parts:
        tagged = table.select(F.lit(chart).alias("chart"), "bin", "lo", "hi", "n")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of training rows per user (30 bins) and per movie (10 bins)."""
    rows = profiles.train_rows(spark, data_dir)
    parts = []
    for key, bins in COUNT_BINS.items():
        sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("x"))
        parts.append((key, dist.histogram(sizes, "x", bins)))
    return _charts(parts)


def mean_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of mean training rating per user, per movie and per genre token."""
    profile_of = {"user_id": profiles.user_profile, "movie_id": profiles.movie_profile,
                  "genre": profiles.genre_profile}
    parts = [(key, dist.histogram(profile_of[key](spark, data_dir), "avg_rating", bins))
             for key, bins in MEAN_BINS.items()]
    return _charts(parts)


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cohort, kind, key``: every cohort's key values (as text), one small table."""
    out = None
    for name, members, key in COHORTS:
        part = members(spark, data_dir).select(
            F.lit(name).alias("cohort"), F.lit(key).alias("kind"),
            F.col(key).cast("string").alias("key"))
        out = part if out is None else out.unionByName(part)
    return out


def _cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cohort, key, rating, cnt`` for the six cohorts, written once per input.

    One scan of the training rows serves all cohorts: each row is tagged with
    its user, movie and age keys and joined once to the member table (null
    age matching null), then reduced to counts per cohort, key and rating
    before anything is shuffled.  Ties can make a top-k cohort larger than k.
    """
    def build():
        members = publish_and_read(spark, cohort_members(spark, data_dir),
                                   f"{output_root(spark, data_dir)}/cohort_members")
        rows = profiles.train_rows(spark, data_dir).select(
            "rating", F.explode(F.array(*[
                F.struct(F.lit(k).alias("kind"), F.col(k).cast("string").alias("key"))
                for k in ("user_id", "movie_id", "age")])).alias("t"))
        tagged = rows.select("rating", "t.kind", "t.key")
        joined = tagged.join(members, (tagged["kind"] == members["kind"])
                             & tagged["key"].eqNullSafe(members["key"]))
        counts = (joined.groupBy("cohort", tagged["key"], "rating")
                  .agg(F.count(F.lit(1)).alias("cnt")))
        return publish_and_read(spark, counts, f"{output_root(spark, data_dir)}/cohort_counts")
    return memoized(spark, ("cohort_counts", data_dir), build, MODEL_TABLES)


def cohort_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per rating value within each cohort."""
    counts = _cohort_counts(spark, data_dir)
    return (counts.groupBy("cohort", "rating").agg(F.sum("cnt").cast("long").alias("n"))
            .select("cohort", "rating", "n"))


def _box_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        genres = dist.value_counts_by(profiles.train_rows(spark, data_dir), ["genre"], "rating")
        genres = genres.select(F.lit("genres").alias("cohort"), F.col("genre").alias("key"),
                               "rating", "cnt")
        return publish_and_read(spark, _cohort_counts(spark, data_dir).unionByName(genres),
                                f"{output_root(spark, data_dir)}/box_counts")
    return memoized(spark, ("box_counts", data_dir), build, MODEL_TABLES)


def cohort_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of rating per cohort member, and per genre token."""
    return dist.box_stats(_box_inputs(spark, data_dir), ["cohort", "key"], "rating")


def cohort_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating values drawn as outliers in the cohort box plots, with their counts."""
    counts = _box_inputs(spark, data_dir)
    stats = dist.box_stats(counts, ["cohort", "key"], "rating")
    return dist.box_outliers(counts, stats, ["cohort", "key"], "rating")
