"""Continuous ingest with Structured Streaming.

Three long-running jobs read logs as they land:

* :func:`ingest_drop_lines` parses delivered archive lines into typed rating
  rows and a quarantine of lines that do not parse.  Both outputs are parquet
  file sinks, whose commit log makes every micro-batch land exactly once, so a
  stop and restart neither loses nor repeats rows.
* :func:`maintain_clean_store` keeps the clean rating store current from the
  rating log.  Each micro-batch reduces its valid rows to one candidate per
  (user, movie), the greatest (ts_epoch, ingest_ts, rating), and adds the
  candidates to a change log, one folder per batch (overwritten on replay)
  split by movie bucket; the store is the same maximum over the change log.
  Because a maximum ignores repeats, a micro-batch replayed after a failure
  changes nothing, and a late row with an older ts_epoch can never replace a
  newer rating.  :func:`compact_clean_store` folds the change log
  into a new version of the store table.  Per-movie count and mean of the
  current ratings are refreshed in the same micro-batch for the movies it
  touched.  Invalid rows go to a quarantine file sink.
* :func:`count_daily_ratings` counts distinct valid ratings per UTC day of
  rating time.  Each micro-batch stores its distinct rows by year of rating and
  counts the years it touched again, so rows arriving any number of days late
  still count on their own day and nothing has to stay in memory in between.

Every job takes its output folder as an argument; checkpoints live below it,
so a rerun with the same folder resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from starboard.functions.stars import is_valid_rating_row, rating_issue
from starboard.functions.time import utc_date
from starboard.operators.cleaning import PAIR, RATING_COLUMNS, quarantine_rows
from starboard.operators.drops import PARSED_RATING_COLUMNS, RATINGS_MEMBER, parse_rating_lines
from starboard.sources.store import finished_folders, latest_version, publish_and_read, read_latest
from starboard.sources.tables import DROP_LINES_SCHEMA, RATINGS_SCHEMA

# Candidate per pair: the greatest of these, compared in this order.
_BEST = ["ts_epoch", "ingest_ts", "rating"]


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def log_stream(spark: SparkSession, path: str, schema: StructType,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet log read as a stream: a folder of files, or one file.

    New files dropped into the folder are picked up by later micro-batches.
    A single file is read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(queries) -> None:
    """Wait for every started query; raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str):
    return (df.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# ------------------------------------------------------------ archive lines

def ingest_drop_lines(spark: SparkSession, lines_path: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Parse newly delivered archive lines into ``<out>/parsed`` and ``<out>/quarantine``.

    Processes everything available, then returns the two table paths.
    """
    lines = log_stream(spark, lines_path, DROP_LINES_SCHEMA, max_files_per_trigger)
    rated = parse_rating_lines(lines.where(F.col("member") == RATINGS_MEMBER))
    parsed = rated.where(F.col("reason").isNull()).select(*PARSED_RATING_COLUMNS)
    rejected = (rated.where(F.col("reason").isNotNull() & (F.col("reason") != "empty"))
                .select("archive", "line_no", "received_at", "line", "reason"))
    _run([_file_sink(parsed, f"{out_dir}/parsed", f"{out_dir}/_checkpoints/parsed"),
          _file_sink(rejected, f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine")])
    return f"{out_dir}/parsed", f"{out_dir}/quarantine"


# -------------------------------------------------------- clean rating store

def _pair_candidates(rows: DataFrame) -> DataFrame:
    """One row per pair: the greatest (ts_epoch, ingest_ts, rating) among ``rows``."""
    best = F.max(F.struct(*[F.col(c) for c in _BEST])).alias("best")
    # Dealt out first, as the maximum sorts its rows.
    return (rows.repartition(*PAIR).groupBy(*PAIR).agg(best)
            .select(*PAIR, *[F.col(f"best.{c}") for c in _BEST]))


# Change-log partitions per batch; a batch re-reads only its movies' buckets.
MOVIE_BUCKETS = 64


def _movie_bucket():
    return F.pmod(F.xxhash64("movie_id"), F.lit(MOVIE_BUCKETS)).cast("int")


# Declared, since a batch without valid rows writes no file to infer it from.
CHANGES_SCHEMA = T.StructType(
    [RATINGS_SCHEMA[name] for name in [*PAIR, *_BEST]]
    + [T.StructField("batch_id", T.LongType()), T.StructField("movie_bucket", T.IntegerType())])


def _read_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGES_SCHEMA).parquet(path)


def _write_candidates(candidates: DataFrame, path: str) -> None:
    """One file per movie bucket, more where a bucket is large."""
    (candidates.withColumn("movie_bucket", _movie_bucket()).hint("rebalance", "movie_bucket")
     .write.mode("overwrite").partitionBy("movie_bucket").parquet(path))


def _folder_number(name: str | None) -> int:
    return int(name.split("=")[1]) if name else -1


def store_candidates(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the store is the maximum of: the last compacted base and the batches after it."""
    changes = _read_changes(spark, f"{out_dir}/changes")
    base = next(finished_folders(spark, f"{out_dir}/base", "through="), None)
    if base is None:
        return changes.drop("batch_id")
    later = changes.where(F.col("batch_id") > _folder_number(base))
    return _read_changes(spark, f"{out_dir}/base/{base}").unionByName(later).drop("batch_id")


def _store_parts(spark: SparkSession, out_dir: str) -> list[str]:
    """The finished folders that the store is made of: the last base, if any, and later batches."""
    base = next(finished_folders(spark, f"{out_dir}/base", "through="), None)
    later = [f"changes/{name}" for name in finished_folders(spark, f"{out_dir}/changes", "batch_id=")
             if _folder_number(name) > _folder_number(base)]
    return [f"base/{base}", *later] if base else later


def _movie_stats(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                         F.avg("rating").alias("avg_rating"))


def maintain_clean_store(spark: SparkSession, ratings_path: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Fold newly arrived rating rows into the change log, movie stats and quarantine."""
    log = log_stream(spark, ratings_path, RATINGS_SCHEMA, max_files_per_trigger)
    changes_path = f"{out_dir}/changes"
    stats_path = f"{out_dir}/movie_stats_log"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Each batch writes its own folder, overwritten if the batch is replayed,
        # split by movie bucket so the re-read below prunes to touched buckets.
        batch_changes = f"{changes_path}/batch_id={batch_id}"
        _write_candidates(_pair_candidates(batch), batch_changes)
        current = _read_changes(spark, batch_changes)
        if batch_id:
            touched = current.select("movie_bucket", "movie_id").distinct()
            current = _pair_candidates(store_candidates(spark, out_dir)
                                       .join(touched, ["movie_bucket", "movie_id"], "left_semi"))
        (_movie_stats(current)
         .write.mode("overwrite").parquet(f"{stats_path}/batch_id={batch_id}"))

    valid = log.where(is_valid_rating_row(F.col("rating"), F.col("ts_epoch")))
    store = (valid.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/store")
             .trigger(availableNow=True).start())
    invalid = (log.withColumn("reason", rating_issue(F.col("rating"), F.col("ts_epoch")))
               .where(F.col("reason").isNotNull()))
    _run([store, _file_sink(invalid, f"{out_dir}/quarantine",
                            f"{out_dir}/_checkpoints/quarantine")])


def current_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean ratings as of the last batch: one row per pair."""
    parts = _store_parts(spark, out_dir)
    # Every base and every batch has one row per pair by itself.
    rows = (_read_changes(spark, f"{out_dir}/{parts[0]}") if len(parts) == 1
            else _pair_candidates(store_candidates(spark, out_dir)))
    return rows.select(*PAIR, "rating", "ts_epoch")


def compact_clean_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """Publish the current store as a new version of ``<out>/clean_ratings``.

    It also becomes the base that later batches and compactions start from, so
    none of them reads the batches before it again.  A single batch is as good as a base
    and stays as it is.  Run it while no batch is being written.
    """
    if len(_store_parts(spark, out_dir)) > 1:
        last = max(map(_folder_number, finished_folders(spark, f"{out_dir}/changes", "batch_id=")))
        _write_candidates(_pair_candidates(store_candidates(spark, out_dir)),
                          f"{out_dir}/base/through={last:012d}")
    return publish_and_read(spark, current_store(spark, out_dir), f"{out_dir}/clean_ratings")


def quarantined_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The invalid rows seen so far, repeats counted, as the batch quarantine lists them."""
    return quarantine_rows(spark.read.parquet(f"{out_dir}/quarantine").select(*RATING_COLUMNS))


def current_movie_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per movie, the count and mean of current ratings from its latest refresh."""
    log = spark.read.parquet(f"{out_dir}/movie_stats_log")
    latest = F.max(F.struct("batch_id", "n", "avg_rating")).alias("s")
    return log.groupBy("movie_id").agg(latest).select(
        "movie_id", F.col("s.n").cast("long").alias("n"), F.col("s.avg_rating").alias("avg_rating"))


# ---------------------------------------------------------------- day counts

# Declared, since a batch without valid rows writes no file to infer it from.
DAILY_SCHEMA = T.StructType(
    [*RATINGS_SCHEMA, T.StructField("rating_date", T.DateType()),
     T.StructField("batch_id", T.LongType()), T.StructField("year", T.IntegerType())])


def count_daily_ratings(spark: SparkSession, ratings_path: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Distinct valid ratings per UTC day of rating time, republished after each batch.

    An exact repeat carries the same ``ingest_ts`` as its first copy.  Every
    distinct row stays in the stored batches, so a repeat is caught however late
    it lands, and no row is dropped for being late.
    """
    log = log_stream(spark, ratings_path, RATINGS_SCHEMA, max_files_per_trigger)
    valid = log.where(is_valid_rating_row(F.col("rating"), F.col("ts_epoch")))
    rows_path, counts_path = f"{out_dir}/daily_rows", f"{out_dir}/daily_counts"

    def count_years(batch: DataFrame, batch_id: int) -> None:
        # Overwritten if the batch is replayed, like the counts of its years.
        own = f"{rows_path}/batch_id={batch_id}"
        date = utc_date("ts_epoch")
        # Dealt out first, as few rows repeat.
        (batch.repartition(*PAIR).dropDuplicates(RATING_COLUMNS).withColumns({"rating_date": date, "year": F.year(date)})
         .write.mode("overwrite").partitionBy("year").parquet(own))
        rows = spark.read.schema(DAILY_SCHEMA).parquet(own)
        years = [r.year for r in rows.select("year").distinct().collect()]
        if batch_id:
            rows = (spark.read.schema(DAILY_SCHEMA).parquet(rows_path).where(F.col("year").isin(years))
                    .dropDuplicates(RATING_COLUMNS))
        counts = rows.groupBy("rating_date").agg(F.count(F.lit(1)).alias("n"))
        if batch_id and latest_version(spark, counts_path):
            counts = counts.unionByName(read_latest(spark, counts_path)
                                        .where(~F.year("rating_date").isin(years)))
        publish_and_read(spark, counts.coalesce(1), counts_path)

    query = (valid.writeStream.foreachBatch(count_years)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/daily_rows")
             .trigger(availableNow=True).start())
    _run([query])


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/daily_counts").select(
        "rating_date", F.col("n").cast("long"))
