"""The streaming jobs give the batch results, also when stopped and restarted.

The log is cut into files by arrival time; the first run sees only the
earliest files, later files land, and a second run resumes from the
checkpoint.  The final tables must equal the batch jobs over the whole log.
"""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from starboard.operators import drops
from starboard.operators.cleaning import clean_ratings, quarantine_rows
from starboard.sources.tables import read_drop_lines, read_ratings
from starboard.streaming import jobs


def _land(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files cut by ``order_col``, returning their paths."""
    ranked = df.withColumn("__part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/staging/part-{i:03d}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(spark, staged, inbox):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(staged)
    fs = src_dir.getFileSystem(conf)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(inbox))
    for status in fs.listStatus(src_dir):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            target = jvm.org.apache.hadoop.fs.Path(f"{inbox}/{staged.rsplit('/', 1)[1]}-{name}")
            fs.rename(status.getPath(), target)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_store_and_daily_counts_survive_restart(spark, data_root):
    folder = tempfile.mkdtemp(prefix="sb-stream-")
    ratings = read_ratings(spark, f"{data_root}/sf0.001")
    staged = _land(ratings, folder, "ingest_ts", 4)
    inbox, out = f"{folder}/inbox", f"{folder}/out"
    _move_in(spark, staged[0], inbox)
    jobs.maintain_clean_store(spark, inbox, out, max_files_per_trigger=1)
    jobs.count_daily_ratings(spark, inbox, out, max_files_per_trigger=1)
    for path in staged[1:]:
        _move_in(spark, path, inbox)
    jobs.maintain_clean_store(spark, inbox, out, max_files_per_trigger=1)
    jobs.count_daily_ratings(spark, inbox, out, max_files_per_trigger=1)

    expected = clean_ratings(ratings)
    assert _sorted(jobs.compact_clean_store(spark, out)) == _sorted(expected)
    stats = expected.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                             F.avg("rating").alias("avg_rating"))
    got = {r.movie_id: (r.n, round(r.avg_rating, 9)) for r in
           jobs.current_movie_stats(spark, out).collect()}
    assert got == {r.movie_id: (r.n, round(r.avg_rating, 9)) for r in stats.collect()}
    valid = ratings.where("rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) AND ts_epoch > 0")
    days = (valid.distinct().groupBy(F.to_date(F.timestamp_seconds("ts_epoch")).alias("d"))
            .agg(F.count(F.lit(1)).alias("n")))
    assert _sorted(jobs.daily_counts(spark, out)) == _sorted(days)


def test_drop_ingest_survives_restart(spark, data_root):
    folder = tempfile.mkdtemp(prefix="sb-stream-")
    lines = read_drop_lines(spark, f"{data_root}/sf0.01")
    staged = _land(lines, folder, "received_at", 3)
    inbox, out = f"{folder}/inbox", f"{folder}/out"
    _move_in(spark, staged[0], inbox)
    jobs.ingest_drop_lines(spark, inbox, out)
    for path in staged[1:]:
        _move_in(spark, path, inbox)
    parsed_path, _ = jobs.ingest_drop_lines(spark, inbox, out)
    jobs.ingest_drop_lines(spark, inbox, out)
    expected, _ = drops.drop_ratings(lines)
    assert _sorted(spark.read.parquet(parsed_path)) == _sorted(expected)


def test_clean_store_survives_a_batch_without_valid_rows(spark, data_root):
    """Three files, the middle one all invalid, with a restart in between."""
    folder = tempfile.mkdtemp(prefix="sb-stream-")
    ratings = read_ratings(spark, f"{data_root}/sf0.001")
    inbox, out = f"{folder}/inbox", f"{folder}/out"
    parts = [ratings.where("user_id % 2 = 0"), ratings.limit(50).withColumn("rating", F.lit(-1.0)),
             ratings.where("user_id % 2 = 1")]
    for number, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/staged-{number}")
        _move_in(spark, f"{folder}/staged-{number}", inbox)
        jobs.maintain_clean_store(spark, inbox, out, max_files_per_trigger=1)
    expected = clean_ratings(ratings).select("user_id", "movie_id", "rating", "ts_epoch")
    assert _sorted(jobs.current_store(spark, out)) == _sorted(expected)
    # After a compaction the batches before it are not read again, even if they are changed.
    jobs.compact_clean_store(spark, out)
    extra = jobs._read_changes(spark, f"{out}/changes/batch_id=0").withColumn("rating", F.lit(9.0))
    extra.drop("batch_id").limit(5).write.mode("append").partitionBy("movie_bucket").parquet(
        f"{out}/changes/batch_id=0")
    assert _sorted(jobs.current_store(spark, out)) == _sorted(expected)
    ratings.limit(20).withColumn("rating", F.lit(5.0)).withColumn(
        "ts_epoch", F.col("ts_epoch") + 10 ** 8).coalesce(1).write.parquet(f"{folder}/staged-9")
    _move_in(spark, f"{folder}/staged-9", inbox)
    jobs.maintain_clean_store(spark, inbox, out)
    everything = spark.read.parquet(inbox)
    assert _sorted(jobs.compact_clean_store(spark, out)) == _sorted(clean_ratings(everything))
    # As text, since a missing rating may be NaN, which equals nothing.
    assert (sorted(map(repr, jobs.quarantined_ratings(spark, out).collect()))
            == sorted(map(repr, quarantine_rows(everything).collect())))


def test_a_single_batch_is_stored_once_and_days_need_no_state(spark, data_root):
    folder = tempfile.mkdtemp(prefix="sb-stream-")
    ratings = read_ratings(spark, f"{data_root}/sf0.001")
    ratings.coalesce(1).write.parquet(f"{folder}/inbox")
    jobs.maintain_clean_store(spark, f"{folder}/inbox", f"{folder}/out")
    assert _sorted(jobs.compact_clean_store(spark, f"{folder}/out")) == _sorted(clean_ratings(ratings))
    jobs.count_daily_ratings(spark, f"{folder}/inbox", f"{folder}/out")
    assert not os.path.exists(f"{folder}/out/base")
    assert not glob.glob(f"{folder}/out/_checkpoints/*/state")
