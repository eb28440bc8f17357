"""Carriage returns in delivered lines: exactly one at the end is dropped."""

from starboard.operators.drops import parse_rating_lines
from starboard.plans.prepare import memoized


def test_only_one_trailing_carriage_return_is_dropped(spark):
    # Made-up lines with stray carriage returns.
    lines = ["1::2::3.0::100\r", "1::2::3.0::100\r\r", "1\r::2::3.0::100", "1::2::3.0\r::100"]
    rows = parse_rating_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {r.line: r.reason for r in rows} == dict(zip(
        lines, [None, "bad_time", "bad_user", "bad_rating"]))


def test_results_follow_a_rewritten_input(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")

    def rows():
        return memoized(spark, ("rows", str(tmp_path)),
                        lambda: spark.read.parquet(f"{tmp_path}/t.parquet").count())

    assert rows() == 3
    spark.range(5).write.mode("overwrite").parquet(f"{tmp_path}/t.parquet")
    assert rows() == 5


def test_other_tables_do_not_recompute_a_result(spark, tmp_path):
    runs = []
    spark.range(3).write.parquet(f"{tmp_path}/ratings.parquet")

    def rows():
        return memoized(spark, ("count", str(tmp_path)), lambda: runs.append(1), ["ratings"])

    rows()
    spark.read.parquet(f"{tmp_path}/ratings.parquet").count()
    spark.range(3).write.parquet(f"{tmp_path}/other.parquet")
    rows()
    assert len(runs) == 1
    spark.range(4).selectExpr("id", "id AS part").write.partitionBy("part").mode("append").parquet(f"{tmp_path}/ratings.parquet")
    rows()
    assert len(runs) == 2
