"""Recommendation operators against brute force on small tables made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starboard.operators import joint
from starboard.operators.fading import fading_effects
from starboard.operators.joint import joint_effects
from starboard.operators.order import with_place
from starboard.operators.recommend import first_unrated, list_quality

PAIRS = "user_id long, movie_id long, rating double"


def _ratings(users, movies, share, seed=1):
    """Random ratings in which user 0 rated every movie and movie 0 has every user."""
    draw = random.Random(seed)
    return [(u, m, draw.randint(1, 10) / 2) for u in range(users) for m in range(movies)
            if not u or not m or draw.random() < share]


def _dense_solution(rows, mu, penalty):
    """Effects that solve the whole system at once, as {("user_id" or "movie_id", id): effect}."""
    keys = sorted({("user_id", r[0]) for r in rows} | {("movie_id", r[1]) for r in rows})
    place = {key: k for k, key in enumerate(keys)}
    design = np.zeros((len(rows), len(keys)))
    for k, (user, movie, _) in enumerate(rows):
        design[k, [place["user_id", user], place["movie_id", movie]]] = 1
    rest = np.array([r[2] for r in rows]) - mu
    return dict(zip(keys, np.linalg.solve(design.T @ design + penalty * np.eye(len(keys)), design.T @ rest)))


@pytest.mark.parametrize("penalty", [0.1, 4.0])
def test_joint_effects_solve_the_whole_system(spark, tmp_path, penalty):
    rows = _ratings(80, 25, .15) + [(500, 700, 5.0)]
    b_m, b_u = joint_effects(spark, spark.createDataFrame(rows, PAIRS), 3.1, penalty, str(tmp_path))
    exact = _dense_solution(rows, 3.1, penalty)
    found = {("movie_id", r.movie_id): r.effect for r in b_m.collect()} | {
        ("user_id", r.user_id): r.effect for r in b_u.collect()}
    assert found.keys() == exact.keys()
    assert max(abs(found[k] - exact[k]) for k in exact) < 1e-8
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("pairs_by_user")]


def test_more_pairs_get_more_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joint, "BUCKET_ROWS", 10)
    pairs = spark.createDataFrame(_ratings(60, 10, .2), PAIRS)
    name = joint._bucketed_by_user(spark, pairs, str(tmp_path))
    try:
        found = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
        assert int(found["Num Buckets"]) == -(-pairs.count() // 10)
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_joint_effects_of_nothing_and_of_equal_ratings(spark, tmp_path):
    b_m, b_u = joint_effects(spark, spark.createDataFrame([], PAIRS), 3.0, 1.0, f"{tmp_path}/a")
    assert b_m.count() == b_u.count() == 0
    same = spark.createDataFrame([(1, 1, 3.0), (2, 1, 3.0)], PAIRS)
    b_m, b_u = joint_effects(spark, same, 3.0, 1.0, f"{tmp_path}/b")
    assert [r.effect for r in b_m.collect()] == [0] and [r.effect for r in b_u.collect()] == [0, 0]


def test_places_run_through_all_ranges(spark, tmp_path):
    draw = random.Random(2)
    rows = [(k, draw.randint(0, 50)) for k in range(5000)]
    placed = with_place(spark, spark.createDataFrame(rows, "id long, x long").repartition(6),
                        [F.desc("x"), F.col("id")], str(tmp_path)).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.id, r.x) for r in sorted(placed, key=lambda r: r.place)] == expected
    assert sorted(r.place for r in placed) == list(range(1, 5001))


def test_first_gaps_among_rated_places(spark):
    draw = random.Random(3)
    rated = {u: set(draw.sample(range(1, 60), draw.randint(0, 58))) for u in range(40)}
    rated |= {100: set(range(1, 60)), 101: set()}
    users = spark.createDataFrame([(u,) for u in rated], "user_id long")
    rows = spark.createDataFrame([(u, p) for u, own in rated.items() for p in own], "user_id long, place long")
    found = first_unrated(users, rows, 10).collect()
    expected = {(u, k + 1, p) for u, own in rated.items()
                for k, p in enumerate([p for p in range(1, 200) if p not in own][:10])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_fading_effects_over_days_years_and_millennia(spark):
    """Ratings in one second, one day and one half-life, and some a thousand half-lives apart."""
    life, draw = 365 * 86400, random.Random(5)
    times = [5, 5, 6, 86399, 86400, life - 1, life, life + 1, 3 * life, 3000 * life, 3000 * life + 9]
    rows = [(u, 1, t, draw.randint(1, 10) / 2) for u, t in enumerate(times)]
    rows += [(u, 2, draw.randint(1, 4 * life), draw.randint(1, 10) / 2) for u in range(200)] + [(1, 3, 7, 2.0)]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, ts_epoch long, rating double")
    found = {(r.user_id, r.movie_id): (r.weight, r.effect) for r in fading_effects(table, 3.0).collect()}
    assert len(found) == len(rows)
    for user, movie, at, _ in rows:
        before = [(t, x - 3.0) for _, m, t, x in rows if m == movie and t < at]
        weight, effect = found[user, movie]
        assert weight == pytest.approx(sum(2.0 ** ((t - at) / life) for t, _ in before))
        if before:
            last = max(t for t, _ in before)
            near = [(2.0 ** ((t - last) / life), x) for t, x in before]
            assert effect == pytest.approx(sum(w * x for w, x in near) / sum(w for w, _ in near), abs=1e-12)
        else:
            assert effect is None


def test_quality_of_lists(spark):
    listed = spark.createDataFrame([(1, 1, 4), (1, 2, 7), (1, 3, 9), (2, 1, 4)],
                                   "user_id long, position int, place long")
    relevant = spark.createDataFrame([(1, 7), (1, 50), (2, 8)], "user_id long, place long")
    row = list_quality(listed, relevant, 3).first()
    gain = (1 / np.log2(3)) / (1 + 1 / np.log2(3))
    assert (row.users, row.precision, row.recall) == (2, pytest.approx(1 / 6), pytest.approx(1 / 4))
    assert row.ndcg == pytest.approx(gain / 2)
    assert tuple(list_quality(listed, relevant.limit(0), 3).first()) == (0, None, None, None)


def test_fading_effects_keep_ratings_with_their_day(spark, tmp_path):
    spark.createDataFrame([(1, 1, 5, 3.0), (2, 1, 9, 4.0)], "user_id long, movie_id long, ts_epoch long, rating double"
                          ).write.parquet(f"{tmp_path}/ratings")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = fading_effects(spark.read.parquet(f"{tmp_path}/ratings"), 3.0)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # Dealt out by second, they would move again for each total they are joined with.
    assert not re.search(r"hashpartitioning\([^)]*ts_epoch", plan)
