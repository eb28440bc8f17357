"""Quantiles, activity sketches, duplicate titles and error intervals against plain computations."""

import datetime as dt
import itertools
import random
import unicodedata

import duckdb
import numpy as np
import pytest

from starboard.operators.activity import users_between
from starboard.operators.duplicates import duplicate_movies, title_words
from starboard.operators.intervals import rmse_intervals
from starboard.operators.quantiles import quartiles
from starboard.plans import modeling, quality


@pytest.mark.parametrize("top", [3, 5000, 10 ** 17])
@pytest.mark.parametrize("n", [1, 2, 3, 401])
def test_quartiles_of_any_range(spark, top, n):
    draw = random.Random(n + top)
    values = [draw.choice([-7, 0, top, draw.randint(0, top)]) for _ in range(n)]
    exact = np.percentile(np.array(values, dtype=np.longdouble), [25, 50, 75])
    found = quartiles(spark.createDataFrame([(v,) for v in values], "x long"), "x")
    assert (found[0], found[1], found[5]) == (n, min(values), max(values))
    assert np.allclose(np.array(found[2:5]), exact.astype(float), rtol=1e-12)


def test_no_values_have_no_quartiles(spark):
    assert quartiles(spark.createDataFrame([], "x long"), "x") == (0, None, None, None, None, None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_active_users_are_close_for_every_range(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = duckdb.connect().execute(f"""
        SELECT DISTINCT user_id, CAST(make_timestamp(ts_epoch * 1000000) AS DATE)
        FROM '{folder}/ratings.parquet'
        WHERE rating * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) AND ts_epoch > 0""").fetchall()
    active = {}
    for user, date in rows:
        active.setdefault(date, set()).add(user)

    def exact(date, days):
        return len(set().union(*[active.get(date - dt.timedelta(k), set()) for k in range(days)]))

    found = quality.active_users_by_range(spark, folder).collect()
    assert {r.rating_date for r in found} == set(active) and len(found) == len(active)
    for r in found:
        for days, n in [(1, r.users_1d), (7, r.users_7d), (30, r.users_30d)]:
            assert abs(n - exact(r.rating_date, days)) <= max(1, .05 * exact(r.rating_date, days))
    summaries = quality.user_summaries(spark, folder)
    last = max(active)
    year = exact(last, 365)
    assert abs(users_between(summaries, last - dt.timedelta(364), last).first().users - year) <= max(1, .05 * year)
    assert users_between(summaries, dt.date(1970, 1, 1), dt.date(1970, 1, 2)).first().users == 0


def _same_titles(titles):
    """Similar pairs among {id: (title, year)}, found by comparing all of them."""
    words = {}
    for key, (title, year) in titles.items():
        if title is None or year is None:
            continue
        while "(" in title and ")" in title[title.index("("):]:
            start = title.index("(")
            title = title[:start] + title[title.index(")", start) + 1:]
        text = "".join(c for c in unicodedata.normalize("NFD", title.lower()) if unicodedata.category(c)[0] != "M")
        own = "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in text).split()
        if own:
            words[key] = set(own), year
    return {(a, b, len(words[a][0] & words[b][0]) / len(words[a][0] | words[b][0]))
            for a, b in itertools.combinations(sorted(words), 2) if abs(words[a][1] - words[b][1]) <= 1
            and 5 * len(words[a][0] & words[b][0]) >= 4 * len(words[a][0] | words[b][0])}


def test_duplicate_titles_equal_all_pairs(spark):
    draw = random.Random(4)
    names = ["the", "the", "night", "of", "café", "CAFE", "niño", "2", "Heat", "river", "(The", "Alt)", "!", "漢字", "a", "b", "c"]
    titles = {k: (" ".join(draw.choices(names, k=draw.randint(1, 9))), 1990 + draw.randint(0, 3)) for k in range(400)}
    titles |= {500: (None, 1990), 501: ("Heat", None), 502: ("(only)", 1990), 503: ("", 1990), 504: ("( Heat", 1990)}
    rows = [(k, *v) for k, v in titles.items()]
    found = duplicate_movies(title_words(spark.createDataFrame(rows, "movie_id long, title string, release_year int")))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) > 100 and set(rows) == _same_titles(titles)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_duplicates_in_the_catalogue(spark, data_root, scale):
    parsed = quality.parse_catalogue(spark, f"{data_root}/{scale}").collect()
    found = quality.duplicate_movies(spark, f"{data_root}/{scale}").collect()
    assert {tuple(r) for r in found} == _same_titles({r.movie_id: (r.title, r.release_year) for r in parsed})


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_intervals_equal_those_of_resamples(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    report = sorted(modeling.model_report_intervals(spark, folder).collect())
    assert [(r.model, r.rmse) for r in report] == [
        (r.model, r.rmse) for r in modeling.model_report(spark, folder).orderBy("position").collect()]
    errors = np.array(modeling.model_errors(spark, folder).drop("user_id", "movie_id").collect(), dtype=float)
    draw = np.random.default_rng(0)
    sums = np.array([errors[draw.integers(0, len(errors), len(errors))].sum(axis=0) for _ in range(20_000)])
    scores = np.sqrt(sums[:, 1:] / sums[:, :1])
    for k, r in enumerate(report):
        assert r.rmse == pytest.approx(np.sqrt(errors[:, k + 1].sum() / errors[:, 0].sum()))
        checks = [(r.rmse_low, r.rmse_high, scores[:, k])]
        if k:
            assert r.gain == pytest.approx(report[k - 1].rmse - r.rmse)
            checks.append((r.gain_low, r.gain_high, scores[:, k - 1] - scores[:, k]))
        for low, high, values in checks:
            true = np.quantile(values, [.025, .975])
            assert max(abs(low - true[0]), abs(high - true[1])) < .05 * (true[1] - true[0])


def test_a_missing_score_has_no_interval(spark):
    errors = spark.createDataFrame([(1, 1.0, 2.0, 0.0), (2, 3.0, 1.0, 0.0)], "weight long, e_0 double, e_1 double, e_2 double")
    rows = rmse_intervals(errors, [1.1, None, 0.0])
    assert rows[1] == (None,) * 5 and rows[2][2:] == (None,) * 3 and rows[2][:2] == (0, 0)
    assert rmse_intervals(errors.limit(0), [None, None]) == [(None,) * 5] * 2
