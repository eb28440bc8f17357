"""Cohort and histogram tables against a brute-force computation in pandas.

The brute force fetches each cohort's rows with its own semi-join and
computes counts, type-7 quartiles, whiskers and outliers with numpy.
"""

import math

import numpy as np
import pandas as pd
import pytest

from starboard.operators.profile import cohort_rows
from starboard.plans import distributions, profiles


def _brute_force(spark, folder):
    rows = profiles.train_rows(spark, folder)
    frames = []
    for name, members, key in distributions.COHORTS:
        part = cohort_rows(rows, members(spark, folder), key).select(key, "rating").toPandas()
        part["key"] = [None if (v is None or (isinstance(v, float) and math.isnan(v)))
                       else str(int(v)) for v in part[key]]
        part["cohort"] = name
        frames.append(part[["cohort", "key", "rating"]])
    genres = rows.select("genre", "rating").toPandas().rename(columns={"genre": "key"})
    genres["cohort"] = "genres"
    return pd.concat(frames, ignore_index=True), genres[["cohort", "key", "rating"]]


def _box(values):
    v = np.sort(np.asarray(values, dtype=float))
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    lower, upper = v[v >= lo_f].min(), v[v <= hi_f].max()
    out = v[(v < lower) | (v > upper)]
    return (len(v), round(v.mean(), 9), q1, med, q3, lower, upper, len(out)), out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_cohort_tables_match_brute_force(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    cohorts, genres = _brute_force(spark, folder)

    dist = {(r.cohort, r.rating): r.n for r in
            distributions.cohort_rating_distribution(spark, folder).collect()}
    expected = cohorts.groupby(["cohort", "rating"]).size().to_dict()
    assert dist == expected

    both = pd.concat([cohorts, genres], ignore_index=True)
    want, want_out = {}, {}
    for (cohort, key), group in both.groupby(["cohort", "key"], dropna=False):
        key = None if isinstance(key, float) and math.isnan(key) else key
        stats, out = _box(group["rating"])
        want[(cohort, key)] = stats
        for value, n in pd.Series(out).value_counts().items():
            want_out[(cohort, key, float(value))] = int(n)
    got = {(r.cohort, r.key): (r.n, round(r.mean, 9), r.q1, r.median, r.q3, r.lower, r.upper,
                               r.n_out)
           for r in distributions.cohort_box_stats(spark, folder).collect()}
    assert got == want
    got_out = {(r.cohort, r.key, r.rating): r.n
               for r in distributions.cohort_box_outliers(spark, folder).collect()}
    assert got_out == want_out


def test_histogram_counts_cover_every_group(spark, data_root):
    folder = f"{data_root}/sf0.001"
    counts = distributions.count_histograms(spark, folder).toPandas()
    users = profiles.user_profile(spark, folder).count()
    movies = profiles.movie_profile(spark, folder).count()
    assert counts[counts.chart == "user_id"].n.sum() == users
    assert counts[counts.chart == "movie_id"].n.sum() == movies
    assert sorted(counts[counts.chart == "user_id"].bin) == list(range(1, 31))
    means = distributions.mean_histograms(spark, folder).toPandas()
    assert means[means.chart == "genre"].n.sum() == profiles.genre_profile(spark, folder).count()
