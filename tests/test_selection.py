"""Forward selection run to the end, against a brute force and the two-round ledger."""

import math
import random

import pandas as pd
import pytest

from starboard.operators.selection import CANDIDATES, forward_select_all
from starboard.plans import modeling
from starboard.plans.prepare import prepared_tables

KEYS = [c.column for c in CANDIDATES]
SCHEMA = "rating DOUBLE, user_id BIGINT, movie_id BIGINT, genre STRING, age INT"


def _brute_force(train: pd.DataFrame, valid: pd.DataFrame) -> list[tuple]:
    """Forward selection spelled out row by row in pandas."""
    names = {c.column: c for c in CANDIDATES}
    mu = train.rating.mean()

    def rmse(pred):
        if pred.isna().any():
            return None
        return math.sqrt(((valid.rating - pred) ** 2).mean())

    best = rmse(pd.Series(mu, index=valid.index))
    ledger = [(1, "Mean Model", best, "0", False)]
    chosen, remaining = [], list(KEYS)
    tr_base = pd.Series(mu, index=train.index)
    va_base = pd.Series(mu, index=valid.index)
    while remaining:
        scores, fitted = {}, {}
        for key in remaining:
            resid = train.rating - tr_base
            table = resid.groupby(train[key].astype(object).where(train[key].notna(), "<null>"),
                                  dropna=False).mean()
            fitted[key] = table
            lookup = valid[key].astype(object).where(valid[key].notna(), "<null>").map(table)
            scores[key] = rmse(va_base + lookup)
        rank = {k: (scores[k] is None, round(scores[k], 9) if scores[k] is not None else 0,
                    remaining.index(k)) for k in remaining}
        winner = min(remaining, key=rank.get)
        gains = scores[winner] is not None and (best is None
                                                or round(scores[winner], 9) < round(best, 9))
        for key in remaining:
            label = ([names[key].first_name] if not chosen
                     else [names[k].second_name for k in [*chosen, key]])
            ledger.append((len(ledger) + 1, "mean_" + "_".join(label), scores[key],
                           str(len(chosen) + 1), gains and key == winner))
        if not gains:
            break
        key_of = lambda df: df[winner].astype(object).where(df[winner].notna(), "<null>")
        tr_base = tr_base + key_of(train).map(fitted[winner])
        va_base = va_base + key_of(valid).map(fitted[winner])
        chosen.append(winner)
        remaining.remove(winner)
        best = scores[winner]
    return ledger


def _rounded(ledger):
    return [(p, m, None if r is None else round(r, 9), s, c) for p, m, r, s, c in ledger]


@pytest.mark.parametrize("seed", [3, 11])
def test_all_rounds_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up rows: few users and movies, a null genre and a null age, so each
    # effect is supported; every validation key also occurs in training.
    rows = []
    for _ in range(400):
        user, movie = rnd.randint(1, 12), rnd.randint(1, 9)
        genre = rnd.choice(["Drama", "Comedy", None])
        age = rnd.choice([1, 5, 20, None])
        rows.append((rnd.randint(1, 10) / 2, user, movie, genre, age))
    train, valid = rows[:300], rows[300:]
    seen = {k: {r[i] for r in train} for i, k in enumerate(["rating", *KEYS])}
    valid = [r for r in valid if all(r[i + 1] in seen[k] for i, k in enumerate(KEYS))]
    cols = ["rating", *KEYS]
    expected = _brute_force(pd.DataFrame(train, columns=cols).astype({"age": "Int64"}),
                            pd.DataFrame(valid, columns=cols).astype({"age": "Int64"}))
    mu = sum(r[0] for r in train) / len(train)
    got = forward_select_all(spark.createDataFrame(train, SCHEMA),
                             spark.createDataFrame(valid, SCHEMA), mu)
    assert _rounded(got) == _rounded(expected)


def test_unseen_key_makes_a_null_score(spark):
    train = [(4.0, 1, 1, "Drama", 1), (2.0, 2, 2, "Comedy", 1), (3.0, 1, 2, "Drama", 2)]
    valid = [(5.0, 3, 1, "Drama", 1), (1.0, 2, 2, "Comedy", 2)]
    got = forward_select_all(spark.createDataFrame(train, SCHEMA),
                             spark.createDataFrame(valid, SCHEMA), 3.0)
    scores = {model: rmse for _, model, rmse, stage, _ in got if stage == "1"}
    assert scores["mean_userId"] is None and scores["mean_movieId"] is not None


def test_first_two_rounds_equal_two_round_ledger(spark, data_root):
    folder = f"{data_root}/sf0.001"
    two = sorted(tuple(r) for r in modeling.forward_selection_ledger(spark, folder).collect())
    every = sorted(tuple(r) for r in
                   modeling.forward_selection_all_rounds(spark, folder).collect())
    assert len(every) >= len(two) == 8
    for a, b in zip(two, every[:8]):
        assert a[:2] == b[:2] and a[3] == b[3]
        assert (a[2] is None and b[2] is None) or round(a[2], 9) == round(b[2], 9)
    assert [r[4] for r in two[:5]] == [r[4] for r in every[:5]]
    if len(every) > 8:
        assert [r[4] for r in two] == [r[4] for r in every[:8]]


def test_rating_grain_report_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    prepared = prepared_tables(spark, folder)
    cols = ["rating", *KEYS]
    train = modeling.rating_grain_rows(prepared.train_pairs()).select(*cols).toPandas()
    valid = modeling.rating_grain_rows(prepared.valid_pairs()).select(*cols).toPandas()
    ledger = _brute_force(train.astype({"age": "Int64"}), valid.astype({"age": "Int64"}))
    report = sorted(tuple(r) for r in modeling.rating_grain_report(spark, folder).collect())
    assert [r[0] for r in report] == [1, 2, 3, 4]
    assert report[0][1] == "Mean Model" and report[0][2] == pytest.approx(ledger[0][2], 1e-9)
    first = [row for row in ledger if row[3] == "1"]
    winner = min(first, key=lambda r: (r[2] is None, round(r[2] or 0, 9), r[0]))
    assert report[1][2] == pytest.approx(winner[2], 1e-9)
    second = [row for row in ledger if row[3] == "2"]
    best2 = min(r[2] for r in second if r[2] is not None)
    assert report[2][2] == pytest.approx(best2, 1e-9)
    curve = [r.rmse for r in modeling.rating_grain_sweep(spark, folder).collect()
             if r.rmse is not None]
    assert report[3][2] == pytest.approx(min(curve), 1e-12)
