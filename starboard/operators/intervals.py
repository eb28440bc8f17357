"""Intervals for the RMSE of models, from the spread of their errors.

Drawing the validation ratings again, with replacement, changes a model's mean squared
error by a sum of many small independent parts, one per rating.  The quantiles of such
a sum follow from its variance and skewness, so one aggregation replaces thousands of
resamples, and two models are compared on the same ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The normal distribution has 2.5% beyond this many standard deviations.
SPREAD = 1.959964


def _limits(middle: float, squares: float, cubes: float) -> list[float]:
    """The 2.5% and 97.5% quantiles around ``middle``, corrected for skewness (Cornish-Fisher)."""
    sd = math.sqrt(squares)
    skew = cubes / sd ** 3 if sd else 0
    return [middle + sd * (z + (z * z - 1) * skew / 6) for z in (-SPREAD, SPREAD)]


def rmse_intervals(errors: DataFrame, scores: list[float | None]) -> list[tuple]:
    """``(rmse_low, rmse_high, gain, gain_low, gain_high)`` for each model.

    ``errors`` has a row per rating: ``weight``, how many rows it stands for, and ``e_0``, ``e_1``, ... , its
    squared errors added up over them.  ``scores`` are the models' RMSEs over all of it, null if
    one has no prediction somewhere.  ``gain`` is what a model takes off the RMSE of the one before it.
    """
    total = errors.agg(F.sum("weight")).first()[0]

    def share(k: int) -> Column:
        """What one more copy of a rating does to a model's mean squared error."""
        return (F.col(f"e_{k}") - F.lit(scores[k] ** 2) * F.col("weight")) / F.lit(float(total))

    parts = {("rmse", k): share(k) for k, score in enumerate(scores) if score is not None}
    for k in range(1, len(scores)):
        if scores[k - 1] and scores[k]:
            parts["gain", k] = share(k - 1) / (2 * scores[k - 1]) - share(k) / (2 * scores[k])
    found = {}
    if parts:
        sums = errors.agg(*[F.sum(part ** power) for part in parts.values() for power in (2, 3)]).first()
        found = {key: (sums[2 * i], sums[2 * i + 1]) for i, key in enumerate(parts)}
    rows = []
    for k, score in enumerate(scores):
        own = [None, None]
        if ("rmse", k) in found:
            own = [math.sqrt(max(0.0, x)) for x in _limits(score ** 2, *found["rmse", k])]
        gain = [None, None, None]
        if k and score is not None and scores[k - 1] is not None:
            gain[0] = scores[k - 1] - score
            gain[1:] = _limits(gain[0], *found.get(("gain", k), (0.0, 0.0)))
        rows.append((*own, *gain))
    return rows
