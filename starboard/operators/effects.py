"""Additive bias effects, predictions and RMSE.

A model is a mean ``mu`` plus an ordered list of effects.  The effect on key
``k`` fitted after earlier effects is the mean residual
``rating - mu - (earlier effects)`` per value of ``k``; a null key value is a
group of its own and looks up with null matching null.  A row whose key value
has no effect gets no prediction, and one missing prediction makes the RMSE
null (``n_missing`` says how many).

Effects are fitted by ``selection.fit_effects``; lookups are null-safe
equi-joins, which Spark broadcasts when the effect table is below its byte threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.operators.joins import null_safe_join


def global_mean(rows: DataFrame, value: str = "rating") -> float | None:
    """The mean of ``value`` over ``rows``: the baseline prediction mu."""
    return rows.agg(F.avg(value)).first()[0]


@dataclass
class AdditiveModel:
    """``mu`` plus effect tables, applied in order.  Each table holds ``key, effect``."""

    mu: float
    effects: list[tuple[str, DataFrame]] = field(default_factory=list)

    def keys(self) -> list[str]:
        return [k for k, _ in self.effects]


def _effect_col(key: str) -> str:
    return f"b_{key}"


def add_effect_columns(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """Look up every effect of ``model`` on ``rows`` as columns ``b_<key>``."""
    out = rows
    for key, table in model.effects:
        lookup = table.select(key, F.col("effect").alias(_effect_col(key)))
        out = null_safe_join(out, lookup, [key], "left")
    return out


def prediction(model: AdditiveModel):
    """Column: mu plus every looked-up effect; null if any effect is missing."""
    expr = F.lit(model.mu)
    for key in model.keys():
        expr = expr + F.col(_effect_col(key))
    return expr


def predict(rows: DataFrame, model: AdditiveModel,
            output: str = "prediction") -> DataFrame:
    """Add ``output`` = mu + effects to ``rows``; never clipped to the star scale."""
    with_effects = add_effect_columns(rows, model)
    return (with_effects.withColumn(output, prediction(model))
            .drop(*[_effect_col(k) for k in model.keys()]))


def rmse_columns(label: str = "rating", pred: str = "prediction", weight: str | None = None):
    """Aggregate columns ``rmse, n, n_missing``; rmse is null when any prediction is missing."""
    w = F.col(weight) if weight else F.lit(1)
    err2 = F.pow(F.col(label) - F.col(pred), 2)
    missing = F.sum(F.when(F.col(pred).isNull(), w).otherwise(0)).cast("long")
    n = F.sum(w).cast("long")
    value = F.sqrt(F.sum(err2 * w) / F.sum(F.when(F.col(pred).isNotNull(), w)))
    return [F.when(missing == 0, value).alias("rmse"), n.alias("n"), missing.alias("n_missing")]


def rmse(rows: DataFrame, label: str = "rating", pred: str = "prediction",
         weight: str | None = None) -> DataFrame:
    """One row ``rmse, n, n_missing`` over ``rows``."""
    return rows.agg(*rmse_columns(label, pred, weight))
