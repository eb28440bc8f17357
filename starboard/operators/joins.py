"""Null-safe key joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "left") -> DataFrame:
    """Join on ``keys`` with null matching null, keeping one copy of each key.

    ``<=>`` is still an equi-join for the planner, so it may hash or broadcast.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
