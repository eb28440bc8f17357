"""Forward feature selection over additive effects.

Round 1 scores every candidate effect alone on top of mu; the lowest RMSE
(compared at nine decimals, null losing, ties by candidate order) wins.
Round 2 scores each remaining candidate fitted on the residual the winner
leaves.  Each round is one aggregation that fits every candidate (rows are
tagged with each candidate's key) and one that scores them all, so only a
handful of scalars reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Candidate:
    """A feature column and its two display names (alone, and after a winner)."""

    column: str
    first_name: str
    second_name: str


# Candidate effects in the order ties are broken, with their model names.
CANDIDATES = [
    Candidate("user_id", "userId", "user"),
    Candidate("movie_id", "movieId", "movie"),
    Candidate("genre", "genre", "genre"),
    Candidate("age", "releasereview", "releasereview"),
]

MEAN_MODEL = "Mean Model"

LEDGER_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("stage", T.StringType()),
    T.StructField("chosen", T.BooleanType()),
])


def tag_keys(rows: DataFrame, keys: list[str], keep: list[str]) -> DataFrame:
    """One row per input row and key: ``keep..., feature, key`` (the key as text).

    Tagging lets one aggregation fit, or one join score, every candidate at
    once instead of one pass over the rows per candidate.
    """
    tags = F.array(*[F.struct(F.lit(k).alias("feature"), F.col(k).cast("string").alias("key"))
                     for k in keys])
    return rows.select(*keep, F.explode(tags).alias("__t")).select(*keep, "__t.feature",
                                                                     "__t.key")


def fit_effects(rows: DataFrame, keys: list[str], residual: Column,
                offset: float = 0.0) -> DataFrame:
    """``feature, key, effect, n``: the mean of ``residual`` minus ``offset`` per key value.

    A null key value is a group of its own.  One aggregation for all keys; it
    combines map-side, so a hot key value never gathers raw rows in one task.
    Passing the rating with ``offset=mu`` rather than ``rating - mu`` keeps
    the sums exact on the half-star scale, so equal groups get equal effects.
    """
    tagged = tag_keys(rows.withColumn("__res", residual), keys, ["__res"])
    return tagged.groupBy("feature", "key").agg(
        (F.avg("__res") - F.lit(offset)).alias("effect"),
        F.count(F.lit(1)).cast("long").alias("n"))


def _lookup(effects: DataFrame) -> DataFrame:
    return effects.select(F.col("feature").alias("__f"), F.col("key").alias("__k"),
                          F.col("effect").alias("__e"))


def with_effect(rows: DataFrame, effects: DataFrame, feature: str, out: str) -> DataFrame:
    """Add column ``out``: the effect of ``feature`` for each row's key (null matching null)."""
    table = _lookup(effects.where(F.col("feature") == feature))
    key = F.col(feature).cast("string")
    return (rows.join(table, key.eqNullSafe(F.col("__k")), "left")
            .withColumnRenamed("__e", out).drop("__f", "__k"))


def score_effects(rows: DataFrame, effects: DataFrame, keys: list[str], base: Column,
                  value: str = "rating") -> dict[str, float | None]:
    """RMSE on ``rows`` of ``base`` plus each key's effect, all keys in one job.

    A row whose key value has no effect (or whose base is null) has no
    prediction, and one missing prediction makes that key's RMSE null.

    All rows of a key value get the same effect, so their squared error follows
    from the count, mean and variance of what ``base`` leaves.  These combine
    map-side: the join with the effects sees one row per key value, and a
    popular genre or movie never gathers its ratings in one task.
    """
    tagged = tag_keys(rows.withColumn("__res", F.col(value) - base), keys, ["__res"])
    groups = tagged.groupBy("feature", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("__res").isNull()).alias("unknown"),
        F.avg("__res").alias("mean"), F.var_pop("__res").alias("variance"))
    table = _lookup(effects)
    joined = groups.join(table, (groups["feature"] == table["__f"])
                         & groups["key"].eqNullSafe(table["__k"]), "left")
    squares = F.col("n") * (F.col("variance") + F.pow(F.col("mean") - F.col("__e"), 2))
    totals = joined.groupBy("feature").agg(
        F.count_if((F.col("unknown") > 0) | F.col("__e").isNull()).alias("missing"),
        F.sqrt(F.sum(squares) / F.sum("n")).alias("rmse"))
    found = {r["feature"]: (r["rmse"] if r["missing"] == 0 else None)
             for r in totals.collect()}
    return {k: found.get(k) for k in keys}


def _pick(scores: dict[str, float | None], order: list[str]) -> str:
    """Lowest score at nine decimals; null loses; ties go to the earlier candidate."""
    def rank(key: str):
        s = scores[key]
        return (s is None, round(s, 9) if s is not None else 0.0, order.index(key))
    return min(order, key=rank)


@dataclass
class Selection:
    """The trial ledger and what each round chose, with its effect tables."""

    ledger: list[tuple]
    first: str
    second: str
    round1: DataFrame
    round2: DataFrame


def forward_select(train: DataFrame, valid: DataFrame, mu: float,
                   candidates: list[Candidate] | None = None,
                   round1: DataFrame | None = None,
                   after_first=None) -> Selection:
    """Two rounds of forward selection over additive effects.

    ``round1`` may pass the fitted single effects (``feature, key, effect,
    n``) and ``after_first(winner)`` the effects fitted after a winner, so
    callers can reuse tables they have written.
    """
    candidates = candidates or CANDIDATES
    by_column = {c.column: c for c in candidates}
    order = [c.column for c in candidates]
    mean_rmse = valid.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mu), 2)))).first()[0]
    ledger: list[tuple] = [(1, MEAN_MODEL, mean_rmse, "0", False)]

    if round1 is None:
        round1 = fit_effects(train, order, F.col("rating"), offset=mu)
    scores1 = score_effects(valid, round1, order, F.lit(mu))
    winner = _pick(scores1, order)
    for key in order:
        ledger.append((len(ledger) + 1, f"mean_{by_column[key].first_name}", scores1[key],
                       "1", key == winner))

    rest = [k for k in order if k != winner]
    if after_first is not None:
        round2 = after_first(winner)
    else:
        fitted = with_effect(train, round1, winner, "__b1")
        round2 = fit_effects(fitted, rest, F.col("rating") - F.lit(mu) - F.col("__b1"))
    scored = with_effect(valid, round1, winner, "__b1")
    scores2 = score_effects(scored, round2, rest, F.lit(mu) + F.col("__b1"))
    winner2 = _pick(scores2, rest)
    for key in rest:
        name = f"mean_{by_column[winner].second_name}_{by_column[key].second_name}"
        ledger.append((len(ledger) + 1, name, scores2[key], "2", key == winner2))
    return Selection(ledger, winner, winner2, round1, round2)


def forward_select_all(train: DataFrame, valid: DataFrame, mu: float,
                       candidates: list[Candidate] | None = None,
                       keep=None) -> list[tuple]:
    """Forward selection continued while the round's best effect lowers the RMSE.

    Round r fits every remaining candidate on what mu and the r - 1 chosen
    effects leave, scores each added to them, and chooses the best (nine
    decimals, null losing, ties by candidate order) only if it beats the
    model so far; otherwise the round is logged with nothing chosen and the
    search stops.  Rounds 1 and 2 are those of :func:`forward_select`.
    ``keep(table, round)`` may materialize each round's effect table (for
    example write it and read it back) so later rounds do not recompute it.
    Returns ledger rows ``position, model, rmse, stage, chosen``.
    """
    candidates = candidates or CANDIDATES
    by_column = {c.column: c for c in candidates}
    remaining = [c.column for c in candidates]
    best = valid.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mu), 2)))).first()[0]
    ledger: list[tuple] = [(1, MEAN_MODEL, best, "0", False)]
    chosen: list[str] = []
    train_rows, valid_rows = train, valid
    while remaining:
        stage = len(chosen) + 1
        earlier = [F.col(f"__e{i}") for i in range(1, stage)]
        if chosen:
            residual = F.col("rating") - F.lit(mu)
            for e in earlier:
                residual = residual - e
            effects = fit_effects(train_rows, remaining, residual)
        else:
            effects = fit_effects(train_rows, remaining, F.col("rating"), offset=mu)
        if keep is not None:
            effects = keep(effects, stage)
        base = F.lit(mu)
        for e in earlier:
            base = base + e
        scores = score_effects(valid_rows, effects, remaining, base)
        winner = _pick(scores, remaining)
        gains = (scores[winner] is not None
                 and (best is None or round(scores[winner], 9) < round(best, 9)))
        for key in remaining:
            names = ([by_column[key].first_name] if not chosen else
                     [by_column[k].second_name for k in [*chosen, key]])
            ledger.append((len(ledger) + 1, "mean_" + "_".join(names), scores[key],
                           str(stage), gains and key == winner))
        if not gains:
            break
        column = f"__e{stage}"
        train_rows = with_effect(train_rows, effects, winner, column)
        valid_rows = with_effect(valid_rows, effects, winner, column)
        chosen.append(winner)
        remaining.remove(winner)
        best = scores[winner]
    return ledger


def ledger_frame(spark: SparkSession, ledger: list[tuple]) -> DataFrame:
    """The handful of ledger rows as a DataFrame."""
    return spark.createDataFrame(ledger, LEDGER_SCHEMA)
