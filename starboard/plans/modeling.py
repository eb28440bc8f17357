"""Model jobs: baselines, effects, forward selection, the penalty sweep and reports.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
``ratings`` and ``movies`` parquet tables, and returns a DataFrame.  The
shared split is prepared once per application (see ``prepare``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.functions.time import time_parts
from starboard.operators.effects import AdditiveModel, global_mean, predict, rmse_columns
from starboard.operators.intervals import rmse_intervals
from starboard.operators.selection import (CANDIDATES, fit_effects, forward_select,
                                           forward_select_all, ledger_frame, with_effect)
from starboard.operators.sweep import (best_point, predict_shrunk, shrunk_effects,
                                       sweep_curve)
from starboard.plans.prepare import (MODEL_TABLES, SPLITS, TRAIN_VALID_SQL, Prepared, both_splits,
                                     memoized, output_root, prepared_tables, resplit)
from starboard.sources.store import publish_and_read

# The final ledger row's model name.
REGULARIZED_MODEL = "Regularized Mean, Movie, and UserId model"

EFFECT_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("effect", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


@dataclass
class ModelInputs:
    """The prepared split with its training mean ``mu`` (genre grain)."""

    prepared: Prepared
    mu: float

    def train(self) -> DataFrame:
        return self.prepared.train()

    def valid(self) -> DataFrame:
        return self.prepared.valid()


def _tables(prepare) -> tuple[str, ...]:
    """The tables behind a split; one other than the usual one has delivered lines in it."""
    return MODEL_TABLES if prepare is prepared_tables else (*MODEL_TABLES, "drop_lines")


def model_inputs(spark: SparkSession, data_dir: str, prepare=prepared_tables) -> ModelInputs:
    def build():
        prepared = prepare(spark, data_dir)
        return ModelInputs(prepared, global_mean(prepared.train()))
    return memoized(spark, ("inputs", data_dir, prepare.__name__), build, _tables(prepare))


# ---------------------------------------------------------------- baselines

def global_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean training rating (genre grain) and the number of rows behind it."""
    train = model_inputs(spark, data_dir).train()
    return train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting mu for every validation row."""
    inputs = model_inputs(spark, data_dir)
    mu = inputs.mu
    return inputs.valid().agg(
        F.lit(mu).cast("double").alias("mu"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mu), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------------ effects

def _round_one(spark: SparkSession, data_dir: str, prepare=prepared_tables) -> DataFrame:
    """Every single effect on mu (``feature, key, effect, n``), written once."""
    def build():
        inputs = model_inputs(spark, data_dir, prepare)
        table = fit_effects(inputs.train(), [c.column for c in CANDIDATES],
                            F.col("rating"), offset=inputs.mu)
        return publish_and_read(
            spark, table, f"{output_root(spark, data_dir)}/effects_{prepare.__name__}")
    return memoized(spark, ("round_one", data_dir, prepare.__name__), build, _tables(prepare))


def _after(spark: SparkSession, data_dir: str, first: str,
           prepare=prepared_tables) -> DataFrame:
    """The other candidates' effects fitted on what the ``first`` effect leaves."""
    def build():
        inputs = model_inputs(spark, data_dir, prepare)
        rest = [c.column for c in CANDIDATES if c.column != first]
        fitted = with_effect(inputs.train(), _round_one(spark, data_dir, prepare), first,
                             "__b1")
        table = fit_effects(fitted, rest, F.col("rating") - F.lit(inputs.mu) - F.col("__b1"))
        return publish_and_read(
            spark, table, f"{output_root(spark, data_dir)}/after_{first}_{prepare.__name__}")
    return memoized(spark, ("after", data_dir, first, prepare.__name__), build, _tables(prepare))


def _typed(effects: DataFrame, feature: str, key_type: str) -> DataFrame:
    """One feature's rows of an effect table, with the key back in its own type."""
    return effects.where(F.col("feature") == feature).select(
        F.col("key").cast(key_type).alias(feature), "effect", "n")


def first_round_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each single effect on mu: mean residual per user, movie, genre token and age."""
    return _round_one(spark, data_dir).select("feature", "key", "effect", "n")


def second_round_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, genre and age effects fitted on what the movie effect leaves."""
    return _after(spark, data_dir, "movie_id").select("feature", "key", "effect", "n")


def _movie_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    inputs = model_inputs(spark, data_dir)
    return AdditiveModel(inputs.mu, [
        ("movie_id", _typed(_round_one(spark, data_dir), "movie_id", "long"))])


def _movie_user_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    movie = _movie_model(spark, data_dir)
    users = _typed(_after(spark, data_dir, "movie_id"), "user_id", "long")
    return AdditiveModel(movie.mu, [*movie.effects, ("user_id", users)])


def movie_user_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + movie effect + user effect (fitted after it) for every validation row."""
    inputs = model_inputs(spark, data_dir)
    model = _movie_user_model(spark, data_dir)
    rows = inputs.valid().select("user_id", "movie_id", "genre", "rating")
    return predict(rows, model).select(
        "user_id", "movie_id", "genre", "rating", "prediction")


def rmse_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the unshrunk movie + user model on training and validation rows."""
    inputs = model_inputs(spark, data_dir)
    model = _movie_user_model(spark, data_dir)
    rows = inputs.prepared.features.select("split", "user_id", "movie_id", "rating")
    scored = predict(rows, model)
    cols = rmse_columns()
    scores = both_splits(spark).join(scored.groupBy("split").agg(*cols), "split", "left")
    return scores.select("split", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                         F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"), "rmse")


def effect_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's first-round effect with its title and number of training rows."""
    inputs = model_inputs(spark, data_dir)
    effects = _movie_model(spark, data_dir).effects[0][1]
    labels = inputs.train().select("movie_id", "title").dropDuplicates(["movie_id"])
    return effects.join(labels, "movie_id", "left").select(
        "movie_id", "title", "effect", F.col("n").cast("long").alias("n"))


def _ranked_effects(spark: SparkSession, data_dir: str, descending: bool, k: int) -> DataFrame:
    support = effect_support(spark, data_dir)
    order = [F.col("effect").desc() if descending else F.col("effect").asc(),
             F.col("movie_id").asc()]
    # A top-k: each task keeps its k best, one task merges them.
    top = support.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        F.col("position").cast("int"), "movie_id", "title", "effect", "n")


def best_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies with the largest first-round effect."""
    return _ranked_effects(spark, data_dir, True, 10)


def worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies with the smallest first-round effect."""
    return _ranked_effects(spark, data_dir, False, 10)


# ---------------------------------------------------------------- selection

def _selection(spark: SparkSession, data_dir: str, prepare=prepared_tables):
    def build():
        inputs = model_inputs(spark, data_dir, prepare)
        return forward_select(
            inputs.train(), inputs.valid(), inputs.mu,
            round1=_round_one(spark, data_dir, prepare),
            after_first=lambda first: _after(spark, data_dir, first, prepare))
    return memoized(spark, ("selection", data_dir, prepare.__name__), build, _tables(prepare))


def forward_selection_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trial ledger: mean model, each effect alone, then each added to the winner."""
    ledger = _selection(spark, data_dir).ledger
    out = ledger_frame(spark, ledger)
    return publish_and_read(spark, out, f"{output_root(spark, data_dir)}/selection_ledger")


def forward_selection_all_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward selection run until no remaining effect lowers the validation RMSE.

    The two-round ledger stops after the second choice; this one goes on
    while adding an effect still helps, so it shows whether the genre or age
    effect earns a place after movie and user.  Each round's effect table is
    written once and read back.
    """
    def build():
        inputs = model_inputs(spark, data_dir)
        root = output_root(spark, data_dir)
        train = inputs.train().select("rating", *[c.column for c in CANDIDATES])
        valid = inputs.valid().select("rating", *[c.column for c in CANDIDATES])

        def keep(table: DataFrame, stage: int) -> DataFrame:
            return publish_and_read(spark, table, f"{root}/selection_all_effects_{stage}")
        ledger = forward_select_all(train, valid, inputs.mu,
                                    keep=keep)
        return publish_and_read(spark, ledger_frame(spark, ledger),
                                f"{root}/selection_all_ledger")
    return memoized(spark, ("selection_all", data_dir), build, MODEL_TABLES)


# -------------------------------------------------------------------- sweep

def weighted_pairs(pairs: DataFrame) -> DataFrame:
    """Ratings, each with ``w``, its number of genre rows."""
    tokens = F.greatest(F.coalesce(F.size("genre_list"), F.lit(1)), F.lit(1))
    return pairs.select("user_id", "movie_id", "rating", tokens.alias("w"))


def _curve(spark: SparkSession, data_dir: str, prepare=prepared_tables) -> DataFrame:
    def build():
        inputs = model_inputs(spark, data_dir, prepare)
        prepared = inputs.prepared
        fit = prepared.train_pairs().select("user_id", "movie_id", "rating")
        valid = weighted_pairs(prepared.valid_pairs())
        curve = sweep_curve(fit, valid, inputs.mu, weight="w")
        root = output_root(spark, data_dir)
        return publish_and_read(spark, curve.coalesce(1),
                                f"{root}/lambda_curve_{prepare.__name__}")
    return memoized(spark, ("curve", data_dir, prepare.__name__), build, _tables(prepare))


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the penalized movie + user model for penalties 0, 0.1, ..., 10."""
    return _curve(spark, data_dir).select(
        F.col("idx").cast("int"), F.col("lambda").cast("double"), F.col("rmse").cast("double"))


def _best(spark: SparkSession, data_dir: str, prepare=prepared_tables):
    def build():
        return best_point(_curve(spark, data_dir, prepare)).first()
    return memoized(spark, ("best", data_dir, prepare.__name__), build, _tables(prepare))


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty with the lowest validation RMSE (ties to the smaller penalty)."""
    return best_point(_curve(spark, data_dir)).select(
        F.col("idx").cast("int"), F.col("lambda").cast("double"), F.col("rmse").cast("double"))


def chosen_lambda(spark: SparkSession, data_dir: str) -> float:
    """The penalty with the lowest validation RMSE."""
    best = _best(spark, data_dir)
    if best is None:
        raise ValueError("every point of the sweep has a null RMSE")
    return float(best["lambda"])


def final_effects(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The penalized movie and user effects at the chosen penalty."""
    inputs = model_inputs(spark, data_dir)
    fit = inputs.prepared.train_pairs().select("user_id", "movie_id", "rating")
    return shrunk_effects(fit, inputs.mu, chosen_lambda(spark, data_dir))


def shrunk_effects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's penalized movie and user effects at the chosen penalty."""
    inputs = model_inputs(spark, data_dir)
    b_m, b_u = final_effects(spark, data_dir)
    rows = (b_m.select(F.lit("movie_id").alias("feature"), F.col("movie_id").alias("key"),
                       "effect", "n")
            .unionByName(b_u.select(F.lit("user_id").alias("feature"),
                                    F.col("user_id").alias("key"), "effect", "n")))
    out = rows.select("feature", F.col("key").cast("long"), "effect",
                      F.col("n").cast("long"), F.lit(inputs.mu).cast("double").alias("mu"))
    return publish_and_read(spark, out, f"{output_root(spark, data_dir)}/shrunk_effects")


def regularized_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of the penalized movie + user model at the chosen penalty."""
    inputs = model_inputs(spark, data_dir)
    b_m, b_u = final_effects(spark, data_dir)
    rows = inputs.valid().select("user_id", "movie_id", "genre", "rating")
    return predict_shrunk(rows, b_m, b_u, inputs.mu).select(
        "user_id", "movie_id", "genre", "rating", "prediction")


def rating_grain_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty sweep with every rating weighted once, not once per genre token."""
    prepared = prepared_tables(spark, data_dir)
    fit = prepared.train_pairs().select("user_id", "movie_id", "rating")
    mu = global_mean(fit)
    valid = prepared.valid_pairs().select("user_id", "movie_id", "rating")
    return sweep_curve(fit, valid, mu).select(
        F.col("idx").cast("int"), F.col("lambda").cast("double"), F.col("rmse").cast("double"))


def tuned_lambda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the penalty on a tuning split carved from training; report validation RMSE."""
    inputs = model_inputs(spark, data_dir)
    prepared = inputs.prepared

    def carve():
        return resplit(spark, weighted_pairs(prepared.train_pairs()),
                       f"{output_root(spark, data_dir)}/tuning", seed=2)
    tuning = memoized(spark, ("tuning", data_dir), carve, MODEL_TABLES)
    fit, tune_rows = (tuning.where(F.col("split") == part).drop("split") for part in SPLITS)
    # The mean over genre rows, from the ratings they stand for.
    fit_mu = fit.agg(F.sum(F.col("rating") * F.col("w")) / F.sum("w")).first()[0]
    tune_curve = sweep_curve(fit.drop("w"), tune_rows, fit_mu, weight="w")
    best = best_point(tune_curve).first()
    if best is None:
        raise ValueError("every tuning point has a null RMSE")
    lam = float(best["lambda"])
    all_fit = prepared.train_pairs().select("user_id", "movie_id", "rating")
    valid_rows = weighted_pairs(prepared.valid_pairs())
    final = sweep_curve(all_fit, valid_rows, inputs.mu, grid=[(0, lam)], weight="w").first()
    return spark.range(1).select(
        F.lit(lam).cast("double").alias("lambda"),
        F.lit(best["rmse"]).cast("double").alias("tune_rmse"),
        F.lit(final["rmse"]).cast("double").alias("valid_rmse"))


# ------------------------------------------------------------------- report

LEDGER_OUT = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("stage", T.StringType()),
])


def _comparison_rows(ledger: list[tuple], best) -> list[tuple]:
    """The mean model, each chosen selection model and the penalized model."""
    mean_row = ledger[0]
    chosen = [row for row in ledger if row[4]]
    rows = [(1, mean_row[1], mean_row[2], "0")]
    for pos, (_, name, score, stage, _) in enumerate(chosen, start=2):
        rows.append((pos, "mean_movie" if name == "mean_movieId" else name, score, stage))
    rows.append((len(rows) + 1, REGULARIZED_MODEL,
                 None if best is None else float(best["rmse"]), "lambda"))
    return rows


def _report(spark: SparkSession, data_dir: str, prepare) -> DataFrame:
    rows = _comparison_rows(_selection(spark, data_dir, prepare).ledger,
                            _best(spark, data_dir, prepare))
    out = spark.createDataFrame(rows, LEDGER_OUT)
    return publish_and_read(spark, out,
                            f"{output_root(spark, data_dir)}/model_report_{prepare.__name__}")


def rating_grain_rows(pairs: DataFrame) -> DataFrame:
    """Rating-grain candidate columns: one row per rating, never per genre token.

    A rating has no single genre token, so its genre candidate is the movie's
    whole genre list text; the rating age is as at genre grain.
    """
    year = time_parts("ts_epoch")["rating_year"]
    return pairs.select("user_id", "movie_id", "rating", F.col("genres").alias("genre"),
                        (year - F.col("release_year")).cast("int").alias("age"))


def rating_grain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-row model comparison with every rating weighted once.

    Same split, candidates and penalty grid as the model report, but mu, the
    effects and every RMSE are computed over ratings instead of genre rows,
    so a movie with many genres no longer weighs more.
    """
    def build():
        prepared = prepared_tables(spark, data_dir)
        train = rating_grain_rows(prepared.train_pairs())
        valid = rating_grain_rows(prepared.valid_pairs())
        mu = global_mean(train)
        root = output_root(spark, data_dir)
        order = [c.column for c in CANDIDATES]
        # Each round's effects are written once; scoring and the next round
        # read them back instead of refitting.
        round1 = publish_and_read(spark, fit_effects(train, order, F.col("rating"), offset=mu),
                                  f"{root}/rating_grain_effects")

        def after(first: str) -> DataFrame:
            fitted = with_effect(train, round1, first, "__b1")
            rest = [k for k in order if k != first]
            table = fit_effects(fitted, rest, F.col("rating") - F.lit(mu) - F.col("__b1"))
            return publish_and_read(spark, table, f"{root}/rating_grain_after_{first}")
        ledger = forward_select(train, valid, mu,
                                round1=round1, after_first=after).ledger
        pairs = ["user_id", "movie_id", "rating"]
        curve = sweep_curve(train.select(*pairs), valid.select(*pairs), mu)
        out = spark.createDataFrame(_comparison_rows(ledger, best_point(curve).first()),
                                    LEDGER_OUT)
        return publish_and_read(spark, out, f"{root}/rating_grain_report")
    return memoized(spark, ("rating_grain_report", data_dir), build, MODEL_TABLES)


def report_for(spark: SparkSession, data_dir: str, prepare) -> DataFrame:
    """The four-row ledger over the split that ``prepare(spark, data_dir)`` gives."""
    return _report(spark, data_dir, prepare)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables to the final four-row model comparison ledger."""
    return _report(spark, data_dir, prepared_tables)


INTERVALS_OUT = ("position int, model string, rmse double, rmse_low double, rmse_high double, "
                 "gain double, gain_low double, gain_high double")


def model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared errors of the four compared models per validation rating, as :func:`rmse_intervals` takes them."""
    inputs, chosen = model_inputs(spark, data_dir), _selection(spark, data_dir)
    rows = inputs.valid().select("rating", *[c.column for c in CANDIDATES])
    rows = with_effect(rows, chosen.round1, chosen.first, "__b1")
    rows = with_effect(rows, chosen.round2, chosen.second, "__b2")
    rows = predict_shrunk(rows, *final_effects(spark, data_dir), inputs.mu)
    mean = F.lit(inputs.mu)
    models = [mean, mean + F.col("__b1"), mean + F.col("__b1") + F.col("__b2"), F.col("prediction")]
    return rows.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("weight"),
        *[F.sum(F.pow(F.col("rating") - p, 2)).alias(f"e_{k}") for k, p in enumerate(models)])


def model_report_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model comparison with 95% intervals for each RMSE and each gain."""
    def build():
        report = _comparison_rows(_selection(spark, data_dir).ledger, _best(spark, data_dir))
        root = output_root(spark, data_dir)
        errors = publish_and_read(spark, model_errors(spark, data_dir), f"{root}/model_errors")
        limits = rmse_intervals(errors, [row[2] for row in report])
        rows = [(*row[:3], *own) for row, own in zip(report, limits)]
        return publish_and_read(spark, spark.createDataFrame(rows, INTERVALS_OUT), f"{root}/model_intervals")
    return memoized(spark, ("model_intervals", data_dir), build, MODEL_TABLES)


# DuckDB statements of the same rules over the raw tables, used in tests.
_MU = ", mu AS (SELECT avg(rating) AS mu FROM train)\n"

GLOBAL_MEAN_SQL = TRAIN_VALID_SQL + "SELECT avg(rating) AS mu, count(*) AS n FROM train"

MEAN_BASELINE_SQL = TRAIN_VALID_SQL + _MU + """
SELECT any_value(mu) AS mu, sqrt(avg(power(rating - mu, 2))) AS rmse, count(*) AS n
FROM valid, mu
"""


def _first_round_sql(key: str) -> str:
    return (f"SELECT '{key}' AS feature, CAST({key} AS VARCHAR) AS key, "
            f"avg(rating) - any_value(mu) AS effect, count(*) AS n FROM train, mu GROUP BY {key}")


FIRST_ROUND_EFFECTS_SQL = TRAIN_VALID_SQL + _MU + "\nUNION ALL\n".join(
    _first_round_sql(c.column) for c in CANDIDATES)

_MOVIE_EFFECT = _MU + """, b_movie AS (
  SELECT movie_id, avg(rating) - any_value(mu) AS b_m, count(*) AS n
  FROM train, mu GROUP BY movie_id)
, after_movie AS (
  SELECT t.*, t.rating - mu - b.b_m AS resid
  FROM train t CROSS JOIN mu JOIN b_movie b ON b.movie_id = t.movie_id)
"""


def _second_round_sql(key: str) -> str:
    return (f"SELECT '{key}' AS feature, CAST({key} AS VARCHAR) AS key, "
            f"avg(resid) AS effect, count(*) AS n FROM after_movie GROUP BY {key}")


SECOND_ROUND_EFFECTS_SQL = TRAIN_VALID_SQL + _MOVIE_EFFECT + "\nUNION ALL\n".join(
    _second_round_sql(k) for k in ["user_id", "genre", "age"])

_MOVIE_USER = _MOVIE_EFFECT + """, b_user AS (
  SELECT user_id, avg(resid) AS b_u FROM after_movie GROUP BY user_id)
"""

MOVIE_USER_PREDICTIONS_SQL = TRAIN_VALID_SQL + _MOVIE_USER + """
SELECT v.user_id, v.movie_id, v.genre, v.rating, mu + b.b_m + u.b_u AS prediction
FROM valid v CROSS JOIN mu LEFT JOIN b_movie b ON b.movie_id = v.movie_id
LEFT JOIN b_user u ON u.user_id = v.user_id
"""

RMSE_BY_SPLIT_SQL = TRAIN_VALID_SQL + _MOVIE_USER + """
SELECT split, count(*) AS n, count(*) - count(pred) AS n_missing,
       CASE WHEN count(*) = count(pred) THEN sqrt(avg(power(rating - pred, 2))) END AS rmse
FROM (SELECT f.split, f.rating, mu + b.b_m + u.b_u AS pred
      FROM features f CROSS JOIN mu LEFT JOIN b_movie b ON b.movie_id = f.movie_id
      LEFT JOIN b_user u ON u.user_id = f.user_id)
GROUP BY split
"""

EFFECT_SUPPORT_SQL = TRAIN_VALID_SQL + _MOVIE_EFFECT + """
, labels AS (SELECT DISTINCT movie_id, title FROM train)
SELECT b.movie_id, l.title, b.b_m AS effect, b.n FROM b_movie b LEFT JOIN labels l USING (movie_id)
"""


def _ranked_effect_sql(direction: str) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY effect {direction}, movie_id))::INTEGER AS position,
       movie_id, title, effect, n
FROM ({EFFECT_SUPPORT_SQL})
ORDER BY position LIMIT 10
"""


BEST_MOVIES_SQL = _ranked_effect_sql("DESC")
WORST_MOVIES_SQL = _ranked_effect_sql("ASC")

LAMBDA_SWEEP_SQL = TRAIN_VALID_SQL + _MU + """
, fit AS (SELECT DISTINCT user_id, movie_id, rating FROM train)
, grid AS (SELECT i AS idx, i / 10::DOUBLE AS lam FROM range(0, 101) t(i))
, bm AS (
  SELECT g.idx, f.movie_id, sum(f.rating - mu) / (count(*) + any_value(g.lam)) AS b_m
  FROM fit f CROSS JOIN mu CROSS JOIN grid g GROUP BY g.idx, f.movie_id)
, bu AS (
  SELECT g.idx, f.user_id,
         sum(f.rating - mu - bm.b_m) / (count(*) + any_value(g.lam)) AS b_u
  FROM fit f CROSS JOIN mu CROSS JOIN grid g
  JOIN bm ON bm.idx = g.idx AND bm.movie_id = f.movie_id
  GROUP BY g.idx, f.user_id)
, scored AS (
  SELECT g.idx, g.lam, v.rating, mu + bm.b_m + bu.b_u AS pred
  FROM valid v CROSS JOIN mu CROSS JOIN grid g
  LEFT JOIN bm ON bm.idx = g.idx AND bm.movie_id = v.movie_id
  LEFT JOIN bu ON bu.idx = g.idx AND bu.user_id = v.user_id)
SELECT idx::INTEGER AS idx, any_value(lam) AS "lambda",
       CASE WHEN count(*) = count(pred) THEN sqrt(avg(power(rating - pred, 2))) END AS rmse
FROM scored GROUP BY idx
"""

BEST_LAMBDA_SQL = f"""
SELECT idx, "lambda", rmse FROM ({LAMBDA_SWEEP_SQL})
WHERE rmse IS NOT NULL ORDER BY rmse, idx LIMIT 1
"""

_KEY_TEXT = """CASE {k} WHEN 'user_id' THEN CAST({t}.user_id AS VARCHAR)
                  WHEN 'movie_id' THEN CAST({t}.movie_id AS VARCHAR)
                  WHEN 'genre' THEN {t}.genre ELSE CAST({t}.age AS VARCHAR) END"""

_SELECTION_CTES = TRAIN_VALID_SQL + _MU + f"""
, cand(k, pos, first_name, second_name) AS (VALUES
    ('user_id', 1, 'userId', 'user'), ('movie_id', 2, 'movieId', 'movie'),
    ('genre', 3, 'genre', 'genre'), ('age', 4, 'releasereview', 'releasereview'))
, tagged_train AS (
  SELECT t.*, c.k, {_KEY_TEXT.format(k="c.k", t="t")} AS key FROM train t CROSS JOIN cand c)
, tagged_valid AS (
  SELECT v.*, c.k, {_KEY_TEXT.format(k="c.k", t="v")} AS key FROM valid v CROSS JOIN cand c)
, e1 AS (
  SELECT k, key, avg(rating) - any_value(mu) AS effect FROM tagged_train, mu GROUP BY k, key)
, s1 AS (
  SELECT tv.k, CASE WHEN count(e1.effect) = count(*)
                    THEN sqrt(avg(power(tv.rating - (mu + e1.effect), 2))) END AS rmse
  FROM tagged_valid tv CROSS JOIN mu
  LEFT JOIN e1 ON e1.k = tv.k AND e1.key IS NOT DISTINCT FROM tv.key
  GROUP BY tv.k)
, w1 AS (
  SELECT s1.k FROM s1 JOIN cand USING (k)
  ORDER BY s1.rmse IS NULL, round(s1.rmse, 9), cand.pos LIMIT 1)
, train2 AS (
  SELECT tt.*, e.effect AS b1 FROM tagged_train tt CROSS JOIN w1
  LEFT JOIN e1 e ON e.k = w1.k
   AND e.key IS NOT DISTINCT FROM {_KEY_TEXT.format(k="w1.k", t="tt")}
  WHERE tt.k <> w1.k)
, valid2 AS (
  SELECT tv.*, e.effect AS b1 FROM tagged_valid tv CROSS JOIN w1
  LEFT JOIN e1 e ON e.k = w1.k
   AND e.key IS NOT DISTINCT FROM {_KEY_TEXT.format(k="w1.k", t="tv")}
  WHERE tv.k <> w1.k)
, e2 AS (SELECT k, key, avg(rating - mu - b1) AS effect FROM train2, mu GROUP BY k, key)
, s2 AS (
  SELECT v.k, CASE WHEN count(mu + v.b1 + e2.effect) = count(*)
                   THEN sqrt(avg(power(v.rating - (mu + v.b1 + e2.effect), 2))) END AS rmse
  FROM valid2 v CROSS JOIN mu
  LEFT JOIN e2 ON e2.k = v.k AND e2.key IS NOT DISTINCT FROM v.key
  GROUP BY v.k)
, w2 AS (
  SELECT s2.k FROM s2 JOIN cand USING (k)
  ORDER BY s2.rmse IS NULL, round(s2.rmse, 9), cand.pos LIMIT 1)
, ledger AS (
  SELECT 1 AS position, 'Mean Model' AS model,
         (SELECT sqrt(avg(power(rating - mu, 2))) FROM valid, mu) AS rmse,
         '0' AS stage, false AS chosen
  UNION ALL
  SELECT 1 + c.pos, 'mean_' || c.first_name, s1.rmse, '1', c.k = (SELECT k FROM w1)
  FROM cand c JOIN s1 USING (k)
  UNION ALL
  SELECT 5 + row_number() OVER (ORDER BY c.pos),
         'mean_' || f.second_name || '_' || c.second_name, s2.rmse, '2',
         c.k = (SELECT k FROM w2)
  FROM cand c JOIN s2 USING (k) CROSS JOIN w1 JOIN cand f ON f.k = w1.k)
"""

FORWARD_SELECTION_SQL = _SELECTION_CTES + """
SELECT position::INTEGER AS position, model, rmse, stage, chosen FROM ledger
"""

MODEL_REPORT_SQL = f"""
WITH selection AS ({FORWARD_SELECTION_SQL}), best AS ({BEST_LAMBDA_SQL})
SELECT 1 AS position, model, rmse, stage FROM selection WHERE stage = '0'
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY position))::INTEGER,
       CASE model WHEN 'mean_movieId' THEN 'mean_movie' ELSE model END, rmse, stage
FROM selection WHERE chosen
UNION ALL
SELECT 4, '{REGULARIZED_MODEL}', (SELECT rmse FROM best), 'lambda'
"""

SHRUNK_SQL = TRAIN_VALID_SQL + _MU + f"""
, best AS ({BEST_LAMBDA_SQL})
, fit AS (SELECT DISTINCT user_id, movie_id, rating FROM train)
, b_movie AS (
  SELECT movie_id, sum(rating - mu) / (count(*) + any_value("lambda")) AS effect, count(*) AS n
  FROM fit, mu, best GROUP BY movie_id)
, b_user AS (
  SELECT user_id, sum(rating - mu - b.effect) / (count(*) + any_value("lambda")) AS effect,
         count(*) AS n
  FROM fit CROSS JOIN mu CROSS JOIN best JOIN b_movie b USING (movie_id) GROUP BY user_id)
"""

SHRUNK_EFFECTS_SQL = SHRUNK_SQL + """
SELECT 'movie_id' AS feature, movie_id AS key, effect, n, mu FROM b_movie, mu
UNION ALL
SELECT 'user_id', user_id, effect, n, mu FROM b_user, mu
"""

REGULARIZED_PREDICTIONS_SQL = SHRUNK_SQL + """
SELECT v.user_id, v.movie_id, v.genre, v.rating, mu + m.effect + u.effect AS prediction
FROM valid v CROSS JOIN mu LEFT JOIN b_movie m ON m.movie_id = v.movie_id
LEFT JOIN b_user u ON u.user_id = v.user_id
"""
