"""Every job with a reference SQL statement agrees with it, run by DuckDB.

The statements live beside the jobs; they spell out the same rules in plain
single-machine SQL over the raw tables.  Both sides are compared as multisets
of rows, doubles rounded to six decimals.
"""

import datetime as dt
import math

import duckdb
import numpy as np
import pytest

from starboard.plans import drops, modeling, prepare


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["ratings", "movies", "drop_lines"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


def _with_ratings(con, ratings_sql, movies_sql="SELECT * FROM movies"):
    """A connection whose tables are the given results; pairs occur once in the ratings."""
    other = duckdb.connect()
    ratings = con.execute(f"SELECT user_id, movie_id, rating, ts_epoch, TIMESTAMP '2020-01-01' "
                          f"AS ingest_ts FROM ({ratings_sql})").to_arrow_table()
    movies = con.execute(f"SELECT movie_id, raw_title, genres FROM ({movies_sql})").to_arrow_table()
    other.execute("CREATE TABLE ratings AS SELECT * FROM ratings")
    other.execute("CREATE TABLE movies AS SELECT * FROM movies")
    assert ratings.num_rows and movies.num_rows
    return other


def test_report_after_archives_is_the_report_over_merged_tables(spark, tables):
    folder, con = tables
    merged = _with_ratings(con, drops.MERGE_DROP_RATINGS_SQL, drops.UPSERT_CATALOGUE_SQL)
    got = drops.refresh_after_drop(spark, folder).collect()
    assert _rows(map(tuple, got)) == _rows(merged.execute(modeling.MODEL_REPORT_SQL).fetchall())


def test_tuned_penalty_is_chosen_within_training(spark, tables):
    """The training ratings are split again with seed 2; the validation rows only score."""
    folder, con = tables
    training = _with_ratings(con, prepare.TRAIN_VALID_SQL
                             + "SELECT * FROM pairs WHERE split = 'train'")
    idx, penalty, tune_rmse = training.execute(
        modeling.BEST_LAMBDA_SQL.replace("md5('1:'", "md5('2:'")).fetchone()
    valid_rmse = con.execute(
        f"SELECT rmse FROM ({modeling.LAMBDA_SWEEP_SQL}) WHERE idx = {idx}").fetchone()[0]
    got = modeling.tuned_lambda_report(spark, folder).collect()
    assert _rows(map(tuple, got)) == _rows([(penalty, tune_rmse, valid_rmse)])
