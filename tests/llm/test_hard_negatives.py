"""Hard negatives against all pairs of small made-up tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starboard.llm.hard_negatives import curve_places, hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, anchors):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, vector, label in rows:
        if not anchors(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, v, own in rows if i != anchor)
        for positive, i, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 30 * -positive <= 100 * -x[0] <= 90 * -positive][:10]
            found |= {(anchor, i, rank, x[1], -positive, -x[0]) for rank, x in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("size, piece", [(0.2, 1000), (0.2, 30), (1e6, 30)])
def test_negatives_equal_all_pairs(spark, size, piece):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((6, 7)) * size
    rows = [(k, (centres[k % 6] + draw.standard_normal(7) * size / 3).tolist(), k % 5) for k in range(400)]
    rows += [(1000 + k, rows[20][1], k % 3) for k in range(120)]
    rows += [(2000, None, 1), (2020, [float("nan")] * 7, 1), (2040, [None] + [1.0] * 6, 1), (2060, [1.0] * 7, None),
             (2080, [0.0] * 7, 2), (2100, [size] * 3, 2), (2120, [-size] * 7, 77)]
    found = hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, piece).collect()
    expected = all_pairs(rows, lambda i: i % 20 == 0)
    assert len(found) == len(expected) > 500 and set(map(tuple, found)) == expected


def test_no_rows_without_vectors_or_anchors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 1)], SCHEMA)
    assert hard_negatives(spark, rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(spark, rows, F.lit(False)).count() == 0


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.lexsort(curve_places(cells, 3).T[::-1])
    steps = np.abs(np.diff(cells[order], axis=0))
    assert (steps.sum(axis=1) == 1).all()


def test_bounds_hold_all_scores():
    draw = np.random.default_rng(1)
    block, anchors = draw.integers(-90, 90, (50, 9)), draw.integers(-90, 90, (20, 9))
    least, most = score_bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = anchors @ block.T
    assert (least[:, 0] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most[:, 0]).all()
