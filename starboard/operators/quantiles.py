"""Exact order statistics of whole numbers of any range, without sorting them."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts that a range is counted in; the number of passes is how often it can be divided so.
PARTS = 1024


def values_at(rows: DataFrame, column: str, places: list[int], low: int, high: int) -> dict[int, int]:
    """The values at ``places`` (from 0) of ``column`` in ascending order.

    All values must lie between ``low`` and ``high``.  Each pass counts the values in equal
    parts of the ranges still in question and goes on in the parts with the wanted places.
    Counts combine before they are shuffled; the driver sees at most ``PARTS`` per place.
    """
    ranges = {place: (low, high) for place in places}
    before = dict.fromkeys(places, 0)
    while open_ranges := sorted({r for r in ranges.values() if r[0] < r[1]}):
        steps = {r: (r[1] - r[0]) // PARTS + 1 for r in open_ranges}
        parts = [F.expr(f"CASE WHEN {column} BETWEEN {lo} AND {hi} THEN "
                        f"named_struct('range', {k}, 'part', ({column} - {lo}L) DIV {steps[lo, hi]}L) END")
                 for k, (lo, hi) in enumerate(open_ranges)]
        counts = defaultdict(list)
        for found, n in (rows.select(F.explode(F.array(*parts)).alias("at")).where("at IS NOT NULL")
                         .groupBy("at").count().collect()):
            counts[open_ranges[found["range"]]].append((found["part"], n))
        for place, (lo, hi) in ranges.items():
            for part, n in sorted(counts[lo, hi]):
                if before[place] + n > place:
                    start = lo + part * steps[lo, hi]
                    ranges[place] = start, min(hi, start + steps[lo, hi] - 1)
                    break
                before[place] += n
    return {place: lo for place, (lo, _) in ranges.items()}


def quartiles(rows: DataFrame, column: str) -> tuple:
    """``n, min, q1, median, q3, max`` of a column without nulls, interpolated linearly."""
    n, low, high = rows.agg(F.count(column), F.min(column), F.max(column)).first()
    if not n:
        return 0, None, None, None, None, None
    wanted = [divmod(quarter * (n - 1), 4) for quarter in (1, 2, 3)]
    places = sorted({p for place, rest in wanted for p in (place, place + (rest > 0))})
    value = values_at(rows, column, places, low, high)
    middle = [value[p] + (value[p + (rest > 0)] - value[p]) * rest / 4 for p, rest in wanted]
    return n, low, *map(float, middle), high
