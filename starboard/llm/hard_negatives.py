"""Hard negatives for contrastive training: rows of another label that are close, yet not too close.

For an anchor and one of its positives, the wanted negatives score within a window set by the
positive's score.  Candidates are stored in blocks along a Hilbert curve, which keeps close
vectors together, with the least and greatest value of each dimension per block.  From
these, interval arithmetic bounds the scores that a block can hold for an anchor, so
windows only read blocks that may have a row for them.  The most promising blocks go
first; what they give narrows the windows for the rest.

Anchors travel in packs and candidates in pieces, so that scores are products of small
matrices; no task holds more than one of each.  Vectors are rounded down to whole
multiples of ``1 / SCALE``, which makes scores whole numbers that do not depend on the order
of summation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.llm.tables import written
from starboard.operators.order import with_place
from starboard.session import work_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores between these percentages of the positive.
LEAST, MOST = 30, 90

# Rows of one matrix, and how many blocks there are at most: their bounds are broadcast.
PIECE = 1000
BLOCKS = 1024
# Bits per dimension of a place on the curve.
CURVE_BITS = 4
# Blocks that each pack of anchors reads before its windows are narrowed.
FIRST_BLOCKS = 2

LONGEST = 2 ** 63 - 1
WINDOW = ["anchor_id", "positive_id", "label", "low", "high"]
PACK = "pack long, windows binary, vectors binary"
FOUND = "anchor_id long, positive_id long, found_id long, score long"


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of rows of whole numbers below ``2 ** bits``, as rows of bytes.

    Skilling's method: from the highest bit down, each dimension either mirrors or swaps the
    lower bits of the first one; the Gray code of the result counts along the curve.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in axes:
            here = (axis >> bit & 1).astype(bool)
            swapped = np.where(here, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(here, lower, swapped)
            axis ^= swapped
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    planes = [axes >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each row with any vector between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    # Sums of floating-point numbers may be off in their last digits.
    slack = 1 + 1e-12 * (up - down).sum(axis=1)[:, None] * np.abs([low, high]).max(axis=(0, 2))
    return least - slack, most + slack


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the rounded ``vector`` of the rows that can take part.

    Rows with a null label or vector, or with a component that is null or not finite, take no
    part, nor do those so large that a score might not fit a long.  Shorter vectors
    count as if they ended in zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    most = math.isqrt(LONGEST // width)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    padding = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), F.concat(scaled, padding).alias("vector"))
    return rows.where(F.forall("vector", lambda x: F.abs(x) <= float(most) * (1 - 1e-9)))


def candidate_blocks(spark: SparkSession, rows: DataFrame, piece: int = PIECE) -> DataFrame:
    """Store ``rows`` in blocks along the curve, label by label; return them with their ``block``."""
    reach = rows.agg(F.max(F.expr("array_max(transform(vector, x -> abs(x)))"))).first()[0] or 1.0

    @F.pandas_udf("struct<curve: binary, vector: binary>")
    def coded(vectors: pd.Series) -> pd.DataFrame:
        data = np.stack(vectors.values) if len(vectors) else np.zeros((0, 1))
        cells = np.clip((data / reach + 1) * 2 ** (CURVE_BITS - 1), 0, 2 ** CURVE_BITS - 1)
        return pd.DataFrame({"curve": [x.tobytes() for x in curve_places(cells, CURVE_BITS)],
                             "vector": [x.tobytes() for x in data.astype(np.int64)]})

    keyed = rows.select("vec_id", "label", coded("vector").alias("coded")).select("vec_id", "label", "coded.*")
    placed = with_place(spark, keyed, [F.col(c) for c in ("label", "curve", "vec_id")],
                        f"{work_dir(spark)}/starboard-llm/curve_order").drop("curve")
    pieces = math.ceil(placed.count() / piece)
    each = max(1, math.ceil(pieces / BLOCKS))
    number = F.floor((F.col("place") - 1) / piece)
    return placed.withColumn("piece", number).withColumn("block", F.floor(number / each).cast("int"))


def matrix(vectors: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.int64).reshape(len(vectors), -1 if len(vectors) else 0)


def packed_pieces(rows: DataFrame) -> DataFrame:
    """One row per piece: ``block, ids, labels, vectors``, with its bounds ``low`` and ``high``."""
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        data = matrix(part.vector)
        return pd.DataFrame([(
            part.block.iloc[0], part.vec_id.values.tobytes(), part.label.values.tobytes(), data.tobytes(),
            int(part.label.min()), int(part.label.max()), data.min(axis=0).tobytes(), data.max(axis=0).tobytes())])

    return rows.groupBy("piece").applyInPandas(
        pack, "block int, ids binary, labels binary, vectors binary, first_label long, last_label long, "
              "low binary, high binary")


def block_bounds(pieces: DataFrame) -> pd.DataFrame:
    """The labels and bounds of each block, at most ``BLOCKS`` rows."""
    def join(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(part.block.iloc[0], part.first_label.min(), part.last_label.max(),
                              matrix(part.low).min(axis=0).tobytes(), matrix(part.high).max(axis=0).tobytes())])

    return pieces.select("block", "first_label", "last_label", "low", "high").groupBy("block").applyInPandas(
        join, "block int, first_label long, last_label long, low binary, high binary").orderBy("block").toPandas()


def packed_windows(windows: DataFrame, size: int = PIECE // 2) -> DataFrame:
    """Pack the windows of neighbouring anchors into rows of ``PACK``."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), size):
                part = frame.iloc[low:low + size]
                yield pd.DataFrame([(part.place.iloc[0], part[WINDOW].values.astype(np.int64).tobytes(),
                                     b"".join(part.vector))], columns=["pack", "windows", "vectors"])

    return (windows.repartitionByRange("place").sortWithinPartitions("place")
            .select("place", *WINDOW, "vector").mapInPandas(pack, PACK))


def search(spark: SparkSession, pieces: DataFrame, bounds: pd.DataFrame, windows: DataFrame, same_label: bool,
           most: int) -> DataFrame:
    """The ``most`` best candidates in each of ``windows``, as rows of ``FOUND`` with their ``rank``.

    A window has an anchor, its label, ``place`` and ``vector``, and the least and greatest score
    that it takes.  With ``same_label``, candidates have the anchor's label, else another one.
    """
    shared = spark.sparkContext.broadcast(
        (bounds.block.values, bounds.first_label.values, bounds.last_label.values,
         matrix(bounds.low).astype(float), matrix(bounds.high).astype(float)))

    def blocks_to_read(first: bool):
        @F.pandas_udf("array<int>")
        def choose(heads: pd.Series, vectors: pd.Series) -> pd.Series:
            block, first_label, last_label, low, high = shared.value
            chosen = []
            for head, data in zip(heads, vectors):
                own = np.frombuffer(head, dtype=np.int64).reshape(-1, len(WINDOW))
                least, greatest = score_bounds(np.frombuffer(data, dtype=np.int64).reshape(len(own), -1), low, high)
                label = own[:, 2:3]
                fits = (first_label <= label) & (label <= last_label) if same_label else (
                    first_label != label) | (last_label != label)
                fits &= (greatest >= own[:, 3:4]) & (least <= own[:, 4:5])
                # Of the blocks that serve most windows, those that may score highest.
                promising = np.lexsort((-greatest.sum(axis=0), -fits.sum(axis=0)))[:FIRST_BLOCKS]
                wanted = fits.any(axis=0)
                early = np.isin(np.arange(len(block)), promising) & wanted
                chosen.append(block[early if first else wanted].tolist())
            return pd.Series(chosen)

        return choose

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                own = np.frombuffer(pair.windows, dtype=np.int64).reshape(-1, len(WINDOW))
                ids, labels = (np.frombuffer(x, dtype=np.int64) for x in (pair.ids, pair.labels))
                scores = whole_products(np.frombuffer(pair.vectors, dtype=np.int64).reshape(len(own), -1),
                                        np.frombuffer(pair.candidates, dtype=np.int64).reshape(len(ids), -1))
                fits = ((own[:, 2:3] == labels) == same_label) & (ids != own[:, :1])
                fits &= (scores >= own[:, 3:4]) & (scores <= own[:, 4:5])
                window, found = np.nonzero(fits)
                # Candidates are in order of their ids, and a stable sort keeps it among ties.
                order = np.lexsort((-scores[fits], window))
                window, found = window[order], found[order]
                rank = np.arange(len(window)) - np.searchsorted(window, window)
                window, found = window[rank < most], found[rank < most]
                yield pd.DataFrame({"anchor_id": own[window, 0], "positive_id": own[window, 1],
                                    "found_id": ids[found], "score": scores[window, found]})

    def read(packs: DataFrame, first: bool) -> DataFrame:
        asked = packs.withColumn("block", F.explode(blocks_to_read(first)("windows", "vectors")))
        # Packs compress well, so Spark would take them for small and broadcast them.
        return asked.hint("merge").join(pieces.select("block", "ids", "labels", F.col("vectors").alias("candidates")), "block").select(
            "windows", "vectors", "ids", "labels", "candidates").mapInPandas(compare, FOUND)

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)

    early = ranked(read(packed_windows(windows), True)).where(F.col("rank") == most).select(
        "anchor_id", "positive_id", F.col("score").alias("reached"))
    narrowed = windows.join(early, ["anchor_id", "positive_id"], "left").withColumn(
        "low", F.greatest("low", F.coalesce("reached", "low"))).drop("reached")
    return ranked(read(packed_windows(written(spark, narrowed, "windows")), False))


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: Column, piece: int = PIECE) -> DataFrame:
    """The hardest admissible negatives of each anchor and positive.

    ``vectors`` has ``vec_id`` (a key), ``embedding`` and ``label``; ``anchors`` chooses the anchors among them.  An
    anchor's positives are the ``POSITIVES`` best rows of its label.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``: the first
    ``NEGATIVES`` rows of other labels in the window, or fewer if there are no more.  Higher scores
    come first, ties go to the smaller id.  An empty table gives no rows.
    """
    rows = candidate_blocks(spark, usable_rows(vectors.select("vec_id", "embedding", "label")), piece)
    pieces = written(spark, packed_pieces(rows), "candidate_pieces", partition_by=["block"])
    bounds = block_bounds(pieces)
    chosen = rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "place", "vector")
    all_scores = chosen.withColumns({"positive_id": F.col("anchor_id"), "low": F.lit(-LONGEST), "high": F.lit(LONGEST)})
    positives = written(spark, search(spark, pieces, bounds, all_scores, True, POSITIVES).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    share = F.col("positive_score").cast("decimal(20,0)")
    windows = chosen.join(positives, "anchor_id").withColumns({
        "low": F.ceil(share * LEAST / 100).cast("long"), "high": F.floor(share * MOST / 100).cast("long")})
    windows = windows.where("low <= high").drop("positive_score")
    return search(spark, pieces, bounds, windows, False, NEGATIVES).join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
